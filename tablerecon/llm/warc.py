"""WARC records and a fixity audit of their replicas.

Records are hashed and the hashes of ordered offset ranges form a tree for
each file. Two replicas are compared from the roots down, and only below
ranges that differ, so a sound replica costs one comparison per file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablerecon.scratch import scratch_folder, short_shuffles, written

VERSION = "WARC/1.1\r\n"
#: What closes each record in a file.
CLOSING = "\r\n\r\n"
PAGES_PER_FILE = 2000
#: Files over which pages without an id are spread.
LOOSE_FILES = 1000
#: Bytes in a range of the lowest level, ranges joined in each next level, and
#: the top level, which holds a whole file.
RANGE, FAN_OUT, TOP = 1 << 18, 256, 3


def page_records(pages: DataFrame, date: str = "2025-01-01T00:00:00Z") -> DataFrame:
    """One WARC resource record for each page, without the line breaks that close it.

    Returns ``warc_file``, ``position`` (order in the file), ``record_id`` and
    ``record``. Files hold the pages of a range of ids; pages without an id are
    dealt to files of their own by content. Null urls and bodies count as empty.
    """
    identity = F.concat(F.lit("<urn:page:"), F.coalesce(F.col("page_id").cast("string"), F.lit("none")), F.lit(">"))
    body = F.coalesce("html", F.lit(""))
    headers = {
        "WARC-Type": F.lit("resource"),
        "WARC-Record-ID": identity,
        "WARC-Date": F.lit(date),
        "WARC-Target-URI": F.coalesce("url", F.lit("")),
        "WARC-Block-Digest": F.concat(F.lit("sha256:"), F.sha2(body, 256)),
        "Content-Type": F.lit("text/html"),
        "Content-Length": F.octet_length(body).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value, F.lit("\r\n")) for name, value in headers.items()]
    loose = -1 - F.pmod(F.xxhash64("url", "html"), F.lit(LOOSE_FILES))
    number = F.coalesce(F.floor(F.col("page_id") / PAGES_PER_FILE), loose).cast("string")
    return pages.select(F.concat(F.lit("pages-"), number, F.lit(".warc")).alias("warc_file"), F.col("page_id").alias("position"), identity.alias("record_id"), F.concat(F.lit(VERSION), *lines, F.lit("\r\n"), body).alias("record"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write records as uncompressed WARC files, in order, to a new folder.

    Each ``warc_file`` is one file in a folder ``warc_file=<name>``.
    """
    ordered = records.repartition("warc_file").sortWithinPartitions("warc_file", "position", "record_id", F.xxhash64("record"))
    with short_shuffles(records.sparkSession):
        ordered.select("warc_file", F.col("record").alias("value")).write.partitionBy("warc_file").option("lineSep", CLOSING).text(path)


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of uncompressed WARC files of any version, in the form of ``page_records``.

    Files that ``write_warc`` wrote keep their names, others are named by file.
    Large files are read in parts. A body with a blank line and ``WARC/`` after
    it counts as two records, which changes no byte that the audit covers.
    """
    lines = spark.read.option("lineSep", f"{CLOSING}WARC/").text(path)
    name = F.col("warc_file").cast("string") if "warc_file" in lines.columns else F.col("_metadata.file_name")
    place = F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("row"))
    whole = F.when(F.col("value").startswith("WARC/"), F.col("value")).otherwise(F.concat(F.lit("WARC/"), "value"))
    found = lines.select(name.alias("warc_file"), place.alias("position"), whole.alias("record"))
    # Only a file's last record still has its closing line breaks: it is longer by them than its header says.
    head = F.substring_index("record", CLOSING, 1)
    said = F.regexp_extract(head, r"(?i)\nContent-Length: *([0-9]+)", 1).try_cast("long")
    closed = F.col("record").endswith(CLOSING) & (F.octet_length("record") == F.octet_length(head) + said + 2 * len(CLOSING))
    record = F.when(closed, F.expr(f"left(record, length(record) - {len(CLOSING)})")).otherwise(F.col("record"))
    return found.select("warc_file", "position", F.regexp_extract(head, r"WARC-Record-ID: *(\S+)", 1).alias("record_id"), record.alias("record"))


def _joined(hashes: Column) -> Column:
    """The hash of children's places and hashes, in order."""
    return F.sha2(F.array_join(F.transform(F.sort_array(F.collect_list(hashes)), lambda x: F.concat_ws(":", x["node"], x["hash"])), ","), 256)


def fixity_tree(records: DataFrame, path: str | None = None) -> str:
    """Hash records and ranges of one replica and write the tree; returns its folder.

    Level 0 holds the records, each next level ranges of ``FAN_OUT`` nodes of
    the one below, level ``TOP`` the files. A null record counts as empty.
    """
    spark = records.sparkSession
    path = path or scratch_folder(spark)
    record = F.coalesce("record", F.lit(""))
    hashed = records.select("warc_file", "position", "record_id", (F.octet_length(record) + len(CLOSING)).alias("length"), F.sha2(record, 256).alias("hash"))
    before = Window.partitionBy("warc_file").orderBy("position", "record_id", "hash").rowsBetween(Window.unboundedPreceding, -1)
    leaves = hashed.select("warc_file", F.coalesce(F.sum("length").over(before), F.lit(0)).cast("long").alias("node"), "record_id", "hash")
    with short_shuffles(spark):
        leaves.write.parquet(f"{path}/level=0")
        for level in range(1, TOP + 1):
            below = spark.read.parquet(f"{path}/level={level - 1}")
            node = F.lit(0) if level == TOP else F.floor(F.col("node") / (RANGE if level == 1 else FAN_OUT))
            parents = below.groupBy("warc_file", node.cast("long").alias("parent")).agg(_joined(F.struct("node", "hash")).alias("hash"))
            parents.withColumnRenamed("parent", "node").write.parquet(f"{path}/level={level}")
    return path


def audit(spark: SparkSession, tree: str, replica: str) -> DataFrame:
    """Records that differ between two trees that ``fixity_tree`` wrote.

    Returns ``warc_file``, ``record_id``, ``byte_offset`` and
    ``replica_offset``, and ``fault``: ``altered`` (other bytes at the same
    offset), ``missing``, ``extra`` (only in the replica) or ``moved`` (same
    bytes at another offset, as after a lost or grown record). Equal replicas
    and empty ones give no rows.
    """
    suspects = None
    for level in range(TOP, 0, -1):
        sides = []
        for path, name in ((tree, "mine"), (replica, "theirs")):
            nodes = spark.read.parquet(f"{path}/level={level}").select("warc_file", "node", F.col("hash").alias(name))
            if suspects is not None:
                parent = F.lit(0) if level == TOP - 1 else F.floor(F.col("node") / FAN_OUT)
                nodes = nodes.withColumn("parent", parent.cast("long")).join(suspects, ["warc_file", "parent"], "left_semi").drop("parent")
            sides.append(nodes)
        differ = sides[0].join(sides[1], ["warc_file", "node"], "full").where("not mine <=> theirs")
        suspects = written(differ.select("warc_file", F.col("node").alias("parent")))
    sides = []
    for path in (tree, replica):
        leaves = spark.read.parquet(f"{path}/level=0").withColumn("parent", F.floor(F.col("node") / RANGE).cast("long"))
        leaves = leaves.join(suspects, ["warc_file", "parent"], "left_semi")
        again = F.row_number().over(Window.partitionBy("warc_file", "hash").orderBy("node"))
        sides.append(leaves.select("warc_file", F.col("node").alias("at"), "record_id", "hash", again.alias("again")))
    mine, theirs = sides[0], sides[1].withColumnsRenamed({"at": "replica_at", "record_id": "replica_id"})
    same_bytes = mine.join(theirs, ["warc_file", "hash", "again"], "full").where("not at <=> replica_at")
    # What has no equal record is altered if the other side has something at its offset.
    lone = same_bytes.where("at is null or replica_at is null").groupBy("warc_file", F.coalesce("at", "replica_at").alias("place"))
    lone = lone.agg(*(F.max(c).alias(c) for c in ("at", "replica_at", "record_id", "replica_id")))
    fault = F.when(F.col("at").isNull(), "extra").when(F.col("replica_at").isNull(), "missing").otherwise("altered")
    columns = ["warc_file", F.coalesce("record_id", "replica_id").alias("record_id"), F.col("at").alias("byte_offset"), F.col("replica_at").alias("replica_offset")]
    return lone.select(*columns, fault.alias("fault")).union(same_bytes.where("at is not null and replica_at is not null").select(*columns, F.lit("moved")))
