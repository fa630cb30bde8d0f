"""A Merkle manifest of a dataset: one root hash that vouches for every row.

Each row's hash is a leaf of the tree of its language. Every 8 consecutive
nodes of a level have a common parent, and the trees' roots are the leaves of
one more tree. 512 leaves in order form a block, which keeps each level as one
string of fixed-width hex digests. Substrings of it are hashed into the level
above, and the substrings on either side of a node are its siblings, which
prove that a row belongs to the dataset without the other rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablerecon.operators.worktable import number_rows
from tablerecon.scratch import discard, written

#: Nodes under one parent, characters of a digest, and levels and leaves of a block.
RUN, WIDTH, LEVELS = 8, 64, 3
BLOCK = RUN**LEVELS
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def row_hash(**changed: Column) -> Column:
    """The SHA-256 of a row's fields, each with its length in bytes, so that no
    two different rows are hashed from the same text. A null field is ``-``.

    ``changed`` has other values for some fields, such as those of a copy.
    """
    values = [changed.get(name, F.col(name)).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def _parents(level: Column) -> Column:
    """The level above: the digests of every 8 consecutive nodes, joined."""
    runs = F.sequence(F.lit(0), F.ceil(F.length(level) / (RUN * WIDTH)).cast("int") - 1)
    return F.array_join(F.transform(runs, lambda i: F.sha2(F.substring(level, i * RUN * WIDTH + 1, F.lit(RUN * WIDTH)), 256)), "")


def _siblings(node: Column) -> Column:
    """What stands before and after a node of a block among its parent's children, by level."""
    found = []
    for i in range(LEVELS):
        place = F.floor(node / RUN**i).cast("int")
        start = place - place % RUN
        level = F.col(f"level_{i}")
        before = F.substring(level, start * WIDTH + 1, (place - start) * WIDTH)
        after = F.substring(level, (place + 1) * WIDTH + 1, (start + RUN - 1 - place) * WIDTH)
        found.append(F.struct(before.alias("before"), after.alias("after")))
    return F.slice(F.array(*found), F.lit(1), F.col("steps"))


def _proofs(nodes: DataFrame, joined: bool = False) -> DataFrame:
    """Each node with its ``siblings`` up to the ``root``, and the ``subroot`` of its tree.

    ``nodes`` has ``tree`` (from 1), ``place`` (from 0), ``size`` (nodes of the
    tree at this level), ``node`` and ``row``, which is passed on. All blocks are
    hashed at once, then their tops in the same way, until a tree is one
    block. The trees' roots are then ``joined`` in one more tree. On the way
    down each block, not each leaf, meets the siblings above it.
    """
    grouped = nodes.groupBy("tree", F.floor(F.col("place") / BLOCK).alias("block"))
    blocks = grouped.agg(F.max("size").alias("size"), F.sort_array(F.collect_list(F.struct("place", "node", "row"))).alias("members"))
    steps = sum(((F.col("size") > RUN**i).cast("int") for i in range(LEVELS)), F.lit(0))
    blocks = blocks.select("tree", "block", "size", F.transform("members", lambda m: m["row"]).alias("rows"), steps.alias("steps"), F.array_join(F.transform("members", lambda m: m["node"]), "").alias("level_0"))
    for i in range(LEVELS):
        blocks = blocks.withColumn(f"level_{i + 1}", F.when(F.col("steps") > i, _parents(F.col(f"level_{i}"))))
    blocks = written(blocks.withColumn("node", F.coalesce(*(f"level_{i}" for i in range(LEVELS, -1, -1)))))
    tops = blocks.select("tree", F.col("block").alias("place"), F.ceil(F.col("size") / BLOCK).alias("size"), "node", F.struct("tree", "block").alias("row"))
    if not blocks.where("block > 0").isEmpty():
        above = _proofs(tops, joined).select("row.*", F.col("siblings").alias("higher"), "subroot", "root")
    elif not joined:
        # One top for each tree: these are the nodes of the last tree.
        last = tops.select(F.lit(1).alias("tree"), (F.col("tree") - 1).alias("place"), F.lit(tops.count()).alias("size"), "node", F.struct("tree", F.col("place").alias("block"), F.col("node").alias("subroot")).alias("row"))
        above = _proofs(last, joined=True).select("row.*", F.col("siblings").alias("higher"), "root")
    else:
        above = tops.select("row.*", F.array().cast("array<struct<before:string,after:string>>").alias("higher"), F.col("node").alias("subroot"), F.col("node").alias("root"))
    members = blocks.drop("node").join(above, ["tree", "block"]).select("*", F.posexplode("rows").alias("at", "row"))
    return members.select("row", "subroot", "root", F.concat(_siblings(F.col("at")), "higher").alias("siblings"))


def prove(leaves: DataFrame) -> DataFrame:
    """Build the manifest of ``leaves`` and prove each one.

    ``leaves`` has ``doc_id``, ``lang`` and ``leaf`` (see ``row_hash``); other
    columns are passed on. Leaves ascend by id in the tree of their language,
    ids that are null last; rows that share an id are ordered by leaf. Trees
    are ordered by the bytes of their language, null first. Adds ``subroot``,
    ``root`` and ``siblings``, the digests ``before`` and ``after`` each node
    on the way to the root. An empty table has no rows and no root.

    Whole texts are read once, for their hashes. Only these are shuffled, in
    blocks, so a language with most of the rows is spread over many tasks.
    """
    rows = written(leaves.select(F.struct("*").alias("row"), "doc_id", "lang", "leaf"))
    placed = written(number_rows(rows.withColumn("named", F.col("lang").isNotNull()), [("named", "ASC"), ("lang", "ASC"), ("doc_id", "ASC"), ("leaf", "ASC")]))
    discard(rows)
    languages = written(placed.groupBy("lang").agg(F.min("position").alias("first"), F.count("*").alias("size")))
    trees = number_rows(languages, [("first", "ASC")], "tree").withColumnRenamed("lang", "tree_lang")
    nodes = placed.join(trees, F.col("lang").eqNullSafe(F.col("tree_lang")))
    proofs = _proofs(nodes.select("tree", (F.col("position") - F.col("first")).alias("place"), "size", F.col("leaf").alias("node"), "row"))
    discard(placed, languages)
    return proofs.select("row.*", "subroot", "root", "siblings")


def proof_hash(siblings: Column) -> Column:
    """The digest of all siblings of a proof, from the leaf up and left to right."""
    return F.sha2(F.array_join(F.transform(siblings, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def folded(leaf: Column, siblings: Column) -> Column:
    """The root that follows from a leaf and its siblings; the manifest's own for an unchanged row."""
    return F.aggregate(siblings, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))
