"""Secrets in texts, and credentials whose parts lie apart.

Strong patterns are secrets by themselves. Weak ones, such as a bare token of
mixed letters and digits or the address of a service, are common in clean
texts too. They are reported only where an access identifier stands nearby,
and a credential needs both: identifier and key. All of it is Spark SQL
functions, windows and groupings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Kind to the pattern that finds it. Groups must not capture but for the
#: value of an assignment. The order of kinds breaks ties between spans.
STRONG = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{12,}",
    "hex": r"[0-9a-f]{32,}",
}
#: Parts that are reported only beside an access identifier.
WEAK = {
    "key_part": r"(?<![A-Za-z0-9+/])(?=[A-Za-z0-9+/]{0,39}[0-9])(?=[A-Za-z0-9+/]{0,39}[A-Z])(?=[A-Za-z0-9+/]{0,39}[a-z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=])",
    "endpoint_part": r"\b(?:https?://)?[a-z0-9-]{1,63}(?:\.[a-z0-9-]{1,63}){1,8}:[0-9]{2,5}\b|\bhttps?://[a-z0-9.-]{4,253}",
}
KINDS = [*STRONG, *WEAK]
ITSELF = -1
#: Parts belong together within this many characters.
SCOPE = 400
MIN_VALUE = 8


def _pieces(text: Column, kind: str, pattern: str) -> Column:
    """For each match of ``pattern`` its number, length, the length of the text
    since the match before it, and the length of an assigned value."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(1)) if kind == "assign" else found
    zipped = F.arrays_zip(found.alias("found"), value.alias("value"), F.split(text, pattern, -1).alias("gap"))
    pieces = F.transform(zipped, lambda x, i: F.struct(F.lit(KINDS.index(kind)).alias("kind"), i.alias("number"), F.length(x["gap"]).alias("gap"), F.length(x["found"]).alias("size"), F.length(x["value"]).alias("value")))
    return F.when(text.rlike(pattern), F.filter(pieces, lambda x: x["size"].isNotNull()))


def find_secrets(documents: DataFrame) -> DataFrame:
    """Secrets in every whole ``text``, one row per row of ``documents``.

    Returns ``doc_id``, ``text_hash`` (xxhash64 of the text) and ``spans``,
    sorted by start and kind: ``kind`` (its place in ``KINDS``), ``start`` and
    ``end`` in characters, and ``covered``, the end of what earlier spans
    cover. Null and empty texts have no spans. Repeated rows stay apart, other
    columns are ignored.

    Matches become rows, dealt by document, so one with very many of them is
    handled like a table. Places are running sums of the lengths of gaps and
    matches. Parts of a credential are linked by a window over the characters
    around each part, which joins intervals without a row for each pair.
    """
    text = F.col("text")
    strong = [_pieces(text, kind, pattern) for kind, pattern in STRONG.items()]
    weak = [F.when(text.contains("AKIA"), _pieces(text, kind, pattern)) for kind, pattern in WEAK.items()]
    piece = "array<struct<kind:int,number:int,gap:int,size:int,value:int>>"
    # The first piece of each document stands for the document itself.
    itself = F.array(F.struct(*(F.lit(x) for x in (ITSELF, 0, 0, 0, 0)))).cast(piece)
    pieces = F.concat(itself, *(F.coalesce(p, F.array().cast(piece)) for p in [*strong, *weak]))
    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", F.xxhash64(text).alias("text_hash"), pieces.alias("pieces"))
    rows = rows.select("row", "doc_id", "text_hash", F.inline("pieces"))

    end = F.sum(F.col("gap") + F.col("size")).over(Window.partitionBy("row", "kind").orderBy("number"))
    placed = rows.withColumn("end", end.cast("int")).withColumn("start", F.col("end") - F.col("size"))
    placed = placed.where((F.col("kind") != KINDS.index("assign")) | (F.col("value") >= MIN_VALUE))

    near = Window.partitionBy("row").orderBy("start").rangeBetween(-SCOPE, SCOPE)
    beside = lambda kind: F.max(F.col("kind") == KINDS.index(kind)).over(near)
    linked = placed.withColumns({"by_access": beside("access"), "by_key": beside("key_part")})
    linked = linked.where((F.col("kind") < len(STRONG)) | (F.col("by_access") & F.col("by_key")))

    before = Window.partitionBy("row").orderBy("start", "kind").rowsBetween(Window.unboundedPreceding, -1)
    span = F.when(F.col("kind") != ITSELF, F.struct("start", "kind", "end", F.coalesce(F.max("end").over(before), F.lit(0)).alias("covered")))
    return linked.withColumn("span", span).groupBy("row", "doc_id", "text_hash").agg(F.sort_array(F.collect_list("span")).alias("spans")).drop("row")


def written_spans(spans: Column, only: dict[str, str] | None = None) -> Column:
    """Spans as ``kind:start:end``, joined by commas; ``only`` those of some kinds."""
    chosen = F.filter(spans, lambda s: s["kind"].isin([KINDS.index(k) for k in only])) if only else spans
    name = lambda s: F.get(F.array(*(F.lit(k) for k in KINDS)), s["kind"])
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", name(s), s["start"], s["end"])), ",")


def redact(documents: DataFrame, found: DataFrame) -> DataFrame:
    """``documents`` with each secret replaced by ``[secret]``, all rows and columns kept.

    ``found`` is what ``find_secrets`` returns for them. Spans that overlap
    become one mark.
    """
    found = found.where(F.size("spans") > 0).select(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash"), F.col("spans").alias("found_spans")).dropDuplicates(["found_id", "found_hash"])
    text, spans = documents["text"], F.col("found_spans")
    part = lambda s: F.when(s["start"] >= s["covered"], F.concat(F.substring(text, s["covered"] + 1, s["start"] - s["covered"]), F.lit("[secret]"))).otherwise("")
    rest = F.substring(text, F.array_max(F.transform(spans, lambda s: s["end"])) + 1, F.length(text))
    masked = F.when(spans.isNull(), text).otherwise(F.concat(F.array_join(F.transform(spans, part), ""), rest))
    joined = documents.join(found, documents["doc_id"].eqNullSafe(F.col("found_id")) & (F.xxhash64(text) == F.col("found_hash")), "left")
    return joined.select(*(masked.alias("text") if c == "text" else documents[c] for c in documents.columns))
