"""Keyed reconciliation of two tables.

``reconcile`` matches table A to table B on a key and applies one comparison
method per column pair. Each side is shuffled once and every pair is
evaluated in one projection, however many pairs there are; only the keys and
pair columns are read.

Plan shape. Rows with a NULL key part can never match, so they go straight
to the output as unmatched rows without being shuffled. The keyed rows form

* ``A JOIN B`` (matched rows),
* A rows with no hit in ``distinct(B.key)`` (A-only rows), and
* B rows with no hit in ``distinct(A.key)`` (B-only rows),

the last two as left joins to the distinct keys. Adaptive execution can
split a skewed partition on both sides of an inner join and on the row side
of a left join, but on neither side of a full outer join, so this form
survives a key of either side that holds a large share of the rows: the
distinct keys hold each key once. Each side's keyed rows are shuffled once,
the inner join and the left join reading the same exchange; the distinct
keys are pre-aggregated map-side before their own, smaller shuffle. No side
is copied whole to every executor: millions of keys take a few megabytes in a
shuffle, but hundreds of megabytes in the memory of each task that looks them up.

Semantics: NULL keys never match; repeated keys multiply rows, as in SQL.
``match_status`` is ``both``, ``only_a`` or ``only_b``, derived from a marker
column of each side (a NULL key does not prove a side is missing). Method
results are NULL unless the status is ``both``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablerecon.functions.methods import apply_method
from tablerecon.operators.pairing import Comparison

BOTH, ONLY_A, ONLY_B = "both", "only_a", "only_b"
JOIN_TYPES = ("full", "inner", "left", "right")

LONG_SCHEMA = (
    "analysis_name string, join_key string, match_status string, pair_index int, "
    "pair_label string, method string, method_source string, value_a string, "
    "value_b string, result string"
)


def _as_list(keys: str | Sequence[str]) -> list[str]:
    return [keys] if isinstance(keys, str) else list(keys)


def check_request(
    a: DataFrame,
    b: DataFrame,
    key_a: str | Sequence[str],
    key_b: str | Sequence[str],
    comparisons: Sequence[Comparison],
) -> None:
    """Raise, before any data is read, on unknown keys or pair columns, or key
    lists of different lengths. Methods are checked when comparisons are built."""
    ka, kb = _as_list(key_a), _as_list(key_b)
    if not ka or len(ka) != len(kb):
        raise ValueError("reconcile needs key lists of equal, non-zero length")
    cols_a, cols_b = set(a.columns), set(b.columns)
    missing = [f"A.{k}" for k in ka if k not in cols_a] + [f"B.{k}" for k in kb if k not in cols_b]
    for c in comparisons:
        if c.pair.column_a not in cols_a:
            missing.append(f"A.{c.pair.column_a}")
        if c.pair.column_b not in cols_b:
            missing.append(f"B.{c.pair.column_b}")
    if missing:
        raise ValueError(f"unknown columns: {', '.join(dict.fromkeys(missing))}")


@dataclass
class _Joined:
    frame: DataFrame
    n_keys: int
    col_a: dict[str, str]
    col_b: dict[str, str]
    type_a: dict[str, T.DataType]
    type_b: dict[str, T.DataType]


def comparable_key(key: Column, own: T.DataType, other: T.DataType) -> Column:
    """A key in the type in which it is matched with a key of type ``other``.

    Numbers meet as decimals, anything else as text, so 7 equals 7.00 and '7'
    but not 7.5 or 'abc'. A number that the decimal can't hold exactly gives
    NULL, which matches nothing.
    """
    if own == other:
        return key
    if isinstance(own, T.NumericType) and isinstance(other, T.NumericType):
        exact = key.try_cast(T.DecimalType(38, 18))
        return F.when(exact.try_cast(own) == key, exact)
    return key.cast("string")


def join_sides(
    a: DataFrame,
    b: DataFrame,
    key_a: str | Sequence[str],
    key_b: str | Sequence[str],
    columns_a: Sequence[str],
    columns_b: Sequence[str],
    how: str = "full",
) -> _Joined:
    """Join the pruned sides and add ``match_status``.

    Internal column names keep the two sides apart: ``__ka{i}``/``__kb{i}``
    for keys and ``__a{j}``/``__b{j}`` for carried columns. Keys whose types
    differ are matched by :func:`comparable_key` and returned as text.
    """
    ka, kb = _as_list(key_a), _as_list(key_b)
    type_a = {f.name: f.dataType for f in a.schema.fields}
    type_b = {f.name: f.dataType for f in b.schema.fields}
    cols_a = list(dict.fromkeys(columns_a))
    cols_b = list(dict.fromkeys(columns_b))
    col_a = {c: f"__a{j}" for j, c in enumerate(cols_a)}
    col_b = {c: f"__b{j}" for j, c in enumerate(cols_b)}

    def side(df: DataFrame, name: str, keys: list[str], own: dict, others: list, carried: dict[str, str]) -> DataFrame:
        columns = []
        for i, (k, other) in enumerate(zip(keys, others)):
            same = own[k] == other
            columns.append((F.col(k) if same else F.col(k).cast("string")).alias(f"__k{name}{i}"))
            if not same:
                columns.append(comparable_key(F.col(k), own[k], other).alias(f"__m{name}{i}"))
        return df.select(*columns, *[F.col(c).alias(n) for c, n in carried.items()], F.lit(True).alias(f"__in_{name}"))

    side_a = side(a, "a", ka, type_a, [type_b[k] for k in kb], col_a)
    side_b = side(b, "b", kb, type_b, [type_a[k] for k in ka], col_b)
    if how not in JOIN_TYPES:
        raise ValueError(f"join type must be one of {JOIN_TYPES}, not {how!r}")
    differ = [type_a[x] != type_b[y] for x, y in zip(ka, kb)]
    key_names_a = [f"__ma{i}" if d else f"__ka{i}" for i, d in enumerate(differ)]
    key_names_b = [f"__mb{i}" if d else f"__kb{i}" for i, d in enumerate(differ)]

    def all_keys(names: list[str]) -> Column:
        return reduce(lambda x, y: x & y, [F.col(n).isNotNull() for n in names])

    keyed_a, keyed_b = side_a.where(all_keys(key_names_a)), side_b.where(all_keys(key_names_b))
    on = [F.col(x) == F.col(y) for x, y in zip(key_names_a, key_names_b)]
    parts = [keyed_a.join(keyed_b.hint("merge"), on, "inner")]

    def unmatched(rows: DataFrame, other: DataFrame, names: list[str], other_names: list[str]) -> DataFrame:
        # A left join to the other side's distinct keys, keeping rows with no
        # hit: the same rows as an anti join, but the row side stays exactly
        # the subtree of the inner join, so its shuffle is reused.
        hits = other.select(*other_names).distinct().withColumn("__hit", F.lit(True))
        cond = [F.col(x) == F.col(y) for x, y in zip(names, other_names)]
        return rows.join(hits.hint("merge"), cond, "left").where(F.col("__hit").isNull()).drop("__hit", *other_names)

    if how in ("full", "left"):
        parts.append(unmatched(keyed_a, keyed_b, key_names_a, key_names_b))
        parts.append(side_a.where(~all_keys(key_names_a)))
    if how in ("full", "right"):
        parts.append(unmatched(keyed_b, keyed_a, key_names_b, key_names_a))
        parts.append(side_b.where(~all_keys(key_names_b)))
    joined = reduce(lambda x, y: x.unionByName(y, allowMissingColumns=True), parts)
    joined = joined.drop(*[f"__m{name}{i}" for name in "ab" for i in range(len(ka))])

    status = (
        F.when(F.col("__in_a").isNotNull() & F.col("__in_b").isNotNull(), F.lit(BOTH))
        .when(F.col("__in_a").isNotNull(), F.lit(ONLY_A))
        .otherwise(F.lit(ONLY_B))
    )
    return _Joined(joined.withColumn("match_status", status), len(ka), col_a, col_b, type_a, type_b)


def _join_key(j: _Joined) -> list[Column]:
    if j.n_keys == 1:
        return [F.coalesce(F.col("__ka0"), F.col("__kb0")).alias("join_key")]
    return [
        F.coalesce(F.col(f"__ka{i}"), F.col(f"__kb{i}")).alias(f"join_key_{i + 1}")
        for i in range(j.n_keys)
    ]


def _result(c: Comparison, j: _Joined) -> Column:
    value = apply_method(
        c.method,
        F.col(j.col_a[c.pair.column_a]), j.type_a[c.pair.column_a],
        F.col(j.col_b[c.pair.column_b]), j.type_b[c.pair.column_b],
        c.options,
    )
    return F.when(F.col("match_status") == F.lit(BOTH), value)


def reconcile(
    a: DataFrame,
    b: DataFrame,
    key_a: str | Sequence[str],
    key_b: str | Sequence[str],
    comparisons: Sequence[Comparison],
    how: str = "full",
    layout: str = "wide",
    analysis_name: str | None = None,
    with_method_source: bool = False,
    keep_a: Sequence[str] = (),
    keep_b: Sequence[str] = (),
) -> DataFrame:
    """Match A to B on the keys and compare every pair with its method.

    Wide layout: ``join_key``, ``match_status``, then ``p{i}_a``, ``p{i}_b``
    and ``p{i}_{method}`` per pair (plus ``p{i}_method_source`` on request).
    Long layout: one row per joined row and pair, with key, values and result
    as text (:data:`LONG_SCHEMA`).

    ``keep_a`` / ``keep_b`` carry further columns of either side through as
    ``a_<name>`` / ``b_<name>`` (wide layout).
    """
    check_request(a, b, key_a, key_b, comparisons)
    for extra, cols in (("A", keep_a), ("B", keep_b)):
        unknown = [c for c in cols if c not in (a if extra == "A" else b).columns]
        if unknown:
            raise ValueError(f"unknown columns: {', '.join(f'{extra}.{c}' for c in unknown)}")
    j = join_sides(
        a, b, key_a, key_b,
        [*(c.pair.column_a for c in comparisons), *keep_a],
        [*(c.pair.column_b for c in comparisons), *keep_b],
        how,
    )

    if layout == "wide":
        cols: list[Column] = [*_join_key(j), F.col("match_status")]
        cols += [F.col(j.col_a[c]).alias(f"a_{c}") for c in keep_a]
        cols += [F.col(j.col_b[c]).alias(f"b_{c}") for c in keep_b]
        for c in comparisons:
            i = c.pair.index
            cols += [
                F.col(j.col_a[c.pair.column_a]).alias(f"p{i}_a"),
                F.col(j.col_b[c.pair.column_b]).alias(f"p{i}_b"),
                _result(c, j).alias(f"p{i}_{c.method}"),
            ]
            if with_method_source:
                cols.append(F.lit(c.method_source).alias(f"p{i}_method_source"))
        return j.frame.select(*cols)

    if layout == "long":
        key_parts = [F.coalesce(F.col(f"__ka{i}"), F.col(f"__kb{i}")).cast("string") for i in range(j.n_keys)]
        key_text = key_parts[0] if j.n_keys == 1 else F.concat_ws("|", *key_parts)
        entries = [
            F.struct(
                F.lit(c.pair.index).cast("int").alias("pair_index"),
                F.lit(c.pair.label).alias("pair_label"),
                F.lit(c.method).alias("method"),
                F.lit(c.method_source).alias("method_source"),
                F.col(j.col_a[c.pair.column_a]).cast("string").alias("value_a"),
                F.col(j.col_b[c.pair.column_b]).cast("string").alias("value_b"),
                _result(c, j).cast("string").alias("result"),
            )
            for c in comparisons
        ]
        if not entries:
            raise ValueError("the long layout needs at least one comparison")
        return j.frame.select(
            F.lit(analysis_name).cast("string").alias("analysis_name"),
            key_text.alias("join_key"),
            F.col("match_status"),
            F.inline(F.array(*entries)),
        )
    raise ValueError(f"layout must be 'wide' or 'long', not {layout!r}")


def status_counts(
    a: DataFrame,
    b: DataFrame,
    key_a: str | Sequence[str],
    key_b: str | Sequence[str],
    join_types: Sequence[str] = JOIN_TYPES,
) -> DataFrame:
    """Row counts per join type and match status, without building the join.

    With n_a(k) and n_b(k) rows per key on each side, a join yields
    sum n_a*n_b matched rows; keys absent from the other side (and NULL keys)
    give the unmatched rows. Both sides are aggregated per key first (map-side
    combine), so a hot key costs one row, and no row pair is ever produced.
    """
    ka, kb = _as_list(key_a), _as_list(key_b)
    pairs = [(x, a.schema[x].dataType, y, b.schema[y].dataType) for x, y in zip(ka, kb)]
    ca = a.groupBy(*[comparable_key(F.col(x), s, t).alias(f"__k{i}") for i, (x, s, _, t) in enumerate(pairs)]).agg(F.count(F.lit(1)).alias("n_a"))
    cb = b.groupBy(*[comparable_key(F.col(y), t, s).alias(f"__k{i}") for i, (_, s, y, t) in enumerate(pairs)]).agg(F.count(F.lit(1)).alias("n_b"))
    # NULL keys group together above but must not match: the join on equal
    # keys leaves them unmatched on both sides.
    on = [ca[f"__k{i}"] == cb[f"__k{i}"] for i in range(len(ka))]
    per_key = ca.join(cb, on, "full").select(
        F.coalesce(F.col("n_a"), F.lit(0)).alias("n_a"),
        F.coalesce(F.col("n_b"), F.lit(0)).alias("n_b"),
    )
    totals = per_key.agg(
        F.sum(F.col("n_a") * F.col("n_b")).alias("both"),
        F.sum(F.when(F.col("n_b") == 0, F.col("n_a")).otherwise(0)).alias("only_a"),
        F.sum(F.when(F.col("n_a") == 0, F.col("n_b")).otherwise(0)).alias("only_b"),
    )
    statuses = {"full": (BOTH, ONLY_A, ONLY_B), "inner": (BOTH,), "left": (BOTH, ONLY_A), "right": (BOTH, ONLY_B)}
    entries = []
    for jt in join_types:
        if jt not in statuses:
            raise ValueError(f"join type must be one of {JOIN_TYPES}, not {jt!r}")
        for s in statuses[jt]:
            entries.append(F.struct(F.lit(jt).alias("join_type"), F.lit(s).alias("match_status"),
                                    F.coalesce(F.col(s), F.lit(0)).cast("bigint").alias("rows")))
    return totals.select(F.inline(F.array(*entries))).filter(F.col("rows") > 0)


def reconcile_many_long(
    a: DataFrame,
    b: DataFrame,
    key_a: str | Sequence[str],
    key_b: str | Sequence[str],
    jobs: Sequence[tuple[int, str, Sequence[Comparison]]],
    how: str = "full",
) -> DataFrame:
    """Several reconciliations of the same two tables on the same keys, as one
    join: every joined row emits the long-layout rows of every job.

    ``jobs`` holds ``(request_id, analysis_name, comparisons)``. Columns:
    ``request_id`` followed by :data:`LONG_SCHEMA`.
    """
    all_comparisons = [c for _, _, cs in jobs for c in cs]
    check_request(a, b, key_a, key_b, all_comparisons)
    if not all_comparisons:
        raise ValueError("no comparisons to run")
    j = join_sides(
        a, b, key_a, key_b,
        [c.pair.column_a for c in all_comparisons],
        [c.pair.column_b for c in all_comparisons],
        how,
    )
    key_parts = [F.coalesce(F.col(f"__ka{i}"), F.col(f"__kb{i}")).cast("string") for i in range(j.n_keys)]
    key_text = key_parts[0] if j.n_keys == 1 else F.concat_ws("|", *key_parts)
    entries = [
        F.struct(
            F.lit(request_id).cast("bigint").alias("request_id"),
            F.lit(name).cast("string").alias("analysis_name"),
            F.lit(c.pair.index).cast("int").alias("pair_index"),
            F.lit(c.pair.label).alias("pair_label"),
            F.lit(c.method).alias("method"),
            F.lit(c.method_source).alias("method_source"),
            F.col(j.col_a[c.pair.column_a]).cast("string").alias("value_a"),
            F.col(j.col_b[c.pair.column_b]).cast("string").alias("value_b"),
            _result(c, j).cast("string").alias("result"),
        )
        for request_id, name, comparisons in jobs
        for c in comparisons
    ]
    exploded = j.frame.select(key_text.alias("join_key"), F.col("match_status"), F.inline(F.array(*entries)))
    return exploded.select(
        "request_id", "analysis_name", "join_key", "match_status", "pair_index", "pair_label",
        "method", "method_source", "value_a", "value_b", "result",
    )
