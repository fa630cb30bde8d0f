"""Config-driven refinement of raw string loads.

An ingest config has one row per source column: its role (``llave_humana``
key part, ``requisito`` required value, ``atributo`` plain attribute), key
order, input format (``texto``, ``numero``, ``si_no``, ``lista``), cleaning
rule, expected unit, parameter and whether to keep it.

Each kept column is refined in this order: cleaning rule, expected unit,
format. Refinement is row by row: one ``select`` over the source with no
shuffle, so it scales with the input and streams as well as it batches.
Only the config rows of the table (one per column, bounded by the schema
width) reach the driver, where they become column expressions.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablerecon.functions import text
from tablerecon.functions.methods import NO_WORDS, YES_WORDS

KEY_PART, REQUIRED, ATTRIBUTE = "llave_humana", "requisito", "atributo"
TEXT, NUMBER, YES_NO, LIST = "texto", "numero", "si_no", "lista"
FORMATS = (TEXT, NUMBER, YES_NO, LIST)
HUMAN_KEY = "human_key"
KEY_SEPARATOR = "-"

CONFIG_SCHEMA = (
    "table_name string, property string, role string, key_order int, input_format string, "
    "cleaning_rule string, expected_unit string, parameter string, keep boolean"
)
CONFIG_DEFAULTS = {"role": ATTRIBUTE, "key_order": 0, "input_format": TEXT, "keep": True}


# --- cleaning rules -------------------------------------------------------------

def _regex_remove(c: Column, parameter: str | None) -> Column:
    if not parameter:
        raise ValueError("regex_remove needs a pattern in its parameter")
    return F.regexp_replace(c, parameter, "")


CLEANING_RULES: dict[str, Callable[[Column, str | None], Column]] = {
    "trim": lambda c, p: text.strip(c),
    "lower": lambda c, p: F.lower(c),
    "upper": lambda c, p: F.upper(c),
    "squeeze_spaces": lambda c, p: text.squeeze_spaces(c),
    "collapse_spaces": lambda c, p: text.squeeze_spaces(c),
    "digits_only": lambda c, p: F.regexp_replace(c, r"[^0-9]", ""),
    "regex_remove": _regex_remove,
}


def _blank(value: str | None) -> bool:
    return value is None or value.strip() == ""


@dataclass(frozen=True)
class ColumnSpec:
    """How one source column is refined."""

    property: str
    role: str = ATTRIBUTE
    key_order: int = 0
    input_format: str = TEXT
    cleaning_rule: str | None = None
    expected_unit: str | None = None
    parameter: str | None = None
    keep: bool = True

    @classmethod
    def from_row(cls, row: Mapping) -> ColumnSpec:
        def pick(name):
            value = row.get(name)
            return CONFIG_DEFAULTS.get(name) if value is None and name in CONFIG_DEFAULTS else value

        return cls(
            property=row["property"],
            role=pick("role"),
            key_order=pick("key_order"),
            input_format=pick("input_format"),
            cleaning_rule=row.get("cleaning_rule"),
            expected_unit=row.get("expected_unit"),
            parameter=row.get("parameter"),
            keep=row.get("keep") is True,
        )


@dataclass(frozen=True)
class Refined:
    value: Column
    failed: Column  # never NULL


def apply_rule(c: Column, rule: str | None, parameter: str | None = None, rules=None) -> Column:
    """Apply a named cleaning rule; a blank name means no rule."""
    if _blank(rule):
        return c
    table = {**CLEANING_RULES, **(rules or {})}
    name = rule.strip()
    if name not in table:
        raise ValueError(f"unknown cleaning rule {name!r}")
    return table[name](c, parameter)


def strip_unit(c: Column, unit: str) -> Refined:
    """Remove a trailing unit equal to ``unit`` (any case).

    The value is stripped first; a trailing run of letters, possibly after
    spaces, is its unit. A different unit gives NULL and a failure; values
    without trailing letters pass unchanged. NULL or blank is no failure.
    """
    value = text.strip(c)
    found = F.regexp_extract(value, r"(\p{L}+)$", 1)
    rest = text.strip(F.regexp_replace(value, r"\p{L}+$", ""))
    has_unit = found != F.lit("")
    matches = F.lower(found) == F.lit(unit.strip().lower())
    out = F.when(~has_unit, value).when(matches, rest)
    failed = F.coalesce(has_unit & ~matches, F.lit(False))
    return Refined(out, failed)


def number_format(c: Column, parameter: str | None = None) -> Refined:
    """An optional sign, digits, and optionally the separator and digits.

    The separator is ',' when the parameter is ',' and '.' otherwise. Anything
    else (currency signs, the other separator, exponents, words) gives NULL
    and a failure; NULL or blank gives NULL without failure.
    """
    sep = "," if (parameter or "").strip() == "," else "."
    value = text.strip(c)
    pattern = r"^[+-]?[0-9]+(" + ("," if sep == "," else r"\.") + r"[0-9]+)?$"
    ok = value.rlike(pattern)
    blank = value.isNull() | (value == F.lit(""))
    parsed = F.regexp_replace(value, ",", ".").try_cast("double") if sep == "," else value.try_cast("double")
    return Refined(F.when(ok, parsed), F.coalesce(~blank & ~ok, F.lit(False)))


def yes_no_format(c: Column) -> Refined:
    """Spanish and English yes/no words, any case and padding."""
    word = F.lower(text.strip(c))
    blank = word.isNull() | (word == F.lit(""))
    known = word.isin(*YES_WORDS, *NO_WORDS)
    value = F.when(word.isin(*YES_WORDS), F.lit(True)).when(word.isin(*NO_WORDS), F.lit(False))
    return Refined(value, F.coalesce(~blank & ~known, F.lit(False)))


def list_format(c: Column, parameter: str | None = None) -> Refined:
    """Split at the delimiter (',' unless the parameter gives one), strip items,
    drop blank ones. Lists never fail."""
    delimiter = parameter if parameter not in (None, "") else ","
    return Refined(text.split_list(c, delimiter), F.lit(False))


def text_format(c: Column) -> Refined:
    """Strip; blank becomes NULL. Text never fails."""
    return Refined(text.blank_to_null(c), F.lit(False))


def refine_column(c: Column, spec: ColumnSpec, rules=None) -> Refined:
    """Rule, then unit, then format, for one column."""
    value = apply_rule(c, spec.cleaning_rule, spec.parameter, rules)
    unit_failed = F.lit(False)
    if not _blank(spec.expected_unit):
        unit = strip_unit(value, spec.expected_unit)
        value, unit_failed = unit.value, unit.failed
    fmt = (spec.input_format or TEXT).strip()
    if fmt == TEXT:
        out = text_format(value)
    elif fmt == NUMBER:
        out = number_format(value, spec.parameter)
    elif fmt == YES_NO:
        out = yes_no_format(value)
    elif fmt == LIST:
        out = list_format(value, spec.parameter)
    else:
        raise ValueError(f"unknown input format {fmt!r} for {spec.property}")
    return Refined(out.value, unit_failed | out.failed)


def key_parts(specs: Sequence[ColumnSpec]) -> list[ColumnSpec]:
    """Kept key parts, ordered by key order, then name."""
    return sorted((s for s in specs if s.keep and s.role == KEY_PART), key=lambda s: (s.key_order, s.property))


def human_key(parts: Sequence[Column]) -> Column:
    """Refined key parts joined with '-'; NULL when any part is NULL."""
    if not parts:
        return F.lit(None).cast("string")
    # concat, not concat_ws: concat_ws would skip NULL parts.
    pieces: list[Column] = []
    for i, p in enumerate(parts):
        if i:
            pieces.append(F.lit(KEY_SEPARATOR))
        pieces.append(p.cast("string"))
    return F.concat(*pieces)


# --- config --------------------------------------------------------------------

def table_config(config: DataFrame, table: str) -> list[ColumnSpec]:
    """The config rows of one table, as specs (in stored order)."""
    rows = config.filter(F.col("table_name") == F.lit(table)).collect()
    return [ColumnSpec.from_row(r.asDict()) for r in rows]


def configured_counts(config: DataFrame) -> DataFrame:
    """Per table: the number of config rows marked keep, and whether the
    refinement gate is open (at least one)."""
    return config.groupBy("table_name").agg(
        F.count_if(F.col("keep").eqNullSafe(True)).alias("configured_count")
    ).withColumn("gate_ok", F.col("configured_count") > 0)


class GateClosed(ValueError):
    """Raised when a table has no kept config rows."""


def check_gate(specs: Sequence[ColumnSpec], table: str) -> list[ColumnSpec]:
    kept = [s for s in specs if s.keep]
    if not kept:
        raise GateClosed(f"table {table!r} has no configured columns to keep; refinement cannot start")
    return kept


def ingest_config(spark: SparkSession, table: str, headers: Sequence[str], overrides: DataFrame) -> DataFrame:
    """One config row per header: the override's values where given, the
    defaults (atributo, 0, texto, keep) elsewhere. Overrides naming no header
    are dropped."""
    heads = spark.createDataFrame([(h, i) for i, h in enumerate(headers)], "property string, __pos int")
    ov = overrides.filter(F.col("table_name") == F.lit(table)).drop("table_name")
    joined = heads.join(ov, "property", "left")
    return joined.select(
        F.lit(table).alias("table_name"),
        "property",
        F.coalesce("role", F.lit(CONFIG_DEFAULTS["role"])).alias("role"),
        F.coalesce("key_order", F.lit(CONFIG_DEFAULTS["key_order"])).cast("int").alias("key_order"),
        F.coalesce("input_format", F.lit(CONFIG_DEFAULTS["input_format"])).alias("input_format"),
        "cleaning_rule",
        "expected_unit",
        "parameter",
        F.coalesce("keep", F.lit(CONFIG_DEFAULTS["keep"])).alias("keep"),
    )


# --- refine a table ----------------------------------------------------------------

def output_order(specs: Sequence[ColumnSpec], source_columns: Sequence[str]) -> list[ColumnSpec]:
    """Key parts in key order first, then the other kept columns in source order."""
    keys = key_parts(specs)
    key_names = {s.property for s in keys}
    position = {c: i for i, c in enumerate(source_columns)}
    rest = sorted(
        (s for s in specs if s.keep and s.property not in key_names),
        key=lambda s: position.get(s.property, len(position)),
    )
    return keys + rest


def refine(
    df: DataFrame,
    specs: Sequence[ColumnSpec],
    table: str,
    passthrough: Sequence[str] | None = None,
    rules: Mapping[str, Callable[[Column, str | None], Column]] | None = None,
) -> DataFrame:
    """Refine a raw table from its config.

    Columns: ``passthrough`` (default: the table's first column), ``human_key``,
    the kept columns refined, ``errors`` (ascending, distinct: properties whose
    unit or format failed, required properties left NULL, and ``human_key``
    when the key is NULL) and ``is_valid``.
    """
    kept = check_gate(specs, table)
    missing = [s.property for s in kept if s.property not in df.columns]
    if missing:
        raise ValueError(f"{table}: configured columns not in the table: {', '.join(missing)}")
    passthrough = list(passthrough) if passthrough is not None else [df.columns[0]]
    ordered = output_order(kept, df.columns)
    refined = {s.property: refine_column(F.col(s.property), s, rules) for s in ordered}

    stage = df.select(
        *passthrough,
        *[refined[s.property].value.alias(s.property) for s in ordered],
        *[refined[s.property].failed.alias(f"__failed_{i}") for i, s in enumerate(ordered)],
    )
    key = human_key([F.col(s.property) for s in key_parts(ordered)])
    flags = [F.when(F.col(f"__failed_{i}"), F.lit(s.property)) for i, s in enumerate(ordered)]
    flags += [F.when(F.col(s.property).isNull(), F.lit(s.property)) for s in ordered if s.role == REQUIRED]
    flags.append(F.when(key.isNull(), F.lit(HUMAN_KEY)))
    errors = F.array_sort(F.array_distinct(F.array_compact(F.array(*flags))))
    out = stage.select(
        *passthrough,
        key.alias(HUMAN_KEY),
        *[s.property for s in ordered],
        errors.alias("errors"),
    )
    return out.withColumn("is_valid", F.size("errors") == 0)


def quarantine(
    df: DataFrame,
    specs: Sequence[ColumnSpec],
    table: str,
    passthrough: Sequence[str],
    raw_columns: Sequence[str],
    rules: Mapping[str, Callable[[Column, str | None], Column]] | None = None,
) -> DataFrame:
    """Rows whose refinement is invalid, with their reasons and raw text.

    Columns: ``passthrough``, ``errors``, then ``raw_columns`` exactly as
    received, so the row can be fixed at the source. The raw values ride along
    the same row-by-row projection, so no join is needed.
    """
    carried = {c: f"__raw_{i}" for i, c in enumerate(raw_columns)}
    with_raw = df.select("*", *[F.col(c).alias(alias) for c, alias in carried.items()])
    refined = refine(with_raw, specs, table, [*passthrough, *carried.values()], rules)
    return refined.filter(~F.col("is_valid")).select(
        *passthrough, "errors", *[F.col(alias).alias(c) for c, alias in carried.items()]
    )
