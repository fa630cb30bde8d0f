"""The 23 comparison methods of a reconciliation.

Each method takes the A and B value columns of a joined row and returns one
result column. Inputs are first coerced to the method's type family
(:func:`coerce`), so every method is a single JVM expression; only
``fuzzy_jaro_winkler`` calls a vectorised Python UDF.

NULL in gives NULL out unless a method says otherwise (the equality methods
and ``null_check`` are null-safe and never NULL).
"""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal
from typing import Any, Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablerecon.functions import text
from tablerecon.functions.similarity import jaro_winkler_col

# The method ids, in catalog order. DIFERENCIA and IGUALDAD are legacy aliases.
METHOD_IDS = (
    "DIFERENCIA", "IGUALDAD",
    "math_add", "math_sub", "math_diff_abs", "math_diff_pct", "math_tolerance", "math_ratio",
    "strict_equal", "normalized_equal", "fuzzy_levenshtein", "fuzzy_jaro_winkler",
    "contains_check", "regex_match",
    "date_diff_seconds", "date_diff_days", "date_equal", "date_tolerance",
    "array_intersection", "array_difference", "array_jaccard",
    "null_check", "boolean_logic",
)

DEFAULT_GLOBAL_METHOD = "math_sub"
FALLBACK_METHOD = "strict_equal"

# Words read as yes and no by the boolean coercion and the si_no format.
YES_WORDS = ("si", "sí", "s", "yes", "y", "true", "1")
NO_WORDS = ("no", "n", "false", "0")

NUMERIC = "numeric"
TEXT = "text"
DATE = "date"
ARRAY = "array"
BOOLEAN = "boolean"
ANY = "any"

MICROS_PER_SECOND = 1_000_000


@dataclass(frozen=True)
class Method:
    id: str
    family: str
    fn: Callable[..., Column]
    options: dict[str, Any] = field(default_factory=dict)


def _family_of(dtype: T.DataType) -> str:
    if isinstance(dtype, T.NumericType):
        return NUMERIC
    if isinstance(dtype, (T.DateType, T.TimestampType, T.TimestampNTZType)):
        return DATE
    if isinstance(dtype, T.ArrayType):
        return ARRAY
    if isinstance(dtype, T.BooleanType):
        return BOOLEAN
    return TEXT


def yes_no(c: Column) -> Column:
    """Read Spanish and English yes/no words (any case, padded) as a boolean."""
    word = F.lower(text.strip(c))
    return F.when(word.isin(*YES_WORDS), F.lit(True)).when(word.isin(*NO_WORDS), F.lit(False))


def coerce(c: Column, dtype: T.DataType, family: str) -> Column:
    """Bring a column of type ``dtype`` into a method's type family.

    Failed coercions give NULL rather than an error.
    """
    have = _family_of(dtype)
    if family in (ANY, have):
        return c
    if family == NUMERIC:
        return c.cast("string").try_cast("double") if have != TEXT else c.try_cast("double")
    if family == TEXT:
        return c.cast("string")
    if family == DATE:
        return c.cast("string").try_cast("timestamp_ntz")
    if family == ARRAY:
        return text.parse_list(c.cast("string"))
    if family == BOOLEAN:
        return yes_no(c.cast("string"))
    raise ValueError(f"unknown type family {family!r}")


def coerce_pair(a: Column, a_type: T.DataType, b: Column, b_type: T.DataType, family: str) -> tuple[Column, Column]:
    """Coerce both sides; for ``any`` methods, sides of different families meet as text."""
    if family == ANY:
        if _family_of(a_type) != _family_of(b_type):
            return a.cast("string"), b.cast("string")
        return a, b
    return coerce(a, a_type, family), coerce(b, b_type, family)


def _decimal(value: Any) -> Column:
    return F.lit(Decimal(str(value)))


def _micros_between(a: Column, b: Column) -> Column:
    """a minus b in microseconds, for zone-less timestamps."""
    return F.timestamp_diff("MICROSECOND", b, a)


# --- numeric ---------------------------------------------------------------

def diferencia(a: Column, b: Column) -> Column:
    """Legacy difference: b minus a (the opposite sign of math_sub)."""
    return F.try_subtract(b, a)


def math_add(a: Column, b: Column) -> Column:
    return F.try_add(a, b)


def math_sub(a: Column, b: Column) -> Column:
    return F.try_subtract(a, b)


def math_diff_abs(a: Column, b: Column) -> Column:
    return F.abs(F.try_subtract(a, b))


def math_diff_pct(a: Column, b: Column) -> Column:
    """(a - b) / |a| * 100 as a double; a = 0 gives NULL."""
    return F.try_divide(F.try_subtract(a, b).cast("double"), F.abs(a).cast("double")) * F.lit(100.0)


def math_tolerance(a: Column, b: Column, tolerance: Any = 0) -> Column:
    """|a - b| <= tolerance, inclusive, compared exactly for decimals."""
    return F.abs(F.try_subtract(a, b)) <= _decimal(tolerance)


def math_ratio(a: Column, b: Column) -> Column:
    """a / b as a double; b = 0 gives NULL."""
    return F.try_divide(a.cast("double"), b.cast("double"))


# --- text --------------------------------------------------------------------

def strict_equal(a: Column, b: Column) -> Column:
    """Exact, null-safe equality."""
    return a.eqNullSafe(b)


def normalized_equal(a: Column, b: Column) -> Column:
    """Null-safe equality after stripping white space and lower-casing."""
    return F.lower(text.strip(a)).eqNullSafe(F.lower(text.strip(b)))


def fuzzy_levenshtein(a: Column, b: Column) -> Column:
    """1 - edit distance / longer length, by code point; two empty strings give 1."""
    longest = F.greatest(F.length(a), F.length(b))
    score = F.lit(1.0) - F.levenshtein(a, b).cast("double") / longest.cast("double")
    return (
        F.when(a.isNull() | b.isNull(), F.lit(None).cast("double"))
        .when(longest == 0, F.lit(1.0))
        .otherwise(score)
    )


def fuzzy_jaro_winkler(a: Column, b: Column) -> Column:
    return jaro_winkler_col(a, b)


def contains_check(a: Column, b: Column) -> Column:
    """Whether A contains B as a substring, case-sensitively."""
    return a.contains(b)


def regex_match(a: Column, b: Column, pattern: str | None = None) -> Column:
    """Unanchored Java-regex search of A for the ``pattern`` option, else for B."""
    if pattern is not None:
        return a.rlike(pattern)
    return F.regexp_like(a, b)


# --- dates -------------------------------------------------------------------

def date_diff_seconds(a: Column, b: Column) -> Column:
    """a - b in fractional seconds, keeping microseconds."""
    return _micros_between(a, b).cast("double") / F.lit(float(MICROS_PER_SECOND))


def date_diff_days(a: Column, b: Column) -> Column:
    """Calendar date of a minus calendar date of b."""
    return F.datediff(F.to_date(a), F.to_date(b))


def date_equal(a: Column, b: Column) -> Column:
    """Same calendar day; not null-safe."""
    return F.to_date(a) == F.to_date(b)


def date_tolerance(a: Column, b: Column, tolerance: Any = 0) -> Column:
    """|a - b| <= tolerance seconds, measured to the microsecond, inclusive."""
    limit = Decimal(str(tolerance)) * MICROS_PER_SECOND
    return F.abs(_micros_between(a, b)) <= F.lit(limit)


# --- arrays ------------------------------------------------------------------

def _either_null(a: Column, b: Column, value: Column, dtype: str) -> Column:
    return F.when(a.isNull() | b.isNull(), F.lit(None).cast(dtype)).otherwise(value)


def array_intersection(a: Column, b: Column) -> Column:
    """Distinct non-null common elements, sorted by code point."""
    value = F.array_sort(F.array_intersect(F.array_compact(a), F.array_compact(b)))
    return _either_null(a, b, value, "array<string>")


def array_difference(a: Column, b: Column, mode: str = "symmetric") -> Column:
    """Distinct non-null elements in only one list (``mode='left'``: A minus B)."""
    ca, cb = F.array_compact(a), F.array_compact(b)
    if mode == "left":
        value = F.array_sort(F.array_except(ca, cb))
    else:
        value = F.array_sort(F.array_union(F.array_except(ca, cb), F.array_except(cb, ca)))
    return _either_null(a, b, value, "array<string>")


def array_jaccard(a: Column, b: Column) -> Column:
    """|A ∩ B| / |A ∪ B| over distinct non-null elements; two empty sets give 1."""
    ca, cb = F.array_compact(a), F.array_compact(b)
    union = F.size(F.array_union(ca, cb))
    inter = F.size(F.array_intersect(ca, cb))
    value = F.when(union == 0, F.lit(1.0)).otherwise(inter.cast("double") / union.cast("double"))
    return _either_null(a, b, value, "double")


# --- logic -------------------------------------------------------------------

def null_check(a: Column, b: Column) -> Column:
    """True when either value is NULL; '' is a value."""
    return a.isNull() | b.isNull()


def boolean_logic(a: Column, b: Column, op: str = "AND") -> Column:
    """AND, OR or XOR in three-valued logic."""
    op = str(op).upper()
    if op == "AND":
        return a & b
    if op == "OR":
        return a | b
    if op == "XOR":
        return a != b
    raise ValueError(f"boolean_logic: unknown operator {op!r}")


METHODS: dict[str, Method] = {
    m.id: m
    for m in (
        Method("DIFERENCIA", NUMERIC, diferencia),
        Method("IGUALDAD", ANY, strict_equal),
        Method("math_add", NUMERIC, math_add),
        Method("math_sub", NUMERIC, math_sub),
        Method("math_diff_abs", NUMERIC, math_diff_abs),
        Method("math_diff_pct", NUMERIC, math_diff_pct),
        Method("math_tolerance", NUMERIC, math_tolerance, {"tolerance": 0}),
        Method("math_ratio", NUMERIC, math_ratio),
        Method("strict_equal", ANY, strict_equal),
        Method("normalized_equal", TEXT, normalized_equal),
        Method("fuzzy_levenshtein", TEXT, fuzzy_levenshtein),
        Method("fuzzy_jaro_winkler", TEXT, fuzzy_jaro_winkler),
        Method("contains_check", TEXT, contains_check),
        Method("regex_match", TEXT, regex_match, {"pattern": None}),
        Method("date_diff_seconds", DATE, date_diff_seconds),
        Method("date_diff_days", DATE, date_diff_days),
        Method("date_equal", DATE, date_equal),
        Method("date_tolerance", DATE, date_tolerance, {"tolerance": 0}),
        Method("array_intersection", ARRAY, array_intersection),
        Method("array_difference", ARRAY, array_difference, {"mode": "symmetric"}),
        Method("array_jaccard", ARRAY, array_jaccard),
        Method("null_check", ANY, null_check),
        Method("boolean_logic", BOOLEAN, boolean_logic, {"op": "AND"}),
    )
}

assert tuple(METHODS) == METHOD_IDS


def get_method(method_id: str) -> Method:
    try:
        return METHODS[method_id]
    except KeyError:
        raise ValueError(f"unknown comparison method {method_id!r}") from None


def apply_method(
    method_id: str,
    a: Column,
    a_type: T.DataType,
    b: Column,
    b_type: T.DataType,
    options: dict[str, Any] | None = None,
) -> Column:
    """Coerce both values to the method's family and apply it with its options."""
    method = get_method(method_id)
    opts = dict(method.options)
    for key, value in (options or {}).items():
        if key not in opts:
            raise ValueError(f"{method_id}: unknown option {key!r}")
        opts[key] = value
    ca, cb = coerce_pair(a, a_type, b, b_type, method.family)
    return method.fn(ca, cb, **opts)
