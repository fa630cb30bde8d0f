"""The 23 comparison methods on hand-built values, plus their laws."""

import random
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablerecon.functions.methods import METHOD_IDS, apply_method
from tablerecon.functions.similarity import jaro_winkler, jaro_winkler_batch

# (method, a, b, options, expected); values are Spark SQL literals.
CASES = [
    ("DIFERENCIA", "10", "4", {}, -6),
    ("IGUALDAD", "1", "1", {}, True),
    ("math_add", "10", "4", {}, 14),
    ("math_add", "9223372036854775807", "1", {}, None),
    ("math_sub", "10", "4", {}, 6),
    ("math_diff_abs", "4", "10", {}, 6),
    ("math_diff_pct", "200", "150", {}, 25.0),
    ("math_diff_pct", "-200", "-150", {}, -25.0),
    ("math_diff_pct", "0", "5", {}, None),
    ("math_tolerance", "1.1", "1.0", {"tolerance": "0.1"}, True),
    ("math_tolerance", "1.2", "1.0", {"tolerance": "0.1"}, False),
    ("math_ratio", "10", "4", {}, 2.5),
    ("math_ratio", "10", "0", {}, None),
    ("strict_equal", "'Pear'", "'pear'", {}, False),
    ("strict_equal", "string(NULL)", "string(NULL)", {}, True),
    ("normalized_equal", "'\t Pear '", "'pear'", {}, True),
    ("normalized_equal", "'Año'", "'ano'", {}, False),
    ("fuzzy_levenshtein", "'kitten'", "'sitting'", {}, 0.571429),
    ("fuzzy_levenshtein", "'año'", "'ano'", {}, 0.666667),
    ("fuzzy_levenshtein", "''", "''", {}, 1.0),
    ("fuzzy_levenshtein", "string(NULL)", "''", {}, None),
    ("fuzzy_jaro_winkler", "'MARTHA'", "'MARHTA'", {}, 0.961111),
    ("fuzzy_jaro_winkler", "'DIXON'", "'DICKSONX'", {}, 0.813333),
    ("fuzzy_jaro_winkler", "'abcdxxxxxx'", "'abcdyyyyyy'", {}, 0.6),
    ("fuzzy_jaro_winkler", "'abcdef'", "'bcadef'", {}, 0.944444),
    ("fuzzy_jaro_winkler", "''", "''", {}, 1.0),
    ("contains_check", "'pineapple'", "'apple'", {}, True),
    ("contains_check", "'apple'", "'pineapple'", {}, False),
    ("regex_match", "'AB-12'", "'[0-9]+$'", {}, True),
    ("regex_match", "'REC-2025-1'", "'x'", {"pattern": "^(FAC|NC)-20[0-9]{2}-"}, False),
    ("date_diff_seconds", "timestamp_ntz'2024-01-02 00:00:01'", "timestamp_ntz'2024-01-01 23:59:59.5'", {}, 1.5),
    ("date_diff_days", "timestamp_ntz'2024-01-02 00:00:01'", "timestamp_ntz'2024-01-01 23:59:59'", {}, 1),
    ("date_equal", "timestamp_ntz'2024-01-01 00:00:00'", "timestamp_ntz'2024-01-01 23:59:59'", {}, True),
    ("date_tolerance", "timestamp_ntz'2024-01-01 00:00:00'", "timestamp_ntz'2024-01-01 00:01:00'", {"tolerance": 60}, True),
    ("date_tolerance", "timestamp_ntz'2024-01-01 00:00:00'", "timestamp_ntz'2024-01-01 00:01:00.000001'", {"tolerance": 60}, False),
    ("array_intersection", "array('y','x','y')", "array('z','y')", {}, ["y"]),
    ("array_difference", "array('y','x','y')", "array('z','y')", {}, ["x", "z"]),
    ("array_difference", "array('y','x','y')", "array('z','y')", {"mode": "left"}, ["x"]),
    ("array_jaccard", "array('y','x','y')", "array('z','y')", {}, 0.333333),
    ("array_jaccard", "array()", "array()", {}, 1.0),
    ("array_jaccard", "array('a', NULL)", "array(NULL, 'a')", {}, 1.0),
    ("null_check", "''", "'x'", {}, False),
    ("null_check", "'x'", "string(NULL)", {}, True),
    ("boolean_logic", "false", "boolean(NULL)", {"op": "AND"}, False),
    ("boolean_logic", "true", "boolean(NULL)", {"op": "AND"}, None),
    ("boolean_logic", "true", "boolean(NULL)", {"op": "OR"}, True),
    ("boolean_logic", "true", "true", {"op": "XOR"}, False),
]


def evaluate(spark, method, a_sql, b_sql, options):
    df = spark.sql(f"SELECT {a_sql} AS a, {b_sql} AS b")
    types = {f.name: f.dataType for f in df.schema.fields}
    out = df.select(apply_method(method, F.col("a"), types["a"], F.col("b"), types["b"], options).alias("r"))
    return out.collect()[0]["r"]


def test_every_method_has_a_case():
    assert {c[0] for c in CASES} == set(METHOD_IDS)


@pytest.mark.parametrize("method,a,b,options,expected", CASES)
def test_method_case(spark, method, a, b, options, expected):
    got = evaluate(spark, method, a, b, options)
    if isinstance(expected, float):
        assert got == pytest.approx(expected, abs=1e-6)
    elif isinstance(got, Decimal):
        assert got == Decimal(expected)
    else:
        assert got == expected


def test_unknown_method_and_option_raise(spark):
    with pytest.raises(ValueError):
        evaluate(spark, "math_mul", "1", "2", {})
    with pytest.raises(ValueError):
        evaluate(spark, "math_sub", "1", "2", {"tolerance": 1})


def test_string_numbers_are_coerced(spark):
    # Text meets a number: failed parses give NULL, not an error.
    assert evaluate(spark, "math_sub", "'10.5'", "4", {}) == pytest.approx(6.5)
    assert evaluate(spark, "math_sub", "'diez'", "4", {}) is None


def brute_jaro_winkler(a: str, b: str) -> float:
    """Textbook Jaro-Winkler written independently, for cross-checking."""
    if a == b:
        return 1.0
    if not a or not b:
        return 0.0
    w = max(len(a), len(b)) // 2 - 1
    flags_a, flags_b = [False] * len(a), [False] * len(b)
    m = 0
    for i in range(len(a)):
        for j in range(max(0, i - w), min(len(b), i + w + 1)):
            if not flags_b[j] and a[i] == b[j]:
                flags_a[i] = flags_b[j] = True
                m += 1
                break
    if m == 0:
        return 0.0
    sa = [c for c, f in zip(a, flags_a) if f]
    sb = [c for c, f in zip(b, flags_b) if f]
    t = sum(x != y for x, y in zip(sa, sb)) // 2
    jaro = (m / len(a) + m / len(b) + (m - t) / m) / 3
    if jaro <= 0.7:
        return jaro
    p = 0
    while p < min(4, len(a), len(b)) and a[p] == b[p]:
        p += 1
    return jaro + p * 0.1 * (1 - jaro)


words = st.text(alphabet="abcñáAB ", max_size=12)


@settings(max_examples=200, deadline=None)
@given(words, words)
def test_jaro_winkler_matches_brute_force_and_laws(a, b):
    score = jaro_winkler(a, b)
    assert score == pytest.approx(brute_jaro_winkler(a, b), abs=1e-12)
    assert 0.0 <= score <= 1.0
    assert (score == 1.0) == (a == b) or a == b or score < 1.0


def brute_levenshtein(a: str, b: str) -> int:
    prev = list(range(len(b) + 1))
    for i, ca in enumerate(a, 1):
        cur = [i]
        for j, cb in enumerate(b, 1):
            cur.append(min(prev[j] + 1, cur[j - 1] + 1, prev[j - 1] + (ca != cb)))
        prev = cur
    return prev[-1]


def test_similarities_match_brute_force_on_a_table(spark):
    # Made-up names for the test, with accents, case changes and blanks.
    pairs = [("Año Nuevo", "Ano Nuevo"), ("", ""), ("", "x"), ("Ñandú SL", "ÑANDU SL"), ("abc", "abc"),
             ("Transportes Ráfaga", "Transpores Rafaga"), (None, "x"), ("x", None)]
    df = spark.createDataFrame(pairs, "a string, b string")
    st_ = T.StringType()
    out = df.select(
        "a", "b",
        apply_method("fuzzy_levenshtein", F.col("a"), st_, F.col("b"), st_).alias("lev"),
        apply_method("fuzzy_jaro_winkler", F.col("a"), st_, F.col("b"), st_).alias("jw"),
    ).collect()
    for row in out:
        a, b = row["a"], row["b"]
        if a is None or b is None:
            assert row["lev"] is None and row["jw"] is None
            continue
        longest = max(len(a), len(b))
        lev = 1.0 if longest == 0 else 1 - brute_levenshtein(a, b) / longest
        assert row["lev"] == pytest.approx(lev)
        assert row["jw"] == pytest.approx(brute_jaro_winkler(a, b))


def test_legacy_difference_is_minus_math_sub(spark):
    df = spark.createDataFrame(
        [(Decimal("10.00"), Decimal("4.50")), (Decimal("-3.10"), Decimal("2.00")), (None, Decimal("1.00"))],
        "a decimal(18,2), b decimal(18,2)",
    )
    dec = T.DecimalType(18, 2)
    rows = df.select(
        apply_method("DIFERENCIA", F.col("a"), dec, F.col("b"), dec).alias("d"),
        apply_method("math_sub", F.col("a"), dec, F.col("b"), dec).alias("s"),
    ).collect()
    for r in rows:
        assert (r["d"] is None and r["s"] is None) or r["d"] == -r["s"]


def test_jaro_winkler_of_a_batch_equals_pair_by_pair():
    draw = random.Random(3)
    text = lambda longest: "".join(draw.choice("abcañ👍 ") for _ in range(draw.randint(1, longest)))
    for longest in (1, 2, 5, 20, 63, 64):
        pairs = [(text(longest), text(longest)) for _ in range(700)]
        pairs += [(a, a[: len(a) // 2] + a[len(a) // 2 :][::-1]) for a, _ in pairs]
        found = jaro_winkler_batch([a for a, _ in pairs], [b for _, b in pairs])
        assert found.tolist() == [jaro_winkler(a, b) for a, b in pairs]
