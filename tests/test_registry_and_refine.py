"""The column registry sync and config-driven refinement on small tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tablerecon.operators import refine as R
from tablerecon.operators import registry as G

T0 = dt.datetime(2025, 1, 1)
REGISTRY_SCHEMA = ("table_name string, source_column string, header string, sample_value string, "
                   "last_seen_at timestamp_ntz, is_current boolean, note string")


@pytest.fixture()
def registry(spark):
    return spark.createDataFrame([
        ("fruit", "id", "ID", "9", T0, True, "pk"),
        ("fruit", "price", "price", "2.5", T0, False, None),
        ("fruit", "color", "color", "red", T0, True, None),
        ("fruit", "size", "size", "L", T0, None, None),
        ("fruit", "old", "old", "x", T0, False, None),
        ("veg", "id", "id", "7", T0, True, None),
    ], REGISTRY_SCHEMA)


def seen():
    return F.to_timestamp_ntz(F.lit("2025-02-01 00:00:00"))


CONFIG = [
    ("stock", "site", "llave_humana", 1, "texto", "upper", None, None, True),
    ("stock", "code", "llave_humana", 2, "texto", None, None, None, True),
    ("stock", "weight", "requisito", 0, "numero", None, "kg", ",", True),
    ("stock", "active", "atributo", 0, "si_no", None, None, None, True),
    ("stock", "tags", "atributo", 0, "lista", None, None, None, True),
    ("stock", "memo", "atributo", 0, "texto", None, None, None, False),
    ("empty", "x", "atributo", 0, "texto", None, None, None, None),
]


def test_refine_two_rows(spark):
    config = spark.createDataFrame(CONFIG, R.CONFIG_SCHEMA)
    raw = spark.createDataFrame(
        [(1, " mad ", "A1", "1,5 kg", "Sí", "a, b,,", "m"), (2, "bcn", "", "3 lb", "maybe", "", "m")],
        "seq bigint, site string, code string, weight string, active string, tags string, memo string",
    )
    specs = R.table_config(config, "stock")
    rows = {r["seq"]: r for r in R.refine(raw, specs, "stock", passthrough=["seq"]).collect()}
    one, two = rows[1], rows[2]
    assert (one["human_key"], one["site"], one["code"], one["weight"], one["active"], one["tags"], one["is_valid"]) == \
        ("MAD-A1", "MAD", "A1", 1.5, True, ["a", "b"], True)
    assert (two["human_key"], two["code"], two["weight"], two["active"], two["tags"], two["is_valid"]) == \
        (None, None, None, None, [], False)
    assert two["errors"] == ["active", "human_key", "weight"]
    assert "memo" not in R.refine(raw, specs, "stock", passthrough=["seq"]).columns
    counts = {r["table_name"]: (r["configured_count"], r["gate_ok"]) for r in R.configured_counts(config).collect()}
    assert counts == {"stock": (5, True), "empty": (0, False)}
    with pytest.raises(R.GateClosed, match="empty"):
        R.refine(raw, R.table_config(config, "empty"), "empty")
    held = R.quarantine(raw, specs, "stock", ["seq"], ["site", "weight"]).collect()
    assert [(r["seq"], r["site"], r["weight"]) for r in held] == [(2, "bcn", "3 lb")]


@pytest.mark.parametrize("raw,value,failed", [
    ("1,5", 1.5, False), ("-2", -2.0, False), ("+3,25", 3.25, False), ("1.5", None, True), ("1e3", None, True),
    ("diez", None, True), ("", None, False), (None, None, False), (" 7 ", 7.0, False), ("1.000,5", None, True),
])
def test_number_format_with_decimal_comma(spark, raw, value, failed):
    df = spark.createDataFrame([(raw,)], "v string")
    out = R.number_format(F.col("v"), ",")
    row = df.select(out.value.alias("v"), out.failed.alias("f")).collect()[0]
    assert (row["v"], row["f"]) == (value, failed)


@pytest.mark.parametrize("raw,value,failed", [
    ("1,5 kg", "1,5", False), ("1,5kg", "1,5", False), ("  1,5 KG ", "1,5", False), ("3,2 lb", None, True),
    ("n/d", None, True), ("8,30", "8,30", False), ("", "", False), (None, None, False),
])
def test_expected_unit(spark, raw, value, failed):
    df = spark.createDataFrame([(raw,)], "v string")
    out = R.strip_unit(F.col("v"), "kg")
    row = df.select(out.value.alias("v"), out.failed.alias("f")).collect()[0]
    assert (row["v"], row["f"]) == (value, failed)


def test_ingest_config_defaults(spark):
    overrides = spark.createDataFrame(CONFIG, R.CONFIG_SCHEMA)
    rows = {r["property"]: r for r in R.ingest_config(spark, "stock", ["site", "extra"], overrides).collect()}
    assert rows["site"]["role"] == "llave_humana" and rows["site"]["cleaning_rule"] == "upper"
    extra = rows["extra"]
    assert (extra["role"], extra["key_order"], extra["input_format"], extra["keep"], extra["cleaning_rule"]) == \
        ("atributo", 0, "texto", True, None)


def test_refine_all_configured_reports_every_table(spark, scratch_dir):
    from tablerecon.plans.stock import refine_all_configured

    # Made-up config and raw loads, built for this test: one table refines,
    # one keeps no column (gate closed), one has no raw table (fails).
    config = spark.createDataFrame([
        ("good", "code", "llave_humana", 1, "texto", "upper", None, None, True),
        ("good", "qty", "requisito", 0, "numero", None, None, None, True),
        ("closed", "code", "atributo", 0, "texto", None, None, None, False),
        ("missing", "code", "llave_humana", 1, "texto", None, None, None, True),
    ], R.CONFIG_SCHEMA)
    config.write.parquet(f"{scratch_dir}/data/ingest_config.parquet")
    spark.createDataFrame([(1, "a1", "3"), (2, "b2", "x"), (3, None, "4")],
                          "load_seq bigint, code string, qty string").write.parquet(f"{scratch_dir}/data/good.parquet")
    spark.createDataFrame([(1, "c")], "load_seq bigint, code string").write.parquet(f"{scratch_dir}/data/closed.parquet")
    with pytest.raises(RuntimeError, match="missing"):
        refine_all_configured(spark, f"{scratch_dir}/data", f"{scratch_dir}/out")
    assert spark.read.parquet(f"{scratch_dir}/out/refined_good").count() == 3
    spark.createDataFrame([(1, "d")], "load_seq bigint, code string").write.parquet(f"{scratch_dir}/data/missing.parquet")
    report = {r["table_name"]: r for r in refine_all_configured(spark, f"{scratch_dir}/data", f"{scratch_dir}/out").collect()}
    assert set(report) == {"good", "closed", "missing"}
    good = report["good"]
    assert (good["configured_count"], good["rows_in"]) == (2, 3)
    assert good["rows_valid"] + good["rows_invalid"] == 3 and good["rows_invalid"] >= 1
    closed = report["closed"]
    assert (closed["rows_in"], closed["rows_valid"], closed["rows_invalid"]) == (None, None, None)
    assert report["closed"]["configured_count"] == 0 and report["missing"]["configured_count"] == 1
    assert spark.read.parquet(f"{scratch_dir}/out/refined_good").count() == 3


def test_partner_records_and_rejected_values(spark, scratch_dir):
    from tablerecon.plans.stock import current_partners, refine_failure_values

    # Made-up partner and stock loads, built for this test.
    config = [("raw_partners", "partner_code", "llave_humana", 1, "texto", "upper", None, None, True),
              ("raw_partners", "tax_id", "requisito", 0, "texto", None, None, None, True),
              ("raw_partners", "email", "atributo", 0, "texto", None, None, None, True),
              ("raw_inventory", "qty", "atributo", 0, "numero", None, None, None, True),
              ("raw_inventory", "code", "llave_humana", 1, "texto", None, None, None, True)]
    spark.createDataFrame(config, R.CONFIG_SCHEMA).write.parquet(f"{scratch_dir}/ingest_config.parquet")
    days = [dt.datetime(2026, 1, d) for d in range(1, 5)]
    spark.createDataFrame([
        (1, days[0], "p1", "X1", "a@example.test"), (2, days[2], "P1", "X2", None), (3, days[2], "P1", "X0", "old@example.test"),
        (4, days[3], "P1", None, "late@example.test"), (5, days[1], "P2", "Y", None), (6, days[3], "P2", " ", None),
    ], "load_seq bigint, loaded_at timestamp_ntz, partner_code string, tax_id string, email string").write.parquet(f"{scratch_dir}/raw_partners.parquet")
    spark.createDataFrame([(1, days[0], "diez", "c"), (2, days[1], "diez", "c"), (3, days[0], "Diez", None), (4, days[0], "4", "c")],
                          "load_seq bigint, loaded_at timestamp_ntz, qty string, code string").write.parquet(f"{scratch_dir}/raw_inventory.parquet")
    got = {r["human_key"]: (r["load_seq"], r["tax_id"], r["email"], r["versions"], r["first_loaded_at"])
           for r in current_partners(spark, scratch_dir, f"{scratch_dir}/out").collect()}
    assert got == {"P1": (3, "X0", "old@example.test", 3, days[0]), "P2": (5, "Y", None, 1, days[1])}
    assert {tuple(r) for r in refine_failure_values(spark, scratch_dir).collect()} == {
        ("raw_partners", "tax_id", None, 1, days[3]), ("raw_partners", "tax_id", " ", 1, days[3]),
        ("raw_inventory", "qty", "diez", 2, days[1]), ("raw_inventory", "qty", "Diez", 1, days[0]),
    }


def test_refined_rows_outlive_a_later_refinement(spark, scratch_dir):
    from tablerecon.plans.stock import refine_raw_partners

    config = [("raw_partners", "partner_code", "llave_humana", 1, "texto", "upper", None, None, True)]
    spark.createDataFrame(config, R.CONFIG_SCHEMA).write.parquet(f"{scratch_dir}/ingest_config.parquet")
    spark.createDataFrame([(1, "p1"), (2, None)], "load_seq bigint, partner_code string").write.parquet(f"{scratch_dir}/raw_partners.parquet")
    first, again = (refine_raw_partners(spark, scratch_dir, f"{scratch_dir}/out") for _ in range(2))
    stored = spark.read.parquet(f"{scratch_dir}/out/refined_raw_partners")
    assert sorted(first.collect()) == sorted(again.collect()) == sorted(stored.collect())
    assert {r["load_seq"]: r["partner_code"] for r in first.collect()} == {1: "P1", 2: None}
