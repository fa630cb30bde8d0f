"""Refining the raw stock load (``raw_inventory``) and the raw business-partner
load (``raw_partners``) from the per-column ``ingest_config``.

Every job here is row by row: a filter of the small config table, then one
projection over the raw table, with no shuffle.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablerecon.functions.text import blank_to_null, camel_identifier, to_text
from tablerecon.operators import refine as R
from tablerecon.sources.sinks import merge_by_key, write_table
from tablerecon.sources.tables import read_table
from tablerecon.session import output_root

log = logging.getLogger(__name__)

CONFIG = "ingest_config"
INVENTORY, PARTNERS = "raw_inventory", "raw_partners"
ROW_ID = "load_seq"
# Raw columns a quarantined stock row keeps, so it can be fixed at the source.
INVENTORY_RAW = ("site", "code", "weight", "active", "tags", "received_on", "unit_price", "category", "region")

# Refined columns whose changes are logged from load to load.
STOCK_ATTRIBUTES = ("weight", "active", "tags", "received_on", "unit_price", "category", "region")


def _config(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, CONFIG)


def _specs(spark: SparkSession, data_dir: str, table: str) -> dict[str, R.ColumnSpec]:
    return {s.property: s for s in R.table_config(_config(spark, data_dir), table)}


def refined_path(root: str, table: str) -> str:
    return f"{root}/refined_{table}"


def quarantine_path(root: str, table: str) -> str:
    return f"{root}/quarantine_{table}"


def refine_table(spark: SparkSession, data_dir: str, table: str, config: DataFrame | None = None) -> DataFrame:
    """Refine one raw table from its kept config rows (raises when none are kept)."""
    specs = R.table_config(config if config is not None else _config(spark, data_dir), table)
    R.check_gate(specs, table)
    raw = read_table(spark, data_dir, table)
    return R.refine(raw, specs, table, passthrough=[ROW_ID])


def _stored(refined: DataFrame, path: str) -> DataFrame:
    """Write refined rows as the table at ``path`` and return them.

    The rows come from the raw table, not from the files just written: another
    refinement of the same table may replace those before the rows are read.
    """
    write_table(refined, path)
    return refined


def refine_raw_inventory(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed stock rows with human key, error list and validity flag, written
    as ``refined_raw_inventory`` (replacing an earlier version)."""
    root = out_dir or output_root(spark)
    return _stored(refine_table(spark, data_dir, INVENTORY), refined_path(root, INVENTORY))


def refine_raw_partners(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed partner rows keyed by partner code and country, written as
    ``refined_raw_partners``."""
    root = out_dir or output_root(spark)
    return _stored(refine_table(spark, data_dir, PARTNERS), refined_path(root, PARTNERS))


def stock_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each load changed on a stock item already known, attribute by attribute.

    Each valid row is compared with the item's row before it. Rows are put in
    order within a day; a day's first row is compared with the last one of the
    item's day before. So an item that is loaded very often is no single task.
    """
    config = R.table_config(_config(spark, data_dir), INVENTORY)
    R.check_gate(config, INVENTORY)
    refined = R.refine(read_table(spark, data_dir, INVENTORY), config, INVENTORY, passthrough=[ROW_ID, "loaded_at"]).where("is_valid")
    attributes = [c for c in STOCK_ATTRIBUTES if c in refined.columns]
    known = F.struct("loaded_at", ROW_ID, *attributes)
    rows = refined.select("human_key", F.to_date("loaded_at").alias("day"), known.alias("new"))
    days = rows.groupBy("human_key", "day").agg(F.max_by("new", F.struct("new.loaded_at", f"new.{ROW_ID}")).alias("last"))
    days = days.withColumn("day_before", F.lag("last").over(Window.partitionBy("human_key").orderBy("day"))).drop("last")
    in_day = Window.partitionBy("human_key", "day").orderBy("new.loaded_at", f"new.{ROW_ID}")
    pairs = rows.withColumn("old", F.lag("new").over(in_day)).join(days, ["human_key", "day"]).withColumn("old", F.coalesce("old", "day_before"))
    change = lambda c: F.when(
        ~F.col(f"old.{c}").eqNullSafe(F.col(f"new.{c}")),
        F.struct(F.lit(c).alias("attribute"), to_text(F.col(f"old.{c}")).alias("old_value"), to_text(F.col(f"new.{c}")).alias("new_value")),
    )
    changes = F.explode(F.array_compact(F.array(*(change(c) for c in attributes)))).alias("change")
    changed = pairs.where("old is not null").select("human_key", f"new.{ROW_ID}", F.col(f"old.{ROW_ID}").alias(f"previous_{ROW_ID}"), changes)
    return changed.select("human_key", ROW_ID, f"previous_{ROW_ID}", "change.*")


def configured_column_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per config table: the kept column count and whether refinement may start."""
    return R.configured_counts(_config(spark, data_dir))


# Tables refined at the same time by refine_all_configured; each is a job of
# its own, so a small table does not wait for a large one.
CONCURRENT_TABLES = 4


def refine_all_configured(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Refine every table of the config that passes the gate, each written on
    its own, and report rows in, valid and invalid per table.

    Tables are refined concurrently (a few at a time). Tables that fail the
    gate are reported with NULL counts instead of being refined. When a table
    fails, the others are still written, then an error names it.
    """
    root = out_dir or output_root(spark)
    config = _config(spark, data_dir)
    counts = R.configured_counts(config).orderBy("table_name").collect()

    failed: dict[str, Exception] = {}

    def run(row) -> tuple | None:
        table, kept = row["table_name"], row["configured_count"]
        if not row["gate_ok"]:
            log.warning("refinement gate closed for %s: no kept columns", table)
            return (table, kept, None, None, None)
        try:
            written = write_table(refine_table(spark, data_dir, table, config), refined_path(root, table))
            totals = written.agg(
                F.count(F.lit(1)).alias("rows_in"),
                F.count_if("is_valid").alias("rows_valid"),
                F.count_if(~F.col("is_valid")).alias("rows_invalid"),
            ).collect()[0]
            return (table, kept, totals["rows_in"], totals["rows_valid"], totals["rows_invalid"])
        except Exception as error:
            log.exception("refinement of %s failed", table)
            failed[table] = error

    with ThreadPoolExecutor(max_workers=max(1, min(CONCURRENT_TABLES, len(counts)))) as pool:
        report = list(pool.map(run, counts))
    if failed:
        raise RuntimeError(f"refinement failed for {', '.join(sorted(failed))}") from next(iter(failed.values()))
    return spark.createDataFrame(
        report, "table_name string, configured_count bigint, rows_in bigint, rows_valid bigint, rows_invalid bigint"
    )


def ingest_config_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The config of raw_inventory built from its headers and the stored overrides."""
    headers = read_table(spark, data_dir, INVENTORY).columns
    return R.ingest_config(spark, INVENTORY, headers, _config(spark, data_dir))


def refine_keep_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """raw_inventory projected onto its kept columns, raw text unchanged."""
    raw = read_table(spark, data_dir, INVENTORY)
    kept = {s.property for s in R.table_config(_config(spark, data_dir), INVENTORY) if s.keep}
    return raw.select(ROW_ID, *[c for c in raw.columns if c in kept and c != ROW_ID])


def refine_human_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stock row's human key from its refined key parts, and whether it is incomplete."""
    raw = read_table(spark, data_dir, INVENTORY)
    parts = R.key_parts(list(_specs(spark, data_dir, INVENTORY).values()))
    key = R.human_key([R.refine_column(F.col(s.property), s).value for s in parts])
    return raw.select(ROW_ID, key.alias("human_key")).withColumn("key_error", F.col("human_key").isNull())


def refine_required_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stock row, the required columns whose refined value is missing."""
    raw = read_table(spark, data_dir, INVENTORY)
    required = sorted(
        (s for s in _specs(spark, data_dir, INVENTORY).values() if s.keep and s.role == R.REQUIRED),
        key=lambda s: s.property,
    )
    missing = [F.when(R.refine_column(F.col(s.property), s).value.isNull(), F.lit(s.property)) for s in required]
    names = F.array_compact(F.array(*missing)) if missing else F.array().cast("array<string>")
    return raw.select(ROW_ID, names.alias("missing_required"))


def _one_column(spark: SparkSession, data_dir: str, table: str, columns: list[str], with_error: bool) -> DataFrame:
    raw = read_table(spark, data_dir, table)
    specs = _specs(spark, data_dir, table)
    cols = []
    for name in columns:
        refined = R.refine_column(F.col(name), specs[name])
        cols.append(refined.value.alias(name))
        if with_error:
            cols.append(refined.failed.alias(f"{name}_error"))
    return raw.select(ROW_ID, *cols)


def refine_text_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """The item code as text: stripped, blanks as NULL."""
    return _one_column(spark, data_dir, INVENTORY, ["code"], with_error=False)


def refine_number_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unit price and quantity read as plain decimal-point numbers."""
    return _one_column(spark, data_dir, INVENTORY, ["unit_price", "qty"], with_error=True)


def refine_yes_no_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """The active flag read from Spanish and English yes/no words."""
    return _one_column(spark, data_dir, INVENTORY, ["active"], with_error=True)


def refine_list_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """The comma-separated tags as clean lists."""
    return _one_column(spark, data_dir, INVENTORY, ["tags"], with_error=False)


def refine_cleaning_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partner columns after their cleaning rule and text format."""
    return _one_column(spark, data_dir, PARTNERS, ["partner_code", "tax_id", "legal_name", "email"], with_error=False)


def refine_expected_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights without their expected unit (kg), then read with a decimal comma."""
    raw = read_table(spark, data_dir, INVENTORY)
    spec = _specs(spark, data_dir, INVENTORY)["weight"]
    unit = R.strip_unit(F.col("weight"), spec.expected_unit)
    number = R.number_format(unit.value, spec.parameter)
    return raw.select(
        ROW_ID,
        blank_to_null(unit.value).alias("weight_text"),
        number.value.alias("weight"),
        (unit.failed | number.failed).alias("weight_error"),
    )


def refine_quarantine_invalid(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Split the stock load: valid refined rows go to ``refined_raw_inventory``,
    invalid rows with raw text and reasons to ``quarantine_raw_inventory``.

    Both outputs derive from the same deterministic row-by-row refinement, so
    every input row lands in exactly one of them. Returns the quarantine.
    """
    root = out_dir or output_root(spark)
    specs = R.table_config(_config(spark, data_dir), INVENTORY)
    raw = read_table(spark, data_dir, INVENTORY)
    valid = R.refine(raw, specs, INVENTORY, passthrough=[ROW_ID]).filter(F.col("is_valid"))
    write_table(valid, refined_path(root, INVENTORY) + "_valid")
    held = R.quarantine(raw, specs, INVENTORY, [ROW_ID, "loaded_at"], INVENTORY_RAW)
    return write_table(held, quarantine_path(root, INVENTORY))


def normalize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock category labels as camelCase identifiers, accents stripped."""
    raw = read_table(spark, data_dir, INVENTORY)
    return raw.select(ROW_ID, camel_identifier(F.col("category")).alias("category_label"))


def repeated_human_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refined stock keys found on more than one row, with their row count and
    first and last load, to spot repeated loads of the same item and site.

    Rows without a key are left out; the grouping aggregates map-side, so a
    hot key never gathers its rows in one task.
    """
    refined = refine_table(spark, data_dir, INVENTORY)
    keyed = refined.filter(F.col("human_key").isNotNull())
    return keyed.groupBy("human_key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(ROW_ID).alias("first_load_seq"),
        F.max(ROW_ID).alias("last_load_seq"),
    ).filter(F.col("rows") > 1)


def current_partners(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One current record per partner key: the newest valid row, whole, with
    the number of valid rows and the first load, written as ``current_partners``.

    The record depends only on the rows of its own key, not on the order of
    loads. A later load rewrites only the parts of the table that hold its
    keys, and a rerun writes nothing. Rows are merged map-side first, so a hot
    key stays small.
    """
    specs = R.table_config(_config(spark, data_dir), PARTNERS)
    refined = R.refine(read_table(spark, data_dir, PARTNERS), specs, PARTNERS, passthrough=[ROW_ID, "loaded_at"])
    valid = refined.where("is_valid")
    record = [c for c in valid.columns if c not in ("human_key", "errors", "is_valid")]
    merged = valid.groupBy("human_key").agg(
        F.max_by(F.struct(*record), F.struct("loaded_at", ROW_ID)).alias("newest"),
        F.count(F.lit(1)).alias("versions"),
        F.min("loaded_at").alias("first_loaded_at"),
    )
    current = merged.select("human_key", "newest.*", "versions", "first_loaded_at")
    return merge_by_key(current, "human_key", f"{out_dir or output_root(spark)}/current_partners")


def refine_failure_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per table and column, the raw values that refinement rejects, with their
    row count and latest load, to show which rules or units the config lacks.

    A row with several failed columns counts under each. Missing keys are left
    out, since no single raw value causes them.
    """
    parts = []
    for table in (INVENTORY, PARTNERS):
        specs = R.table_config(_config(spark, data_dir), table)
        names = [s.property for s in R.check_gate(specs, table)]
        held = R.quarantine(read_table(spark, data_dir, table), specs, table, ["loaded_at"], names)
        failures = [
            F.when(F.array_contains("errors", name), F.struct(F.lit(name).alias("property"), F.col(name).alias("raw_value")))
            for name in names
        ]
        parts.append(held.select(F.lit(table).alias("table_name"), "loaded_at", F.inline(F.array_compact(F.array(*failures)))))
    return reduce(DataFrame.unionByName, parts).groupBy("table_name", "property", "raw_value").agg(
        F.count(F.lit(1)).alias("rows"), F.max("loaded_at").alias("last_loaded_at")
    )
