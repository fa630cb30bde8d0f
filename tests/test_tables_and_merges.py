"""Writing several tables at once, merging into a keyed table, and listing tables."""

from pathlib import Path

from tablerecon.scratch import open_files
from tablerecon.sources.tables import catalog_tables, stored_tables, table_inventory


def files_of(folder):
    return {p: p.stat().st_mtime_ns for p in Path(folder).rglob("part-*.parquet")}


def test_listings_hold_tables_but_no_views(spark, scratch_dir):
    spark.range(1).write.parquet(f"{scratch_dir}/data/orders.parquet")
    spark.range(1).write.parquet(f"{scratch_dir}/data/2024 sales.parquet")
    Path(scratch_dir, "data", "notes.txt").write_text("not a table")
    assert [tuple(r) for r in table_inventory(stored_tables(spark, f"{scratch_dir}/data")).collect()] == [("orders", 1)]
    before = {r[0] for r in table_inventory(catalog_tables(spark)).collect()}
    spark.range(1).write.mode("overwrite").saveAsTable("listed_table")
    spark.range(1).createOrReplaceTempView("listed_view")
    assert {r[0] for r in table_inventory(catalog_tables(spark)).collect()} - before == {"listed_table"}
    spark.sql("drop table listed_table")


def test_open_files_spare_the_sort_of_a_partitioned_write(spark):
    spark.sql("create table parted_table (v long, job int) using parquet partitioned by (job)")
    plan = lambda: spark.sql("explain insert into parted_table select id, cast(id % 2 as int) from range(9)").first()[0]
    assert "Sort" in plan()
    with open_files(spark, 2):
        assert "Sort" not in plan()
    spark.sql("drop table parted_table")
