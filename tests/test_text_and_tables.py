"""Labels, identifiers and lists; work tables, previews and projections."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tablerecon.operators.preview import preview, select_columns
from tablerecon.operators.worktable import number_rows, work_table

LABELS = [
    ("My Analysis", "myAnalysis"),
    ("Análisis de Año", "analisisDeAno"),
    ("2024 ventas", "_2024Ventas"),
    ("ventasQ1", "ventasQ1"),
    ("HTTPServer log", "httpserverLog"),
    ("Straße", "straE"),
    ("!!!", None),
    ("  cierre   mensual ", "cierreMensual"),
    ("éxito total", "exitoTotal"),
    (None, None),
]


def test_grouped_and_ordered_work_table(spark):
    df = spark.createDataFrame(
        [("citrus", "north", 1), ("citrus", "north", 2), ("berry", "south", 3), (None, "south", 4)],
        "category string, region string, qty int",
    )
    asc = work_table(df, ["category", "region"], [("category", "ASC")]).orderBy("position").collect()
    assert [(r["category"], r["region"], r["row_count"], r["position"]) for r in asc] == [
        ("berry", "south", 1, 1), ("citrus", "north", 2, 2), (None, "south", 1, 3)]
    desc = work_table(df, ["category", "region"], [("category", "DESC")]).orderBy("position").collect()
    assert desc[0]["category"] is None
    lower = work_table(df, ["category", "region"], [("category", "desc")]).orderBy("position").collect()
    assert lower[0]["category"] == "berry"
    with pytest.raises(ValueError):
        work_table(df, ["category"], [("qty", "ASC")])
    with pytest.raises(ValueError):
        work_table(df, ["nope"])


def test_numbering_spans_many_partitions(spark):
    df = spark.range(0, 5000, 1, 13).select((F.col("id") * 7 % 5000).alias("v"))
    rows = number_rows(df, [("v", "DESC")]).collect()
    assert sorted((r["position"], r["v"]) for r in rows) == [(i + 1, 4999 - i) for i in range(5000)]


def test_numbering_splits_a_heavily_repeated_sort_value(spark):
    # Two thirds of the rows share one sort value; the other column differs.
    df = spark.range(0, 6000, 1, 8).select(
        F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(F.lit(-1)).alias("v"),
        F.col("id").alias("other"),
    )
    numbered = number_rows(df, [("v", "ASC")], partitions=8)
    rows = numbered.collect()
    assert sorted(r["position"] for r in rows) == list(range(1, 6001))
    by_position = [r["v"] for r in sorted(rows, key=lambda r: r["position"])]
    assert by_position == sorted(by_position)
    hot_parts = numbered.filter("v = -1").select(F.spark_partition_id().alias("p")).distinct().count()
    assert hot_parts > 1


def test_preview_and_projection(spark):
    df = spark.range(25).select(F.col("id").alias("k"), (F.col("id") * 2).alias("v"))
    rows = preview(df, "s", "t", n=10, order_by=["k"]).orderBy("k").collect()
    assert [r["k"] for r in rows] == list(range(10))
    assert [r["_watcher"]["rowIndex"] for r in rows] == list(range(10))
    assert {r["_watcher"]["rowCount"] for r in rows} == {10}
    assert preview(df.limit(0), "s", "t").count() == 0
    assert select_columns(df, [" v ", "", "k"]).columns == ["v", "k"]
    with pytest.raises(ValueError):
        select_columns(df, ["nope"])


def test_database_url_and_port_checks():
    from tablerecon.sources.jdbc import check_port, postgres_url

    # Made-up host and database names; nothing is contacted.
    assert postgres_url("db.example", 5432, "finanzas") == "jdbc:postgresql://db.example:5432/finanzas"
    assert check_port("6543") == 6543
    for port in (0, 65536, -1):
        with pytest.raises(ValueError):
            check_port(port)
    for host, database in (("", "x"), ("h", "")):
        with pytest.raises(ValueError):
            postgres_url(host, 5432, database)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-3, 3)), max_size=40), st.booleans())
def test_numbering_matches_a_python_sort(spark, values, descending):
    # Many ties and NULLs; the unique id makes the order total.
    rows = list(enumerate(values))
    df = spark.createDataFrame(rows, "id int, v int")
    order = [("v", "DESC" if descending else "ASC"), ("id", "ASC")]
    got = {r["id"]: r["position"] for r in number_rows(df, order, partitions=4).collect()}

    def sort_key(row):
        i, v = row
        if descending:
            return (v is not None, -(v or 0), i)  # NULLs first, then largest
        return (v is None, v or 0, i)  # smallest first, NULLs last

    expected = {i: p for p, (i, _) in enumerate(sorted(rows, key=sort_key), start=1)}
    assert got == expected


def test_numbering_stores_no_copy_and_repeats_itself(spark, scratch_dir):
    path = f"{scratch_dir}/rows"
    spark.range(3000).select(F.col("id"), (F.col("id") * 37 % 101).alias("v")).repartition(6).write.parquet(path)
    rows = spark.read.parquet(path)
    first = number_rows(rows, [("v", "DESC"), ("id", "ASC")], partitions=5)
    # The rows are read from their own files, not from a checkpoint.
    assert set(first.inputFiles()) == set(rows.inputFiles())
    again = number_rows(rows.repartition(3), [("v", "DESC"), ("id", "ASC")], partitions=7)
    assert sorted(first.collect()) == sorted(again.collect())


def test_discarded_tables_are_removed_and_others_left_alone(spark, scratch_dir):
    from pathlib import Path

    from tablerecon.scratch import discard, written

    mine = f"{scratch_dir}/mine"
    spark.range(3).write.parquet(mine)
    table = written(spark.range(5).repartition(2))
    folder = Path(table.inputFiles()[0].removeprefix("file:")).parent
    assert table.count() == 5 and folder.exists()
    discard(table, spark.read.parquet(mine), mine)
    assert not folder.exists() and Path(mine).exists()
