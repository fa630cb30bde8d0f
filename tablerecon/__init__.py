"""tablerecon: reconcile, refine and track tables at scale on Apache Spark.

The package is a set of plain functions from DataFrames to DataFrames:

* ``operators.reconcile`` matches two tables on a key and compares column
  pairs with 23 comparison methods (``functions.methods``).
* ``operators.worktable`` derives grouped and ordered work tables.
* ``operators.registry`` keeps a registry of columns and tracks schema drift.
* ``operators.refine`` cleans, types and validates raw string loads from a
  per-column configuration table.
* ``sources`` reads tables and catalogs and writes result tables.
* ``streaming`` runs refinement and reconciliation as Structured Streaming jobs.
* ``plans`` holds ready-made jobs over a folder of Parquet tables.
"""

__version__ = "0.1.0"
