"""An upsertable store of statement cells, fed in batches or by a stream.

A cell is (company, period, item_key) with the amount of the record holding it
and that record's number. Merging keeps, per cell, the usable amount with the
smallest record number; that rule is commutative and idempotent, so batches can
arrive in any order, late or twice, and the store always equals building the
cells from all rows seen. The store is an append-only set of batch folders
(``batch=<id>``), each holding that batch's per-cell minimum; rewriting a batch
folder on replay is therefore exactly-once, and reading the store is one
aggregation by cell. ``compact`` folds the batches into one.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.operators import statements as st

CELL_KEY = ["company", "period", "item_key"]
TASK_ROWS = 500_000  # rows whose cells one task gathers, about
STORE_SCHEMA = "company string, period string, item_key string, amount double, record_no bigint, batch long"


def _first_amounts(rows: DataFrame) -> DataFrame:
    """Per cell the amount with the smallest record number.

    Rows are dealt by cell to as many tasks as they need. Few of them share a cell, so grouping
    them where they are read would only fill the memory of tasks that grow with the files.
    """
    return rows.repartition(rows.count() // TASK_ROWS + 1, *CELL_KEY).groupBy(*CELL_KEY).agg(
        F.min("record_no").alias("record_no"), F.min_by("amount", "record_no").alias("amount"))


def candidate_cells(items: DataFrame) -> DataFrame:
    """Per cell of a batch, its usable amount with the smallest record number."""
    return _first_amounts(st.usable_rows(items).select(
        "company", "period", st.item_key_expr().alias("item_key"), "amount", "record_no"))


def write_batch(cells: DataFrame, store_dir: str, batch_id: int) -> None:
    """Write (or on replay, rewrite) one batch's candidate cells."""
    path = os.path.join(store_dir, f"batch={batch_id}")
    cells.select(*CELL_KEY, "amount", "record_no").write.mode("overwrite").parquet(path)


def _candidates(spark: SparkSession, store_dir: str) -> DataFrame:
    try:
        return spark.read.schema(STORE_SCHEMA).parquet(store_dir)
    except AnalysisException:
        return spark.createDataFrame([], STORE_SCHEMA)


def read_store(spark: SparkSession, store_dir: str) -> DataFrame:
    """The current cells: per cell the candidate with the smallest record number."""
    return _first_amounts(_candidates(spark, store_dir))


def merge_rows(spark: SparkSession, items: DataFrame, store_dir: str, batch_id: int) -> None:
    """Upsert a batch of line items into the store."""
    write_batch(candidate_cells(items), store_dir, batch_id)


def compact(spark: SparkSession, store_dir: str, out_dir: str) -> None:
    """Fold every batch into one batch folder of a new store."""
    write_batch(read_store(spark, store_dir), out_dir, 0)


def item_keys(spark: SparkSession, store_dir: str) -> list[str]:
    """The item keys of all cells, in code-point order."""
    return st.distinct_item_keys(_candidates(spark, store_dir))


def changed_cells(spark: SparkSession, store_dir: str, batch_id: int) -> DataFrame:
    """The current cells of every statement that a batch has cells of, those from other batches included."""
    candidates = _candidates(spark, store_dir)
    changed = candidates.where(F.col("batch") == batch_id).select(*st.KEYS).distinct()
    return _first_amounts(candidates.join(changed, st.KEYS, "left_semi"))


def upsert_statements(spark: SparkSession, items: DataFrame, store_dir: str, split_at: str) -> DataFrame:
    """Build the store from rows loaded before ``split_at``, then merge the rest.

    Returns the merged cells; the result equals building the cells from all
    rows at once, whatever the split point.
    """
    before = items.where(F.col("loaded_at") < F.lit(split_at).cast("timestamp"))
    after = items.where(F.col("loaded_at") >= F.lit(split_at).cast("timestamp"))
    merge_rows(spark, before, store_dir, 0)
    merge_rows(spark, after, store_dir, 1)
    return read_store(spark, store_dir).select(*CELL_KEY, "amount")
