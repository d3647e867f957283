"""The labelling job: raw feed -> statements -> ratios -> scores -> rule labels.

``build_labelled`` runs the whole chain once. The table-wide medians come from the
few cells they need, so the wide table is built only once, with its labels. It is
written to the cluster's shared work area: a lost executor costs a re-read, not a
rebuild from the feed, and later steps read only the columns they need.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.items import item_name
from ledgerlens.operators import labels as lab
from ledgerlens.operators import ratios as rat
from ledgerlens.operators import statements as st
from ledgerlens.session import checkpointed, ensure_checkpoint_dir
from ledgerlens.sources import tables
from ledgerlens.sources.schemas import DERIVED_COLUMNS

RESERVED = ("company", "period", "Fraud", "FraudProbability")


@dataclass
class Labelled:
    """Statements with ratios, scores and labels, plus what was fitted on the way."""

    table: DataFrame               # keys, items, 29 derived, rule_sum, n_rules, score, FraudProbability, Fraud
    item_keys: list[str]           # raw item keys in code-point order
    computed: set[str] = field(default_factory=set)
    dsr_median: float | None = None
    revenue_median: float | None = None

    @property
    def item_columns(self) -> list[str]:
        return [item_name(k) for k in self.item_keys]

    def written(self) -> DataFrame:
        """The labelled table as written: keys, items, 29 derived, FraudProbability, Fraud."""
        return self.table.select("company", "period", *self.item_columns, *DERIVED_COLUMNS,
                                 "FraudProbability", "Fraud")

    def features(self) -> list[str]:
        """Model features: numeric columns other than the reserved ones, in table order."""
        return [c for c in self.item_columns + DERIVED_COLUMNS if c not in RESERVED]


def statements_from_items(items: DataFrame) -> tuple[DataFrame, list[str]]:
    """Wide named statements, materialised once for the passes that follow."""
    cells = st.statement_cells(items).persist(StorageLevel.MEMORY_AND_DISK)
    keys = st.distinct_item_keys(cells)
    wide = checkpointed(st.wide_statements(cells, keys))
    cells.unpersist()
    return wide, keys


def cell_medians(cells: DataFrame, item_keys: list[str]) -> tuple[float | None, float | None]:
    """The table-wide medians of receivable days and revenue, from just the cells they need."""
    needed = [k for k in item_keys if item_name(k) in (rat.REV, rat.AR)]
    if not needed:
        return None, None
    narrow = st.wide_statements(cells.where(F.col("item_key").isin(needed)), needed).persist()
    medians = rat.table_medians(*rat.add_ratios(narrow))
    narrow.unpersist()
    return medians


def label_statements_frame(statements: DataFrame, item_keys: list[str],
                           medians: tuple[float | None, float | None] | None = None) -> Labelled:
    """Ratios, both table-wide medians (two shared passes, unless given), scores and labels."""
    item_cols = list(statements.columns)
    plain, computed = rat.add_ratios(statements)
    dsr_median, revenue_median = medians or rat.table_medians(plain, computed)
    scored = rat.add_scores(plain, computed, dsr_median).select(*item_cols, *DERIVED_COLUMNS)
    labelled, _ = lab.label(scored, revenue_median)
    return Labelled(labelled, item_keys, rat.score_computed(computed), dsr_median, revenue_median)


# Labelled tables already built in this application, by feed snapshot. Each is a
# written table; a changed feed file has a new snapshot key and is rebuilt.
_BUILT: dict[tuple, Labelled] = {}


def _snapshot_key(spark: SparkSession, data_dir: str) -> tuple:
    path = tables.table_path(data_dir, "line_items")
    try:
        st_ = os.stat(path)
        stamp = (st_.st_mtime_ns, st_.st_size)
    except OSError:
        stamp = None
    return (spark.sparkContext.applicationId, os.path.abspath(path), stamp)


def build_labelled(spark: SparkSession, data_dir: str, materialise: bool = True, reuse: bool = True) -> Labelled:
    """Run the labelling chain over the feed in ``data_dir``.

    The materialised result is kept for the life of the application and reused
    by later jobs over the same, unchanged feed; ``reuse=False`` rebuilds.
    """
    ensure_checkpoint_dir(spark)
    key = _snapshot_key(spark, data_dir)
    if reuse and key in _BUILT and key[2] is not None:
        cached = _BUILT[key]
        return Labelled(cached.table, list(cached.item_keys), set(cached.computed), cached.dsr_median,
                        cached.revenue_median)
    cells = st.statement_cells(tables.read_line_items(spark, data_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    keys = st.distinct_item_keys(cells)
    result = label_statements_frame(st.wide_statements(cells, keys), keys, cell_medians(cells, keys))
    if materialise:
        result.table = checkpointed(result.table)
        _BUILT[key] = result
    cells.unpersist()
    return result


def run_summary(labelled: DataFrame, feature_count: int) -> DataFrame:
    """Rows, feature columns, companies, fraud count and rate, as one row."""
    has_label = "Fraud" in labelled.columns
    fraud = F.sum(F.col("Fraud")).cast("bigint") if has_label else F.lit(None).cast("bigint")
    out = labelled.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(feature_count).cast("bigint").alias("n_columns"),
        F.count_distinct("company").alias("n_companies"),
        fraud.alias("n_fraud"),
    )
    return out.withColumn(
        "fraud_rate",
        F.when(F.col("n_rows") > 0, F.col("n_fraud") / F.col("n_rows")).cast("double"),
    )
