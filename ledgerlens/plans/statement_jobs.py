"""Jobs over the line-item feed: reading, ingesting, statements, ratios and labels.

Each job takes a session and the folder holding the input tables and returns a
DataFrame; jobs that must persist something write it under the session's shared
work area first and return what they wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import sqltext as sqlt
from ledgerlens.functions.items import ITEM_NAMES
from ledgerlens.operators import labels as lab
from ledgerlens.operators import profile as prof
from ledgerlens.operators import ratios as rat
from ledgerlens.operators import statements as st
from ledgerlens.operators.trends import period_trends
from ledgerlens.plans.labelling import Labelled, build_labelled
from ledgerlens.session import checkpointed, ensure_checkpoint_dir, work_dir
from ledgerlens.sources import tables
from ledgerlens.sources.schemas import DERIVED_COLUMNS
from ledgerlens.streaming import store as store_mod

KEYS = ["company", "period"]


def _run_dir(spark: SparkSession, name: str) -> str:
    return work_dir(spark, f"{name}-{uuid.uuid4().hex[:12]}")


# --- reading and ingest -----------------------------------------------------

def read_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five statement fields and the record number, one row per input row."""
    return tables.read_line_items(spark, data_dir)


def ingest_reason() -> F.Column:
    return (F.when(F.col("company").isNull() | F.col("period").isNull() | F.col("report").isNull(), F.lit("null_key"))
            .when(F.col("amount").isNull(), F.lit("null_amount")).otherwise(F.lit("ok")))


def ingest_feed(spark: SparkSession, data_dir: str, out_dir: str) -> dict[str, int]:
    """Deduplicate re-delivered records and write clean and quarantine tables.

    Returns row counts per reason. The clean table holds exactly the rows the
    statement build uses; the quarantine table keeps the others with a reason.
    """
    feed = tables.raw_line_items(spark, data_dir).drop("memo")
    records = feed.dropDuplicates(["record_no"]).withColumn("reason", ingest_reason())
    records.write.mode("overwrite").partitionBy("reason").parquet(out_dir)
    written = spark.read.parquet(out_dir)
    return {r["reason"]: r["n"] for r in written.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}


def ingest_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    out = _run_dir(spark, "ingest")
    for reason, n in sorted(ingest_feed(spark, data_dir, out).items()):
        print(f"line items, {reason}: {n}")
    back = spark.read.parquet(out)
    return back.select("record_no", "company", "period", "report", "sortid", "amount", "loaded_at", "reason")


def item_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_line_items(spark, data_dir).select("record_no", st.item_key_expr().alias("item_key"))


# --- statements -------------------------------------------------------------

def _write_wide(spark: SparkSession, wide: DataFrame, name: str) -> DataFrame:
    out = _run_dir(spark, name)
    wide.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def _long_from_wide(wide: DataFrame, columns: list[str], name_col: str) -> DataFrame:
    """Unpivot a wide statement table back to its non-null cells."""
    cells = sqlt.array_of([f"named_struct('n', {sqlt.text(c)}, 'a', {sqlt.ident(c)})" for c in columns])
    long = wide.select(*KEYS, F.explode(F.expr(cells)).alias("s"))
    return long.select(*KEYS, F.col("s.n").alias(name_col), F.col("s.a").alias("amount")).where(
        F.col("amount").isNotNull())


def pivot_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the wide statement table (raw item keys), written and read back."""
    ensure_checkpoint_dir(spark)
    cells = st.statement_cells(tables.read_line_items(spark, data_dir)).persist()
    keys = st.distinct_item_keys(cells)
    wide = _write_wide(spark, st.wide_statements(cells, keys, named=False), "statements-by-key")
    cells.unpersist()
    return _long_from_wide(wide, keys, "item_key")


def name_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the wide named statement table, written and read back."""
    ensure_checkpoint_dir(spark)
    cells = st.statement_cells(tables.read_line_items(spark, data_dir)).persist()
    keys = st.distinct_item_keys(cells)
    wide = _write_wide(spark, st.wide_statements(cells, keys, named=True), "statements-named")
    cells.unpersist()
    names = [ITEM_NAMES.get(k, k) for k in keys]
    return _long_from_wide(wide, names, "item")


def unmapped_items_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Item keys the dictionary does not name: records, filled records, statements."""
    items = tables.read_line_items(spark, data_dir)
    keyed = items.where(F.col("company").isNotNull() & F.col("period").isNotNull() & F.col("report").isNotNull())
    keyed = keyed.withColumn("item_key", st.item_key_expr())
    unmapped = keyed.where(~F.col("item_key").isin(list(ITEM_NAMES)))
    records = unmapped.dropDuplicates(["record_no"])
    return records.groupBy("item_key").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count("amount").alias("n_filled"),
        F.count_distinct("company", "period").alias("n_statements"),
    )


def duplicate_cell_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells held by more than one record, with first and last amounts and last load."""
    feed = tables.raw_line_items(spark, data_dir)
    keyed = feed.where(F.col("company").isNotNull() & F.col("period").isNotNull() & F.col("report").isNotNull())
    records = keyed.select("record_no", *KEYS, st.item_key_expr().alias("item_key"), "amount", "loaded_at")
    # Rows sharing a record number are copies; count each record once.
    records = records.dropDuplicates(["record_no"])
    filled_order = F.when(F.col("amount").isNotNull(), F.col("record_no"))
    per = records.groupBy(*KEYS, "item_key").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count("amount").alias("n_filled"),
        F.count_distinct("amount").alias("n_amounts"),
        F.min_by("amount", filled_order).alias("first_amount"),
        F.max_by("amount", filled_order).alias("last_amount"),
        F.max("loaded_at").alias("last_loaded_at"),
    )
    return per.where(F.col("n_records") > 1)


def rows_per_company(spark: SparkSession, data_dir: str) -> DataFrame:
    cells = st.statement_cells(tables.read_line_items(spark, data_dir))
    statements = cells.select(*KEYS).distinct()
    return prof.rows_per_company(statements)


# --- ratios, scores, labels ------------------------------------------------

_GROUP_COLUMNS = {
    "profitability": list(rat.PROFITABILITY),
    "liquidity": list(rat.LIQUIDITY),
    "leverage": list(rat.LEVERAGE),
    "efficiency": list(rat.EFFICIENCY),
    "cash_flow": list(rat.CASH_FLOW),
    "accruals": list(rat.ACCRUALS),
    "altman_components": list(rat.ALTMAN_COMPONENTS),
    "beneish_components": list(rat.BENEISH_COMPONENTS),
}


def _labelled(spark: SparkSession, data_dir: str) -> Labelled:
    return build_labelled(spark, data_dir)


def ratio_group(spark: SparkSession, data_dir: str, group: str) -> DataFrame:
    """One group of ratios per statement, computed from just the items they need."""
    plain, _ = _with_ratios(spark, data_dir, [group])
    return plain.select(*KEYS, *_GROUP_COLUMNS[group])


def _with_ratios(spark: SparkSession, data_dir: str, groups: list[str]) -> tuple[DataFrame, set[str]]:
    """Statements with the ratios of these groups, and the names of those that could be computed."""
    ensure_checkpoint_dir(spark)
    inputs = {i for g in groups for needed, _ in rat.GROUPS[g].values() for i in needed}
    return rat.add_ratios(st.statements_with(tables.read_line_items(spark, data_dir), sorted(inputs)))


def profitability_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratio_group(spark, data_dir, "profitability")


def liquidity_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratio_group(spark, data_dir, "liquidity")


def leverage_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratio_group(spark, data_dir, "leverage")


def efficiency_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratio_group(spark, data_dir, "efficiency")


def cash_flow_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratio_group(spark, data_dir, "cash_flow")


def accruals_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratio_group(spark, data_dir, "accruals")


def altman_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratio_group(spark, data_dir, "altman_components")


def beneish_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return ratio_group(spark, data_dir, "beneish_components")


def altman_z(spark: SparkSession, data_dir: str) -> DataFrame:
    plain, computed = _with_ratios(spark, data_dir, ["altman_components"])
    return plain.select(*KEYS, rat.altman_z_expr(computed).alias("AltmanZScore"))


def beneish_m(spark: SparkSession, data_dir: str) -> DataFrame:
    plain, computed = _with_ratios(spark, data_dir, list(rat.GROUPS))
    plain = checkpointed(plain)   # read for the median, then for the scores
    med = rat.dsr_median_of(plain) if "DaysSalesReceivables" in computed else None
    return plain.select(*KEYS, rat.beneish_m_expr(computed, med).alias("BeneishMScore"),
                        F.lit(med).cast("double").alias("dsr_median"))


def approx_beneish_m(spark: SparkSession, data_dir: str, accuracy: int = 10_000) -> DataFrame:
    """M-score with a sketch median of receivable days (rank error below 0.001 n + 1)."""
    plain, computed = _with_ratios(spark, data_dir, list(rat.GROUPS))
    plain = checkpointed(plain)   # read for the median, then for the scores
    med = None
    if "DaysSalesReceivables" in computed:
        med = plain.agg(F.percentile_approx(F.nanvl("DaysSalesReceivables", F.lit(None).cast("double")),
                                            0.5, accuracy).alias("m")).first()["m"]
    return plain.select(*KEYS, rat.beneish_m_expr(computed, med).alias("BeneishMScore"),
                        F.lit(med).cast("double").alias("dsr_median"))


def financial_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """All 29 derived columns; the written table keeps the items beside them."""
    labelled = _labelled(spark, data_dir)
    wide = _write_wide(spark, labelled.table.select(*KEYS, *labelled.item_columns, *DERIVED_COLUMNS), "financial-ratios")
    return wide.select(*KEYS, *DERIVED_COLUMNS)


def statement_period_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each company's ratios, scores and revenue move from quarter to quarter."""
    table = _labelled(spark, data_dir).table
    if "TotalOperatingRevenue" not in table.columns:
        table = table.withColumn("TotalOperatingRevenue", F.lit(None).cast("double"))
    return period_trends(table, [*DERIVED_COLUMNS, "TotalOperatingRevenue"])


def rule_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labelled(spark, data_dir).table.select(*KEYS, "rule_sum", "n_rules")


def fraud_label(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labelled(spark, data_dir).table.select(*KEYS, "score", "Fraud")


def jittered_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    return _labelled(spark, data_dir).table.select(*KEYS, "FraudProbability")


def write_labelled(labelled: Labelled, out_dir: str) -> None:
    """The labelled table as Parquet: keys, items, 29 derived, FraudProbability, Fraud."""
    labelled.written().write.mode("overwrite").parquet(out_dir)


def label_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled statements; the full table is written and its run summary printed."""
    labelled = _labelled(spark, data_dir)
    out = _run_dir(spark, "labelled")
    write_labelled(labelled, out)
    summary = prof.dataset_overview(spark.read.parquet(out), len(labelled.features())).first()
    print(f"labelled statements: {summary['n_rows']} rows, {summary['n_columns']} feature columns, {summary['n_companies']} companies, "
          f"{summary['n_fraud'] or 0} flagged (rate {summary['fraud_rate'] or 0.0:.4f})")
    return labelled.table.select(*KEYS, "AltmanZScore", "BeneishMScore", "score", "FraudProbability", "Fraud")


def rule_hits_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = _labelled(spark, data_dir)
    hits = lab.rule_hits(labelled.table, labelled.revenue_median)
    return prof.rule_hits_summary(labelled.table, hits)


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = _labelled(spark, data_dir)
    overview = prof.dataset_overview(labelled.table, len(labelled.features()))
    print("labelled statements:", ", ".join(f"{name} {value}" for name, value in overview.first().asDict().items()))
    return overview


def approx_dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = _labelled(spark, data_dir)
    return prof.dataset_overview(labelled.table, len(labelled.features()), approximate=True)


def company_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.company_risk_summary(_labelled(spark, data_dir).table)


def preview(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = _labelled(spark, data_dir)
    return prof.preview(labelled.table, labelled.item_columns)


def indicator_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.indicator_histograms(_labelled(spark, data_dir).table)


def label_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    labelled = _labelled(spark, data_dir)
    return prof.label_correlations(labelled.table, labelled.features())


def approx_indicator_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return prof.approx_indicator_quantiles(_labelled(spark, data_dir).table)



# Loads before this instant seed the store; later loads are merged into it.
UPSERT_SPLIT = "2016-01-01 00:00:00"


def upsert_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells after seeding a store with early loads and merging the later ones."""
    items = tables.raw_line_items(spark, data_dir)
    store_dir = _run_dir(spark, "cell-store")
    cells = store_mod.upsert_statements(spark, items, store_dir, UPSERT_SPLIT)
    wide = st.wide_statements(cells, None, named=False)
    wide.write.mode("overwrite").parquet(_run_dir(spark, "statements-from-store"))
    return cells


def export_labelled_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the labelled table as header CSV and read the files back."""
    labelled = _labelled(spark, data_dir)
    table = labelled.written()
    out = _run_dir(spark, "labelled-csv")
    tables.write_csv(table, out)
    back = tables.read_csv(spark, out, table.schema)
    empty = F.expr("size(filter(array(" + ", ".join(
        f"CAST({sqlt.ident(c)} AS STRING)" for c in table.columns) + "), v -> v IS NULL))")
    return back.select("company", "period", "FraudProbability", "Fraud", empty.cast("int").alias("n_empty"))
