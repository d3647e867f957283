"""Profiles of the labelled statement table: counts, distributions, correlations.

All of them aggregate; none collects rows. Where a result needs table-wide
figures first (histogram ranges), those figures are a handful of scalars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import sqltext as sqlt
from ledgerlens.functions.numeric import finite
from ledgerlens.functions.ordering import global_rank

# The indicators compared between flagged and unflagged statements.
INDICATORS = [
    "ROA", "ROE", "CurrentRatio", "DebtToEquity", "GrossProfitMargin", "NetProfitMargin",
    "AltmanZScore", "BeneishMScore", "AccrualsRatio",
]

QUANTILES = [0.01, 0.25, 0.5, 0.75, 0.99]


def dataset_overview(labelled: DataFrame, feature_count: int, approximate: bool = False) -> DataFrame:
    """One row: n_rows, n_columns, n_companies, n_fraud, fraud_rate."""
    has_label = "Fraud" in labelled.columns
    companies = (F.approx_count_distinct("company", 0.005) if approximate else F.count_distinct("company"))
    out = labelled.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.lit(feature_count).cast("bigint").alias("n_columns"),
        companies.cast("bigint").alias("n_companies"),
        (F.sum("Fraud").cast("bigint") if has_label else F.lit(None).cast("bigint")).alias("n_fraud"),
    )
    return out.withColumn("fraud_rate", (F.col("n_fraud") / F.col("n_rows")).cast("double"))


def rows_per_company(statements: DataFrame) -> DataFrame:
    """Statements per company, with rank 1 for the most (ties by company)."""
    counts = statements.groupBy("company").agg(F.count(F.lit(1)).alias("n_statements"))
    ranked = global_rank(counts, "n_statements", "company")
    return ranked.select("company", "n_statements", F.col("_pos").cast("int").alias("rank"))


def company_risk_summary(labelled: DataFrame) -> DataFrame:
    """Per company: statement count, flagged count and rate, mean and max score, rank."""
    per = labelled.groupBy("company").agg(
        F.count(F.lit(1)).alias("n_statements"),
        F.sum(F.when(F.col("Fraud") == 1, 1).otherwise(0)).cast("bigint").alias("n_flagged"),
        F.avg("score").alias("mean_score"),
        F.max("score").alias("max_score"),
    ).withColumn("flag_rate", F.col("n_flagged") / F.col("n_statements"))
    ranked = global_rank(per, "n_statements", "company")
    return ranked.select("company", F.col("_pos").cast("int").alias("rank"), "n_statements", "n_flagged",
                         "flag_rate", "mean_score", "max_score")


def preview(labelled: DataFrame, item_columns: list[str], n: int = 10, width: int = 15) -> DataFrame:
    """The first n statements (by company, period): keys and label, then leading items."""
    lead = ["company", "period", "Fraud", "FraudProbability"]
    rest = [c for c in item_columns if c not in lead][: max(0, width - len(lead))]
    return labelled.select(*lead, *rest).orderBy("company", "period").limit(n)


def _unpivot_indicators(labelled: DataFrame, indicators: list[str]) -> DataFrame:
    stack = F.explode(F.array(*[
        F.struct(F.lit(i).alias("indicator"), finite(F.col(i)).alias("value")) for i in indicators
    ])).alias("s")
    return (labelled.select(F.col("Fraud").cast("int").alias("Fraud"), stack)
            .select(F.col("s.indicator").alias("indicator"), "Fraud", F.col("s.value").alias("value"))
            .where(F.col("value").isNotNull()))


def indicator_histograms(labelled: DataFrame, indicators: list[str] = INDICATORS, bins: int = 20) -> DataFrame:
    """Per indicator and class, counts in equal-width bins shared by both classes."""
    ranges = labelled.agg(*[
        e for i in indicators for e in (F.min(finite(i)).alias(f"lo_{i}"), F.max(finite(i)).alias(f"hi_{i}"))
    ]).first()
    present = [i for i in indicators if ranges[f"lo_{i}"] is not None]
    spark = labelled.sparkSession
    schema = "indicator string, Fraud int, bin int, bin_lo double, bin_hi double, n bigint"
    if not present:
        return spark.createDataFrame([], schema)
    lo_map = F.create_map(*[x for i in present for x in (F.lit(i), F.lit(float(ranges[f"lo_{i}"])))])
    hi_map = F.create_map(*[x for i in present for x in (F.lit(i), F.lit(float(ranges[f"hi_{i}"])))])
    long = _unpivot_indicators(labelled.where(F.col("Fraud").isin(0, 1)), present)
    lo, hi = F.element_at(lo_map, F.col("indicator")), F.element_at(hi_map, F.col("indicator"))
    w = (hi - lo) / F.lit(float(bins))
    k = F.when(hi == lo, F.lit(1)).otherwise(
        F.least(F.floor((F.col("value") - lo) / w), F.lit(bins - 1)).cast("int") + F.lit(1))
    counts = long.groupBy("indicator", "Fraud", k.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    grid = (spark.createDataFrame([(i,) for i in present], "indicator string")
            .select("indicator", F.explode(F.array(F.lit(0), F.lit(1))).alias("Fraud"),
                    F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")))
    joined = grid.join(counts, ["indicator", "Fraud", "bin"], "left")
    width = (hi - lo) / F.lit(float(bins))
    return joined.select(
        "indicator", F.col("Fraud").cast("int").alias("Fraud"), F.col("bin").cast("int").alias("bin"),
        (lo + (F.col("bin") - 1).cast("double") * width).alias("bin_lo"),
        (lo + F.col("bin").cast("double") * width).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )


def _round_sig(c: Column, digits: int = 12) -> Column:
    """Round to ``digits`` significant digits (through scientific notation)."""
    return F.when(c.isNotNull(), F.format_string(f"%.{digits - 1}e", c).cast("double"))


def label_correlations(labelled: DataFrame, features: list[str], top: int = 20) -> DataFrame:
    """Pearson r of each feature with Fraud over rows where the feature is finite; top by |r|.

    The features are unpivoted to (feature position, value, label) rows and
    reduced per feature with three regression aggregates, so planning does not
    grow with the number of features. r = sxy / sqrt(sxx * syy), NULL for fewer
    than two pairs or a constant side.
    """
    raw = F.expr(sqlt.array_of([f"CAST({sqlt.ident(f)} AS DOUBLE)" for f in features]))
    long = labelled.select(F.col("Fraud").cast("double").alias("y"), F.posexplode(raw).alias("g", "x"))
    long = long.where(F.col("x").isNotNull() & ~F.isnan("x") & (F.abs("x") != F.lit(float("inf")))
                      & F.col("y").isNotNull())
    per = long.groupBy("g").agg(F.expr(
        "CASE WHEN regr_sxx(y, x) * regr_syy(y, x) > 0 "
        "THEN regr_sxy(y, x) / sqrt(regr_sxx(y, x) * regr_syy(y, x)) END").alias("r"))
    names = F.expr(sqlt.array_of([sqlt.text(f) for f in features]))
    all_features = labelled.sparkSession.range(len(features)).select(F.col("id").cast("int").alias("g"))
    full = all_features.join(per, "g", "left").select(F.element_at(names, F.col("g") + 1).alias("feature"), "r")
    key = _round_sig(F.abs(F.col("r")))
    topk = full.orderBy(key.desc_nulls_last(), F.col("feature").asc()).limit(top)
    return topk.select(
        F.row_number().over(Window.orderBy(key.desc_nulls_last(), F.col("feature").asc())).cast("int").alias("rank"),
        "feature", "r")


def approx_indicator_quantiles(labelled: DataFrame, indicators: list[str] = INDICATORS,
                               qs: list[float] = QUANTILES, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per indicator and class; rank error at most n/accuracy."""
    per_class = labelled.where(F.col("Fraud").isin(0, 1)).groupBy(F.col("Fraud").cast("int").alias("Fraud")).agg(*[
        e for j, i in enumerate(indicators) for e in (
            F.percentile_approx(finite(i), qs, accuracy).alias(f"q{j}"),
            F.count(finite(i)).alias(f"n{j}"),
        )
    ])
    long = per_class.select("Fraud", F.explode(F.array(*[
        F.struct(F.lit(i).alias("indicator"), F.col(f"q{j}").alias("qv"), F.col(f"n{j}").alias("n"))
        for j, i in enumerate(indicators)
    ])).alias("s")).select("Fraud", "s.indicator", "s.qv", "s.n").where(F.col("n") > 0)
    return long.select(
        "indicator", "Fraud",
        F.posexplode(F.col("qv")).alias("j", "value"), "n",
    ).select(
        "indicator", "Fraud",
        F.element_at(F.array(*[F.lit(q) for q in qs]), F.col("j") + 1).alias("q"),
        "value", F.col("n").cast("bigint").alias("n"),
    )


def rule_hits_summary(with_ratios: DataFrame, hits: list[tuple[int, float, Column]]) -> DataFrame:
    """Per rule: its weight and how many statements trip it."""
    counts = with_ratios.agg(*[F.count_if(hit).alias(f"h{r}") for r, _, hit in hits])
    return counts.select(F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.lit(w).alias("weight"), F.col(f"h{r}").alias("n_statements"))
        for r, w, _ in hits
    ])).alias("s")).select(F.col("s.rule").cast("int").alias("rule"), "s.weight",
                           F.col("s.n_statements").cast("bigint").alias("n_statements"))
