"""Rule-based fraud labels: fifteen warning rules, a clipped score, a 0/1 label.

Rules add their weights in a fixed order, as doubles, starting from 0.0; a rule
whose input is NULL (or whose column is absent) adds nothing. The score is the
sum over 1.5 clipped to [0, 1] and the label is ``score > 0.5``. Because the sum
is a double, a few rule sets worth exactly 0.75 land just above it and are
labelled 1; that is kept on purpose so labels are reproducible. The probability
adds a reproducible offset in [-0.1, 0.1] keyed by company and period, after the
label is set.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from ledgerlens.functions import sqltext as sqlt
from ledgerlens.functions.numeric import EPS, clip01, nan_to_null, seeded_hash32
from ledgerlens.functions.stats import exact_median

REV = "TotalOperatingRevenue"
OCF = "NetOperatingCashFlow"

SEED = 42


def rule_texts(df_cols: set[str], revenue_median: float | None) -> list[tuple[int, float, str]]:
    """(rule number, weight, condition as SQL text) for the fifteen rules, in summing order."""
    def c(name: str) -> str:
        return sqlt.ident(name) if name in df_cols else "CAST(NULL AS DOUBLE)"

    z, m, acc = c("AltmanZScore"), c("BeneishMScore"), c("AccrualsRatio")
    ocf, np_, rev = c(OCF), c("NetProfit"), c(REV)
    debt, te, npm, ar = c("DebtRatio"), c("TotalEquity"), c("NetProfitMargin"), c("AccountsReceivable")
    med = "CAST(NULL AS DOUBLE)" if revenue_median is None else sqlt.double(revenue_median)
    ar_to_rev = sqlt.eps_div(ar, f"abs({rev})")
    return [
        (1, 0.30, f"{z} < 1.8"),
        (2, 0.20, f"{z} < 1.0"),
        (3, 0.25, f"{m} > -2.22"),
        (4, 0.15, f"{m} > 0"),
        (5, 0.15, f"{acc} > 0.1"),
        (6, 0.10, f"{acc} > 0.2"),
        (7, 0.20, f"{ocf} < 0 AND {np_} > 0"),
        (8, 0.10, f"{rev} > {med} AND {ocf} < 0"),
        (9, 0.15, f"{debt} > 0.8"),
        (10, 0.10, f"{debt} > 0.9"),
        (11, 0.30, f"{te} < 0"),
        (12, 0.10, f"{npm} > 0.5"),
        (13, 0.15, f"{npm} < -0.3"),
        (14, 0.15, f"{ar_to_rev} > 0.5"),
        (15, 0.10, f"{ar_to_rev} > 1.0"),
    ]


def rule_conditions(df_cols: set[str], revenue_median: float | None) -> list[tuple[int, float, Column]]:
    """(rule number, weight, condition) for the fifteen rules, in summing order."""
    return [(r, w, F.expr(t)) for r, w, t in rule_texts(df_cols, revenue_median)]


def revenue_median_of(df: DataFrame) -> float | None:
    return exact_median(df, REV) if REV in df.columns else None


def rule_hit_texts(df: DataFrame, revenue_median: float | None) -> list[tuple[int, float, str]]:
    """Each rule as non-null boolean SQL text: it holds, or its input is NULL/absent."""
    return [(r, w, f"coalesce({t}, false)") for r, w, t in rule_texts(set(df.columns), revenue_median)]


def rule_hits(df: DataFrame, revenue_median: float | None) -> list[tuple[int, float, Column]]:
    """Each rule as a non-null boolean column."""
    return [(r, w, F.expr(t)) for r, w, t in rule_hit_texts(df, revenue_median)]


def add_rule_score(df: DataFrame, revenue_median: float | None) -> DataFrame:
    """Add rule_sum (weights added left to right from 0.0) and n_rules."""
    hits = rule_hit_texts(df, revenue_median)
    total = "CAST(0.0 AS DOUBLE)" + "".join(
        f" + (CASE WHEN {h} THEN {sqlt.double(w)} ELSE CAST(0.0 AS DOUBLE) END)" for _, w, h in hits)
    count = " + ".join(f"(CASE WHEN {h} THEN 1 ELSE 0 END)" for _, _, h in hits)
    return df.select("*", F.expr(total).alias("rule_sum"), F.expr(f"CAST({count} AS INT)").alias("n_rules"))


def add_fraud_label(df: DataFrame) -> DataFrame:
    """score = clip(rule_sum / 1.5, 0, 1); Fraud = score > 0.5."""
    score = clip01(F.col("rule_sum") / F.lit(1.5))
    return df.select("*", score.alias("score"), (score > F.lit(0.5)).cast("int").alias("Fraud"))


def jitter(seed: int = SEED) -> Column:
    """Uniform offset in [-0.1, 0.1] from MD5 of 'seed|company|period'."""
    h = seeded_hash32(seed, "company", "period").cast("double")
    return F.lit(-0.1) + F.lit(0.2) * h / F.lit(4294967295.0)


def add_jittered_probability(df: DataFrame, seed: int = SEED) -> DataFrame:
    """FraudProbability = clip(score + offset, 0, 1); the label is not changed."""
    return df.select("*", clip01(F.col("score") + jitter(seed)).alias("FraudProbability"))


def label(df: DataFrame, revenue_median: float | None | str = "compute") -> tuple[DataFrame, float | None]:
    """rule_score, fraud_label and jittered_probability on statements with ratios."""
    if revenue_median == "compute":
        revenue_median = revenue_median_of(df)
    out = add_jittered_probability(add_fraud_label(add_rule_score(df, revenue_median)))
    return out, revenue_median


def rule_precision(df: DataFrame, label_col: str = "Fraud") -> DataFrame:
    """How often each rule, and the rule label as a whole (rule 0), holds on labelled rows, and how often rightly.

    ``df`` is any table with columns the rules know and a 0/1 label; NaN counts as null. Lift compares the precision
    with the share of positive rows. One aggregation counts everything.
    """
    doubles = {f.name for f in df.schema.fields if isinstance(f.dataType, DoubleType)}
    rows = df.where(F.col(label_col).isNotNull()).select(
        F.col(label_col).alias("_label"), *[nan_to_null(c).alias(c) if c in doubles else F.col(c) for c in df.columns if c != label_col])
    median = revenue_median_of(rows)
    judged = add_fraud_label(add_rule_score(rows, median))
    conditions = [(0, F.col("Fraud") == 1), *[(r, hit) for r, _, hit in rule_hits(rows, median)]]
    right = F.col("_label") == 1
    counts = judged.agg(F.count(F.lit(1)).alias("n"), F.count_if(right).alias("f"), *[
        c for r, hit in conditions for c in (F.count_if(hit).alias(f"hits{r}"), F.count_if(hit & right).alias(f"right{r}"))])
    each = F.array(*[F.struct(F.lit(r).alias("rule"), F.col(f"hits{r}").alias("n_hits"), F.col(f"right{r}").alias("n_fraud_hits")) for r, _ in conditions])
    ratio = F.try_divide
    precision = ratio(F.col("n_fraud_hits").cast("double"), F.col("n_hits"))
    return (counts.select("n", "f", F.inline(each))
            .select("rule", "n_hits", "n_fraud_hits", precision.alias("precision"), ratio(F.col("n_fraud_hits").cast("double"), F.col("f")).alias("recall"),
                    ratio(precision, ratio(F.col("f").cast("double"), F.col("n"))).alias("lift")))


__all__ = ["EPS", "add_rule_score", "add_fraud_label", "add_jittered_probability", "label", "rule_hits", "rule_precision"]
