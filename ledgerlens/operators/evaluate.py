"""Classification metrics over any table of label and probability.

Counts come from one aggregation. Curve-based metrics (ROC, AUC, average
precision) first collapse rows to one per distinct score, then take running
sums over scores in descending order through value-range buckets, so no step
puts the whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import safe_ratio
from ledgerlens.functions.ordering import quantile_buckets, running_totals

METRICS = ["accuracy", "precision", "recall", "f1_score", "roc_auc", "pr_auc", "mcc"]


def scored(df: DataFrame, label: str = "Fraud", prob: str = "FraudProbability", threshold: float = 0.5) -> DataFrame:
    """y, p and the prediction p > threshold; rows with a NULL label or probability dropped."""
    return (df.select(F.col(label).cast("int").alias("y"), F.col(prob).cast("double").alias("p"))
            .where(F.col("y").isNotNull() & F.col("p").isNotNull() & ~F.isnan("p"))
            .withColumn("yhat", (F.col("p") > F.lit(threshold)).cast("int")))


def confusion_counts(s: DataFrame) -> DataFrame:
    """One row: tp, fp, fn, tn (bigint)."""
    y, yh = F.col("y"), F.col("yhat")
    return s.agg(
        F.count_if((y == 1) & (yh == 1)).alias("tp"),
        F.count_if((y == 0) & (yh == 1)).alias("fp"),
        F.count_if((y == 1) & (yh == 0)).alias("fn"),
        F.count_if((y == 0) & (yh == 0)).alias("tn"),
    )


def confusion_matrix(s: DataFrame) -> DataFrame:
    """All four (actual, predicted) cells with their counts."""
    c = confusion_counts(s)
    cells = [(1, 1, "tp"), (0, 1, "fp"), (1, 0, "fn"), (0, 0, "tn")]
    return c.select(F.explode(F.array(*[
        F.struct(F.lit(a).alias("actual"), F.lit(p).alias("predicted"), F.col(n).cast("bigint").alias("n"))
        for a, p, n in cells
    ])).alias("s")).select("s.actual", "s.predicted", "s.n")


def _metric_columns(tp: Column, fp: Column, fn: Column, tn: Column) -> dict[str, Column]:
    tp, fp, fn, tn = (x.cast("double") for x in (tp, fp, fn, tn))
    n = tp + fp + fn + tn
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    f1 = safe_ratio(F.lit(2.0) * precision * recall, precision + recall)
    den = F.sqrt((tp + fp) * (tp + fn) * (tn + fp) * (tn + fn))
    mcc = safe_ratio(tp * tn - fp * fn, den)
    return {"accuracy": safe_ratio(tp + tn, n), "precision": precision, "recall": recall,
            "f1_score": f1, "mcc": mcc}


def classification_metrics(s: DataFrame) -> DataFrame:
    c = confusion_counts(s)
    m = _metric_columns(F.col("tp"), F.col("fp"), F.col("fn"), F.col("tn"))
    return c.select(*[m[k].alias(k) for k in ["accuracy", "precision", "recall", "f1_score", "mcc"]])


def classification_report(s: DataFrame) -> DataFrame:
    """Per class precision/recall/F1/support, then accuracy, macro and weighted rows."""
    c = confusion_counts(s)
    tp, fp, fn, tn = (F.col(x).cast("double") for x in ("tp", "fp", "fn", "tn"))
    p1, r1 = safe_ratio(tp, tp + fp), safe_ratio(tp, tp + fn)
    p0, r0 = safe_ratio(tn, tn + fn), safe_ratio(tn, tn + fp)
    f1_1 = safe_ratio(F.lit(2.0) * p1 * r1, p1 + r1)
    f1_0 = safe_ratio(F.lit(2.0) * p0 * r0, p0 + r0)
    s1, s0 = F.col("tp") + F.col("fn"), F.col("tn") + F.col("fp")
    n = s1 + s0
    acc = safe_ratio(tp + tn, n)

    def w(a: Column, b: Column) -> Column:
        return safe_ratio(a * s0.cast("double") + b * s1.cast("double"), n)

    def row(label: str, p, r, f, sup) -> Column:
        return F.struct(F.lit(label).alias("label"), F.lit(p).cast("double").alias("precision") if p is None else p.alias("precision"),
                        F.lit(r).cast("double").alias("recall") if r is None else r.alias("recall"),
                        f.alias("f1_score"), sup.cast("bigint").alias("support"))

    rows = [
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", None, None, acc, n),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n),
        row("weighted avg", w(p0, p1), w(r0, r1), w(f1_0, f1_1), n),
    ]
    return c.select(F.explode(F.array(*rows)).alias("s")).select("s.*")


def score_groups(s: DataFrame) -> DataFrame:
    """One row per distinct score: pos and neg counts."""
    return s.groupBy("p").agg(
        F.sum(F.when(F.col("y") == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col("y") == 0, 1).otherwise(0)).cast("bigint").alias("neg"),
    )


def cumulative_by_score(s: DataFrame) -> DataFrame:
    """Distinct scores descending with tp and fp: rows with p >= score counted positive."""
    groups = score_groups(s).persist()
    bucket = quantile_buckets(groups, "p")
    return running_totals(groups, bucket, [F.col("p").desc()], {"tp": F.col("pos"), "fp": F.col("neg")},
                          descending_buckets=True)


def class_totals(s: DataFrame) -> tuple[int, int]:
    """(P, N): the counts of positive and negative rows, two scalars."""
    row = s.agg(F.count_if(F.col("y") == 1).alias("P"), F.count_if(F.col("y") == 0).alias("N")).first()
    return int(row["P"]), int(row["N"])


def roc_curve(s: DataFrame) -> DataFrame:
    """(threshold, fpr, tpr) per distinct score, after a first point (+inf, 0, 0)."""
    P, N = class_totals(s)
    defined = P > 0 and N > 0
    cum = cumulative_by_score(s)

    def rate(x: str, total: int) -> Column:
        return (F.col(x) / F.lit(float(total))) if defined else F.lit(None).cast("double")

    pts = cum.select(F.col("p").alias("threshold"), rate("fp", N).alias("fpr"), rate("tp", P).alias("tpr"))
    zero = F.lit(0.0) if defined else F.lit(None).cast("double")
    first = s.sparkSession.range(1).select(F.lit(float("inf")).alias("threshold"), zero.alias("fpr"),
                                           zero.alias("tpr"))
    return first.unionByName(pts)


def _auc_column(P: int, N: int) -> Column:
    # Negatives at a score rank below the positives strictly above it and tie
    # with half of the positives at the same score.
    contrib = F.col("neg").cast("double") * ((F.col("tp") - F.col("pos")).cast("double") + F.col("pos") / F.lit(2.0))
    return F.sum(contrib) / F.lit(float(P) * float(N))


def roc_auc(s: DataFrame) -> DataFrame:
    """Trapezoid area under the ROC curve; ties count one half. NULL for one class."""
    P, N = class_totals(s)
    if P == 0 or N == 0:
        return s.sparkSession.range(1).select(F.lit(None).cast("double").alias("roc_auc"))
    return cumulative_by_score(s).agg(_auc_column(P, N).alias("roc_auc"))


def average_precision(s: DataFrame) -> DataFrame:
    """Sum over descending thresholds of (recall step) x precision. NULL without positives."""
    P, _ = class_totals(s)
    if P == 0:
        return s.sparkSession.range(1).select(F.lit(None).cast("double").alias("pr_auc"))
    step = (F.col("pos").cast("double") / F.lit(float(P))) * (F.col("tp") / (F.col("tp") + F.col("fp")))
    return cumulative_by_score(s).agg(F.sum(step).alias("pr_auc"))


def approx_roc_auc(s: DataFrame, bins: int = 1 << 16, max_error: float = 0.005) -> DataFrame:
    """AUC from a fixed histogram of scores, exact when its error bound is too loose.

    Pairs in the same bin are counted as ties; their share of all pairs bounds
    the error. One pass builds the histogram; the exact path runs only if needed.
    """
    rng = s.agg(F.min("p").alias("lo"), F.max("p").alias("hi")).first()
    if rng["lo"] is None:
        return s.sparkSession.createDataFrame([(None,)], "roc_auc double")
    lo, hi = float(rng["lo"]), float(rng["hi"])
    width = (hi - lo) / bins if hi > lo else 1.0
    b = F.least(F.floor((F.col("p") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    hist = s.groupBy(b.alias("p")).agg(
        F.sum(F.when(F.col("y") == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
        F.sum(F.when(F.col("y") == 0, 1).otherwise(0)).cast("bigint").alias("neg"),
    ).persist()
    stats = hist.agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"),
                     F.sum(F.col("pos").cast("double") * F.col("neg")).alias("tied")).first()
    P, N = stats["P"] or 0, stats["N"] or 0
    if P == 0 or N == 0:
        return s.sparkSession.createDataFrame([(None,)], "roc_auc double")
    if stats["tied"] / (2.0 * P * N) > max_error:
        return roc_auc(s)
    pseudo = hist.select(F.col("p").cast("double").alias("p"), "pos", "neg")
    bucket = quantile_buckets(pseudo, "p")
    cum = running_totals(pseudo, bucket, [F.col("p").desc()], {"tp": F.col("pos")}, descending_buckets=True)
    return cum.agg(_auc_column(P, N).alias("roc_auc"))


def evaluate(s: DataFrame) -> DataFrame:
    """The seven standard metrics as (metric, value) rows."""
    s = s.persist()
    names = ["accuracy", "precision", "recall", "f1_score", "mcc"]
    counts = classification_metrics(s).select(F.explode(F.array(*[
        F.struct(F.lit(k).alias("metric"), F.col(k).cast("double").alias("value")) for k in names
    ])).alias("s")).select("s.metric", "s.value")
    auc = roc_auc(s).select(F.lit("roc_auc").alias("metric"), F.col("roc_auc").alias("value"))
    ap = average_precision(s).select(F.lit("pr_auc").alias("metric"), F.col("pr_auc").alias("value"))
    return counts.unionByName(auc).unionByName(ap)


def metrics_by_group(s: DataFrame, group: str) -> DataFrame:
    """Per group: row, positive and predicted counts, precision, recall and the area under the ROC curve.

    ``s`` has the columns of ``scored`` and ``group``. Scores are summed up per group and distinct value first, so
    a large group is never sorted in one task.
    """
    tp, fp, fn, tn = (F.count_if((F.col("y") == y) & (F.col("yhat") == p)) for y, p in ((1, 1), (0, 1), (1, 0), (0, 0)))
    metrics = _metric_columns(tp, fp, fn, tn)
    counts = s.groupBy(group).agg(F.count(F.lit(1)).alias("n_statements"), (tp + fn).alias("n_fraud"), (tp + fp).alias("n_predicted"),
                                  metrics["precision"].alias("precision"), metrics["recall"].alias("recall"))
    groups = s.groupBy(group, "p").agg(F.count_if(F.col("y") == 1).alias("pos"), F.count_if(F.col("y") == 0).alias("neg")).persist()
    ranked = running_totals(groups, quantile_buckets(groups, "p"), [F.col("p").desc()], {"tp": F.col("pos")}, group=[group], descending_buckets=True)
    won = F.sum(F.col("neg") * (F.col("tp") - F.col("pos") / 2))
    area = ranked.groupBy(group).agg(F.expr("try_divide(1.0D, CAST(sum(pos) AS DOUBLE) * sum(neg))").alias("share"), won.alias("won"))
    return counts.join(area.select(group, (F.col("won") * F.col("share")).alias("roc_auc")), group)


def calibration(s: DataFrame, ties: list[str], bins: int = 10) -> DataFrame:
    """Predicted against actual positives in bins of equal count, by exact position in the order of ``p``, then ``ties``."""
    n = s.count()
    order = [F.col(c).asc() for c in ("p", *ties)]
    placed = running_totals(s, quantile_buckets(s, "p"), order, {})
    place = F.expr(f"CAST((_pos - 1) * {int(bins)} div {max(n, 1)} AS INT) + 1")
    return placed.groupBy(place.alias("bin")).agg(
        F.count(F.lit(1)).alias("n_statements"), F.min("p").alias("min_probability"), F.max("p").alias("max_probability"),
        F.avg("p").alias("mean_probability"), F.count_if(F.col("y") == 1).alias("n_fraud"),
        F.avg((F.col("y") == 1).cast("double")).alias("fraud_rate"))
