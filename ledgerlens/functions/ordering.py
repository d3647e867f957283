"""Global ranks and running totals without a single-partition window.

A window with no PARTITION BY moves every row into one task. These helpers cut
the ordering key into value ranges (buckets) whose boundaries come from an
approximate quantile sketch or from a uniform hash, total each bucket, turn the
bucket totals (one small row per bucket) into offsets, and run the window inside
each bucket only. The offsets table has at most ``buckets`` rows per group, so
broadcasting it is safe at any input size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256


def quantile_buckets(df: DataFrame, key: str, buckets: int = DEFAULT_BUCKETS) -> Column:
    """Bucket number of ``key`` by approximate quantile boundaries, monotone in key.

    Equal keys always share a bucket, so ties never straddle two buckets.
    """
    fracs = [i / buckets for i in range(1, buckets)]
    bounds = df.agg(F.percentile_approx(key, fracs, 10_000).alias("b")).first()["b"] or []
    bounds = sorted(set(float(b) for b in bounds if b is not None))
    if not bounds:
        return F.lit(0)
    arr = F.array(*[F.lit(b) for b in bounds])
    return F.size(F.filter(arr, lambda b: b < F.col(key).cast("double"))).cast("int")


def running_totals(df: DataFrame, bucket: Column, order: list[Column], sums: dict[str, Column],
                   group: list[str] | None = None, descending_buckets: bool = False) -> DataFrame:
    """Add inclusive running sums of ``sums`` in ``order`` (within ``group``).

    ``bucket`` must be monotone in the order: every row of a lower bucket comes
    before every row of a higher one (or after, with ``descending_buckets``).
    Also adds ``_pos``, the 1-based row position in that order.
    """
    group = group or []
    b = df.withColumn("_bucket", bucket)
    totals_cols = {name: F.sum(expr).alias(name) for name, expr in sums.items()}
    totals = b.groupBy(*group, "_bucket").agg(F.count(F.lit(1)).alias("_n"), *totals_cols.values())
    border = F.col("_bucket").desc() if descending_buckets else F.col("_bucket").asc()
    prior = Window.partitionBy(*group).orderBy(border).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *group, "_bucket",
        F.coalesce(F.sum("_n").over(prior), F.lit(0)).alias("_n_off"),
        *[F.coalesce(F.sum(name).over(prior), F.lit(0)).alias(f"_off_{name}") for name in sums],
    )
    inside = Window.partitionBy(*group, "_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    local = b.select(
        "*",
        F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order)).alias("_pos_local"),
        *[F.sum(expr).over(inside).alias(f"_run_{name}") for name, expr in sums.items()],
    )
    joined = local.join(F.broadcast(offsets), [*group, "_bucket"])
    out = joined.select(
        *[c for c in df.columns],
        (F.col("_pos_local") + F.col("_n_off")).alias("_pos"),
        *[(F.col(f"_run_{name}") + F.col(f"_off_{name}")).alias(name) for name in sums],
    )
    return out


def global_rank(df: DataFrame, count: str, name: str, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``_pos``: 1-based position by descending ``count``, ties by ascending ``name``.

    Bucket boundaries are the keys of a fixed number of rows chosen by hash. They hold both
    columns, so names that all have the same count still spread over the buckets.
    """
    key = F.struct((-F.col(count)).alias("c"), F.col(name).alias("n"))
    bounds = df.select(key.alias("k")).orderBy(F.xxhash64("k")).limit(buckets - 1).select("k.*").distinct().collect()
    limits = F.array(*[F.struct(F.lit(b["c"]).cast("bigint").alias("c"), F.lit(b["n"]).alias("n")) for b in bounds])
    bucket = F.size(F.filter(limits, lambda b: b < key)).cast("int") if bounds else F.lit(0)
    return running_totals(df, bucket, [F.col(count).desc(), F.col(name).asc()], {})
