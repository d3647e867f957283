"""Feature preparation: selection, alignment, imputation, scaling, anomaly flags.

Everything with statistics is split into a fit step that returns a small
per-column table (or a few scalars, one per column) and an apply step that is a
single projection with those numbers as literals. Fitting is one or two
aggregation passes however many columns there are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlens.functions import sqltext as sqlt
from ledgerlens.functions.numeric import finite, nan_to_null
from ledgerlens.functions.stats import exact_quantiles_many, grouped_quantiles

RESERVED = ("company", "period", "Fraud", "FraudProbability")


def numeric_features(df: DataFrame, exclude: tuple[str, ...] = RESERVED) -> list[str]:
    """Numeric columns other than the reserved ones, in table order."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in exclude]


def feature_list(spark: SparkSession, features: list[str]) -> DataFrame:
    """(position from 1, feature) rows for an ordered feature list."""
    return spark.createDataFrame([(i + 1, f) for i, f in enumerate(features)], "position int, feature string")


def align_features(df: DataFrame, features: list[str], keep: list[str], fill: dict[str, float] | None = None) -> DataFrame:
    """Conform a table to a feature list as one array column ``features``.

    A listed feature the table lacks becomes the fill value (0 by default), and so
    does a NULL, NaN or infinite value; names match exactly.
    """
    fill = fill or {}
    cols = set(df.columns)

    def one(f: str) -> str:
        value = sqlt.double(float(fill.get(f, 0.0)))
        return f"coalesce({sqlt.finite(sqlt.ident(f))}, {value})" if f in cols else value

    return df.select(*keep, F.expr(sqlt.array_of([one(f) for f in features])).alias("features"))


# --- imputation -----------------------------------------------------------

def fit_impute(df: DataFrame, columns: list[str], strategy: str = "median") -> dict[str, float | None]:
    """Fill value per column: its mean, exact median or most frequent value."""
    if strategy == "median":
        return {k: v[0] for k, v in exact_quantiles_many(df, {c: F.col(c) for c in columns}, [0.5]).items()}
    if strategy == "mean":
        row = df.agg(*[F.avg(nan_to_null(c)).alias(c) for c in columns]).first()
        return {c: row[c] for c in columns}
    if strategy == "most_frequent":
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column"), nan_to_null(F.col(c).cast("double")).alias("value")) for c in columns
        ])).alias("s")).select("s.column", "s.value").where(F.col("value").isNotNull())
        counts = long.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
        # The largest count wins; on a tie the smallest value (largest negation).
        best = counts.groupBy("column").agg(F.max(F.struct("n", (-F.col("value")).alias("neg"))).alias("m"))
        found = {r["column"]: -r["m"]["neg"] for r in best.collect()}
        return {c: found.get(c) for c in columns}
    raise ValueError(f"unknown imputation strategy: {strategy}")


def apply_impute(df: DataFrame, fills: dict[str, float | None]) -> DataFrame:
    """Replace NULL and NaN by each column's fill value; a column without one stays NULL."""
    return df.withColumns({
        c: (F.coalesce(nan_to_null(F.col(c)), F.lit(v)) if v is not None else nan_to_null(F.col(c)))
        for c, v in fills.items()
    })


def impute(df: DataFrame, columns: list[str] | None = None, strategy: str = "median") -> DataFrame:
    columns = columns or [f.name for f in df.schema.fields if isinstance(f.dataType, T.DoubleType)]
    return apply_impute(df, fit_impute(df, columns, strategy))


# --- interactions ---------------------------------------------------------

def interactions(df: DataFrame, pairs: list[tuple[str, str]], keep: list[str] | None = None) -> DataFrame:
    """a_x_b = a*b, and a_div_b = 0 when b = 0 (even if a is NULL), NULL when b is NULL."""
    cols = set(df.columns)
    pairs = [(a, b) for a, b in pairs if a in cols and b in cols]
    prods, quots = {}, {}
    for a, b in pairs:
        x, y = nan_to_null(F.col(a)), nan_to_null(F.col(b))
        prods[f"{a}_x_{b}"] = x * y
        quots[f"{a}_div_{b}"] = F.when(y.isNull(), F.lit(None).cast("double")).when(y == 0, F.lit(0.0)).otherwise(
            nan_to_null(x / y))
    base = [F.col(c) for c in (keep if keep is not None else df.columns)]
    return df.select(*base, *[e.alias(n) for n, e in prods.items()], *[e.alias(n) for n, e in quots.items()])


# --- scaling ----------------------------------------------------------------

@dataclass
class Scaler:
    """Per-column centre and spread: (x - centre) / spread, 0 when spread is 0."""

    method: str
    centre: dict[str, float | None]
    spread: dict[str, float | None]

    def apply(self, df: DataFrame, columns: list[str] | None = None) -> DataFrame:
        columns = columns or list(self.centre)
        exprs = {}
        for c in columns:
            x = finite(F.col(c))
            mu, sd = self.centre.get(c), self.spread.get(c)
            if mu is None:
                exprs[c] = F.lit(None).cast("double")
            elif not sd:
                exprs[c] = F.when(x.isNotNull(), F.lit(0.0))
            else:
                exprs[c] = (x - F.lit(mu)) / F.lit(sd)
        return df.withColumns(exprs)


def fit_scaler(df: DataFrame, columns: list[str], method: str = "standard") -> Scaler:
    """Fit on finite values only: mean and population std, or min and max."""
    if method == "standard":
        row = df.agg(*[e for c in columns for e in (
            F.avg(finite(c)).alias(f"m_{c}"), F.stddev_pop(finite(c)).alias(f"s_{c}"))]).first()
        return Scaler(method, {c: row[f"m_{c}"] for c in columns}, {c: row[f"s_{c}"] for c in columns})
    if method == "minmax":
        row = df.agg(*[e for c in columns for e in (
            F.min(finite(c)).alias(f"lo_{c}"), F.max(finite(c)).alias(f"hi_{c}"))]).first()
        return Scaler(method, {c: row[f"lo_{c}"] for c in columns},
                      {c: (None if row[f"lo_{c}"] is None else row[f"hi_{c}"] - row[f"lo_{c}"]) for c in columns})
    raise ValueError(f"unknown scaling method: {method}")


# --- anomaly flags --------------------------------------------------------

def zscore_stats(df: DataFrame, columns: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and sample std per column over non-null (non-NaN) values."""
    row = df.agg(*[e for c in columns for e in (
        F.avg(nan_to_null(c)).alias(f"m_{c}"), F.stddev_samp(nan_to_null(c)).alias(f"s_{c}"))]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in columns}


def _z(c: str, mean: float | None, std: float | None) -> Column:
    if mean is None or std is None or std == 0 or std != std:
        return F.lit(None).cast("double")
    return (nan_to_null(F.col(c)) - F.lit(mean)) / F.lit(std)


def zscore_anomalies(df: DataFrame, columns: list[str], keep: list[str], threshold: float = 3.0) -> DataFrame:
    """{col}_anomaly = |z| > threshold, False when undefined; unknown columns skipped."""
    columns = [c for c in columns if c in df.columns]
    stats = zscore_stats(df, columns)
    return df.select(*keep, *[
        F.coalesce(F.abs(_z(c, *stats[c])) > F.lit(threshold), F.lit(False)).alias(f"{c}_anomaly") for c in columns
    ])


def ratio_anomaly_flags(df: DataFrame, indicators: list[str], keep: list[str], threshold: float = 3.0) -> DataFrame:
    """One row per (statement, indicator) whose |z| exceeds the threshold."""
    indicators = [c for c in indicators if c in df.columns]
    stats = zscore_stats(df, indicators)
    long = df.select(*keep, F.explode(F.array(*[
        F.struct(F.lit(c).alias("indicator"), nan_to_null(F.col(c)).alias("value"), _z(c, *stats[c]).alias("zscore"))
        for c in indicators
    ])).alias("s")).select(*keep, "s.indicator", "s.value", "s.zscore")
    return long.where(F.abs(F.col("zscore")) > F.lit(threshold))


# --- preprocessing statistics ---------------------------------------------

@dataclass
class FeatureStats:
    """Ordered features with their median fill and the mean/std after filling."""

    features: list[str]
    n_present: list[int]
    median: list[float | None]
    fill: list[float]
    mean: list[float]
    std: list[float]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i + 1, f, int(n), m, float(fl), float(mu), float(sd))
                for i, (f, n, m, fl, mu, sd) in enumerate(zip(self.features, self.n_present, self.median,
                                                              self.fill, self.mean, self.std))]
        return spark.createDataFrame(
            rows, "position int, feature string, n_present bigint, median double, fill double, mean double, std double")

    @staticmethod
    def from_rows(rows) -> "FeatureStats":
        rows = sorted(rows, key=lambda r: r["position"])
        return FeatureStats([r["feature"] for r in rows], [r["n_present"] for r in rows],
                            [r["median"] for r in rows], [r["fill"] for r in rows],
                            [r["mean"] for r in rows], [r["std"] for r in rows])

    def filled(self, df: DataFrame) -> list[str]:
        """SQL text per feature: the finite value, else its fill (absent: the fill)."""
        cols = set(df.columns)
        return [f"coalesce({sqlt.finite(sqlt.ident(f))}, {sqlt.double(fl)})" if f in cols else sqlt.double(fl)
                for f, fl in zip(self.features, self.fill)]

    def scaled(self, df: DataFrame) -> Column:
        """The filled, standardised features as one array column.

        One lambda over the raw feature array with the statistics as constant
        arrays, instead of one expression per feature.
        """
        def lit_array(values: list[float]) -> str:
            return sqlt.array_of([sqlt.double(float(v)) for v in values])

        raw = raw_feature_array(df, self.features)
        params = F.expr(f"arrays_zip({lit_array(self.fill)}, {lit_array(self.mean)}, {lit_array(self.std)})")
        return F.zip_with(raw, params, lambda x, p: F.when(
            p["2"] == 0, F.lit(0.0)).otherwise(
            (F.coalesce(F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x), p["0"]) - p["1"]) / p["2"]))


GATHERED = "_gathered_features"


def gather_features(df: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """The columns ``keep`` and the features as one array column.

    Sorting, caching and reading rows costs far less with one array than with hundreds of columns.
    """
    return df.select(*keep, raw_feature_array(df, features).alias(GATHERED))


def raw_feature_array(df: DataFrame, features: list[str]) -> Column:
    """The listed columns as one array of doubles (an absent column is NULL), or the array if ``df`` has them gathered."""
    cols = set(df.columns)
    if GATHERED in cols:
        return F.col(GATHERED)
    return F.expr(sqlt.array_of([f"CAST({sqlt.ident(f)} AS DOUBLE)" if f in cols else "CAST(NULL AS DOUBLE)"
                                 for f in features]))


def fit_feature_stats(df: DataFrame, features: list[str]) -> FeatureStats:
    """Exact medians of the finite values, then mean and population std after filling.

    Works on the long form (feature position, value) so two small aggregations
    serve any number of features.
    """
    raw = df.select(raw_feature_array(df, features).alias("x")).persist()
    long = raw.select(F.posexplode("x").alias("g", "v"))
    finite_v = F.when(~F.isnan("v") & (F.abs("v") != F.lit(float("inf"))), F.col("v"))
    q = grouped_quantiles(long.where(finite_v.isNotNull()), "g", "v", [0.5])
    median = [q.get(i, [None])[0] for i in range(len(features))]
    fill = [m if m is not None else 0.0 for m in median]
    fills = F.array(*[F.lit(float(v)) for v in fill]) if len(fill) < 64 else F.expr(
        sqlt.array_of([sqlt.double(float(v)) for v in fill]))
    fill_g = F.element_at(fills, F.col("g") + 1)
    # Moments of (filled - fill): centred on the median, so a column that is
    # constant after filling has exactly zero spread instead of rounding noise.
    shifted = F.coalesce(finite_v - fill_g, F.lit(0.0))
    agg = long.groupBy("g").agg(F.count(finite_v).alias("n"), F.avg(shifted).alias("m"),
                                F.stddev_pop(shifted).alias("s")).collect()
    raw.unpersist()
    by = {r["g"]: r for r in agg}
    return FeatureStats(features, [int(by[i]["n"]) if i in by else 0 for i in range(len(features))], median, fill,
                        [fill[i] + float(by[i]["m"] or 0.0) if i in by else fill[i] for i in range(len(features))],
                        [float(by[i]["s"] or 0.0) if i in by else 0.0 for i in range(len(features))])
