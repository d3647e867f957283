"""How far a feature's values have moved away from those a model was trained on."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import sqltext as sqlt
from ledgerlens.functions.stats import grouped_quantiles

BINS = 10
LEAST_SHARE = 1e-4  # an empty bin would make the index infinite


def _finite_values(df: DataFrame, features: list[str]) -> DataFrame:
    """(g, v) rows: position in ``features`` and finite value. Features the table lacks have none."""
    there = set(df.columns)
    cells = sqlt.array_of([f"CAST({sqlt.ident(f)} AS DOUBLE)" if f in there else "CAST(NULL AS DOUBLE)" for f in features])
    return df.select(F.posexplode(F.expr(cells)).alias("g", "v")).where("v IS NOT NULL AND NOT isnan(v) AND abs(v) < double('infinity')")


def population_stability(expected: DataFrame, actual: DataFrame, features: list[str], bins: int = BINS) -> DataFrame:
    """Population stability index of each feature between two tables.

    Cut points are exact quantiles of the expected values, so bins hold about equally many
    of them; equal cut points count once. Returns ``feature``, ``n_expected``, ``n_actual`` and ``psi``, which
    is null where a side has no finite value. Only counts per feature and bin leave the executors.
    """
    spark = expected.sparkSession
    sides = [_finite_values(df, features) for df in (expected, actual)]
    cuts = grouped_quantiles(sides[0], "g", "v", [Fraction(k, bins) for k in range(1, bins)], interpolate=False)
    rows = [(g, name, sorted(set(cuts.get(g, [])))) for g, name in enumerate(features)]
    points = spark.createDataFrame(rows, "g int, feature string, cuts array<double>")

    def counted(side: DataFrame, name: str) -> DataFrame:
        place = F.size(F.filter("cuts", lambda c: c < F.col("v")))
        return side.join(F.broadcast(points), "g").groupBy("g", place.alias("bin")).agg(F.count(F.lit(1)).alias(name))

    total = {name: F.sum(name).over(Window.partitionBy("g")) for name in ("t", "r")}
    every = points.select("g", "feature", F.explode(F.sequence(F.lit(0), F.size("cuts"))).alias("bin"))
    shares = (every.join(counted(sides[0], "t"), ["g", "bin"], "left").join(counted(sides[1], "r"), ["g", "bin"], "left").fillna(0, ["t", "r"])
              .select("feature", "t", "r", *[F.greatest(F.try_divide(F.col(c).cast("double"), n), F.lit(LEAST_SHARE)).alias(f"{c}_share") for c, n in total.items()]))
    both = (F.sum("t") > 0) & (F.sum("r") > 0)
    index = F.sum((F.col("r_share") - F.col("t_share")) * F.log(F.col("r_share") / F.col("t_share")))
    return shares.groupBy("feature").agg(F.sum("t").alias("n_expected"), F.sum("r").alias("n_actual"), F.when(both, index).alias("psi"))
