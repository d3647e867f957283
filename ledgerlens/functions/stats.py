"""Exact order statistics without gathering a column into one buffer.

Spark's exact ``percentile``/``median`` keeps every distinct value of a column in
a single aggregation buffer, which does not survive a table-wide median over
billions of rows. Here the values are put in long form (group, value) and each
wanted rank is first bracketed with ``percentile_approx``, whose rank error is at
most n/accuracy, in the same pass that counts the values. A second pass counts the
values inside the bracket and, in one row each, those below and above it; a running
total over these counts finds the wanted ranks. The bracket is twice as wide as the
sketch's error, so a rank lies in it or, in small groups, is that of the nearest
value outside. Any number of groups (columns) share the two passes, and one row
per group comes back to the driver.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import sqltext as sqlt
from ledgerlens.functions.numeric import finite

# Rank error of the bracketing sketch is n / ACCURACY.
ACCURACY = 10_000


def _ranks(n: int, q: float) -> tuple[int, int, float]:
    """1-based ranks of the order statistics around position (n-1)q, and the weight."""
    pos = (n - 1) * q
    lo = math.floor(pos)
    return lo + 1, math.ceil(pos) + 1, pos - lo


def _long(df: DataFrame, columns: dict[str, Column | str], finite_only: bool = False) -> DataFrame:
    """(g, v) rows: column index and value as a double; NULL and NaN (and with
    ``finite_only`` also infinities) dropped. The cleaning runs once per exploded
    value, so the projection stays small however many columns there are."""
    if all(isinstance(e, str) for e in columns.values()):
        arr = F.expr(sqlt.array_of([f"CAST({e} AS DOUBLE)" for e in columns.values()]))
    else:
        arr = F.array(*[e.cast("double") for e in columns.values()])
    long = df.select(F.posexplode(arr).alias("g", "v"))
    keep = F.col("v").isNotNull() & ~F.isnan("v")
    if finite_only:
        keep = keep & (F.abs("v") != F.lit(float("inf")))
    return long.where(keep)


def exact_quantiles_many(df: DataFrame, columns: dict[str, Column | str], qs: list[float],
                         accuracy: int = ACCURACY, finite_only: bool = False) -> dict[str, list[float | None]]:
    """Exact quantiles per column, linear interpolation between order statistics.

    ``columns`` maps a name to an expression (Column or SQL text); NULL and NaN
    are ignored. For q = 0.5 and an even count this is the mean of the two middle
    values.
    """
    names = list(columns)
    long = _long(df, columns, finite_only)
    res = grouped_quantiles(long, "g", "v", qs, accuracy)
    return {name: res.get(i, [None for _ in qs]) for i, name in enumerate(names)}


def grouped_quantiles(long: DataFrame, group: str, value: str, qs: list[float | Fraction],
                      accuracy: int = ACCURACY, interpolate: bool = True) -> dict:
    """Exact quantiles of ``value`` per ``group`` (a whole number) over a long (group, value) frame.

    Without ``interpolate``, a quantile is the smallest value that at least that share of the values does not exceed.
    """
    ends = [min(1.0, max(0.0, float(q) + side * 2.0 / accuracy)) for q in qs for side in (-1, 1)]
    sketch = long.groupBy(group).agg(F.count(value).alias("n"), F.percentile_approx(value, ends, accuracy).alias("ends")).collect()
    wanted, weights = [], {}
    for r in sketch:
        for i, q in enumerate(qs if r["n"] else []):
            rank = max(1, math.ceil(q * r["n"]))
            first, second, weights[r[group], i] = _ranks(r["n"], q) if interpolate else (rank, rank, 0)
            wanted.append((int(r[group]), i, float(r["ends"][2 * i]), float(r["ends"][2 * i + 1]), first, second))
    if not wanted:
        return {}
    brackets = long.sparkSession.createDataFrame(wanted, f"{group} long, q int, lo double, hi double, first long, second long")
    v = F.col(value)
    side = F.when(v < F.col("lo"), -1).when(v > F.col("hi"), 1).otherwise(0)
    counts = (long.where(v.isNotNull()).join(F.broadcast(brackets), group)
              .groupBy(group, "q", "first", "second", side.alias("side"), F.when(side == 0, v).alias("inside"))
              .agg(F.count(F.lit(1)).alias("n"), F.min(v).alias("least"), F.max(v).alias("most")))
    # Of the values below a bracket the largest can be wanted, of those above it the smallest.
    upto = F.sum("n").over(Window.partitionBy(group, "q").orderBy("side", "inside"))
    placed = counts.select(group, "q", "first", "second", F.when(F.col("side") < 0, F.col("most")).otherwise(F.col("least")).alias("v"),
                           (upto - F.col("n")).alias("before"), upto.alias("upto"))

    def at(rank: str) -> Column:
        return F.max(F.when((F.col("before") < F.col(rank)) & (F.col(rank) <= F.col("upto")), F.col("v"))).alias(rank)

    out: dict = {}
    for r in placed.groupBy(group, "q").agg(at("first"), at("second")).collect():
        low, high, w = r["first"], r["second"], weights[r[group], r["q"]]
        out.setdefault(r[group], [None] * len(qs))[r["q"]] = low if w == 0 or low == high else low + (high - low) * w
    return out


def exact_quantiles(df: DataFrame, column: str | Column, qs: list[float], *, finite_only: bool = False) -> list[float | None]:
    expr = F.col(column) if isinstance(column, str) else column
    if finite_only:
        expr = finite(expr)
    return exact_quantiles_many(df, {"x": expr}, qs)["x"]


def exact_median(df: DataFrame, column: str | Column, *, finite_only: bool = False) -> float | None:
    return exact_quantiles(df, column, [0.5], finite_only=finite_only)[0]


def exact_medians(df: DataFrame, columns: dict[str, Column | str]) -> dict[str, float | None]:
    """Exact medians of several expressions in two shared passes."""
    res = exact_quantiles_many(df, columns, [0.5])
    return {k: v[0] for k, v in res.items()}
