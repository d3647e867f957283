"""Movement of statement metrics from one quarter to the next."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import nan_to_null

QUARTER_ENDS = ["03-31", "06-30", "09-30", "12-31"]
ROUNDING = 1e-9  # a previous value below this is rounding noise, not a base for a ratio


def next_quarter(period: Column) -> Column:
    """The quarter end after ``period``; null where it isn't a quarter end written YYYY-MM-DD."""
    year, day = F.substring(period, 1, 4), F.substring(period, 6, 5)
    after = F.lit(None).cast("string")
    for this, following in zip(QUARTER_ENDS, QUARTER_ENDS[1:]):
        after = F.when(day == this, F.concat(year, F.lit(f"-{following}"))).otherwise(after)
    after = F.when(day == QUARTER_ENDS[-1], F.format_string("%04d-03-31", year.try_cast("int") + 1)).otherwise(after)
    return F.when(period.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), after)


def period_trends(statements: DataFrame, metrics: list[str]) -> DataFrame:
    """One row per statement and metric: its value, the previous quarter's, change and ratio.

    A missing quarter isn't bridged, and undefined results are null. Metrics stay side by
    side until after the join, so each statement is shuffled once.
    """
    now = statements.select("company", "period", F.array(*[nan_to_null(F.col(m)) for m in metrics]).alias("now"))
    before = now.select("company", next_quarter(F.col("period")).alias("period"), F.col("now").alias("before")).where("period IS NOT NULL")
    rows = (now.join(before, ["company", "period"], "left")
            .select("company", "period", "before", F.posexplode("now").alias("i", "value"))
            .withColumn("previous", F.get("before", F.col("i"))))
    ratio = F.when(F.abs("previous") >= ROUNDING, F.col("value") / F.col("previous"))
    return rows.select("company", "period", F.get(F.array(*map(F.lit, metrics)), F.col("i")).alias("metric"), "value", "previous",
                       nan_to_null(F.col("value") - F.col("previous")).alias("change"), nan_to_null(ratio).alias("ratio"))
