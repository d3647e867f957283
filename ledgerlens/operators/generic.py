"""Scores on generic metric sheets (Snake_Case vocabulary).

Plain IEEE ratios without epsilon, then the Altman Z and eight-term Beneish M
scores with sentinel values for missing and infinite results. A named input
column that the table lacks falls back, at plan time, to another column or to a
constant; a NULL value in a present column is missing, not replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions.numeric import ieee_div, nan_to_null

RATIO_COLUMNS = [
    "Gross_Margin", "Operating_Margin", "Net_Margin", "Current_Ratio", "Quick_Ratio", "Debt_to_Equity",
    "Debt_Ratio", "Asset_Turnover", "Inventory_Turnover", "ROA", "ROE",
]

# Documented zones: Z below 1.81 is distress, above 2.99 safe; M above -2.22 flags.
Z_DISTRESS = 1.81
Z_SAFE = 2.99
M_CUTOFF = -2.22


def _fallback(cols: set[str], *choices) -> Column:
    """The first choice whose column exists; a number is a constant; Column as is."""
    for c in choices:
        if isinstance(c, (int, float)):
            return F.lit(float(c))
        if isinstance(c, Column):
            return c
        if c in cols:
            return nan_to_null(F.col(c))
    return F.lit(None).cast("double")


def generic_ratios(df: DataFrame) -> dict[str, Column]:
    """The eleven plain ratios; absent inputs give NULL."""
    cols = set(df.columns)

    def c(name: str) -> Column:
        return nan_to_null(F.col(name)) if name in cols else F.lit(None).cast("double")

    return {
        "Gross_Margin": ieee_div(c("Gross_Profit"), c("Revenue")),
        "Operating_Margin": ieee_div(c("Operating_Income"), c("Revenue")),
        "Net_Margin": ieee_div(c("Net_Income"), c("Revenue")),
        "Current_Ratio": ieee_div(c("Current_Assets"), c("Current_Liabilities")),
        "Quick_Ratio": ieee_div(nan_to_null(c("Current_Assets") - c("Inventory")), c("Current_Liabilities")),
        "Debt_to_Equity": ieee_div(c("Total_Liabilities"), c("Total_Equity")),
        "Debt_Ratio": ieee_div(c("Total_Debt"), c("Total_Assets")),
        "Asset_Turnover": ieee_div(c("Revenue"), c("Total_Assets")),
        "Inventory_Turnover": ieee_div(c("Cost_of_Goods_Sold"), c("Inventory")),
        "ROA": ieee_div(c("Net_Income"), c("Total_Assets")),
        "ROE": ieee_div(c("Net_Income"), c("Total_Equity")),
    }


def _sentinel(x: Column, missing: float, pos: float, neg: float) -> Column:
    return (F.when(x.isNull() | F.isnan(x), F.lit(missing))
            .when(x == F.lit(float("inf")), F.lit(pos))
            .when(x == F.lit(float("-inf")), F.lit(neg)).otherwise(x))


def generic_altman_z(df: DataFrame) -> Column:
    """Z with missing -> 3.0, +inf -> 5.0, -inf -> -1.0; 3.0 throughout without the totals."""
    cols = set(df.columns)
    if "Total_Assets" not in cols or "Total_Liabilities" not in cols:
        return F.lit(3.0)
    ta, tl = nan_to_null(F.col("Total_Assets")), nan_to_null(F.col("Total_Liabilities"))
    ca = _fallback(cols, "Current_Assets", 0)
    cl = _fallback(cols, "Current_Liabilities", 0)
    te_half = nan_to_null(F.col("Total_Equity")) * F.lit(0.5) if "Total_Equity" in cols else F.lit(0.0)
    x1 = ieee_div(ca - cl, ta)
    x2 = ieee_div(_fallback(cols, "Retained_Earnings", te_half), ta)
    x3 = ieee_div(_fallback(cols, "EBIT", "Operating_Income", "Net_Income", 0), ta)
    x4 = ieee_div(_fallback(cols, "Market_Cap", "Total_Equity", 0), tl)
    x5 = ieee_div(_fallback(cols, "Revenue", "Sales", 0), ta)
    z = F.lit(1.2) * x1 + F.lit(1.4) * x2 + F.lit(3.3) * x3 + F.lit(0.6) * x4 + F.lit(1.0) * x5
    return _sentinel(z, 3.0, 5.0, -1.0)


def generic_beneish_m(df: DataFrame) -> Column:
    """Eight-term M with missing -> -1.5, +inf -> 2.0, -inf -> -3.0."""
    cols = set(df.columns)
    dso = (nan_to_null(F.col("Days_Sales_Outstanding")) / F.lit(45.0)) if "Days_Sales_Outstanding" in cols else F.lit(1.0)
    gpm = (F.lit(1.0) - nan_to_null(F.col("Gross_Profit_Margin"))) if "Gross_Profit_Margin" in cols else F.lit(0.65)
    dsri = _fallback(cols, "DSRI", dso)
    gmi = _fallback(cols, "GMI", gpm)
    aqi = _fallback(cols, "AQI", 1.0)
    sgi = F.lit(1.0) + _fallback(cols, "Revenue_Growth", 0.05)
    depi = _fallback(cols, "DEPI", 1.0)
    sgai = _fallback(cols, "SGAI", 1.0)
    tata = _fallback(cols, "Accruals_Ratio", 0.02)
    lvgi = _fallback(cols, "Debt_to_Equity", 1.0) / F.lit(1.0)
    m = (F.lit(-4.84) + F.lit(0.92) * dsri + F.lit(0.528) * gmi + F.lit(0.404) * aqi
         + F.lit(0.892) * sgi + F.lit(0.115) * depi - F.lit(0.172) * sgai
         + F.lit(4.679) * tata - F.lit(0.327) * lvgi)
    return _sentinel(m, -1.5, 2.0, -3.0)


def z_zone(z: Column) -> Column:
    return F.when(z < Z_DISTRESS, F.lit("distress")).when(z > Z_SAFE, F.lit("safe")).otherwise(F.lit("grey"))


def scorecard(df: DataFrame, keep: list[str]) -> DataFrame:
    """Ratios, both scores, the Altman zone and the Beneish flag per sheet."""
    ratios = generic_ratios(df)
    z = generic_altman_z(df)
    m = generic_beneish_m(df)
    out = df.select(*keep, *[ratios[c].alias(c) for c in RATIO_COLUMNS], z.alias("altman_z"), m.alias("beneish_m"))
    return out.withColumns({"z_zone": z_zone(F.col("altman_z")), "m_flag": F.col("beneish_m") > F.lit(M_CUTOFF)})


def zone_counts(card: DataFrame) -> DataFrame:
    return card.groupBy("z_zone", "m_flag").agg(
        F.count(F.lit(1)).alias("n_sheets"), F.count_distinct("company").alias("n_companies"))
