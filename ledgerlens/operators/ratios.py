"""The 29 derived ratio and score columns of a statement.

Every ratio divides by ``denominator + 1e-10`` so a zero total gives a huge
finite number rather than an error; the fraud rules rely on that. A ratio whose
input item occurs in no statement (the column is absent from the wide table) is
NULL throughout, and the Altman Z and Beneish M scores drop its term; a NULL
input value makes the ratio NULL. All groups are plain projections that fuse into
one stage; the only table-wide figure is the median of receivable days used by
the M-score, computed once and passed in as a literal.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import sqltext as sqlt
from ledgerlens.functions.numeric import null_double
from ledgerlens.functions.stats import exact_median, exact_medians
from ledgerlens.sources.schemas import DERIVED_COLUMNS

REV = "TotalOperatingRevenue"
TA = "TotalAssets"
TL = "TotalLiabilities"
TE = "TotalEquity"
CA = "TotalCurrentAssets"
CL = "TotalCurrentLiabilities"
NP = "NetProfit"
OCF = "NetOperatingCashFlow"
AR = "AccountsReceivable"
TNCA = "TotalNonCurrentAssets"

# Ratio name -> (input columns that must exist, formula as Spark SQL text).
# Formulas are text so that a wide statement table is planned with one parse
# per ratio rather than one driver call per sub-expression.
Formula = tuple[list[str], str]


def _q(name: str) -> str:
    return sqlt.ident(name)


def _eps(a: str, b: str) -> str:
    return sqlt.eps_div(a, b)


def _nn(x: str) -> str:
    return sqlt.nan_to_null(x)


PROFITABILITY: dict[str, Formula] = {
    "GrossProfitMargin": ([REV, "OperatingCost"], _eps(f"{_q(REV)} - {_q('OperatingCost')}", _q(REV))),
    "OperatingProfitMargin": ([REV, "OperatingProfit"], _eps(_q("OperatingProfit"), _q(REV))),
    "NetProfitMargin": ([REV, NP], _eps(_q(NP), _q(REV))),
    "ROA": ([TA, NP], _eps(_q(NP), _q(TA))),
    "ROE": ([TE, NP], _eps(_q(NP), _q(TE))),
}

LIQUIDITY: dict[str, Formula] = {
    "CurrentRatio": ([CA, CL], _eps(_q(CA), _q(CL))),
    # The only null fill: a statement without inventory counts as zero.
    "QuickRatio": ([CA, CL, "Inventory"], _eps(f"{_q(CA)} - coalesce({_q('Inventory')}, CAST(0.0 AS DOUBLE))", _q(CL))),
    "CashRatio": (["Cash", CL], _eps(_q("Cash"), _q(CL))),
}

LEVERAGE: dict[str, Formula] = {
    "DebtToEquity": ([TL, TE], _eps(_q(TL), _q(TE))),
    "DebtRatio": ([TL, TA], _eps(_q(TL), _q(TA))),
    "EquityRatio": ([TE, TA], _eps(_q(TE), _q(TA))),
}

EFFICIENCY: dict[str, Formula] = {
    "AssetTurnover": ([REV, TA], _eps(_q(REV), _q(TA))),
    "ReceivablesTurnover": ([REV, AR], _eps(_q(REV), _q(AR))),
    "InventoryTurnover": (["OperatingCost", "Inventory"], _eps(_q("OperatingCost"), _q("Inventory"))),
}

CASH_FLOW: dict[str, Formula] = {
    "OperatingCashFlowToDebt": ([OCF, TL], _eps(_q(OCF), _q(TL))),
    "CashFlowToNetProfit": ([OCF, NP], _eps(_q(OCF), f"abs({_q(NP)})")),
    "FreeCashFlow": ([OCF, "NetInvestingCashFlow"], _nn(f"{_q(OCF)} + {_q('NetInvestingCashFlow')}")),
}

ACCRUALS: dict[str, Formula] = {
    "AccrualsRatio": ([NP, OCF, TA], _eps(f"{_q(NP)} - {_q(OCF)}", _q(TA))),
}

ALTMAN_COMPONENTS: dict[str, Formula] = {
    "WorkingCapital": ([CA, CL, TA], _nn(f"{_q(CA)} - {_q(CL)}")),
    "WorkingCapitalToAssets": ([CA, CL, TA], _eps(_nn(f"{_q(CA)} - {_q(CL)}"), _q(TA))),
    "RetainedEarningsToAssets": (["UndistributedProfit", TA], _eps(_q("UndistributedProfit"), _q(TA))),
    "EBITToAssets": (["OperatingProfit", TA], _eps(_q("OperatingProfit"), _q(TA))),
    "EquityToLiabilities": ([TE, TL], _eps(_q(TE), _q(TL))),
    "SalesToAssets": ([REV, TA], _eps(_q(REV), _q(TA))),
}

BENEISH_COMPONENTS: dict[str, Formula] = {
    "DaysSalesReceivables": ([AR, REV], _eps(_q(AR), f"{_q(REV)} / CAST(365.0 AS DOUBLE)")),
    "AssetQualityIndex": ([CA, "TotalNonCurrentAssets", TA],
                          _nn("CAST(1.0 AS DOUBLE) - " + _eps(f"{_q(CA)} + {_q(TNCA)}", _q(TA)))),
    "LeverageIndex": ([TL, TA], _eps(_q(TL), _q(TA))),
}

GROUPS: dict[str, dict[str, Formula]] = {
    "profitability": PROFITABILITY,
    "liquidity": LIQUIDITY,
    "leverage": LEVERAGE,
    "efficiency": EFFICIENCY,
    "cash_flow": CASH_FLOW,
    "accruals": ACCRUALS,
    "altman_components": ALTMAN_COMPONENTS,
    "beneish_components": BENEISH_COMPONENTS,
}

# Altman Z weights, in the order the terms are added.
ALTMAN_WEIGHTS = [
    ("WorkingCapitalToAssets", 1.2),
    ("RetainedEarningsToAssets", 1.4),
    ("EBITToAssets", 3.3),
    ("EquityToLiabilities", 0.6),
    ("SalesToAssets", 1.0),
]

BENEISH_INTERCEPT = -4.84


def _present(df: DataFrame) -> set[str]:
    return set(df.columns)


def ratio_exprs(present: set[str]) -> tuple[dict[str, Column], set[str]]:
    """The 27 plain ratio expressions (NULL where an input column is absent)."""
    exprs: dict[str, Column] = {}
    computed: set[str] = set()
    for group in GROUPS.values():
        for name, (inputs, formula) in group.items():
            if all(i in present for i in inputs):
                exprs[name] = F.expr(formula)
                computed.add(name)
            else:
                exprs[name] = null_double()
    return exprs, computed


def add_ratios(df: DataFrame) -> tuple[DataFrame, set[str]]:
    """Add the 27 plain ratios (all but the two scores) in one projection."""
    present = _present(df)
    exprs, computed = ratio_exprs(present)
    return df.select("*", *[e.alias(n) for n, e in exprs.items()]), computed


def altman_z_expr(computed: set[str]) -> Column:
    """Weighted sum of the available components, added left to right."""
    terms = [f"{sqlt.double(w)} * {_q(name)}" for name, w in ALTMAN_WEIGHTS if name in computed]
    if not terms:
        return null_double()
    return F.expr(_nn(" + ".join(terms)))


def beneish_terms(computed: set[str], dsr_median: float | None) -> list[str]:
    """The M-score terms whose inputs exist, as SQL text with their sign."""
    med = "CAST(NULL AS DOUBLE)" if dsr_median is None else sqlt.double(dsr_median)
    terms: list[str] = []
    if "DaysSalesReceivables" in computed:
        terms.append(f" + {sqlt.double(0.92)} * {sqlt.ieee_div(_q('DaysSalesReceivables'), med)}")
    if "GrossProfitMargin" in computed:
        terms.append(f" + {sqlt.double(0.528)} * (CAST(1.0 AS DOUBLE) - {_q('GrossProfitMargin')})")
    if "AssetQualityIndex" in computed:
        terms.append(f" + {sqlt.double(0.404)} * {_q('AssetQualityIndex')}")
    if "SalesToAssets" in computed:
        terms.append(f" + {sqlt.double(0.892)} * {_q('SalesToAssets')}")
    if "AccrualsRatio" in computed:
        terms.append(f" + {sqlt.double(4.679)} * abs({_q('AccrualsRatio')})")
    if "LeverageIndex" in computed:
        terms.append(f" - {sqlt.double(0.327)} * {_q('LeverageIndex')}")
    return terms


def beneish_m_expr(computed: set[str], dsr_median: float | None) -> Column:
    """-4.84 plus the available terms, added left to right; NULL if a term is NULL."""
    return F.expr(_nn(sqlt.double(BENEISH_INTERCEPT) + "".join(beneish_terms(computed, dsr_median))))


def dsr_median_of(df: DataFrame) -> float | None:
    """Exact table-wide median of receivable days (NULL when none)."""
    return exact_median(df, "DaysSalesReceivables")


def table_medians(with_ratios: DataFrame, computed: set[str]) -> tuple[float | None, float | None]:
    """Receivable-days and revenue medians over all statements, in shared passes."""
    cols = {}
    if "DaysSalesReceivables" in computed:
        cols["dsr"] = F.col("DaysSalesReceivables")
    if REV in with_ratios.columns:
        cols["rev"] = F.col(REV)
    if not cols:
        return None, None
    med = exact_medians(with_ratios, cols)
    return med.get("dsr"), med.get("rev")


def add_scores(df: DataFrame, computed: set[str], dsr_median: float | None) -> DataFrame:
    """AltmanZScore and BeneishMScore on a frame that has the 27 plain ratios."""
    return df.select("*", altman_z_expr(computed).alias("AltmanZScore"),
                     beneish_m_expr(computed, dsr_median).alias("BeneishMScore"))


def score_computed(computed: set[str]) -> set[str]:
    out = set(computed)
    if any(name in computed for name, _ in ALTMAN_WEIGHTS):
        out.add("AltmanZScore")
    out.add("BeneishMScore")
    return out


def financial_ratios(statements: DataFrame, dsr_median: float | None | str = "compute",
                     keep_items: bool = True) -> tuple[DataFrame, set[str], float | None]:
    """Add the 29 derived columns in their fixed order.

    Returns the frame, the set of derived columns that were computable, and the
    receivable-days median used by the M-score. Pass ``dsr_median`` to score
    with a fitted median instead of the table's own (e.g. a filtered subset).
    """
    item_cols = [c for c in statements.columns]
    df, computed = add_ratios(statements)
    df = df.withColumn("AltmanZScore", altman_z_expr(computed))
    if any(name in computed for name, _ in ALTMAN_WEIGHTS):
        computed.add("AltmanZScore")
    if dsr_median == "compute":
        dsr_median = dsr_median_of(df) if "DaysSalesReceivables" in computed else None
    df = df.withColumn("BeneishMScore", beneish_m_expr(computed, dsr_median))
    computed.add("BeneishMScore")
    base = item_cols if keep_items else ["company", "period"]
    return df.select(*base, *DERIVED_COLUMNS), computed, dsr_median
