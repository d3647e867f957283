"""Independent SQL (DuckDB dialect) stating what the statement and label jobs return.

Each constant is a complete query over views named like the input tables
(``line_items``, ``metric_sheets``, ...). The test suite runs them in DuckDB and
compares with the Spark jobs. They restate the definitions independently: plain
SQL, double constants written as doubles, the same order of additions.
"""

from __future__ import annotations

from ledgerlens.functions.items import ITEM_NAMES


def _d(x: float) -> str:
    return f"({x!r}::DOUBLE)"


def _nn(x: str) -> str:
    """NaN to NULL."""
    return f"(CASE WHEN isnan({x}) THEN NULL ELSE {x} END)"


def sdiv(a: str, b: str) -> str:
    """IEEE division: x/0 is signed infinity, 0/0 and inf/inf NULL."""
    q = (f"(CASE WHEN ({a}) IS NULL OR ({b}) IS NULL THEN NULL WHEN ({b}) = 0 THEN "
         f"(CASE WHEN ({a}) > 0 THEN 'inf'::DOUBLE WHEN ({a}) < 0 THEN '-inf'::DOUBLE END) "
         f"ELSE ({a}) / ({b}) END)")
    return _nn(q)


def edv(a: str, b: str) -> str:
    return sdiv(a, f"({b}) + 1e-10")


# The 16 items the formulas read, by item key.
_USED = {name: key for key, name in ITEM_NAMES.items() if name in {
    "Cash", "AccountsReceivable", "Inventory", "TotalCurrentAssets", "TotalNonCurrentAssets",
    "TotalAssets", "TotalCurrentLiabilities", "TotalLiabilities", "UndistributedProfit",
    "TotalEquity", "NetOperatingCashFlow", "NetInvestingCashFlow", "TotalOperatingRevenue",
    "OperatingCost", "OperatingProfit", "NetProfit"}}

_PIVOT = ",\n    ".join(
    f"max(amount) FILTER (WHERE item_key = '{key}') AS {name}" for name, key in sorted(_USED.items())
)

CELLS_CTE = """
li AS (
  SELECT record_no, company, period, report, sortid,
         CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, loaded_at
  FROM line_items
),
cells AS (
  SELECT company, period, report || '_' || CAST(sortid AS VARCHAR) AS item_key,
         arg_min(amount, record_no) AS amount
  FROM li
  WHERE company IS NOT NULL AND period IS NOT NULL AND report IS NOT NULL AND amount IS NOT NULL
  GROUP BY company, period, report || '_' || CAST(sortid AS VARCHAR)
)"""

REV, TA, TL, TE = "TotalOperatingRevenue", "TotalAssets", "TotalLiabilities", "TotalEquity"
CA, CL, NP, OCF, AR = ("TotalCurrentAssets", "TotalCurrentLiabilities", "NetProfit",
                       "NetOperatingCashFlow", "AccountsReceivable")

_RATIOS = [
    ("GrossProfitMargin", edv(f"{REV} - OperatingCost", REV)),
    ("OperatingProfitMargin", edv("OperatingProfit", REV)),
    ("NetProfitMargin", edv(NP, REV)),
    ("ROA", edv(NP, TA)),
    ("ROE", edv(NP, TE)),
    ("CurrentRatio", edv(CA, CL)),
    ("QuickRatio", edv(f"{CA} - coalesce(Inventory, 0.0::DOUBLE)", CL)),
    ("CashRatio", edv("Cash", CL)),
    ("DebtToEquity", edv(TL, TE)),
    ("DebtRatio", edv(TL, TA)),
    ("EquityRatio", edv(TE, TA)),
    ("AssetTurnover", edv(REV, TA)),
    ("ReceivablesTurnover", edv(REV, AR)),
    ("InventoryTurnover", edv("OperatingCost", "Inventory")),
    ("OperatingCashFlowToDebt", edv(OCF, TL)),
    ("CashFlowToNetProfit", edv(OCF, f"abs({NP})")),
    ("FreeCashFlow", _nn(f"{OCF} + NetInvestingCashFlow")),
    ("AccrualsRatio", edv(f"{NP} - {OCF}", TA)),
    ("WorkingCapital", _nn(f"{CA} - {CL}")),
    ("WorkingCapitalToAssets", edv(_nn(f"{CA} - {CL}"), TA)),
    ("RetainedEarningsToAssets", edv("UndistributedProfit", TA)),
    ("EBITToAssets", edv("OperatingProfit", TA)),
    ("EquityToLiabilities", edv(TE, TL)),
    ("SalesToAssets", edv(REV, TA)),
    ("DaysSalesReceivables", edv(AR, f"{REV} / 365.0::DOUBLE")),
    ("AssetQualityIndex", _nn(f"1.0::DOUBLE - {edv(f'{CA} + TotalNonCurrentAssets', TA)}")),
    ("LeverageIndex", edv(TL, TA)),
]

_Z = _nn(" + ".join(f"{_d(w)} * {c}" for c, w in [
    ("WorkingCapitalToAssets", 1.2), ("RetainedEarningsToAssets", 1.4), ("EBITToAssets", 3.3),
    ("EquityToLiabilities", 0.6), ("SalesToAssets", 1.0)]))

_M = _nn(
    f"{_d(-4.84)} + {_d(0.92)} * {sdiv('DaysSalesReceivables', '(SELECT dsr_median FROM med)')}"
    f" + {_d(0.528)} * (1.0::DOUBLE - GrossProfitMargin) + {_d(0.404)} * AssetQualityIndex"
    f" + {_d(0.892)} * SalesToAssets + {_d(4.679)} * abs(AccrualsRatio) - {_d(0.327)} * LeverageIndex"
)

DERIVED = [n for n, _ in _RATIOS[:24]] + ["AltmanZScore"] + [n for n, _ in _RATIOS[24:]] + ["BeneishMScore"]

_RULES = [
    (1, 0.30, "AltmanZScore < 1.8"), (2, 0.20, "AltmanZScore < 1.0"),
    (3, 0.25, "BeneishMScore > -2.22"), (4, 0.15, "BeneishMScore > 0"),
    (5, 0.15, "AccrualsRatio > 0.1"), (6, 0.10, "AccrualsRatio > 0.2"),
    (7, 0.20, f"{OCF} < 0 AND {NP} > 0"),
    (8, 0.10, f"{REV} > (SELECT rev_median FROM med) AND {OCF} < 0"),
    (9, 0.15, "DebtRatio > 0.8"), (10, 0.10, "DebtRatio > 0.9"),
    (11, 0.30, f"{TE} < 0"),
    (12, 0.10, "NetProfitMargin > 0.5"), (13, 0.15, "NetProfitMargin < -0.3"),
    (14, 0.15, f"{edv(AR, f'abs({REV})')} > 0.5"), (15, 0.10, f"{edv(AR, f'abs({REV})')} > 1.0"),
]

RULE_HITS = [(r, w, f"coalesce({cond}, false)") for r, w, cond in _RULES]

_RULE_SUM = "0.0::DOUBLE" + "".join(f" + (CASE WHEN {hit} THEN {_d(w)} ELSE 0.0::DOUBLE END)" for _, w, hit in RULE_HITS)
_N_RULES = " + ".join(f"(CASE WHEN {hit} THEN 1 ELSE 0 END)" for _, _, hit in RULE_HITS)

STATEMENTS_CTE = CELLS_CTE + f""",
st AS (
  SELECT company, period,
    {_PIVOT}
  FROM cells GROUP BY company, period
),
r1 AS (
  SELECT *, {", ".join(f"{e} AS {n}" for n, e in _RATIOS)}
  FROM st
),
med AS (
  SELECT median(DaysSalesReceivables) AS dsr_median, median({REV}) AS rev_median FROM r1
),
r2 AS (
  SELECT *, {_Z} AS AltmanZScore, {_M} AS BeneishMScore FROM r1
),
rs AS (
  SELECT *, CAST({_RULE_SUM} AS DOUBLE) AS rule_sum, CAST({_N_RULES} AS INTEGER) AS n_rules FROM r2
),
sc AS (
  SELECT *, least(greatest(rule_sum / 1.5::DOUBLE, 0.0::DOUBLE), 1.0::DOUBLE) AS score FROM rs
),
labelled AS (
  SELECT *, CAST(score > 0.5 AS INTEGER) AS Fraud,
    least(greatest(score + (-0.1::DOUBLE + 0.2::DOUBLE
      * CAST(('0x' || substr(md5('42|' || company || '|' || period), 1, 8))::UBIGINT AS DOUBLE)
      / 4294967295.0::DOUBLE), 0.0::DOUBLE), 1.0::DOUBLE) AS FraudProbability
  FROM sc
)"""


def with_statements(select: str) -> str:
    return "WITH " + STATEMENTS_CTE.strip() + "\n" + select


LABEL_STATEMENTS_SQL = with_statements(
    "SELECT company, period, AltmanZScore, BeneishMScore, score, FraudProbability, Fraud FROM labelled")

FINANCIAL_RATIOS_SQL = with_statements(
    f"SELECT company, period, {', '.join(DERIVED)} FROM r2")


def ratio_group_sql(columns: list[str]) -> str:
    return with_statements(f"SELECT company, period, {', '.join(columns)} FROM r2")


BENEISH_M_SQL = with_statements(
    "SELECT company, period, BeneishMScore, (SELECT dsr_median FROM med) AS dsr_median FROM r2")

RULE_SCORE_SQL = with_statements("SELECT company, period, rule_sum, n_rules FROM rs")

FRAUD_LABEL_SQL = with_statements("SELECT company, period, score, Fraud FROM labelled")

JITTERED_PROBABILITY_SQL = with_statements("SELECT company, period, FraudProbability FROM labelled")

RULE_HITS_SUMMARY_SQL = with_statements(
    "SELECT rule, weight, n_statements FROM (VALUES "
    + ", ".join(f"({r}, {_d(w)}, (SELECT count(*) FROM r2 WHERE {hit}))" for r, w, hit in RULE_HITS)
    + ") t(rule, weight, n_statements)")

READ_LINE_ITEMS_SQL = ("SELECT record_no, company, period, report, sortid, "
                       "CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount FROM line_items")

INGEST_LINE_ITEMS_SQL = """
SELECT DISTINCT record_no, company, period, report, sortid,
  CASE WHEN isnan(amount) THEN NULL ELSE amount END AS amount, loaded_at,
  CASE WHEN company IS NULL OR period IS NULL OR report IS NULL THEN 'null_key'
       WHEN amount IS NULL OR isnan(amount) THEN 'null_amount' ELSE 'ok' END AS reason
FROM line_items"""

ITEM_KEY_SQL = "SELECT record_no, report || '_' || CAST(sortid AS VARCHAR) AS item_key FROM line_items"

PIVOT_STATEMENTS_SQL = "WITH " + CELLS_CTE.strip() + "\nSELECT company, period, item_key, amount FROM cells"

_DICT_VALUES = ", ".join(f"('{k}', '{v}')" for k, v in ITEM_NAMES.items())

NAME_ITEMS_SQL = ("WITH " + CELLS_CTE.strip() + f""",
dict(item_key, item) AS (VALUES {_DICT_VALUES})
SELECT c.company, c.period, coalesce(d.item, c.item_key) AS item, c.amount
FROM cells c LEFT JOIN dict d ON c.item_key = d.item_key""")

ROWS_PER_COMPANY_SQL = ("WITH " + CELLS_CTE.strip() + """,
st AS (SELECT DISTINCT company, period FROM cells)
SELECT company, count(*) AS n_statements,
  CAST(row_number() OVER (ORDER BY count(*) DESC, company) AS INTEGER) AS rank
FROM st GROUP BY company""")

UNMAPPED_ITEMS_REPORT_SQL = ("WITH " + CELLS_CTE.strip() + f""",
dict(item_key, item) AS (VALUES {_DICT_VALUES}),
recs AS (
  SELECT DISTINCT record_no, company, period, report || '_' || CAST(sortid AS VARCHAR) AS item_key, amount
  FROM li WHERE company IS NOT NULL AND period IS NOT NULL AND report IS NOT NULL
)
SELECT item_key, count(*) AS n_records, count(amount) AS n_filled,
  count(DISTINCT (company, period)) AS n_statements
FROM recs WHERE item_key NOT IN (SELECT item_key FROM dict)
GROUP BY item_key""")

DUPLICATE_CELL_AUDIT_SQL = ("WITH " + CELLS_CTE.strip() + """,
recs AS (
  SELECT DISTINCT record_no, company, period, report || '_' || CAST(sortid AS VARCHAR) AS item_key,
    amount, loaded_at
  FROM li WHERE company IS NOT NULL AND period IS NOT NULL AND report IS NOT NULL
)
SELECT company, period, item_key, count(*) AS n_records, count(amount) AS n_filled,
  count(DISTINCT amount) AS n_amounts,
  arg_min(amount, record_no) FILTER (WHERE amount IS NOT NULL) AS first_amount,
  arg_max(amount, record_no) FILTER (WHERE amount IS NOT NULL) AS last_amount,
  max(loaded_at) AS last_loaded_at
FROM recs GROUP BY company, period, item_key HAVING count(*) > 1""")


# --- statements with labels: profiles, evaluation, bands ------------------------

_LAB = "labelled"
_YP = f"SELECT Fraud AS y, FraudProbability AS p, CAST(FraudProbability > 0.5 AS INTEGER) AS yhat FROM {_LAB}"

_COUNTS = f"""counts AS (
  SELECT count(*) FILTER (WHERE y = 1 AND yhat = 1) AS tp, count(*) FILTER (WHERE y = 0 AND yhat = 1) AS fp,
         count(*) FILTER (WHERE y = 1 AND yhat = 0) AS fn, count(*) FILTER (WHERE y = 0 AND yhat = 0) AS tn
  FROM ({_YP}) s WHERE y IS NOT NULL AND p IS NOT NULL
)"""


def _ratio(num: str, den: str) -> str:
    return f"(CASE WHEN ({den}) = 0 THEN 0.0::DOUBLE ELSE CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END)"


_PREC = _ratio("tp", "tp + fp")
_REC = _ratio("tp", "tp + fn")
_METRICS = f"""metrics AS (
  SELECT {_ratio("tp + tn", "tp + fp + fn + tn")} AS accuracy, {_PREC} AS precision, {_REC} AS recall,
    {_ratio(f"2.0::DOUBLE * {_PREC} * {_REC}", f"{_PREC} + {_REC}")} AS f1_score,
    {_ratio("CAST(tp AS DOUBLE) * tn - CAST(fp AS DOUBLE) * fn",
            "sqrt(CAST(tp + fp AS DOUBLE) * (tp + fn) * (tn + fp) * (tn + fn))")} AS mcc
  FROM counts
)"""

_GROUPS = f"""g AS (
  SELECT p, count(*) FILTER (WHERE y = 1) AS pos, count(*) FILTER (WHERE y = 0) AS neg
  FROM ({_YP}) s WHERE y IS NOT NULL AND p IS NOT NULL GROUP BY p
),
cum AS (
  SELECT p, pos, neg, sum(pos) OVER (ORDER BY p DESC) AS tp, sum(neg) OVER (ORDER BY p DESC) AS fp FROM g
),
tot AS (SELECT sum(pos) AS n_pos, sum(neg) AS n_neg FROM g)"""

_AUC = ("(SELECT CASE WHEN max(n_pos) > 0 AND max(n_neg) > 0 THEN sum(neg * ((tp - pos) + pos / 2.0::DOUBLE)) "
        "/ (CAST(max(n_pos) AS DOUBLE) * max(n_neg)) END FROM cum, tot)")
_AP = ("(SELECT CASE WHEN max(n_pos) > 0 THEN sum((CAST(pos AS DOUBLE) / n_pos) * (CAST(tp AS DOUBLE) / (tp + fp))) "
       "END FROM cum, tot)")


def _with_labels(body: str) -> str:
    return "WITH " + STATEMENTS_CTE.strip() + ",\n" + body


CONFUSION_MATRIX_SQL = _with_labels(_COUNTS + """
SELECT * FROM (
  SELECT 1 AS actual, 1 AS predicted, tp AS n FROM counts UNION ALL
  SELECT 0, 1, fp FROM counts UNION ALL SELECT 1, 0, fn FROM counts UNION ALL SELECT 0, 0, tn FROM counts)""")

CLASSIFICATION_METRICS_SQL = _with_labels(_COUNTS + ",\n" + _METRICS + "\nSELECT * FROM metrics")

ROC_AUC_SQL = _with_labels(_GROUPS + f"\nSELECT {_AUC} AS roc_auc")

AVERAGE_PRECISION_SQL = _with_labels(_GROUPS + f"\nSELECT {_AP} AS pr_auc")

ROC_CURVE_SQL = _with_labels(_GROUPS + """
SELECT 'inf'::DOUBLE AS threshold, CASE WHEN n_pos > 0 AND n_neg > 0 THEN 0.0::DOUBLE END AS fpr,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN 0.0::DOUBLE END AS tpr FROM tot
UNION ALL
SELECT p, CASE WHEN n_pos > 0 AND n_neg > 0 THEN CAST(fp AS DOUBLE) / n_neg END,
       CASE WHEN n_pos > 0 AND n_neg > 0 THEN CAST(tp AS DOUBLE) / n_pos END
FROM cum, tot""")

EVALUATE_RULE_PROBABILITY_SQL = _with_labels(_COUNTS + ",\n" + _METRICS + ",\n" + _GROUPS + f"""
SELECT * FROM (
  SELECT 'accuracy' AS metric, accuracy AS value FROM metrics UNION ALL
  SELECT 'precision', precision FROM metrics UNION ALL SELECT 'recall', recall FROM metrics UNION ALL
  SELECT 'f1_score', f1_score FROM metrics UNION ALL SELECT 'mcc', mcc FROM metrics UNION ALL
  SELECT 'roc_auc', {_AUC} UNION ALL SELECT 'pr_auc', {_AP})""")

_P0 = _ratio("tn", "tn + fn")
_R0 = _ratio("tn", "tn + fp")
_F0 = _ratio(f"2.0::DOUBLE * {_P0} * {_R0}", f"{_P0} + {_R0}")
_F1 = _ratio(f"2.0::DOUBLE * {_PREC} * {_REC}", f"{_PREC} + {_REC}")
CLASSIFICATION_REPORT_SQL = _with_labels(_COUNTS + f"""
SELECT * FROM (
  SELECT '0' AS label, {_P0} AS precision, {_R0} AS recall, {_F0} AS f1_score, tn + fp AS support FROM counts
  UNION ALL SELECT '1', {_PREC}, {_REC}, {_F1}, tp + fn FROM counts
  UNION ALL SELECT 'accuracy', NULL, NULL, {_ratio("tp + tn", "tp + fp + fn + tn")}, tp + fp + fn + tn FROM counts
  UNION ALL SELECT 'macro avg', ({_P0} + {_PREC}) / 2, ({_R0} + {_REC}) / 2, ({_F0} + {_F1}) / 2,
    tp + fp + fn + tn FROM counts
  UNION ALL SELECT 'weighted avg',
    {_ratio(f"{_P0} * (tn + fp) + {_PREC} * (tp + fn)", "tp + fp + fn + tn")},
    {_ratio(f"{_R0} * (tn + fp) + {_REC} * (tp + fn)", "tp + fp + fn + tn")},
    {_ratio(f"{_F0} * (tn + fp) + {_F1} * (tp + fn)", "tp + fp + fn + tn")}, tp + fp + fn + tn FROM counts)""")

PREDICTION_SUMMARY_SQL = _with_labels(
    "SELECT count(*) AS n_rows, count(*) FILTER (WHERE FraudProbability > 0.5) AS n_predicted_fraud, "
    "avg(FraudProbability) AS mean_probability FROM labelled")

PROBABILITY_HISTOGRAM_SQL = _with_labels("""b AS (SELECT * FROM range(1, 21) t(bin)),
h AS (SELECT least(floor(FraudProbability * 20.0::DOUBLE), 19) + 1 AS bin, count(*) AS n FROM labelled
      WHERE FraudProbability IS NOT NULL GROUP BY 1)
SELECT CAST(b.bin AS INTEGER) AS bin, (b.bin - 1) / 20.0::DOUBLE AS bin_lo, b.bin / 20.0::DOUBLE AS bin_hi,
  coalesce(h.n, 0) AS n FROM b LEFT JOIN h ON b.bin = h.bin""")

RISK_BANDS_SQL = _with_labels("""SELECT company, period,
  CASE WHEN FraudProbability IS NULL THEN NULL WHEN FraudProbability > 0.5 THEN 'Fraud' ELSE 'Non-Fraud' END AS Prediction,
  CASE WHEN FraudProbability IS NULL THEN NULL WHEN FraudProbability > 0.7 THEN 'High'
       WHEN FraudProbability > 0.5 THEN 'Medium-High' WHEN FraudProbability > 0.3 THEN 'Low-Medium' ELSE 'Low' END
    AS Risk_Level
FROM labelled""")

COMPANY_RISK_SUMMARY_SQL = _with_labels("""per AS (
  SELECT company, count(*) AS n_statements, count(*) FILTER (WHERE Fraud = 1) AS n_flagged,
    avg(score) AS mean_score, max(score) AS max_score FROM labelled GROUP BY company)
SELECT company, CAST(row_number() OVER (ORDER BY n_statements DESC, company) AS INTEGER) AS rank, n_statements,
  n_flagged, CAST(n_flagged AS DOUBLE) / n_statements AS flag_rate, mean_score, max_score FROM per""")

DATASET_OVERVIEW_SQL = _with_labels("""SELECT count(*) AS n_rows,
  (SELECT count(DISTINCT item_key) FROM cells) + 29 AS n_columns, count(DISTINCT company) AS n_companies,
  CAST(sum(Fraud) AS BIGINT) AS n_fraud, CAST(sum(Fraud) AS DOUBLE) / count(*) AS fraud_rate FROM labelled""")

CLASS_WEIGHTS_SQL = _with_labels("""c AS (SELECT Fraud, count(*) AS n FROM labelled GROUP BY Fraud)
SELECT Fraud, n, CASE WHEN Fraud = 1 THEN least((SELECT CAST(n AS DOUBLE) FROM c WHERE Fraud = 0) / n, 5.0::DOUBLE)
  ELSE 1.0::DOUBLE END AS weight FROM c""")

_INDICATORS = ["ROA", "ROE", "CurrentRatio", "DebtToEquity", "GrossProfitMargin", "NetProfitMargin",
               "AltmanZScore", "BeneishMScore", "AccrualsRatio"]

_IND_LONG = " UNION ALL ".join(
    f"SELECT company, period, Fraud, '{i}' AS indicator, {i} AS x FROM labelled" for i in _INDICATORS)

INDICATOR_HISTOGRAMS_SQL = _with_labels(f"""long AS (
  SELECT * FROM ({_IND_LONG}) WHERE x IS NOT NULL AND NOT isnan(x) AND NOT isinf(x)),
rng AS (SELECT indicator, min(x) AS lo, max(x) AS hi FROM long GROUP BY indicator),
binned AS (
  SELECT l.indicator, l.Fraud, CASE WHEN r.hi = r.lo THEN 1
    ELSE CAST(least(floor((l.x - r.lo) / ((r.hi - r.lo) / 20.0::DOUBLE)), 19) AS INTEGER) + 1 END AS bin
  FROM long l JOIN rng r USING (indicator)),
counts AS (SELECT indicator, Fraud, bin, count(*) AS n FROM binned GROUP BY ALL),
grid AS (SELECT indicator, f.Fraud, b.bin, lo, hi FROM rng, (VALUES (0), (1)) f(Fraud), range(1, 21) b(bin))
SELECT g.indicator, CAST(g.Fraud AS INTEGER) AS Fraud, CAST(g.bin AS INTEGER) AS bin,
  lo + (g.bin - 1) * ((hi - lo) / 20.0::DOUBLE) AS bin_lo, lo + g.bin * ((hi - lo) / 20.0::DOUBLE) AS bin_hi,
  coalesce(c.n, 0) AS n
FROM grid g LEFT JOIN counts c ON g.indicator = c.indicator AND g.Fraud = c.Fraud AND g.bin = c.bin""")

_Z_COLS = ["AltmanZScore", "BeneishMScore", "AccrualsRatio", "DebtRatio"]
ZSCORE_ANOMALIES_SQL = _with_labels(
    "st2 AS (SELECT " + ", ".join(f"avg({c}) AS m_{c}, stddev_samp({c}) AS s_{c}" for c in _Z_COLS)
    + " FROM labelled)\nSELECT company, period, " + ", ".join(
        f"coalesce(CASE WHEN s_{c} > 0 THEN abs(({c} - m_{c}) / s_{c}) > 3.0 END, false) AS {c}_anomaly"
        for c in _Z_COLS) + " FROM labelled, st2")

RATIO_ANOMALY_FLAGS_SQL = _with_labels(f"""long AS (SELECT * FROM ({_IND_LONG}) WHERE x IS NOT NULL),
st2 AS (SELECT indicator, avg(x) AS m, stddev_samp(x) AS s FROM long GROUP BY indicator),
z AS (SELECT company, period, indicator, x AS value, CASE WHEN s > 0 THEN (x - m) / s END AS zscore
      FROM long JOIN st2 USING (indicator))
SELECT * FROM z WHERE abs(zscore) > 3.0""")


# --- generic metric sheets --------------------------------------------------------

def _g(c: str) -> str:
    return f"(CASE WHEN isnan({c}) THEN NULL ELSE {c} END)"


_GENERIC = [
    ("Gross_Margin", sdiv(_g("Gross_Profit"), _g("Revenue"))),
    ("Operating_Margin", sdiv(_g("Operating_Income"), _g("Revenue"))),
    ("Net_Margin", sdiv(_g("Net_Income"), _g("Revenue"))),
    ("Current_Ratio", sdiv(_g("Current_Assets"), _g("Current_Liabilities"))),
    ("Quick_Ratio", sdiv(_nn(f"{_g('Current_Assets')} - {_g('Inventory')}"), _g("Current_Liabilities"))),
    ("Debt_to_Equity", sdiv(_g("Total_Liabilities"), _g("Total_Equity"))),
    ("Debt_Ratio", sdiv(_g("Total_Debt"), _g("Total_Assets"))),
    ("Asset_Turnover", sdiv(_g("Revenue"), _g("Total_Assets"))),
    ("Inventory_Turnover", sdiv(_g("Cost_of_Goods_Sold"), _g("Inventory"))),
    ("ROA", sdiv(_g("Net_Income"), _g("Total_Assets"))),
    ("ROE", sdiv(_g("Net_Income"), _g("Total_Equity"))),
]

_ZRAW = (f"{_d(1.2)} * {sdiv(_nn(_g('Current_Assets') + ' - ' + _g('Current_Liabilities')), _g('Total_Assets'))}"
         f" + {_d(1.4)} * {sdiv(_g('Retained_Earnings'), _g('Total_Assets'))}"
         f" + {_d(3.3)} * {sdiv(_g('EBIT'), _g('Total_Assets'))}"
         f" + {_d(0.6)} * {sdiv(_g('Market_Cap'), _g('Total_Liabilities'))}"
         f" + {_d(1.0)} * {sdiv(_g('Revenue'), _g('Total_Assets'))}")
_MRAW = (f"{_d(-4.84)} + {_d(0.92)} * {_g('DSRI')} + {_d(0.528)} * {_g('GMI')} + {_d(0.404)} * {_g('AQI')}"
         f" + {_d(0.892)} * (1.0::DOUBLE + {_g('Revenue_Growth')}) + {_d(0.115)} * {_g('DEPI')}"
         f" - {_d(0.172)} * {_g('SGAI')} + {_d(4.679)} * {_g('Accruals_Ratio')} - {_d(0.327)} * {_g('Debt_to_Equity')}")


def _sentinel(x: str, missing: float, pos: float, neg: float) -> str:
    return (f"(CASE WHEN ({x}) IS NULL OR isnan({x}) THEN {_d(missing)} WHEN ({x}) = 'inf'::DOUBLE THEN {_d(pos)} "
            f"WHEN ({x}) = '-inf'::DOUBLE THEN {_d(neg)} ELSE ({x}) END)")


_ZS = _sentinel(_ZRAW, 3.0, 5.0, -1.0)
_MS = _sentinel(_MRAW, -1.5, 2.0, -3.0)

GENERIC_RATIOS_SQL = "SELECT sheet_id, " + ", ".join(f"{e} AS {n}" for n, e in _GENERIC) + " FROM metric_sheets"
GENERIC_ALTMAN_Z_SQL = f"SELECT sheet_id, {_ZS} AS altman_z FROM metric_sheets"
GENERIC_BENEISH_M_SQL = f"SELECT sheet_id, {_MS} AS beneish_m FROM metric_sheets"
_CARD = (f"card AS (SELECT sheet_id, company, " + ", ".join(f"{e} AS {n}" for n, e in _GENERIC)
         + f", {_ZS} AS altman_z, {_MS} AS beneish_m FROM metric_sheets)")
GENERIC_SCORECARD_SQL = (f"WITH {_CARD}\nSELECT sheet_id, " + ", ".join(n for n, _ in _GENERIC)
                         + ", altman_z, beneish_m, CASE WHEN altman_z < 1.81 THEN 'distress' WHEN altman_z > 2.99 "
                           "THEN 'safe' ELSE 'grey' END AS z_zone, beneish_m > -2.22 AS m_flag FROM card")
GENERIC_ZONE_COUNTS_SQL = (f"WITH {_CARD}\nSELECT CASE WHEN altman_z < 1.81 THEN 'distress' WHEN altman_z > 2.99 "
                           "THEN 'safe' ELSE 'grey' END AS z_zone, beneish_m > -2.22 AS m_flag, count(*) AS n_sheets, "
                           "count(DISTINCT company) AS n_companies FROM card GROUP BY ALL")

_PAIRS = [("Net_Income", "Total_Assets"), ("Total_Liabilities", "Total_Equity"), ("Current_Assets", "Current_Liabilities")]
INTERACTIONS_SQL = ("SELECT sheet_id, " + ", ".join(f"{_g(a)} * {_g(b)} AS {a}_x_{b}" for a, b in _PAIRS) + ", "
                    + ", ".join(f"CASE WHEN {_g(b)} IS NULL THEN NULL WHEN {_g(b)} = 0 THEN 0.0::DOUBLE "
                                f"ELSE {_nn(_g(a) + ' / ' + _g(b))} END AS {a}_div_{b}" for a, b in _PAIRS)
                    + " FROM metric_sheets")

_REQ = ["ROA", "ROE", "GrossProfitMargin", "NetProfitMargin", "CurrentRatio", "QuickRatio", "DebtToEquity",
        "DebtRatio", "AltmanZScore", "BeneishMScore", "AccrualsRatio", "AssetTurnover", "OperatingCashFlowToDebt"]


def _fin(c: str) -> str:
    return f"(CASE WHEN isnan({c}) OR isinf({c}) THEN NULL ELSE {c} END)"


STANDARD_SCALE_SQL = (
    "WITH s AS (SELECT " + ", ".join(f"avg({_fin(c)}) AS m_{c}, stddev_pop({_fin(c)}) AS s_{c}" for c in _REQ)
    + " FROM scoring_requests)\nSELECT request_id, " + ", ".join(
        f"CASE WHEN {_fin(c)} IS NULL THEN NULL WHEN s_{c} = 0 THEN 0.0::DOUBLE ELSE ({_fin(c)} - m_{c}) / s_{c} END"
        f" AS {c}" for c in _REQ) + " FROM scoring_requests, s")

MINMAX_SCALE_SQL = (
    "WITH s AS (SELECT " + ", ".join(f"min({_fin(c)}) AS lo_{c}, max({_fin(c)}) AS hi_{c}" for c in _REQ)
    + " FROM scoring_requests)\nSELECT request_id, " + ", ".join(
        f"CASE WHEN {_fin(c)} IS NULL THEN NULL WHEN hi_{c} = lo_{c} THEN 0.0::DOUBLE "
        f"ELSE ({_fin(c)} - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}" for c in _REQ) + " FROM scoring_requests, s")

_SHEET_NUM = ["Revenue", "Sales", "Gross_Profit", "Cost_of_Goods_Sold", "Operating_Income", "EBIT", "Net_Income",
              "Current_Assets", "Current_Liabilities", "Inventory", "Total_Assets", "Total_Liabilities",
              "Total_Equity", "Total_Debt", "Retained_Earnings", "Market_Cap", "DSRI", "Days_Sales_Outstanding",
              "GMI", "Gross_Profit_Margin", "AQI", "Revenue_Growth", "DEPI", "SGAI", "Accruals_Ratio",
              "Debt_to_Equity"]
IMPUTE_SQL = (
    "WITH m AS (SELECT " + ", ".join(f"median({_g(c)}) AS m_{c}" for c in _SHEET_NUM) + " FROM metric_sheets)\n"
    "SELECT sheet_id, company, period, currency, prepared_at, "
    + ", ".join(f"coalesce({_g(c)}, m_{c}) AS {c}" for c in _SHEET_NUM) + " FROM metric_sheets, m")
