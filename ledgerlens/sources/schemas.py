"""Declared schemas of the four input tables. Inputs are never schema-inferred."""

from __future__ import annotations

from pyspark.sql import types as T

LINE_ITEMS = T.StructType([
    T.StructField("record_no", T.LongType(), False),
    T.StructField("company", T.StringType(), True),
    T.StructField("period", T.StringType(), True),
    T.StructField("report", T.StringType(), True),
    T.StructField("sortid", T.IntegerType(), False),
    T.StructField("amount", T.DoubleType(), True),
    T.StructField("loaded_at", T.TimestampType(), False),
    T.StructField("memo", T.StringType(), True),
])

# Raw statement items carried by an uploaded feature table, in table order.
UPLOAD_ITEMS = [
    "TotalAssets", "TotalLiabilities", "TotalEquity", "TotalCurrentAssets",
    "TotalCurrentLiabilities", "Cash", "AccountsReceivable", "Inventory",
    "TotalOperatingRevenue", "OperatingCost", "OperatingProfit", "NetProfit",
    "NetOperatingCashFlow",
]

# The 29 derived ratio and score columns, in their fixed output order.
DERIVED_COLUMNS = [
    "GrossProfitMargin", "OperatingProfitMargin", "NetProfitMargin", "ROA", "ROE",
    "CurrentRatio", "QuickRatio", "CashRatio", "DebtToEquity", "DebtRatio",
    "EquityRatio", "AssetTurnover", "ReceivablesTurnover", "InventoryTurnover",
    "OperatingCashFlowToDebt", "CashFlowToNetProfit", "FreeCashFlow", "AccrualsRatio",
    "WorkingCapital", "WorkingCapitalToAssets", "RetainedEarningsToAssets",
    "EBITToAssets", "EquityToLiabilities", "SalesToAssets", "AltmanZScore",
    "DaysSalesReceivables", "AssetQualityIndex", "LeverageIndex", "BeneishMScore",
]

FEATURE_UPLOADS = T.StructType(
    [
        T.StructField("upload_row", T.LongType(), False),
        T.StructField("company", T.StringType(), True),
        T.StructField("period", T.StringType(), True),
        T.StructField("upload_file", T.StringType(), False),
        T.StructField("uploaded_at", T.TimestampType(), False),
        T.StructField("sector", T.StringType(), True),
        T.StructField("analyst_note", T.StringType(), True),
    ]
    + [T.StructField(c, T.DoubleType(), True) for c in UPLOAD_ITEMS + DERIVED_COLUMNS]
    + [T.StructField("Fraud", T.IntegerType(), True)]
)

# The 13 features a scoring request carries, in table order.
REQUEST_FEATURES = [
    "ROA", "ROE", "GrossProfitMargin", "NetProfitMargin", "CurrentRatio", "QuickRatio",
    "DebtToEquity", "DebtRatio", "AltmanZScore", "BeneishMScore", "AccrualsRatio",
    "AssetTurnover", "OperatingCashFlowToDebt",
]

SCORING_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType(), False),
        T.StructField("company", T.StringType(), True),
        T.StructField("period", T.StringType(), True),
        T.StructField("requested_at", T.TimestampType(), False),
        T.StructField("requested_by", T.StringType(), False),
        T.StructField("channel", T.StringType(), False),
    ]
    + [T.StructField(c, T.DoubleType(), True) for c in REQUEST_FEATURES]
)

# Amounts, then index and ratio inputs, of a generic metric sheet.
METRIC_AMOUNTS = [
    "Revenue", "Sales", "Gross_Profit", "Cost_of_Goods_Sold", "Operating_Income", "EBIT",
    "Net_Income", "Current_Assets", "Current_Liabilities", "Inventory", "Total_Assets",
    "Total_Liabilities", "Total_Equity", "Total_Debt", "Retained_Earnings", "Market_Cap",
]
METRIC_INDICES = [
    "DSRI", "Days_Sales_Outstanding", "GMI", "Gross_Profit_Margin", "AQI",
    "Revenue_Growth", "DEPI", "SGAI", "Accruals_Ratio", "Debt_to_Equity",
]

METRIC_SHEETS = T.StructType(
    [
        T.StructField("sheet_id", T.LongType(), False),
        T.StructField("company", T.StringType(), True),
        T.StructField("period", T.StringType(), True),
        T.StructField("currency", T.StringType(), True),
        T.StructField("prepared_at", T.TimestampType(), False),
    ]
    + [T.StructField(c, T.DoubleType(), True) for c in METRIC_AMOUNTS + METRIC_INDICES]
)
