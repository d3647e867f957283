"""The item dictionary: statement line numbers and the names of their items.

A line item is addressed by its report and its line number (``sortid``); the
item key is ``report + '_' + sortid``. The dictionary below names 147 keys: 87
balance-sheet, 34 cash-flow and 26 profit-statement lines. Keys outside it keep
their raw key as a column name. Both reports list an item called
OtherComprehensiveIncome (balance sheet 85, profit statement 25); the profit
statement one is named OtherComprehensiveIncome_PL so the two stay apart.
"""

from __future__ import annotations

# Balance sheet: (line number, item name), in line order.
BALANCE_SHEET_ITEMS = [
    (3, "Cash"), (4, "TradingFinancialAssets"), (5, "DerivativeFinancialAssets"),
    (6, "NotesAndAccountsReceivable"), (7, "NotesReceivable"), (8, "AccountsReceivable"),
    (9, "AccountsReceivableFinancing"), (10, "Prepayments"), (11, "OtherReceivables"),
    (12, "InterestReceivable"), (13, "DividendReceivable"), (14, "OtherReceivables2"),
    (15, "BuybackResaleFinancialAssets"), (16, "Inventory"), (17, "HeldForSaleAssets"),
    (18, "NonCurrentAssetsDueWithinYear"), (19, "DeferredExpenses"),
    (20, "ProcessingCurrentAssetsLoss"), (21, "OtherCurrentAssets"),
    (22, "TotalCurrentAssets"), (24, "LoansAndAdvances"),
    (25, "AvailableForSaleFinancialAssets"), (26, "HeldToMaturityInvestments"),
    (27, "LongTermReceivables"), (28, "LongTermEquityInvestments"),
    (29, "InvestmentProperty"), (30, "ConstructionInProgress"),
    (31, "ConstructionInProgress2"), (32, "ConstructionMaterials"),
    (33, "FixedAssetsAndClearing"), (34, "FixedAssetsNet"), (35, "FixedAssetsClearing"),
    (36, "ProductiveBiologicalAssets"), (37, "PublicWelfareBiologicalAssets"),
    (38, "OilAndGasAssets"), (39, "RightOfUseAssets"), (40, "IntangibleAssets"),
    (41, "DevelopmentExpenditure"), (42, "Goodwill"), (43, "LongTermDeferredExpenses"),
    (44, "DeferredTaxAssets"), (45, "OtherNonCurrentAssets"),
    (46, "TotalNonCurrentAssets"), (47, "TotalAssets"), (49, "ShortTermBorrowings"),
    (50, "TradingFinancialLiabilities"), (51, "NotesAndAccountsPayable"),
    (52, "NotesPayable"), (53, "AccountsPayable"), (54, "AdvanceReceipts"),
    (55, "HandlingFeesAndCommissions"), (56, "EmployeeCompensationPayable"),
    (57, "TaxesPayable"), (58, "OtherPayables"), (59, "InterestPayable"),
    (60, "DividendPayable"), (61, "OtherPayables2"), (62, "AccruedExpenses"),
    (63, "DeferredRevenueWithinYear"), (64, "NonCurrentLiabilitiesDueWithinYear"),
    (65, "OtherCurrentLiabilities"), (66, "TotalCurrentLiabilities"),
    (68, "LongTermBorrowings"), (69, "BondsPayable"), (70, "LeaseLiabilities"),
    (71, "LongTermEmployeeCompensation"), (72, "LongTermPayables"),
    (73, "LongTermPayables2"), (74, "SpecificPayables"),
    (75, "EstimatedNonCurrentLiabilities"), (76, "DeferredTaxLiabilities"),
    (77, "LongTermDeferredRevenue"), (78, "OtherNonCurrentLiabilities"),
    (79, "TotalNonCurrentLiabilities"), (80, "TotalLiabilities"), (82, "PaidInCapital"),
    (83, "CapitalReserve"), (84, "LessTreasuryStock"), (85, "OtherComprehensiveIncome"),
    (86, "SpecialReserve"), (87, "SurplusReserve"), (88, "GeneralRiskReserve"),
    (89, "UndistributedProfit"), (90, "ParentCompanyEquity"), (91, "MinorityEquity"),
    (92, "TotalEquity"), (93, "TotalLiabilitiesAndEquity"),
]

# Cash flow statement: (line number, item name), in line order.
CASH_FLOW_ITEMS = [
    (3, "CashFromSales"), (4, "TaxRefunds"), (5, "OtherOperatingCashReceived"),
    (6, "TotalOperatingCashInflow"), (7, "CashPaidForGoods"), (8, "CashPaidToEmployees"),
    (9, "TaxesPaid"), (10, "OtherOperatingCashPaid"), (11, "TotalOperatingCashOutflow"),
    (12, "NetOperatingCashFlow"), (13, "CashFromInvestmentWithdrawal"),
    (14, "CashFromInvestmentIncome"), (15, "CashFromAssetDisposal"),
    (16, "CashFromSubsidiaryDisposal"), (17, "OtherInvestingCashReceived"),
    (18, "TotalInvestingCashInflow"), (19, "CashPaidForAssets"),
    (20, "CashPaidForInvestment"), (21, "CashPaidForSubsidiaries"),
    (22, "OtherInvestingCashPaid"), (23, "TotalInvestingCashOutflow"),
    (24, "NetInvestingCashFlow"), (25, "CashFromInvestmentAbsorbed"),
    (26, "CashFromMinorityInvestment"), (27, "CashFromBorrowings"),
    (28, "CashFromBondIssuance"), (29, "OtherFinancingCashReceived"),
    (30, "TotalFinancingCashInflow"), (31, "CashPaidForDebt"),
    (32, "CashPaidForDividends"), (33, "CashPaidToMinority"),
    (34, "OtherFinancingCashPaid"), (35, "TotalFinancingCashOutflow"),
    (36, "NetFinancingCashFlow"),
]

# Profit statement: (line number, item name), in line order.
PROFIT_STATEMENT_ITEMS = [
    (3, "TotalOperatingRevenue"), (4, "OperatingRevenue"), (5, "TotalOperatingCost"),
    (6, "OperatingCost"), (7, "TaxesAndSurcharges"), (8, "SalesExpenses"),
    (9, "AdminExpenses"), (10, "RDEnvironmentExpenses"), (11, "AssetImpairmentLoss"),
    (12, "FairValueChangeIncome"), (13, "InvestmentIncome"),
    (14, "InvestmentIncomeFromJoint"), (15, "OperatingProfit"),
    (16, "NonOperatingIncome"), (17, "NonOperatingExpenses"), (18, "TotalProfit"),
    (19, "IncomeTaxExpense"), (20, "NetProfit"), (21, "NetProfitToParent"),
    (22, "MinorityInterestLoss"), (23, "BasicEarningsPerShare"),
    (24, "DilutedEarningsPerShare"), (25, "OtherComprehensiveIncome_PL"),
    (26, "TotalComprehensiveIncome"), (27, "ComprehensiveIncomeToParent"),
    (28, "ComprehensiveIncomeToMinority"),
]

REPORTS = {
    "BalanceSheet": BALANCE_SHEET_ITEMS,
    "CashFlow": CASH_FLOW_ITEMS,
    "ProfitStatement": PROFIT_STATEMENT_ITEMS,
}

# item key -> item name, e.g. 'BalanceSheet_47' -> 'TotalAssets'.
ITEM_NAMES: dict[str, str] = {
    f"{report}_{sortid}": name
    for report, items in REPORTS.items()
    for sortid, name in items
}


def item_name(key: str) -> str:
    """The column name of an item key: its dictionary name, else the key itself."""
    return ITEM_NAMES.get(key, key)


def is_mapped(key: str) -> bool:
    return key in ITEM_NAMES
