"""Jobs compared with the DuckDB statements of what they return."""

from __future__ import annotations

import pytest

from ledgerlens.plans import evaluation_jobs as evj
from ledgerlens.plans import feature_jobs as fj
from ledgerlens.plans import generic_jobs as gj
from ledgerlens.plans import sql_definitions as S
from ledgerlens.plans import statement_jobs as sj
from oracle import assert_same, duck

CASES = [
    ("read_line_items", sj.read_line_items, S.READ_LINE_ITEMS_SQL, None),
    ("ingest_line_items", sj.ingest_line_items, S.INGEST_LINE_ITEMS_SQL, ["record_no"]),
    ("item_key", sj.item_key, S.ITEM_KEY_SQL, None),
    ("pivot_statements", sj.pivot_statements, S.PIVOT_STATEMENTS_SQL, ["company", "period", "item_key"]),
    ("name_items", sj.name_items, S.NAME_ITEMS_SQL, ["company", "period", "item"]),
    ("unmapped_items_report", sj.unmapped_items_report, S.UNMAPPED_ITEMS_REPORT_SQL, ["item_key"]),
    ("duplicate_cell_audit", sj.duplicate_cell_audit, S.DUPLICATE_CELL_AUDIT_SQL, ["company", "period", "item_key"]),
    ("rows_per_company", sj.rows_per_company, S.ROWS_PER_COMPANY_SQL, ["company"]),
    ("financial_ratios", sj.financial_ratios, S.FINANCIAL_RATIOS_SQL, ["company", "period"]),
    ("beneish_m", sj.beneish_m, S.BENEISH_M_SQL, ["company", "period"]),
    ("rule_score", sj.rule_score, S.RULE_SCORE_SQL, ["company", "period"]),
    ("fraud_label", sj.fraud_label, S.FRAUD_LABEL_SQL, ["company", "period"]),
    ("jittered_probability", sj.jittered_probability, S.JITTERED_PROBABILITY_SQL, ["company", "period"]),
    ("label_statements", sj.label_statements, S.LABEL_STATEMENTS_SQL, ["company", "period"]),
    ("rule_hits_summary", sj.rule_hits_summary, S.RULE_HITS_SUMMARY_SQL, ["rule"]),
    ("profitability_ratios", sj.profitability_ratios, S.ratio_group_sql(
        ["GrossProfitMargin", "OperatingProfitMargin", "NetProfitMargin", "ROA", "ROE"]), ["company", "period"]),
    ("liquidity_ratios", sj.liquidity_ratios, S.ratio_group_sql(["CurrentRatio", "QuickRatio", "CashRatio"]),
     ["company", "period"]),
    ("leverage_ratios", sj.leverage_ratios, S.ratio_group_sql(["DebtToEquity", "DebtRatio", "EquityRatio"]), ["company", "period"]),
    ("efficiency_ratios", sj.efficiency_ratios, S.ratio_group_sql(
        ["AssetTurnover", "ReceivablesTurnover", "InventoryTurnover"]), ["company", "period"]),
    ("cash_flow_ratios", sj.cash_flow_ratios, S.ratio_group_sql(
        ["OperatingCashFlowToDebt", "CashFlowToNetProfit", "FreeCashFlow"]), ["company", "period"]),
    ("accruals_ratio", sj.accruals_ratio, S.ratio_group_sql(["AccrualsRatio"]), ["company", "period"]),
    ("altman_components", sj.altman_components, S.ratio_group_sql(
        ["WorkingCapital", "WorkingCapitalToAssets", "RetainedEarningsToAssets", "EBITToAssets",
         "EquityToLiabilities", "SalesToAssets"]), ["company", "period"]),
    ("altman_z", sj.altman_z, S.ratio_group_sql(["AltmanZScore"]), ["company", "period"]),
    ("beneish_components", sj.beneish_components, S.ratio_group_sql(
        ["DaysSalesReceivables", "AssetQualityIndex", "LeverageIndex"]), ["company", "period"]),
    ("confusion_matrix", evj.confusion_matrix, S.CONFUSION_MATRIX_SQL, ["actual", "predicted"]),
    ("classification_metrics", evj.classification_metrics, S.CLASSIFICATION_METRICS_SQL, None),
    ("roc_auc", evj.roc_auc, S.ROC_AUC_SQL, None),
    ("average_precision", evj.average_precision, S.AVERAGE_PRECISION_SQL, None),
    ("roc_curve", evj.roc_curve, S.ROC_CURVE_SQL, ["threshold"]),
    ("evaluate_rule_probability", evj.evaluate_rule_probability, S.EVALUATE_RULE_PROBABILITY_SQL, ["metric"]),
    ("classification_report", evj.classification_report, S.CLASSIFICATION_REPORT_SQL, ["label"]),
    ("prediction_summary", evj.prediction_summary, S.PREDICTION_SUMMARY_SQL, None),
    ("probability_histogram", evj.probability_histogram, S.PROBABILITY_HISTOGRAM_SQL, ["bin"]),
    ("risk_bands", evj.risk_bands, S.RISK_BANDS_SQL, ["company", "period"]),
    ("company_risk_summary", sj.company_risk_summary, S.COMPANY_RISK_SUMMARY_SQL, ["company"]),
    ("dataset_overview", sj.dataset_overview, S.DATASET_OVERVIEW_SQL, None),
    ("class_weights", fj.class_weights, S.CLASS_WEIGHTS_SQL, ["Fraud"]),
    ("indicator_histograms", sj.indicator_histograms, S.INDICATOR_HISTOGRAMS_SQL, ["indicator", "Fraud", "bin"]),
    ("zscore_anomalies", fj.zscore_anomalies, S.ZSCORE_ANOMALIES_SQL, ["company", "period"]),
    ("ratio_anomaly_flags", fj.ratio_anomaly_flags, S.RATIO_ANOMALY_FLAGS_SQL, ["company", "period", "indicator"]),
    ("generic_ratios", gj.generic_ratios, S.GENERIC_RATIOS_SQL, ["sheet_id"]),
    ("generic_altman_z", gj.generic_altman_z, S.GENERIC_ALTMAN_Z_SQL, ["sheet_id"]),
    ("generic_beneish_m", gj.generic_beneish_m, S.GENERIC_BENEISH_M_SQL, ["sheet_id"]),
    ("generic_scorecard", gj.generic_scorecard, S.GENERIC_SCORECARD_SQL, ["sheet_id"]),
    ("generic_zone_counts", gj.generic_zone_counts, S.GENERIC_ZONE_COUNTS_SQL, ["z_zone", "m_flag"]),
    ("interactions", fj.interactions, S.INTERACTIONS_SQL, ["sheet_id"]),
    ("standard_scale", fj.standard_scale, S.STANDARD_SCALE_SQL, ["request_id"]),
    ("minmax_scale", fj.minmax_scale, S.MINMAX_SCALE_SQL, ["request_id"]),
    ("impute", fj.impute, S.IMPUTE_SQL, ["sheet_id"]),
]


@pytest.mark.parametrize("name,job,sql,keys", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["sf01", "odd"])
def test_job_matches_sql(spark, request, which, name, job, sql, keys):
    data_dir = request.getfixturevalue(which)
    expected = duck(data_dir, sql)
    assert_same(job(spark, data_dir), expected, keys, rel=1e-9, abs_=1e-9)
