"""Spark jobs against DuckDB expected-result SQL over the same tables."""

import pytest

from planetsift.plans import catalogs, evaluation, requests, training_data

from compare import same_rows

CASES = [
    (evaluation.confusion_metrics, evaluation.CONFUSION_METRICS_SQL),
    (evaluation.roc_auc_by_model, evaluation.ROC_AUC_BY_MODEL_SQL),
    (evaluation.calibration_bins, evaluation.CALIBRATION_BINS_SQL),
    (evaluation.threshold_sweep, evaluation.THRESHOLD_SWEEP_SQL),
    (evaluation.model_agreement, evaluation.MODEL_AGREEMENT_SQL),
    (evaluation.confidence_band_counts, evaluation.CONFIDENCE_BAND_COUNTS_SQL),
    (training_data.load_training_rows, training_data.LOAD_TRAINING_ROWS_SQL),
    (training_data.feature_medians, training_data.FEATURE_MEDIANS_SQL),
    (training_data.class_weights, training_data.CLASS_WEIGHTS_SQL),
    (training_data.training_duplicate_rows, training_data.TRAINING_DUPLICATE_ROWS_SQL),
    (requests.late_request_report, requests.LATE_REQUEST_REPORT_SQL),
    (requests.hot_candidate_requests, requests.HOT_CANDIDATE_REQUESTS_SQL),
    (catalogs.depth_unit_by_mission, catalogs.DEPTH_UNIT_BY_MISSION_SQL),
    (catalogs.disposition_label_map, catalogs.DISPOSITION_LABEL_MAP_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_expected_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    same_rows(job(spark, data_dir), sql, data_dir)
