"""Each query with reference SQL gives the same rows as DuckDB on the same tables."""

from __future__ import annotations

import pytest

from oracle import close_rows, duck
from tabforge.plans import churn, digits, passengers, smoker, tasks

CASES = [
    ("column_dropping", passengers.column_dropping, passengers.COLUMN_DROPPING_SQL),
    ("unsigned_correlation_selection", tasks.unsigned_correlation_selection,
     tasks.UNSIGNED_CORRELATION_SELECTION_SQL),
    ("constant_fill", passengers.constant_fill, passengers.CONSTANT_FILL_SQL),
    ("mean_imputation", passengers.mean_imputation, passengers.MEAN_IMPUTATION_SQL),
    ("keyed_column_attach", passengers.keyed_column_attach, passengers.KEYED_COLUMN_ATTACH_SQL),
    ("test_rows_with_template", passengers.test_rows_with_template,
     passengers.TEST_ROWS_WITH_TEMPLATE_SQL),
    ("prediction_accuracy", passengers.prediction_accuracy, passengers.PREDICTION_ACCURACY_SQL),
    ("first_rows", passengers.first_test_rows, passengers.FIRST_ROWS_SQL),
    ("last_rows", passengers.last_test_rows, passengers.LAST_ROWS_SQL),
    ("unsigned_truncation", passengers.unsigned_truncation, passengers.UNSIGNED_TRUNCATION_SQL),
    ("csv_round_trip", passengers.csv_round_trip, passengers.CSV_ROUND_TRIP_SQL),
    ("passenger_prepared_features", passengers.prepared_features,
     passengers.PREPARED_FEATURES_SQL),
    ("role_driven_preparation", passengers.role_driven_preparation,
     passengers.ROLE_DRIVEN_PREPARATION_SQL),
    ("passenger_feature_report", passengers.feature_report, passengers.FEATURE_REPORT_SQL),
    ("passenger_knn_submission", passengers.knn_submission, passengers.KNN_SUBMISSION_SQL),
    ("feature_vectors", smoker.feature_vectors, smoker.FEATURE_VECTORS_SQL),
    ("table_shape", smoker.train_shape, smoker.TABLE_SHAPE_SQL),
    ("column_means", smoker.train_column_means, smoker.COLUMN_MEANS_SQL),
    ("equal_width_histograms", smoker.equal_width_histograms, smoker.EQUAL_WIDTH_HISTOGRAMS_SQL),
    ("pairwise_pearson", smoker.pearson_pairs, smoker.PAIRWISE_PEARSON_SQL),
    ("target_correlations", smoker.label_correlations, smoker.TARGET_CORRELATIONS_SQL),
    ("minibatch_assignment", smoker.minibatch_assignment, smoker.MINIBATCH_ASSIGNMENT_SQL),
    ("mse_loss", smoker.mse_loss, smoker.MSE_LOSS_SQL),
    ("linear_model_scoring", smoker.linear_model_scoring, smoker.LINEAR_MODEL_SCORING_SQL),
    ("safe_numeric_casts", churn.safe_numeric_casts, churn.SAFE_NUMERIC_CASTS_SQL),
    ("label_extraction", churn.label_extraction, churn.LABEL_EXTRACTION_SQL),
    ("one_hot_encoding", churn.one_hot_encoding, churn.ONE_HOT_ENCODING_SQL),
    ("null_counts", churn.train_null_counts, churn.NULL_COUNTS_SQL),
    ("describe_exact", churn.describe_exact, churn.DESCRIBE_EXACT_SQL),
    ("churn_current_snapshots", churn.current_snapshots_job, churn.CURRENT_SNAPSHOTS_SQL),
    ("churn_feed_stream_current", churn.stream_current_snapshots, churn.CURRENT_SNAPSHOTS_SQL),
    ("churn_feed_quality", churn.feed_quality, churn.FEED_QUALITY_SQL),
    ("hot_customer_profile", churn.hot_customer_profile, churn.HOT_CUSTOMER_PROFILE_SQL),
    ("submission_validation", churn.submission_validation, churn.SUBMISSION_VALIDATION_SQL),
    ("sigmoid_probabilities", churn.sigmoid_probabilities, churn.SIGMOID_PROBABILITIES_SQL),
    ("bce_loss", churn.bce_loss, churn.BCE_LOSS_SQL),
    ("knn_classification", churn.knn_classification, churn.KNN_CLASSIFICATION_SQL),
    ("label_balance", tasks.label_balance, tasks.LABEL_BALANCE_SQL),
    ("train_test_level_drift", tasks.train_test_level_drift, tasks.TRAIN_TEST_LEVEL_DRIFT_SQL),
    ("correlation_feature_selection", tasks.correlation_feature_selection,
     tasks.CORRELATION_FEATURE_SELECTION_SQL),
    ("pixel_scaling", digits.pixel_scaling, digits.PIXEL_SCALING_SQL),
    ("image_reshape", digits.image_reshape, digits.IMAGE_RESHAPE_SQL),
    ("log_softmax_rows", digits.log_softmax_rows, digits.LOG_SOFTMAX_ROWS_SQL),
    ("argmax_class", digits.argmax_class, digits.ARGMAX_CLASS_SQL),
    ("nll_loss", digits.nll_loss, digits.NLL_LOSS_SQL),
    ("digit_image_validation", digits.image_validation, digits.IMAGE_VALIDATION_SQL),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_sql_on_small_tables(spark, small, name, job, sql):
    ok, msg = close_rows([tuple(r) for r in job(spark, small).collect()],
                         duck(small).execute(sql).fetchall())
    assert ok, msg


ODD_CASES = [c for c in CASES if c[0] not in ("knn_classification", "passenger_knn_submission")]


@pytest.mark.parametrize("name,job,sql", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_matches_sql_on_odd_rows(spark, odd, name, job, sql):
    ok, msg = close_rows([tuple(r) for r in job(spark, odd).collect()],
                         duck(odd).execute(sql).fetchall())
    assert ok, msg


@pytest.mark.parametrize("job,sql", [
    (churn.knn_classification, churn.KNN_CLASSIFICATION_SQL),
    (passengers.knn_submission, passengers.KNN_SUBMISSION_SQL),
], ids=["churn", "passengers"])
def test_exact_knn_matches_brute_force_at_full_size(spark, medium, job, sql):
    ok, msg = close_rows([tuple(r) for r in job(spark, medium).collect()],
                         duck(medium).execute(sql).fetchall())
    assert ok, msg
