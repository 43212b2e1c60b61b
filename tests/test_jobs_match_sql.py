"""Compare each job expressible in SQL with its reference query on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from caseloom.plans import (
    cases,
    cases_sql,
    features,
    features_sql,
    load_checks,
    load_checks_sql,
    notes,
    notes_sql,
    score_log,
    score_log_sql,
    scoring,
    scoring_sql,
    severity,
    severity_sql,
    streams,
    streams_sql,
    tuning_log,
    tuning_log_sql,
)
from tests.support import (
    CLUSTER_LIKE_CONF,
    assert_plan_scales,
    assert_same_rows,
    on_every_write,
    run_sql,
    settings,
)
from tests.worked_by_hand import EXPECTED_ROWS_BY_JOB

REFERENCE_SQL_BY_JOB = {
    cases.normalize_demographics: cases_sql.NORMALIZED_DEMOGRAPHICS,
    cases.first_demo_row: cases_sql.FIRST_DEMO_ROWS,
    cases.drug_per_report: cases_sql.DRUG_PER_REPORT,
    cases.reaction_per_report: cases_sql.REACTION_PER_REPORT,
    cases.worst_outcome: cases_sql.WORST_OUTCOMES,
    cases.case_table: cases_sql.CASE_TABLE,
    cases.rebuild_clinical_notes: cases_sql.REBUILT_NOTES,
    cases.enrich_case_counts: cases_sql.REAL_CASE_COUNTS,
    cases.enriched_case_table: cases_sql.CASES_WITH_REAL_COUNTS,
    cases.case_table_upsert: cases_sql.CASES_WITH_LABEL_QUARTER,
    cases.merge_follow_ups: cases_sql.CURRENT_REPORT_PER_CASE,
    streams.stream_case_table: cases_sql.CASE_TABLE,
    load_checks.load_reconciliation: load_checks_sql.LOAD_RECONCILIATION,
    load_checks.unmapped_codes: load_checks_sql.UNMAPPED_CODES,
    severity.severity_distribution: severity_sql.SEVERITY_DISTRIBUTION,
    severity.severity_by_age_group: severity_sql.SEVERITY_BY_AGE_GROUP,
    severity.severity_by_quarter_country: severity_sql.SEVERITY_BY_QUARTER_COUNTRY,
    severity.severity_by_drug: severity_sql.SEVERITY_BY_DRUG,
    severity.top_reactions_per_drug: severity_sql.TOP_REACTIONS_PER_DRUG,
    severity.drug_reaction_signals: severity_sql.DISPROPORTIONALITY,
    features.clean_cases: features_sql.CLEAN_CASES,
    features.split_by_ids: features_sql.SPLIT_BY_IDS,
    features.train_medians: features_sql.TRAINING_MEDIANS,
    features.leak_free_features: features_sql.LEAK_FREE_FEATURES,
    features.case_features: features_sql.CASE_FEATURES,
    features.cleaning_profile: features_sql.CLEANING_PROFILE,
    features.standard_scale: features_sql.SCALED_FEATURES,
    features.class_weights: features_sql.CLASS_WEIGHTS,
    features.mutual_information_ranking: features_sql.MUTUAL_INFORMATION,
    features.note_input_drift: features_sql.NOTE_FEATURE_STABILITY,
    scoring.align_features: scoring_sql.MODEL_INPUTS,
    scoring.score_cases: scoring_sql.SCORED_CASES,
    scoring.triage_unlabelled_reports: scoring_sql.SCORED_UNLABELLED_REPORTS,
    scoring.score_notes: scoring_sql.SCORED_NOTES,
    scoring.fetch_then_score_notes: scoring_sql.NOTES_SCORED_FROM_FIRST_ANSWERS,
    scoring.probability_series: scoring_sql.PROBABILITY_SERIES,
    scoring.review_queue: scoring_sql.REVIEW_QUEUE,
    scoring.evaluate_production_model: scoring_sql.HOLDOUT_CLASS_REPORT,
    scoring.subgroup_performance: scoring_sql.SUBGROUP_PERFORMANCE,
    score_log.prediction_confidence: score_log_sql.PREDICTION_CONFIDENCE,
    score_log.review_rate: score_log_sql.REVIEW_RATES,
    score_log.confusion_matrix: score_log_sql.CONFUSION_MATRICES,
    score_log.classification_report: score_log_sql.CLASS_REPORTS,
    score_log.auc_one_vs_rest: score_log_sql.AUC_ONE_VS_REST,
    score_log.roc_points: score_log_sql.ROC_POINTS,
    score_log.calibration_bins: score_log_sql.CALIBRATION_BINS,
    score_log.brier_scores: score_log_sql.BRIER_SCORES,
    score_log.abstain_sweep: score_log_sql.ABSTAIN_SWEEP,
    score_log.model_comparison: score_log_sql.MODEL_COMPARISON,
    score_log.track_run_metrics: score_log_sql.MONTHLY_RUN_METRICS,
    tuning_log.tuning_rank: tuning_log_sql.RANKED_CANDIDATES,
    tuning_log.final_settings: tuning_log_sql.FINAL_SETTINGS,
    notes.note_rule_measures: notes_sql.RULE_MEASURES,
    notes.note_rule_keywords: notes_sql.RULE_KEYWORDS,
    notes.extract_notes_offline: notes_sql.NOTE_FIELDS_BY_RULES,
    notes.extract_note_fields: notes_sql.NOTE_FIELDS_BY_ANY_SOURCE,
    notes.llm_reply_status: notes_sql.REPLY_STATUS,
    notes.parse_llm_replies: notes_sql.REPLY_RECORDS,
    notes.extractor_agreement: notes_sql.EXTRACTOR_AGREEMENT,
    notes.default_fill_rates: notes_sql.DEFAULT_FILL_RATES,
    streams.stream_score_notes: streams_sql.NOTE_PREDICTIONS,
    streams.stream_reply_timeout: streams_sql.REPLY_DECISIONS,
    streams.stream_daily_review_rate: streams_sql.DAILY_REVIEW_RATES,
    streams.stream_model_metrics: streams_sql.WEEKLY_QUALITY,
}


@pytest.fixture(scope="module", params=["awkward_dir", "sample_dir"])
def runs(request, spark):
    """Run every job and return the input directory and a future for each job's result.

    A job fails if it writes a DataFrame whose plan cannot scale. Jobs run concurrently for speed.
    """
    data_dir = request.getfixturevalue(request.param)

    def run_job(job):
        result_df = job(spark, data_dir)
        return result_df, result_df.toArrow()

    conf_overrides = CLUSTER_LIKE_CONF if request.param == "awkward_dir" else {}
    with settings(spark, conf_overrides), on_every_write(assert_plan_scales):
        with ThreadPoolExecutor(6) as pool:
            return data_dir, {
                job: pool.submit(run_job, job) for job in REFERENCE_SQL_BY_JOB
            }


@pytest.mark.parametrize("job", REFERENCE_SQL_BY_JOB, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(runs, job):
    data_dir, futures = runs
    result_df, actual = futures[job].result()
    assert_same_rows(actual, run_sql(REFERENCE_SQL_BY_JOB[job], data_dir))
    assert_plan_scales(result_df)


@pytest.mark.parametrize("runs", ["awkward_dir"], indirect=True)
@pytest.mark.parametrize("name", EXPECTED_ROWS_BY_JOB)
def test_job_output_contains_hand_computed_rows(runs, name):
    [job] = [job for job in REFERENCE_SQL_BY_JOB if job.__name__ == name]
    actual_rows = [tuple(row.values()) for row in runs[1][job].result()[1].to_pylist()]
    for row in EXPECTED_ROWS_BY_JOB[name]:
        assert (
            tuple(pytest.approx(v) if isinstance(v, float) else v for v in row)
            in actual_rows
        )
