import pytest

from sentiforge.plans import reports as jobs
from sentiforge.plans import reports_sql as sql
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    (jobs.log_odds_weights, sql.LOG_ODDS_WEIGHTS_SQL),
    (jobs.term_weights, sql.TERM_WEIGHTS_SQL),
    (jobs.rank_terms, sql.TERM_RANKS_SQL),
    (jobs.top_keywords, sql.CLASS_KEYWORDS_SQL),
    (jobs.score_documents, sql.TEST_SCORES_SQL),
    (jobs.evaluate_binary, sql.BINARY_METRICS_SQL),
    (jobs.rank_predictions, sql.PREDICTION_REPORT_SQL),
    (jobs.roc_curve_points, sql.ROC_POINTS_SQL),
    (jobs.preview_stage, sql.STAGE_PREVIEW_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, query):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, query)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_approx_roc_auc_within_bound(spark, request, which):
    data_dir = request.getfixturevalue(which)
    _, exact = duck_rows(data_dir, sql.BINARY_METRICS_SQL)
    approx = jobs.approx_roc_auc(spark, data_dir).collect()[0].roc_auc
    assert abs(approx - exact[0][-1]) <= 0.005
