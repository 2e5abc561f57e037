import pytest

from sentiforge.plans import upkeep as jobs
from sentiforge.plans import upkeep_sql as sql
from tests.oracle import assert_same_rows

CASES = [
    (jobs.validate_reviews, sql.QUARANTINED_ROWS_SQL),
    (jobs.merge_review_versions, sql.MERGED_REVIEW_TABLE_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, query):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, query)


def test_accepted_rows_are_the_labelled_corpus_with_tokens(spark, sf001):
    from sentiforge.plans.context import ReviewRun
    from pyspark.sql import functions as F
    jobs.validate_reviews(spark, sf001)
    run = ReviewRun(spark, sf001)
    accepted = spark.read.parquet(run.path("validation", "accepted"))
    expected = run.prepared.filter(F.size("tokens") > 0).select("review_id")
    assert accepted.select("review_id").exceptAll(expected).count() == 0
    assert expected.exceptAll(accepted.select("review_id")).count() == 0
    summary = spark.read.parquet(run.path("validation", "summary")).collect()[0]
    assert summary.rows_read == spark.read.parquet(f"{sf001}/reviews.parquet").count()
    assert summary.exact_repeats_dropped == summary.rows_read - summary.distinct_rows


def test_table_fingerprint_tells_tables_apart(spark):
    from sentiforge.operators.upsert import table_fingerprint
    schema = "k bigint, a string, b string"
    base = [(1, "x", None), (2, None, "x"), (3, "y", "z")]
    same = spark.createDataFrame(list(reversed(base)), schema).repartition(3)
    fp = table_fingerprint(spark.createDataFrame(base, schema))
    assert table_fingerprint(same) == fp
    swapped_nulls = [(1, None, "x"), (2, "x", None), (3, "y", "z")]
    assert table_fingerprint(spark.createDataFrame(swapped_nulls, schema)) != fp
    assert table_fingerprint(spark.createDataFrame(base + [base[0]], schema)) != fp
    assert table_fingerprint(spark.createDataFrame([(1, "x", None), (2, None, "x"), (3, "y", "Z")], schema)) != fp
