"""Streaming jobs: their final tables against SQL over the whole table, and against the batch jobs."""

import datetime as dt

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from sentiforge.plans import folders
from sentiforge.streaming import jobs
from sentiforge.streaming import jobs_sql as sql
from sentiforge.streaming.changelog import read_changelog
from tests.oracle import assert_same_rows

CASES = [
    (jobs.stream_term_doc_freq, sql.CURRENT_TERM_DOC_FREQ_SQL),
    (jobs.stream_hourly_arrivals, sql.HOURLY_ARRIVALS_SQL),
    (jobs.stream_score_reviews, sql.CURRENT_SCORES_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_stream_matches_sql(spark, request, which, job, query):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, query)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_ingested_corpus_equals_batch_corpus(spark, request, which):
    data_dir = request.getfixturevalue(which)
    streamed = jobs.ingest_corpus_stream(spark, data_dir)
    batch = folders.FolderRun(spark, data_dir)
    expected = batch.corpus.join(batch.files.select("path", "modified_at"), "path")
    cols = ["path", "text", "category", "modified_at"]
    assert sorted(streamed.select(cols).collect()) == sorted(expected.select(cols).collect())


def test_scores_after_a_restart_come_from_the_saved_model(spark, tmp_path):
    def land(day, ids, good):
        spark.createDataFrame([(i,) for i in ids], "review_id long").select(
            "review_id", F.lit(1).cast("long").alias("film_id"), F.lit(None).cast("long").alias("critic_id"),
            F.to_timestamp(F.lit(f"2025-01-{day:02}")).alias("updated_at"),
            F.when(F.col("review_id") % 2 == good, "pos").otherwise("neg").alias("category"),
            F.when(F.col("review_id") % 2 == 0, "splendid film").otherwise("dreadful film").alias("comments"),
        ).coalesce(1).write.mode("append").parquet(str(tmp_path / "reviews.parquet"))

    def scores():
        return {row.review_id: row for row in jobs.stream_score_reviews(spark, str(tmp_path), files_per_trigger=1).collect()}

    land(10, range(60), good=0)
    before = scores()
    land(20, range(40), good=1)  # newer versions with the opposite classes would turn a refitted model round
    land(5, range(50, 70), good=0)  # late: only the new reviews count
    after = scores()
    assert {i: row.updated_at.day for i, row in after.items()} == {i: 20 if i < 40 else 10 if i < 60 else 5 for i in range(70)}
    assert all(after[i].p1 == before[i].p1 for i in before)
    assert after[0].p1 > 0.5 > after[1].p1 or after[0].p1 < 0.5 < after[1].p1


def land_reviews(spark, folder, rows):
    """Add one file of (review_id, updated_at, category, comments) rows, made up for the test."""
    kinds = "review_id long, updated_at timestamp, category string, comments string"
    spark.createDataFrame(rows, kinds).select("review_id", F.lit(1).cast("long").alias("film_id"), F.lit(None).cast("long").alias("critic_id"),
                                              "updated_at", "category", "comments").coalesce(1).write.mode("append").parquet(f"{folder}/reviews.parquet")


def test_hours_and_terms_over_several_batches(spark, tmp_path):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")  # half an hour off the full hours of UTC
    try:
        at = [dt.datetime(2026, 3, 1, 10, minute, tzinfo=dt.timezone.utc) for minute in (5, 25, 35, 55)]
        land_reviews(spark, tmp_path, [(1, at[1], "pos", "good film"), (2, at[2], "pos", "good plot")])
        jobs.stream_hourly_arrivals(spark, str(tmp_path)), jobs.stream_term_doc_freq(spark, str(tmp_path))
        land_reviews(spark, tmp_path, [(1, at[3], "pos", "dull dull film"), (2, at[2], "pos", "good plot"), (2, at[0], "pos", "old")])
        hours = jobs.stream_hourly_arrivals(spark, str(tmp_path)).collect()
        assert [(row.window_start.astimezone(dt.timezone.utc).minute, row.n_versions, row.n_reviews) for row in hours] == [(0, 4, 2)]
        terms = {row.term: (row.doc_freq, row.term_count) for row in jobs.stream_term_doc_freq(spark, str(tmp_path)).collect()}
        assert terms == {"dull": (1, 2), "film": (1, 1), "good": (1, 1), "plot": (1, 1)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_unreadable_changelog_is_an_error(spark, tmp_path):
    assert read_changelog(spark, str(tmp_path / "missing"), jobs.ARRIVALS).count() == 0
    (tmp_path / "changes").write_text("not a table")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_changelog(spark, str(tmp_path / "changes"), jobs.ARRIVALS).count()
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_changelog(spark, "nosuchstore://changes", jobs.ARRIVALS)
