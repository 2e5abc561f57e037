"""Late stream rows, CSV texts that look like numbers, columns read, and counts beyond 32 bits."""

import pytest
from pyspark.sql import functions as F

from sentiforge.operators.metrics import approx_roc_auc
from sentiforge.plans import folders, handoff, reviews
from sentiforge.sources.csv import write_corpus_csv
from sentiforge.sources.tables import read_landing_folder
from sentiforge.streaming.jobs import stream_hourly_arrivals


def test_number_like_texts_survive_the_csv(spark, tmp_path):
    rows = [("007", "pos"), ("1.50", "neg"), ("2026-01-01", "pos"), ("", "neg")]
    write_corpus_csv(spark.createDataFrame(rows, "Comments string, Category string"), str(tmp_path / "corpus"))
    assert sorted(map(tuple, handoff.read_corpus(spark, str(tmp_path / "corpus")).collect())) == sorted(rows)


def test_very_late_rows_count(spark, tmp_path):
    for day, ids in enumerate((range(5), range(5, 10), range(3, 12), range(20, 28))):  # the last 300 days late
        start = "2025-01-01" if day == 3 else f"2025-10-{28 + day}"
        (spark.createDataFrame([(i,) for i in ids], "review_id long").select(
            "review_id", F.lit(1).cast("long").alias("film_id"), F.lit(None).cast("long").alias("critic_id"),
            F.to_timestamp(F.lit(start)).alias("updated_at"), F.lit("pos").alias("category"), F.lit("x").alias("comments"))
         .coalesce(1).write.mode("append").parquet(str(tmp_path / "reviews.parquet")))
    rows = stream_hourly_arrivals(spark, str(tmp_path), files_per_trigger=1).collect()
    assert sorted(row.n_versions for row in rows) == [5, 5, 8, 9]


@pytest.mark.parametrize("job, column", [
    (reviews.split_dataset, "comments"), (reviews.split_counts, "comments"), (reviews.fold_assignment, "comments"),
    (folders.validate_files, "content"), (folders.folder_profile, "content"), (folders.label_from_path, "content")])
def test_narrow_jobs_leave_texts_unread(spark, sf0001, job, column):
    plan = job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "FileScan" in plan and column not in plan


def test_roc_area_of_billions_of_rows(spark, monkeypatch):
    scored = spark.createDataFrame([(0.9, 1.0), (0.1, 0.0)], "p1 double, label double")
    count_if = F.count_if
    monkeypatch.setattr("sentiforge.operators.metrics.F.count_if", lambda c: count_if(c) * 5_000_000_000)
    assert approx_roc_auc(scored).first().roc_auc == 1.0


def test_real_folder_is_scanned_by_its_plain_path(spark, tmp_path):
    root = tmp_path / "corpus"
    for name, text in (("pos/a.txt", "Loved it"), ("neg/b.txt", "Hated it"), ("loose.txt", "not in a class folder")):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text)
    run = folders.FolderRun(spark, str(tmp_path), root=str(root), listing=read_landing_folder(spark, str(root)))
    rows = run.files.select("path", "category", "text").collect()
    assert sorted(map(tuple, rows)) == [
        (str(root / "neg/b.txt"), "neg", "Hated it"), (str(root / "pos/a.txt"), "pos", "Loved it")]


def test_corpus_of_a_real_folder(spark, tmp_path):
    root = tmp_path / "pos reviews"  # the name of a parent folder gives no category
    for name, text in (("pos/a.txt", "Loved movies"), ("neg/b.txt", "Hated movies"), ("neg/c.txt", "Hated movies"),
                       ("top.txt", "skip"), ("pos/_part.txt", "skip"), ("neg/.part.txt", "skip"),
                       ("pos/extra/deep.txt", "skip"), ("neg/empty.txt", "")):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).write_text(text)
    for path in (str(root), f"file:{root}/"):
        assert sorted(map(tuple, folders.prepare_corpus_from_disk(spark, path).collect())) == [
            ("neg/b.txt", "hate movi", "neg"), ("neg/c.txt", "hate movi", "neg"), ("pos/a.txt", "love movi", "pos")]
    (tmp_path / "none" / "pos" / "deep").mkdir(parents=True)
    (tmp_path / "none" / "top.txt").write_text("skip")
    with pytest.raises(ValueError, match="no review file"):
        folders.prepare_corpus_from_disk(spark, str(tmp_path / "none"))
