"""The corpus pipeline on stored documents and on odd rows."""

from pyspark.sql import functions as F

import corpus_pipeline
from sentiforge.sources.tables import read_table


def test_stages_keep_columns_and_clean_documents(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    sizes = [docs.count()]
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, sf001).cache()
        assert after.columns == docs.columns, name
        sizes.append(after.count())
        if name == "mixing":
            assert after.select("doc_id").distinct().count() == docs.count()
        docs = after
    assert sizes[1] > 0.98 * sizes[0] and sizes[2] > 0.98 * sizes[1] and 0.8 * sizes[2] < sizes[3] < sizes[2]
    encoded = corpus_pipeline.STAGES[-1][1](spark, docs, sf001)
    assert encoded.count() == docs.count() and encoded.agg(F.min("n_tokens")).first()[0] > 0


def test_odd_and_missing_rows(spark):
    text = "The quick brown fox jumps over the lazy dog and runs home."  # made up
    rows = [(1, text, "en", "a"), (1, text, "en", "a"), (2, None, "en", "a"), (3, "", None, None), (4, text + " Then it sleeps.", None, None),
            (None, text, "en", "b"), (5, text * 3000, "en", "b"), (6, "123 !!", "en", "a")]
    docs = spark.createDataFrame([(*row, 9, 1.0) for row in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, score double")
    for part in (docs, docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            part = stage(spark, part, "").cache()
            part.count()
            if name == "near_dedup" and part.count():
                assert sorted(str(row.doc_id) for row in part.collect()) == ["1", "4", "5", "None"]  # 8 of 11 shingles are too few


def test_whole_run(spark, sf0001):
    documents = read_table(spark, sf0001, "documents")
    rows = corpus_pipeline.run(spark, sf0001).collect()
    assert {row.doc_id for row in rows} < {row.doc_id for row in documents.select("doc_id").collect()}
    assert len({row.doc_id for row in rows}) > documents.count() / 2 and all(row.n_tokens == len(row.ids) > 0 for row in rows)
