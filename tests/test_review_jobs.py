import pytest

from sentiforge.plans import reviews as jobs
from sentiforge.plans import reviews_sql as sql
from tests.oracle import assert_same_rows

CASES = [
    (jobs.current_reviews, sql.CURRENT_REVIEWS_SQL),
    (jobs.tokenize_reviews, sql.REVIEW_TOKENS_SQL),
    (jobs.remove_stopwords, sql.REVIEW_FILTERED_TOKENS_SQL),
    (jobs.remove_listed_stopwords, sql.LONG_LIST_FILTERED_TOKENS_SQL),
    (jobs.index_labels, sql.LABEL_DICTIONARY_SQL),
    (jobs.preprocess_reviews, sql.PREPARED_REVIEWS_SQL),
    (jobs.fit_vocabulary, sql.VOCABULARY_SQL),
    (jobs.count_vectors, sql.TERM_COUNT_VECTORS_SQL),
    (jobs.split_dataset, sql.SPLIT_SIDES_SQL),
    (jobs.split_counts, sql.SPLIT_SIZES_SQL),
    (jobs.fold_assignment, sql.TRAINING_FOLDS_SQL),
    (jobs.fit_vocabulary_train_only, sql.TRAIN_ONLY_VOCABULARY_SQL),
    (jobs.idf_by_term, sql.TERM_IDF_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, query):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, query)


def test_stage_tables_keep_empty_results_and_types(spark):
    from sentiforge.plans.context import checkpointed
    df = spark.createDataFrame([(1, ["a", "b"])], "review_id bigint, tokens array<string>")
    empty = checkpointed(df.filter("review_id < 0"))
    assert empty.count() == 0
    assert [f.dataType.simpleString() for f in empty.schema] == ["bigint", "array<string>"]
    again = checkpointed(df)
    assert [tuple(r) for r in again.collect()] == [(1, ["a", "b"])]
