"""DuckDB SQL stating what the jobs of :mod:`sentiforge.plans.reviews` return."""

from sentiforge.plans.sql_common import (CURRENT_CTE, PREPARED_CTE, VOCAB_CTE, filtered_sql, tokens_sql,
                                         with_ctes)

CURRENT_REVIEWS_SQL = """
SELECT review_id, film_id, critic_id, updated_at, category, comments, n_versions FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC) AS rn,
         count(DISTINCT updated_at) OVER (PARTITION BY review_id) AS n_versions
  FROM reviews)
WHERE rn = 1
"""

REVIEW_TOKENS_SQL = with_ctes(CURRENT_CTE, "SELECT review_id, " + tokens_sql("comments") + " AS tokens FROM cur")

REVIEW_FILTERED_TOKENS_SQL = with_ctes(
    CURRENT_CTE, "SELECT review_id, " + filtered_sql(tokens_sql("comments")) + " AS filtered FROM cur")

LONG_LIST_FILTERED_TOKENS_SQL = with_ctes(CURRENT_CTE + """,
words AS (
  SELECT list(DISTINCT lower(replace(word, 'İ', 'i' || chr(775)))) AS w FROM stop_words
  WHERE list_name = 'long' AND word IS NOT NULL
)""", "SELECT review_id, list_filter(" + tokens_sql("comments")
    + ", lambda x: NOT list_contains(words.w, lower(x))) AS filtered FROM cur, words")

LABEL_DICTIONARY_SQL = with_ctes(PREPARED_CTE, "SELECT category, label, n_docs FROM dict")

PREPARED_REVIEWS_SQL = with_ctes(PREPARED_CTE, "SELECT review_id, tokens, filtered, label FROM prep2")

VOCABULARY_SQL = with_ctes(VOCAB_CTE, "SELECT term_index, term, term_count, doc_freq FROM vocab")

TERM_COUNT_VECTORS_SQL = with_ctes(VOCAB_CTE, """
SELECT o.review_id, v.term_index, count(*)::DOUBLE AS count
FROM occ o JOIN vocab v USING (term)
GROUP BY o.review_id, v.term_index
""")

SPLIT_SIDES_SQL = with_ctes(PREPARED_CTE, "SELECT review_id, split FROM prep2")

SPLIT_SIZES_SQL = with_ctes(PREPARED_CTE, "SELECT split, count(*) AS n_docs FROM prep2 GROUP BY split")

TRAINING_FOLDS_SQL = with_ctes(PREPARED_CTE, """
SELECT (h % 5)::INTEGER AS fold, count(*) AS n_docs, count(*) FILTER (WHERE label = 1.0) AS n_label1
FROM prep2 WHERE split = 'train' GROUP BY fold
""")

TRAIN_ONLY_VOCABULARY_SQL = with_ctes(PREPARED_CTE + """,
occ AS (SELECT review_id, unnest(filtered) AS term FROM prep2 WHERE split = 'train'),
stats AS (SELECT term, count(*) AS term_count, count(DISTINCT review_id) AS doc_freq FROM occ GROUP BY term)
""", """
SELECT (row_number() OVER (ORDER BY term_count DESC, term ASC) - 1)::INTEGER AS term_index,
       term, term_count, doc_freq
FROM stats WHERE doc_freq >= 0.03 * (SELECT count(*) FROM prep2 WHERE split = 'train')
ORDER BY term_count DESC, term ASC LIMIT 262144
""")

TERM_IDF_SQL = with_ctes(VOCAB_CTE, """
SELECT term_index, term, doc_freq,
       CASE WHEN doc_freq >= 2 THEN ln(((SELECT count(*) FROM prep2) + 1.0) / (doc_freq + 1.0)) ELSE 0.0 END AS idf
FROM vocab
""")
