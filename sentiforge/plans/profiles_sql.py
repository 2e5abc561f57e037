"""DuckDB SQL stating what the jobs of :mod:`sentiforge.plans.profiles` return."""

from sentiforge.plans.sql_common import CURRENT_CTE, PREPARED_CTE, STOP_LIST_SQL, VOCAB_CTE, with_ctes

CLASS_PROFILE_SQL = with_ctes(PREPARED_CTE, """
SELECT category, count(*) AS n_docs, count(*) FILTER (WHERE len(tokens) = 0) AS n_empty,
       sum(len(tokens))::BIGINT AS n_tokens, sum(len(filtered))::BIGINT AS n_filtered,
       max(len(tokens))::BIGINT AS max_tokens, sum(len(tokens)) / count(*) AS mean_tokens,
       count(DISTINCT text) AS n_distinct_texts
FROM prep2 GROUP BY category
""")

TERM_CLASS_DOC_FREQ_SQL = with_ctes(VOCAB_CTE + """,
docs AS (SELECT DISTINCT o.review_id, o.term, p.category FROM occ o JOIN prep2 p USING (review_id))""", """
SELECT s.term,
       (SELECT count(*) FROM docs d WHERE d.term = s.term AND d.category = 'pos') AS docs_pos,
       (SELECT count(*) FROM docs d WHERE d.term = s.term AND d.category = 'neg') AS docs_neg,
       s.term_count
FROM stats s
""")

LEAKED_TEXTS_SQL = with_ctes(PREPARED_CTE, """
SELECT text AS comments, count(*) FILTER (WHERE split = 'train') AS n_train,
       count(*) FILTER (WHERE split = 'test') AS n_test, list_sort(list(DISTINCT category)) AS categories
FROM prep2 GROUP BY text
HAVING count(*) FILTER (WHERE split = 'train') > 0 AND count(*) FILTER (WHERE split = 'test') > 0
""")

STOP_LIST_COVERAGE_SQL = with_ctes(PREPARED_CTE + """,
lists AS (
  SELECT list_name, list(DISTINCT lower(replace(word, 'İ', 'i' || chr(775)))) FILTER (WHERE word IS NOT NULL) AS words
  FROM stop_words GROUP BY list_name
  UNION ALL SELECT 'default', """ + STOP_LIST_SQL + """
),
per AS (
  SELECT l.list_name, len(l.words) AS n_words, p.review_id, len(p.tokens) AS n_tok,
         len(list_filter(p.tokens, lambda x: NOT list_contains(l.words, lower(x)))) AS n_kept
  FROM lists l, prep2 p
)""", """
SELECT list_name, any_value(n_words)::BIGINT AS n_words, sum(n_tok - n_kept)::BIGINT AS n_removed,
       CASE WHEN sum(n_tok) > 0 THEN sum(n_tok - n_kept) / sum(n_tok) END AS share_removed,
       count(*) FILTER (WHERE n_tok > 0 AND n_kept = 0) AS n_docs_emptied
FROM per GROUP BY list_name
""")

FLOOR_SIZES_SQL = with_ctes(VOCAB_CTE + """,
floors AS (SELECT unnest([0.005, 0.01, 0.03, 0.05, 0.1, 0.2]::DOUBLE[]) AS f)""", """
SELECT f AS min_df,
       (SELECT count(*) FROM stats WHERE doc_freq >= f * (SELECT count(*) FROM prep2)) AS n_terms,
       (SELECT sum(term_count) FILTER (WHERE doc_freq >= f * (SELECT count(*) FROM prep2)) / sum(term_count)
        FROM stats) AS coverage
FROM floors
""")

TOP_DOC_FREQ_TERMS_SQL = with_ctes(VOCAB_CTE, """
SELECT term, doc_freq FROM stats ORDER BY doc_freq DESC, term ASC LIMIT 100
""")

LETTER_PROFILE_SQL = with_ctes(CURRENT_CTE + """,
per AS (
  SELECT CASE WHEN category IN ('pos', 'neg') THEN category
              WHEN category IS NULL THEN 'unlabelled' ELSE 'other' END AS grp,
         length(regexp_replace(coalesce(comments, ''), '[^\\p{L}]', '', 'g')) AS l,
         length(regexp_replace(coalesce(comments, ''), '[^\\p{L}]', '', 'g'))
           - length(regexp_replace(coalesce(comments, ''), '[^A-Za-z]', '', 'g')) AS n
  FROM cur
)""", """
SELECT grp, count(*) AS n_reviews, sum(l)::BIGINT AS n_letters, sum(n)::BIGINT AS n_non_ascii_letters,
       CASE WHEN sum(l) > 0 THEN sum(n) / sum(l) END AS non_ascii_share,
       count(*) FILTER (WHERE n * 2 > l) AS n_mostly_non_ascii
FROM per GROUP BY grp
""")
