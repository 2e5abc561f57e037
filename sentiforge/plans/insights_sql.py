"""DuckDB SQL stating what jobs of :mod:`sentiforge.plans.insights` return."""

from sentiforge.plans.sql_common import LOG_ODDS_CTE, PREPARED_CTE, STOP_LIST_SQL, filtered_sql, tokens_sql, with_ctes

DECISIVE_TERMS_SQL = with_ctes(LOG_ODDS_CTE + """,
parts AS (
  SELECT o.review_id, s.prediction, o.term, o.term_count, o.term_count * lo.weight AS contribution,
         round(o.term_count * lo.weight * CASE WHEN s.prediction = 1.0 THEN 1 ELSE -1 END, 9) AS push
  FROM (SELECT review_id, term, count(*) AS term_count
        FROM (SELECT review_id, unnest(filtered) AS term FROM prep2 WHERE split = 'test') GROUP BY ALL) o
  JOIN lo USING (term)
  JOIN (SELECT review_id, CASE WHEN round(margin, 9) > 0 THEN 1.0 ELSE 0.0 END::DOUBLE AS prediction FROM scored) s
    USING (review_id)
)""", """
SELECT review_id, prediction, row_number() OVER (PARTITION BY review_id ORDER BY push DESC, term)::INTEGER AS rank,
       term, term_count, contribution
FROM parts WHERE push > 0
QUALIFY rank <= 5
""")

PHRASES_SQL = with_ctes(PREPARED_CTE + """,
tok2 AS (SELECT review_id, unnest(tokens) AS word, unnest(range(len(tokens))) AS pos FROM prep2),
pairs AS (
  SELECT a.review_id, a.pos, a.word AS first, b.word AS second
  FROM tok2 a JOIN tok2 b ON a.review_id = b.review_id AND b.pos = a.pos + 1
  WHERE NOT list_contains(""" + STOP_LIST_SQL + """, a.word) AND NOT list_contains(""" + STOP_LIST_SQL + """, b.word)
),
counts AS (SELECT first, second, count(*)::DOUBLE AS k, count(DISTINCT review_id) AS doc_freq FROM pairs GROUP BY ALL),
sums AS (
  SELECT *, sum(k) OVER (PARTITION BY first) AS r, sum(k) OVER (PARTITION BY second) AS c, sum(k) OVER () AS n FROM counts
),
cells AS (
  SELECT first, second, k, doc_freq, r, c, n,
         unnest([k, r - k, c - k, n - r - c + k]) AS o, unnest([r * c, r * (n - c), (n - r) * c, (n - r) * (n - c)]) / n AS e
  FROM sums WHERE doc_freq >= 5 AND k * n > r * c
),
phrases AS (
  SELECT first, second, k::BIGINT AS pair_count, doc_freq, 2 * sum(CASE WHEN o > 0 THEN o * ln(o / e) ELSE 0 END) AS score
  FROM cells GROUP BY ALL HAVING score >= 10.83
),
marked AS (
  SELECT *, pos - row_number() OVER (PARTITION BY review_id ORDER BY pos) AS run FROM pairs JOIN phrases USING (first, second)
),
joined AS (
  SELECT first, second, count(*) AS joined_count
  FROM (SELECT *, row_number() OVER (PARTITION BY review_id, run ORDER BY pos) AS place FROM marked) WHERE place % 2 = 1
  GROUP BY ALL
)""", """
SELECT first, second, pair_count, doc_freq, coalesce(joined_count, 0) AS joined_count, score
FROM phrases LEFT JOIN joined USING (first, second)
""")

#: Unlabelled reviews with words, their distinct tokens and their probability of label 1.
LABEL_CANDIDATES_SQL = with_ctes(LOG_ODDS_CTE + """,
open_reviews AS (
  SELECT review_id, """ + filtered_sql(tokens_sql("comments")) + """ AS filtered FROM cur WHERE category IS NULL
),
sums AS (
  SELECT review_id, sum(coalesce(weight, 0)) AS s
  FROM (SELECT review_id, unnest(filtered) AS term FROM open_reviews) LEFT JOIN lo USING (term) GROUP BY review_id
)""", """
SELECT review_id, 1 / (1 + exp(-(s + (SELECT b FROM icpt)))) AS p1, list_distinct(filtered) AS tokens
FROM open_reviews JOIN sums USING (review_id)
""")
