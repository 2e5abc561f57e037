"""DuckDB SQL stating the final tables of the streaming jobs once the whole export has arrived."""

from sentiforge.plans.sql_common import CURRENT_CTE, LOG_ODDS_CTE, filtered_sql, tokens_sql, with_ctes

#: Document frequency and occurrences of every stop-word-free term over current versions.
CURRENT_TERM_DOC_FREQ_SQL = with_ctes(CURRENT_CTE + """,
filt AS (SELECT review_id, """ + filtered_sql(tokens_sql("comments")) + """ AS filtered FROM cur)""", """
SELECT term, count(DISTINCT review_id) AS doc_freq, count(*) AS term_count
FROM (SELECT review_id, unnest(filtered) AS term FROM filt)
GROUP BY term
""")

#: Distinct review versions and reviews per UTC hour and class group.
HOURLY_ARRIVALS_SQL = """
SELECT date_trunc('hour', updated_at) AS window_start,
       CASE WHEN category IN ('pos', 'neg') THEN category
            WHEN category IS NULL THEN 'unlabelled' ELSE 'other' END AS grp,
       count(DISTINCT (review_id, updated_at)) AS n_versions,
       count(DISTINCT review_id) AS n_reviews
FROM reviews
GROUP BY 1, 2
"""

#: Every current review version scored with the log-odds stand-in model fitted on the training rows.
CURRENT_SCORES_SQL = with_ctes(LOG_ODDS_CTE + """,
curf AS (SELECT review_id, updated_at, category, """ + filtered_sql(tokens_sql("comments")) + """ AS filtered
         FROM cur),
cm AS (
  SELECT o.review_id, sum(lo.weight) AS s
  FROM (SELECT review_id, unnest(filtered) AS term FROM curf) o JOIN lo USING (term)
  GROUP BY o.review_id
),
cs AS (
  SELECT c.review_id, c.updated_at, c.category, (SELECT b FROM icpt) + coalesce(cm.s, 0.0) AS margin
  FROM curf c LEFT JOIN cm USING (review_id)
)""", """
SELECT review_id, updated_at, category, margin, 1.0 / (1.0 + exp(-margin)) AS p1,
       CASE WHEN 1.0 / (1.0 + exp(-margin)) > 0.5 THEN 1.0 ELSE 0.0 END AS prediction
FROM cs
""")
