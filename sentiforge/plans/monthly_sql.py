"""DuckDB SQL stating what jobs of :mod:`sentiforge.plans.monthly` return."""

from sentiforge.plans.sql_common import filtered_sql, tokens_sql

#: Everything of the monthly backtest but the models' accuracy.
BACKTEST_SIZES_SQL = """
WITH dated AS (SELECT *, date_trunc('month', updated_at AT TIME ZONE 'UTC')::DATE AS written FROM reviews),
months AS (SELECT DISTINCT written AS month FROM dated),
known AS (
  SELECT month, review_id, category, comments FROM months JOIN dated ON written < month
  QUALIFY row_number() OVER (PARTITION BY month, review_id ORDER BY updated_at DESC) = 1
),
new AS (
  SELECT written AS month, review_id, category, min(written) OVER (PARTITION BY review_id) AS first_month FROM dated
  QUALIFY row_number() OVER (PARTITION BY written, review_id ORDER BY updated_at DESC) = 1
),
train AS (SELECT month, review_id, """ + filtered_sql(tokens_sql("comments")) + """ AS filtered FROM known WHERE category IN ('pos', 'neg')),
trained AS (SELECT month, count(*) AS n_train FROM train GROUP BY month),
tested AS (SELECT month, count(*) AS n_test FROM new WHERE category IN ('pos', 'neg') AND month = first_month GROUP BY month),
terms AS (
  SELECT month, term, count(DISTINCT review_id) AS doc_freq
  FROM (SELECT month, review_id, unnest(filtered) AS term FROM train) GROUP BY month, term
)
SELECT month, n_train, n_test,
       (SELECT count(*) FROM terms t WHERE t.month = trained.month AND doc_freq >= 0.03 * n_train)::INTEGER AS n_terms
FROM trained JOIN tested USING (month)
"""
