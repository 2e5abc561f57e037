"""DuckDB SQL stating what the jobs of :mod:`sentiforge.plans.upkeep` return."""

from sentiforge.plans.sql_common import tokens_sql

QUARANTINED_ROWS_SQL = """
WITH d AS (SELECT DISTINCT * FROM reviews),
r AS (
  SELECT review_id, updated_at,
         CASE WHEN updated_at < max(updated_at) OVER (PARTITION BY review_id) THEN 'superseded'
              WHEN category IS NULL THEN 'unlabelled'
              WHEN category NOT IN ('pos', 'neg') THEN 'bad_category'
              WHEN len(""" + tokens_sql("comments") + """) = 0 THEN 'no_tokens' END AS reason
  FROM d
)
SELECT review_id, updated_at, reason FROM r WHERE reason IS NOT NULL
"""

MERGED_REVIEW_TABLE_SQL = """
SELECT review_id, film_id, critic_id, updated_at, category, comments FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC) AS rn FROM reviews)
WHERE rn = 1
"""
