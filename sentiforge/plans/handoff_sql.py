"""DuckDB SQL stating what the CSV hand-off returns: the labelled corpus pairs, unchanged."""

#: (comments, category) of the labelled corpus, NULL comments as ''.
LABELLED_PAIRS_SQL = """
SELECT coalesce(comments, '') AS comments, category FROM (
  SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC) AS rn FROM reviews)
WHERE rn = 1 AND category IN ('pos', 'neg')
"""
