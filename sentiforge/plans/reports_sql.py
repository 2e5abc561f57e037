"""DuckDB SQL stating what the jobs of :mod:`sentiforge.plans.reports` return."""

from sentiforge.plans.sql_common import LOG_ODDS_CTE, PREPARED_CTE, with_ctes

LOG_ODDS_WEIGHTS_SQL = with_ctes(LOG_ODDS_CTE, "SELECT term_index, term, d1, d0, weight FROM lo")

TERM_WEIGHTS_SQL = with_ctes(LOG_ODDS_CTE, "SELECT term_index, term, weight FROM lo")

TERM_RANKS_SQL = with_ctes(LOG_ODDS_CTE, """
SELECT term, weight,
       row_number() OVER (ORDER BY round(weight, 9) ASC, term ASC)::INTEGER AS rank_asc,
       row_number() OVER (ORDER BY round(weight, 9) DESC, term ASC)::INTEGER AS rank_desc
FROM lo
""")

CLASS_KEYWORDS_SQL = with_ctes(LOG_ODDS_CTE, """
SELECT category, rank, term, weight FROM (
  SELECT d.category, r.rank, r.term, r.weight FROM (
    SELECT term, weight, row_number() OVER (ORDER BY round(weight, 9) DESC, term ASC)::INTEGER AS rank FROM lo
  ) r JOIN dict d ON d.label = 1.0 WHERE r.rank <= 10
  UNION ALL
  SELECT d.category, r.rank, r.term, r.weight FROM (
    SELECT term, weight, row_number() OVER (ORDER BY round(weight, 9) ASC, term ASC)::INTEGER AS rank FROM lo
  ) r JOIN dict d ON d.label = 0.0 WHERE r.rank <= 10
)
""")

TEST_SCORES_SQL = with_ctes(LOG_ODDS_CTE, "SELECT review_id, label, margin, p1, prediction FROM scored")

BINARY_METRICS_SQL = with_ctes(LOG_ODDS_CTE + """,
c AS (
  SELECT count(*) AS n,
         count(*) FILTER (WHERE label = 1.0 AND prediction = 1.0) AS tp,
         count(*) FILTER (WHERE label = 1.0 AND prediction = 0.0) AS fn,
         count(*) FILTER (WHERE label = 0.0 AND prediction = 1.0) AS fp,
         count(*) FILTER (WHERE label = 0.0 AND prediction = 0.0) AS tn
  FROM scored
),
pairs AS (
  SELECT sum(CASE WHEN a.p1 > b.p1 THEN 1.0 WHEN a.p1 = b.p1 THEN 0.5 ELSE 0.0 END) AS won
  FROM (SELECT p1 FROM scored WHERE label = 1.0) a, (SELECT p1 FROM scored WHERE label = 0.0) b
)""", """
SELECT n, tp, fn, fp, tn,
       CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (tp / (tp + fn) + tn / (tn + fp)) / 2.0 END AS balanced_accuracy,
       CASE WHEN n > 0 THEN (tp + tn) / n END AS accuracy,
       CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN (SELECT won FROM pairs) / ((tp + fn) * (tn + fp)) END AS roc_auc
FROM c
""")

PREDICTION_REPORT_SQL = with_ctes(LOG_ODDS_CTE, """
SELECT review_id, category, 1.0 - p1 AS probability, label, prediction,
       row_number() OVER (ORDER BY 1.0 - p1 DESC, review_id ASC)::INTEGER AS rank
FROM scored
""")

ROC_POINTS_SQL = with_ctes(LOG_ODDS_CTE + """,
tot AS (SELECT count(*) FILTER (WHERE label = 1.0) AS p, count(*) FILTER (WHERE label = 0.0) AS q FROM scored),
ths AS (SELECT p1 AS threshold, count(*) AS n_at FROM scored GROUP BY p1)""", """
SELECT t.threshold,
       CASE WHEN tot.p > 0 THEN (SELECT count(*) FROM scored s WHERE s.label = 1.0 AND s.p1 >= t.threshold) / tot.p END AS tpr,
       CASE WHEN tot.q > 0 THEN (SELECT count(*) FROM scored s WHERE s.label = 0.0 AND s.p1 >= t.threshold) / tot.q END AS fpr,
       t.n_at
FROM ths t, tot
""")

STAGE_PREVIEW_SQL = with_ctes(PREPARED_CTE, """
SELECT review_id, comments, tokens, filtered, label FROM prep2 ORDER BY review_id LIMIT 5
""")
