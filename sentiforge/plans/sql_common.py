"""Building blocks of the DuckDB SQL that states what the review jobs return.

The SQL texts are independent restatements of each job, used by the tests
to compare a job's rows with an engine that shares none of its code.
"""

#: MLlib's default English stop-word list (181 entries, in its own order).
ENGLISH_STOP_WORDS = [
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours", "yourself",
    "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself", "it", "its", "itself", "they",
    "them", "their", "theirs", "themselves", "what", "which", "who", "whom", "this", "that", "these", "those",
    "am", "is", "are", "was", "were", "be", "been", "being", "have", "has", "had", "having", "do", "does", "did",
    "doing", "a", "an", "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by",
    "for", "with", "about", "against", "between", "into", "through", "during", "before", "after", "above",
    "below", "to", "from", "up", "down", "in", "out", "on", "off", "over", "under", "again", "further", "then",
    "once", "here", "there", "when", "where", "why", "how", "all", "any", "both", "each", "few", "more", "most",
    "other", "some", "such", "no", "nor", "not", "only", "own", "same", "so", "than", "too", "very", "s", "t",
    "can", "will", "just", "don", "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll",
    "i'd", "you'd", "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're",
    "they're", "i've", "we've", "you've", "they've", "isn't", "aren't", "wasn't", "weren't", "haven't", "hasn't",
    "hadn't", "don't", "doesn't", "didn't", "won't", "wouldn't", "shan't", "shouldn't", "mustn't", "can't",
    "couldn't", "cannot", "could", "here's", "how's", "let's", "ought", "that's", "there's", "what's", "when's",
    "where's", "who's", "why's", "would",
]

STOP_LIST_SQL = "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS) + "]"


def tokens_sql(text: str) -> str:
    """DuckDB form of the training tokenizer.

    DuckDB lower-cases the dotted capital I to a plain 'i'; the language-
    independent mapping gives 'i' followed by U+0307, so it is spelled out.
    """
    return ("list_filter(regexp_split_to_array(lower(replace(coalesce(" + text + ", ''), 'İ', 'i' || chr(775))), "
            "'[^a-zA-Z0-9_]+'), lambda x: x <> '')")


def filtered_sql(tokens: str) -> str:
    return f"list_filter({tokens}, lambda x: NOT list_contains({STOP_LIST_SQL}, lower(x)))"


#: Latest version per review (any category).
CURRENT_CTE = """cur AS (
  SELECT review_id, film_id, critic_id, updated_at, category, comments FROM (
    SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY updated_at DESC) AS rn FROM reviews)
  WHERE rn = 1
)"""

#: Labelled corpus with tokens, filtered tokens, label and split draw.
PREPARED_CTE = CURRENT_CTE + """,
lab AS (
  SELECT review_id, category, comments, coalesce(comments, '') AS text FROM cur WHERE category IN ('pos', 'neg')
),
dict AS (
  SELECT category, n_docs,
         (row_number() OVER (ORDER BY n_docs DESC, category ASC) - 1)::DOUBLE AS label
  FROM (SELECT category, count(*) AS n_docs FROM lab GROUP BY category)
),
tok AS (
  SELECT lab.*, """ + tokens_sql("text") + """ AS tokens FROM lab
),
prep AS (
  SELECT tok.review_id, tok.category, tok.comments, tok.text, tok.tokens, """ + filtered_sql("tok.tokens") + """ AS filtered,
         dict.label,
         ('0x' || substr(md5('100:' || tok.review_id::VARCHAR), 1, 8))::UBIGINT::BIGINT AS h
  FROM tok JOIN dict USING (category)
),
prep2 AS (
  SELECT *, CASE WHEN h / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS split FROM prep
)"""

#: Vocabulary over all prepared rows (min_df 0.03).
VOCAB_CTE = PREPARED_CTE + """,
occ AS (SELECT review_id, unnest(filtered) AS term FROM prep2),
stats AS (
  SELECT term, count(*) AS term_count, count(DISTINCT review_id) AS doc_freq FROM occ GROUP BY term
),
vocab AS (
  SELECT (row_number() OVER (ORDER BY term_count DESC, term ASC) - 1)::INTEGER AS term_index,
         term, term_count, doc_freq
  FROM stats WHERE doc_freq >= 0.03 * (SELECT count(*) FROM prep2)
  ORDER BY term_count DESC, term ASC LIMIT 262144
)"""

#: Log-odds stand-in model over the training rows.
LOG_ODDS_CTE = VOCAB_CTE + """,
train AS (SELECT * FROM prep2 WHERE split = 'train'),
ncls AS (
  SELECT count(*) FILTER (WHERE label = 1.0) AS n1, count(*) FILTER (WHERE label = 0.0) AS n0 FROM train
),
pres AS (
  SELECT term, count(*) FILTER (WHERE label = 1.0) AS d1, count(*) FILTER (WHERE label = 0.0) AS d0
  FROM (SELECT DISTINCT review_id, label, unnest(filtered) AS term FROM train) GROUP BY term
),
lo AS (
  SELECT v.term_index, v.term, coalesce(p.d1, 0) AS d1, coalesce(p.d0, 0) AS d0,
         ln((coalesce(p.d1, 0) + 1.0) / (n1 + 2.0)) - ln((coalesce(p.d0, 0) + 1.0) / (n0 + 2.0)) AS weight
  FROM vocab v LEFT JOIN pres p USING (term) CROSS JOIN ncls
),
icpt AS (SELECT ln((n1 + 1.0) / (n0 + 1.0)) AS b FROM ncls),
scored AS (
  SELECT t.review_id, t.category, t.label, (SELECT b FROM icpt) + coalesce(m.s, 0.0) AS margin,
         1.0 / (1.0 + exp(-((SELECT b FROM icpt) + coalesce(m.s, 0.0)))) AS p1,
         CASE WHEN 1.0 / (1.0 + exp(-((SELECT b FROM icpt) + coalesce(m.s, 0.0)))) > 0.5
              THEN 1.0 ELSE 0.0 END AS prediction
  FROM (SELECT * FROM prep2 WHERE split = 'test') t
  LEFT JOIN (
    SELECT o.review_id, sum(lo.weight) AS s
    FROM (SELECT review_id, unnest(filtered) AS term FROM prep2 WHERE split = 'test') o
    JOIN lo USING (term)
    GROUP BY o.review_id
  ) m USING (review_id)
)"""


def with_ctes(ctes: str, body: str) -> str:
    return "WITH " + ctes + "\n" + body
