import pytest

from sentiforge.plans import profiles as jobs
from sentiforge.plans import profiles_sql as sql
from sentiforge.plans import reviews_sql
from tests.oracle import assert_same_rows, duck_rows

CASES = [
    (jobs.corpus_profile, sql.CLASS_PROFILE_SQL),
    (jobs.term_doc_freq_by_class, sql.TERM_CLASS_DOC_FREQ_SQL),
    (jobs.split_leakage, sql.LEAKED_TEXTS_SQL),
    (jobs.stopword_coverage, sql.STOP_LIST_COVERAGE_SQL),
    (jobs.vocabulary_size_by_min_df, sql.FLOOR_SIZES_SQL),
    (jobs.approx_top_terms, sql.TOP_DOC_FREQ_TERMS_SQL),
    (jobs.review_language_profile, sql.LETTER_PROFILE_SQL),
]


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_job_matches_sql(spark, request, which, job, query):
    data_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, data_dir), data_dir, query)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_vocabulary_size_estimate_within_five_percent(spark, request, which):
    data_dir = request.getfixturevalue(which)
    _, exact = duck_rows(data_dir, reviews_sql.PREPARED_REVIEWS_SQL.replace(
        "SELECT review_id, tokens, filtered, label FROM prep2",
        "SELECT count(DISTINCT t) FROM (SELECT unnest(filtered) AS t FROM prep2)"))
    est = jobs.approx_vocabulary_size(spark, data_dir).collect()[0].n_terms
    assert abs(est - exact[0][0]) <= 0.05 * exact[0][0]


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_length_quantiles_rank_error(spark, request, which):
    data_dir = request.getfixturevalue(which)
    _, lens = duck_rows(data_dir, reviews_sql.PREPARED_REVIEWS_SQL.replace(
        "SELECT review_id, tokens, filtered, label FROM prep2",
        "SELECT category, len(tokens) FROM prep2"))
    groups = {"all": sorted(n for _, n in lens)}
    for c, n in lens:
        groups.setdefault(c, []).append(n)
    rows = jobs.approx_length_quantiles(spark, data_dir).collect()
    assert len(rows) == 3 * len(groups)
    for r in rows:
        vals = sorted(groups[r.grp])
        size = len(vals)
        lo = sum(1 for v in vals if v < r.n_tokens)
        hi = sum(1 for v in vals if v <= r.n_tokens)
        target = r.q * size
        assert r.n_tokens in vals
        assert lo - 0.01 * size <= target <= hi + 0.01 * size


def test_letter_profile_on_hand_made_reviews(spark):
    from sentiforge.operators.profiling import letter_profile
    rows = [
        ("pos", "Great film"),                   # ASCII only
        ("pos", "caf\u00e9 \u212a \uff21\uff22"),   # accent, Kelvin sign, full-width letters
        ("neg", "\u3053\u308c\u306f ok \U0001F600 42"),  # kana, emoji, digits
        ("neg", None),
        (None, "\u0645\u0631\u062d\u0628\u0627"),   # Arabic letters only
        ("POS", "!!!"),
    ]
    df = spark.createDataFrame(rows, "category string, comments string")
    got = {r.grp: r for r in letter_profile(df).collect()}
    expected = {}
    for cat, text in rows:
        grp = cat if cat in ("pos", "neg") else ("unlabelled" if cat is None else "other")
        t = text or ""
        n_l = sum(c.isalpha() for c in t)
        n_a = sum(c.isascii() and c.isalpha() for c in t)
        e = expected.setdefault(grp, [0, 0, 0, 0])
        e[0] += 1
        e[1] += n_l
        e[2] += n_l - n_a
        e[3] += (n_l - n_a) * 2 > n_l
    assert {g: [r.n_reviews, r.n_letters, r.n_non_ascii_letters, r.n_mostly_non_ascii]
            for g, r in got.items()} == expected
    assert got["other"].non_ascii_share is None
    assert got["unlabelled"].non_ascii_share == 1.0
