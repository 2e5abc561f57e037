"""The English Snowball (Porter2) stemmer as Spark column expressions.

Written from the published definition of the English stemmer (M. F. Porter,
"Snowball: A language for stemming algorithms", 2001, and the English
stemmer's description). The input is one lower-case word of ASCII letters;
the apostrophe rules never apply to such words and are left out.

Each step is one ``select`` over a DataFrame of words, so the plan stays
linear in the number of steps: the steps are applied to the distinct words
of a corpus, and the resulting (term, stem) table is joined back.
Working columns: ``w`` (the word being stemmed, with consonant y marked as
'Y'), ``p1``/``p2`` (0-based start of regions R1 and R2 in the original
word) and ``done`` (the word is final).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VOWEL = "aeiouy"

#: Words with a fixed stem, checked before any rule (Porter2 exceptional forms).
EXCEPTIONS = {
    "skis": "ski", "skies": "sky", "dying": "die", "lying": "lie", "tying": "tie",
    "idly": "idl", "gently": "gentl", "ugly": "ugli", "early": "earli", "only": "onli", "singly": "singl",
    "sky": "sky", "news": "news", "howe": "howe", "atlas": "atlas", "cosmos": "cosmos", "bias": "bias",
    "andes": "andes",
}

#: Words left as they are once step 1a has run (Porter2 exceptional forms).
FINAL_AFTER_1A = ("inning", "outing", "canning", "herring", "earring", "proceed", "exceed", "succeed")

#: Prefixes after which region R1 starts directly.
R1_PREFIXES = ("gener", "commun", "arsen")

DOUBLES = "(bb|dd|ff|gg|mm|nn|pp|rr|tt)$"
LI_ENDING = "cdeghkmnrt"

#: Step 2 suffixes and replacements, applied in R1 ("ogi" and "li" have extra conditions).
STEP2 = [
    ("ization", "ize"), ("ational", "ate"), ("fulness", "ful"), ("ousness", "ous"), ("iveness", "ive"),
    ("tional", "tion"), ("biliti", "ble"), ("lessli", "less"),
    ("entli", "ent"), ("ation", "ate"), ("alism", "al"), ("aliti", "al"), ("ousli", "ous"), ("iviti", "ive"),
    ("fulli", "ful"),
    ("enci", "ence"), ("anci", "ance"), ("abli", "able"), ("izer", "ize"), ("ator", "ate"), ("alli", "al"),
    ("bli", "ble"), ("ogi", "og"), ("li", ""),
]

#: Step 3 suffixes and replacements, applied in R1 ("ative" only in R2).
STEP3 = [
    ("ational", "ate"), ("tional", "tion"), ("alize", "al"), ("icate", "ic"), ("iciti", "ic"),
    ("ative", ""), ("ical", "ic"), ("ness", ""), ("ful", ""),
]

#: Step 4 suffixes, deleted in R2 ("ion" only after 's' or 't').
STEP4 = ["ement", "ance", "ence", "able", "ible", "ment", "ant", "ent", "ism", "ate", "iti", "ous", "ive",
         "ize", "ion", "al", "er", "ic"]

def _w() -> Column:
    return F.col("w")


def _p1() -> Column:
    return F.col("p1")


def _p2() -> Column:
    return F.col("p2")


def _done() -> Column:
    return F.col("done")


def _chop(n: int) -> Column:
    """``w`` without its last ``n`` letters."""
    return F.expr(f"left(w, length(w) - {n})")


def _replace(suffix: str, repl: str) -> Column:
    return F.concat(_chop(len(suffix)), F.lit(repl)) if repl else _chop(len(suffix))


def _in_region(p: Column, suffix: str) -> Column:
    """The suffix lies inside the region starting at ``p``."""
    return F.length(_w()) - len(suffix) >= p


def _ends_short_syllable(word: Column) -> Column:
    """Ends in a short syllable: non-vowel, vowel, non-vowel other than w, x, Y; or is vowel + non-vowel."""
    return word.rlike(f"[^{VOWEL}][{VOWEL}][^{VOWEL}wxY]$") | word.rlike(f"^[{VOWEL}][^{VOWEL}]$")


def _region_start(word: Column, offset: Column | None = None) -> Column:
    """Start of the region after the first non-vowel that follows a vowel (end of word if none)."""
    part = word if offset is None else F.expr("substring(w, p1 + 1)")
    m = F.length(F.regexp_extract(part, f"^[^{VOWEL}]*[{VOWEL}]+[^{VOWEL}]", 0))
    base = F.lit(0) if offset is None else offset
    return F.when(m > 0, base + m).otherwise(F.length(word))


def _longest(suffixes, action) -> Column:
    """Apply ``action(suffix)`` for the longest matching suffix; no match (or failed rule) keeps ``w``."""
    expr = None
    for s in sorted(suffixes, key=len, reverse=True):
        cond = _w().endswith(s)
        expr = F.when(cond, action(s)) if expr is None else expr.when(cond, action(s))
    return expr.otherwise(_w())


def _step(df: DataFrame, new_w: Column) -> DataFrame:
    return df.select("term", F.when(_done(), _w()).otherwise(new_w).alias("w"), "p1", "p2", "done")


def _prepare(df: DataFrame, term: str) -> DataFrame:
    lw = F.lower(F.col(term))
    exc = F.create_map(*[F.lit(x) for kv in EXCEPTIONS.items() for x in kv])
    fixed = F.when(F.length(lw) <= 2, lw).otherwise(exc[lw])
    marked = F.regexp_replace(F.regexp_replace(lw, "^y", "Y"), f"([{VOWEL}])y", "$1Y")
    out = df.select(F.col(term).alias("term"), F.coalesce(fixed, marked).alias("w"), fixed.isNotNull().alias("done"))
    p1 = F.lit(None).cast("int")
    for prefix in R1_PREFIXES:
        p1 = F.when(_w().startswith(prefix), F.lit(len(prefix))) if prefix == R1_PREFIXES[0] else p1.when(
            _w().startswith(prefix), F.lit(len(prefix)))
    p1 = p1.otherwise(_region_start(_w()))
    out = out.select("term", "w", p1.alias("p1"), "done")
    return out.select("term", "w", "p1", _region_start(_w(), _p1()).alias("p2"), "done")


def _step1a(df: DataFrame) -> DataFrame:
    def act(s):
        if s == "sses":
            return _chop(2)
        if s in ("ied", "ies"):
            return F.when(F.length(_w()) > 4, _chop(2)).otherwise(_chop(1))
        if s in ("us", "ss"):
            return _w()
        return F.when(_w().rlike(f"[{VOWEL}].+s$"), _chop(1)).otherwise(_w())
    out = _step(df, _longest(["sses", "ied", "ies", "us", "ss", "s"], act))
    return out.withColumn("done", _done() | _w().isin(*FINAL_AFTER_1A))


def _step1b(df: DataFrame) -> DataFrame:
    def act(s):
        if s in ("eed", "eedly"):
            return F.when(_in_region(_p1(), s), _replace(s, "ee")).otherwise(_w())
        stem = _chop(len(s))
        short = (F.length(stem) <= _p1()) & _ends_short_syllable(stem)
        fixed = (F.when(stem.rlike("(at|bl|iz)$"), F.concat(stem, F.lit("e")))
                 .when(stem.rlike(DOUBLES), F.expr(f"left(w, length(w) - {len(s) + 1})"))
                 .when(short, F.concat(stem, F.lit("e")))
                 .otherwise(stem))
        return F.when(stem.rlike(f"[{VOWEL}]"), fixed).otherwise(_w())
    return _step(df, _longest(["eedly", "ingly", "edly", "eed", "ing", "ed"], act))


def _step1c(df: DataFrame) -> DataFrame:
    return _step(df, F.when(_w().rlike(f"^.+[^{VOWEL}][yY]$"), F.concat(_chop(1), F.lit("i"))).otherwise(_w()))


def _step2(df: DataFrame) -> DataFrame:
    def act(s):
        repl = dict(STEP2)[s]
        cond = _in_region(_p1(), s)
        if s == "ogi":
            cond = cond & _w().endswith("logi")
        if s == "li":
            cond = cond & _w().rlike(f"[{LI_ENDING}]li$")
        return F.when(cond, _replace(s, repl)).otherwise(_w())
    return _step(df, _longest([s for s, _ in STEP2], act))


def _step3(df: DataFrame) -> DataFrame:
    def act(s):
        cond = _in_region(_p2() if s == "ative" else _p1(), s)
        if s == "ative":
            cond = cond & _in_region(_p1(), s)
        return F.when(cond, _replace(s, dict(STEP3)[s])).otherwise(_w())
    return _step(df, _longest([s for s, _ in STEP3], act))


def _step4(df: DataFrame) -> DataFrame:
    def act(s):
        cond = _in_region(_p2(), s)
        if s == "ion":
            cond = cond & _w().rlike("[st]ion$")
        return F.when(cond, _chop(len(s))).otherwise(_w())
    return _step(df, _longest(STEP4, act))


def _step5(df: DataFrame) -> DataFrame:
    before_e = _chop(1)
    drop_e = _in_region(_p2(), "e") | (_in_region(_p1(), "e") & ~_ends_short_syllable(before_e))
    new_w = (F.when(_w().endswith("e") & drop_e, before_e)
             .when(_w().endswith("ll") & _in_region(_p2(), "l"), _chop(1))
             .otherwise(_w()))
    return _step(df, new_w)


def stem_terms(df: DataFrame, term: str = "term") -> DataFrame:
    """(term, stem) for every row of ``df``: the Porter2 stem of the lower-cased ``term``.

    Words of one or two letters are kept as they are; exceptional forms get
    their fixed stems. Apply it to distinct words and join the result back.
    """
    out = _prepare(df, term)
    for step in (_step1a, _step1b, _step1c, _step2, _step3, _step4, _step5):
        out = step(out)
    return out.select("term", F.regexp_replace(_w(), "Y", "y").alias("stem"))
