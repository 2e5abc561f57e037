"""Operators that read each text on its own: quality, language, licences, encoding."""

import hashlib
import os
import re
import time

import pytest
from sentencepiece import SentencePieceProcessor

from sentiforge.llm import jobs
from sentiforge.llm.encoding import encode_texts
from sentiforge.llm.language import predict_language
from sentiforge.llm.licenses import NoticeFinder, find_licenses
from sentiforge.llm.near_duplicates import group_near_duplicates
from sentiforge.llm.quality import score_quality
from sentiforge.llm.sampling import held_out, sample_per_class
from sentiforge.sources.tables import read_table

# made up for the tests: null, empty, blank, odd and very long texts, and a repeated row
ODD = [(1, None), (2, ""), (3, "  \n\t "), (4, "a  b   "), (5, "é漢字🙂 ▁x\r\n<s>"), (6, "123 !!"), (7, "word " * 60_000),
       (8, "x" * 300_000), (4, "a  b   "), (None, "no key"), (9, "MIT\nLicense, cc-by")]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame([(key, text, "en", 1.0, "x") for key, text in ODD],
                                 "doc_id long, text string, lang string, score double, ids string")


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(key, key % 2) for key in range(1, 10)], "doc_id long, quality int")


def test_encoding_equals_the_library(spark, odd, sf001):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=path)
    for documents in (odd, read_table(spark, sf001, "documents")):
        texts = [(row.doc_id, row.text or "") for row in documents.select("doc_id", "text").collect()]
        expected = sorted((str(key), ids, library.decode(ids)) for key, text in texts for ids in [library.encode(text)])
        rows = encode_texts(documents, path).collect()
        assert sorted((str(row.doc_id), row.ids, row.decoded) for row in rows) == expected
        for row in rows[:50]:
            assert row.n_tokens == len(row.ids)
            assert row.ids_sha256 == hashlib.sha256(",".join(map(str, row.ids)).encode()).hexdigest()
            assert row.decoded_sha256 == hashlib.sha256(row.decoded.encode()).hexdigest()


def test_language_of_held_out_documents(spark, sf001):
    rows = jobs.identify_language(spark, sf001).collect()
    truth = {row.doc_id: row.lang for row in read_table(spark, sf001, "documents").collect()}
    known = [row for row in rows if row.held_out and truth[row.doc_id]]
    assert len(rows) == len(truth) and len(known) > 100
    assert sum(row.lang_pred == truth[row.doc_id] for row in known) > 0.95 * len(known)


def test_language_of_odd_texts(odd):
    rows = predict_language(odd, whole_rows=True).collect()
    assert len(rows) == len(ODD)
    found = {row.doc_id: row.lang_pred for row in rows}
    assert [found[key] for key in (1, 2, 3, 6)] == ["und"] * 4 and found[7] == "en"
    assert sorted(str(row.document.text) for row in rows) == sorted(str(text) for _, text in ODD)
    assert predict_language(odd.limit(0)).count() == 0
    unlabelled = predict_language(odd.selectExpr("doc_id", "text", "cast(null as string) lang")).collect()
    assert {row.lang_pred for row in unlabelled} == {"und"}


def test_quality_of_held_out_documents(spark, sf001):
    rows = {row.doc_id: row for row in jobs.classify_quality(spark, sf001).collect()}
    truth = [(rows[row.doc_id].score, row.quality) for row in read_table(spark, sf001, "labels").collect()
             if rows[row.doc_id].held_out]
    good, bad = ([score for score, quality in truth if quality == kind] for kind in (1, 0))
    assert sum(a > b for a in good for b in bad) > 0.9 * len(good) * len(bad)
    assert all(0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows.values())


def test_quality_of_odd_texts(odd, labels):
    assert score_quality(odd, labels).count() == len(ODD)
    assert {row.score for row in score_quality(odd, labels.limit(0)).collect()} == {0.5}
    assert score_quality(odd.limit(0), labels).count() == 0


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_licence_phrases_equal_a_search_word_by_word(spark, odd, sf001):
    phrases = {("gnu", "general", "public", "license"): "gpl", ("apache", "license"): "apache", ("cc", "by"): "cc-by",
               ("mit", "license"): "mit"}
    for documents in (odd, read_table(spark, sf001, "documents")):
        expected = []
        for row in documents.select("doc_id", "text").collect():
            words = words_of(row.text)
            hits = sorted((i, label) for phrase, label in phrases.items() for i in range(len(words) - len(phrase) + 1)
                          if words[i] == phrase[0] and tuple(words[i:i + len(phrase)]) == phrase)
            expected.append((str(row.doc_id), len(words), len(hits), hits[0][0] if hits else None,
                             hits[-1][0] if hits else None, ",".join(sorted({label for _, label in hits}))))
        found = [(str(row.doc_id), *row[1:6]) for row in find_licenses(documents).collect()]
        assert sorted(found, key=str) == sorted(expected, key=str)


def test_licence_notices_with_wrong_letters(spark):
    text = "Some words. Permision is hereby granted, free of\ncharge, to any persson obtaining a copy of it."  # made up
    (row,) = find_licenses(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    (notice,) = row.notices
    assert (notice.label, notice.first_word, notice.last_word, notice.errors) == ("mit", 2, 14, 2)
    assert row.base_labels == "" and row.labels == "mit" and 0.9 < row.score < 1


def test_adjacent_licence_notices_are_all_found():
    text = " all rights reserbed all rights reserved all rights resarved "  # wrong letters made up for the test
    found = NoticeFinder({"all rights reserved": "all-rights-reserved"}).find(text)
    assert [(start, end, errors) for start, end, _, errors, _ in found] == [(1, 20, 1), (21, 40, 0), (41, 60, 1)]


def least_errors(notice, text):
    """Fewest changed, added or missing letters between ``notice`` and any run of whole words of ``text``."""
    best = len(notice)
    for start in (i + 1 for i, letter in enumerate(text[:-1]) if letter == " "):
        row = list(range(len(notice) + 1))
        for at in range(start, min(start + 2 * len(notice), len(text))):
            if text[at] == " ":
                best = min(best, row[-1])
            new = [row[0] + 1]
            for i, letter in enumerate(notice):
                new.append(min(row[i] + (letter != text[at]), row[i + 1] + 1, new[i] + 1))
            row = new
    return best


def test_changed_notices_equal_a_search_by_edit_distance():
    import random
    dice = random.Random(4)
    notice = "released under the mit license"
    finder, outcomes = NoticeFinder({notice: "mit"}), set()
    for _ in range(300):  # made up: notices with up to four wrong letters
        changed = list(notice)
        for _ in range(dice.randrange(5)):
            at = dice.randrange(len(changed))
            changed[at:at + dice.randrange(2)] = dice.choice(["", "x", "e"])
        text = f" it was {' '.join(''.join(changed).split())} in may "
        found, expected = finder.find(text), least_errors(notice, text)
        assert [errors for *_, errors, _ in found] == ([expected] if expected <= len(notice) // 12 else [])
        outcomes.add(len(found))
    assert outcomes == {0, 1}


def test_many_misspelt_notices_take_linear_time():
    text = " all rights reserbed" * 50_000 + " "  # a megabyte, made up for the test
    started = time.monotonic()
    assert len(NoticeFinder({"all rights reserved": "all-rights-reserved"}).find(text)) == 50_000
    assert time.monotonic() - started < 30


def test_hold_out_follows_the_key(spark):
    import zlib
    rows = spark.range(200).select("id", held_out("id", 5, 0).alias("out")).collect()
    assert all(row.out == (zlib.crc32(str(row.id).encode()) % 5 == 0) for row in rows)


def constructed_pair() -> tuple[str, str]:
    """Two words of 2,048 letters whose polynomials agree modulo any power of two up to 2^64."""
    word = "a"
    while len(word) < 2048:
        word += word.translate(str.maketrans("ab", "ba"))
    return word, word.translate(str.maketrans("ab", "ba"))


def test_constructed_words_stay_apart(spark):
    one, other = constructed_pair()
    texts = [one, other, f"{one} {other} {one}"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = SentencePieceProcessor(model_file=model)
    assert [list(row.ids) for row in sorted(encode_texts(table, model).collect())] == library.encode(texts)
    copies = group_near_duplicates(table.limit(2), 3, 0.85).collect()
    assert {row.component_id for row in copies} == {0, 1}


def test_language_found_late_in_its_texts(spark):
    # made up for the test: all texts begin alike, and only their last quarter differs
    ends = {"xa": "zab zeb zib zob ", "xb": "muk mok mik mek "}
    rows = [(i, "the same words stand here " * 30 + ends[lang] * 16, lang) for i, lang in enumerate(["xa", "xb"] * 60)]
    found = predict_language(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert all(row.lang_pred == rows[row.doc_id][2] for row in found)


def test_every_label_is_sampled(spark):
    rows = spark.range(30_000).selectExpr("id AS doc_id", "IF(id < 20000, 'common', string(id % 2500)) AS lang")
    counts = {row.lang: row["count"] for row in sample_per_class(rows, "lang", "doc_id", 600, most=10_000).groupBy("lang").count().collect()}
    assert len(counts) == 2501 and max(counts.values()) == 3
