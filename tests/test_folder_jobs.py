"""Landing-folder jobs against a plain-Python reading of the same file listing."""

import hashlib
import os
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from sentiforge.functions.stemmer import stem_terms
from sentiforge.functions.text import default_stop_words
from sentiforge.plans import folders as jobs
from sentiforge.sources.csv import read_corpus_csv

ROOT = "/landing/review_corpus/"

#: Words and their English Snowball (Porter2) stems, from the stemmer's published sample vocabulary.
PORTER2_SAMPLES = {
    "consign": "consign", "consigned": "consign", "consigning": "consign", "consignment": "consign",
    "consist": "consist", "consisted": "consist", "consistency": "consist", "consistent": "consist",
    "consistently": "consist", "consisting": "consist", "consists": "consist", "consolation": "consol",
    "consolations": "consol", "consolatory": "consolatori", "console": "consol", "consoled": "consol",
    "consoles": "consol", "consolidate": "consolid", "consolidated": "consolid", "consolidating": "consolid",
    "consoling": "consol", "consolingly": "consol", "consols": "consol", "consonant": "conson",
    "consort": "consort", "consorted": "consort", "consorting": "consort", "conspicuous": "conspicu",
    "conspicuously": "conspicu", "conspiracy": "conspiraci", "conspirator": "conspir",
    "conspirators": "conspir", "conspire": "conspir", "conspired": "conspir", "conspiring": "conspir",
    "constable": "constabl", "constables": "constabl", "constance": "constanc", "constancy": "constanc",
    "constant": "constant", "knack": "knack", "knackeries": "knackeri", "knacks": "knack", "knag": "knag",
    "knave": "knave", "knaves": "knave", "knavish": "knavish", "kneaded": "knead", "kneading": "knead",
    "knee": "knee", "kneel": "kneel", "kneeled": "kneel", "kneeling": "kneel", "kneels": "kneel",
    "knees": "knee", "knell": "knell", "knelt": "knelt", "knew": "knew", "knick": "knick", "knif": "knif",
    "knife": "knife", "knight": "knight", "knightly": "knight", "knights": "knight", "knit": "knit",
    "knits": "knit", "knitted": "knit", "knitting": "knit", "knives": "knive", "knob": "knob",
    "knobs": "knob", "knock": "knock", "knocked": "knock", "knocker": "knocker", "knockers": "knocker",
    "knocking": "knock", "knocks": "knock", "knopp": "knopp", "knot": "knot", "knots": "knot",
    "skies": "sky", "dying": "die", "news": "news", "innings": "inning", "proceed": "proceed",
    "generously": "generous", "generation": "generat", "communication": "communic", "gently": "gentl",
    "cried": "cri", "ties": "tie", "gas": "gas", "this": "this", "caresses": "caress", "hopping": "hop",
    "hoping": "hope", "happy": "happi", "relational": "relat", "a": "a", "is": "is",
}


def listing(data_dir):
    rows = pq.read_table(os.path.join(data_dir, "review_files.parquet")).to_pylist()
    latest = {}
    for r in rows:
        if r["path"] not in latest or r["modified_at"] > latest[r["path"]]["modified_at"]:
            latest[r["path"]] = r
    return latest


def reason(r):
    rel = r["path"][len(ROOT):] if r["path"].startswith(ROOT) else r["path"]
    if rel.count("/") != 1:
        return "not_in_class_folder"
    if rel.rsplit("/", 1)[1][:1] in ("_", "."):
        return "hidden"
    if r["length"] == 0:
        return "empty"
    return None


def counted(data_dir):
    """path -> (folder, decoded text) of the files the corpus scan uses."""
    out = {}
    for p, r in listing(data_dir).items():
        if reason(r) is None:
            out[p] = (p[len(ROOT):].split("/")[0], bytes(r["content"]).decode("utf-8", errors="replace"))
    return out


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_scan_corpus_decodes_whole_files(spark, data_dir):
    expected = {p: t for p, (_, t) in counted(data_dir).items()}
    got = {r.path: r.text for r in jobs.scan_corpus(spark, data_dir).collect()}
    assert got == expected


def test_labels_follow_the_folder_prefix(spark, data_dir):
    expected = {p: (f, "pos" if f.startswith("p") else "neg") for p, (f, _) in counted(data_dir).items()}
    got = {r.path: (r.folder, r.category) for r in jobs.label_from_path(spark, data_dir).collect()}
    assert got == expected


def test_rejected_files_and_reasons(spark, data_dir):
    expected = {p: reason(r) for p, r in listing(data_dir).items() if reason(r) is not None}
    got = {r.path: r.reason for r in jobs.validate_files(spark, data_dir).collect()}
    assert got == expected


def test_extracted_words_and_stem_dictionary(spark, data_dir):
    files = counted(data_dir)
    words = {p: re.findall("[a-zA-Z]+", t) for p, (_, t) in files.items()}
    got = {r.path: list(r.words) for r in jobs.extract_words_from_files(spark, data_dir).collect()}
    assert got == words
    occurrences, n_files = {}, {}
    for ws in words.values():
        for w in ws:
            occurrences[w.lower()] = occurrences.get(w.lower(), 0) + 1
        for w in {w.lower() for w in ws}:
            n_files[w] = n_files.get(w, 0) + 1
    table = {r.term: r for r in jobs.stem_dictionary(spark, data_dir).collect()}
    assert {t: (r.occurrences, r.n_files) for t, r in table.items()} == {
        t: (occurrences[t], n_files[t]) for t in occurrences}
    # documents are the stems of their words in reading order
    docs = {r.path: r.text for r in jobs.assemble_documents(spark, data_dir).collect()}
    assert docs == {p: " ".join(table[w.lower()].stem for w in ws) for p, ws in words.items()}


def test_folder_profile_counts(spark, data_dir):
    expected = {}
    for p, r in listing(data_dir).items():
        rel = p[len(ROOT):]
        folder = rel.split("/")[0] if "/" in rel else ""
        e = expected.setdefault(folder, [0, 0, 0, 0])
        e[0] += 1
        e[1] += reason(r) is None
        e[2] += r["length"] == 0
        e[3] += r["length"]
    got = {r.folder: r for r in jobs.folder_profile(spark, data_dir).collect()}
    assert {f: [r.n_files, r.n_counted, r.n_empty, r.total_bytes] for f, r in got.items()} == expected
    for f, r in got.items():
        assert r.category == (None if f == "" else ("pos" if f.startswith("p") else "neg"))


def test_porter2_published_samples(spark):
    df = spark.createDataFrame([(w,) for w in PORTER2_SAMPLES], "term string")
    got = {r.term: r.stem for r in stem_terms(df).collect()}
    wrong = {w: (got[w], s) for w, s in PORTER2_SAMPLES.items() if got[w] != s}
    assert not wrong


def test_decoding_of_ill_formed_bytes(spark):
    # made-up file bytes: a BOM, CRLF, a lone Latin-1 byte and a truncated 3-byte sequence at the end
    raw = b"\xef\xbb\xbfGood\r\nfilm\tcaf\xe9 ok\xe2\x82"
    from sentiforge.operators.files import decode_utf8
    df = spark.createDataFrame([(bytearray(raw),)], "content binary")
    text = df.select(decode_utf8(df.content).alias("t")).collect()[0].t
    assert text == "﻿Good\r\nfilm\tcaf� ok�"
    assert text == raw.decode("utf-8", errors="replace")


def test_upserted_corpus_equals_the_rebuilt_corpus(spark, data_dir):
    run = jobs.FolderRun(spark, data_dir)
    rebuilt = run.corpus.join(run.files.select("path", "modified_at"), "path")
    cols = ["path", "text", "category", "modified_at"]
    upserted = jobs.refresh_corpus_upsert(spark, data_dir)
    assert sorted(upserted.select(cols).collect()) == sorted(rebuilt.select(cols).collect())


@pytest.fixture(scope="module")
def stems(spark, data_dir):
    """Stem of every lower-cased word, from the stemmer applied to a list of words."""
    words = {w.lower() for _, t in counted(data_dir).values() for w in re.findall("[a-zA-Z]+", t)}
    return {r.term: r.stem for r in stem_terms(spark.createDataFrame([(w,) for w in words], "term string")).collect()}


def test_every_word_occurrence_is_stemmed(spark, data_dir, stems):
    expected = {(p, i, w, stems[w.lower()]) for p, (_, t) in counted(data_dir).items() for i, w in enumerate(re.findall("[a-zA-Z]+", t))}
    found = jobs.stem_corpus(spark, data_dir)
    assert dict(found.dtypes) == {"path": "string", "pos": "int", "term": "string", "stem": "string"}
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(expected) and set(rows) == expected


def test_prepared_corpus_csv_and_rejected_files(spark, data_dir, stems):
    expected = {(p, " ".join(stems[w.lower()] for w in re.findall("[a-zA-Z]+", t)), "pos" if f.startswith("p") else "neg")
                for p, (f, t) in counted(data_dir).items()}
    jobs.prepare_corpus(spark, data_dir)
    corpus = jobs.prepare_corpus(spark, data_dir)  # the second run replaces the first one's output
    assert sorted(map(tuple, corpus.collect())) == sorted(expected)
    run = jobs.FolderRun(spark, data_dir)
    stored = read_corpus_csv(spark, run.path("prepared_corpus_csv"), infer_schema=False)
    assert stored.columns == ["path", "text", "category"]
    assert sorted((r.path, r.text or "", r.category) for r in stored.collect()) == sorted(expected)
    rejected = {r.path: r.reason for r in spark.read.parquet(run.path("rejected_files")).collect()}
    assert rejected == {p: reason(r) for p, r in listing(data_dir).items() if reason(r)}


def test_keywords_of_the_folder_corpus(spark, data_dir, stems):
    """The whole way from the landing folder to keywords: vocabulary, model weights and log-odds agree on the words."""
    texts = [({stems[w.lower()] for w in re.findall("[a-zA-Z]+", t)}, f) for f, t in counted(data_dir).values()]
    stop = set(default_stop_words())
    frequency = Counter(w for words, _ in texts for w in words - stop)
    vocabulary = {r.term: r.doc_freq for r in jobs.stemmed_vocabulary(spark, data_dir).collect()}
    assert vocabulary == {w: n for w, n in frequency.items() if n >= 0.03 * len(texts)}
    for job in (jobs.train_from_folders, jobs.stemmed_top_keywords):
        rows = job(spark, data_dir).collect()
        weights = {c: [r.weight for r in sorted(rows, key=lambda r: r.rank) if r.category == c] for c in ("pos", "neg")}
        assert {r.term for r in rows} <= set(vocabulary) and all(len(w) == min(10, len(vocabulary)) for w in weights.values())
        down, up = sorted(weights.values(), key=lambda w: w[0], reverse=True)
        assert down == sorted(down, reverse=True) and up == sorted(up)
    metrics = spark.read.parquet(jobs.FolderRun(spark, data_dir).path("folder_training_metrics")).first()
    assert metrics.n == sum(side == "test" for side in (split_side_of(p) for p in counted(data_dir)))


def split_side_of(path):
    return "train" if int(hashlib.md5(f"100:{path}".encode()).hexdigest()[:8], 16) / 2**32 < 0.8 else "test"
