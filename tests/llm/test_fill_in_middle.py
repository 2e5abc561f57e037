"""Rearranged documents against a plain version that holds each text as a whole."""

import hashlib
import re

from sentiforge.llm import fill_in_middle as fim


def plain_version(key, text: str, seed: int = 7) -> tuple:
    lines = re.findall(r"[^\n]*\n|[^\n]+", text)
    digits = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    first, second, _, which = (int(digits[i:i + 8], 16) for i in range(0, 32, 8))
    if not text or re.search("<[PSM]>", text):
        return len(lines), "plain", None, None, text
    low, high = sorted((first % (len(lines) + 1), second % (len(lines) + 1)))
    prefix, middle, suffix = ("".join(lines[a:b]) for a, b in ((0, low), (low, high), (high, None)))
    if which % 100 < 50:
        return len(lines), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(lines), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def check(spark, rows: list[tuple]) -> None:
    documents = spark.createDataFrame([(*row, "extra") for row in rows], "doc_id long, text string, form string").repartition(3)
    expected = sorted(repr((key, *plain_version(key, text or ""), text or "")) for key, text in rows)
    digests = {hashlib.sha256(text.encode()).hexdigest(): text for _, text in [(0, ""), *rows] if text is not None}
    found = fim.fill_in_middle(documents).collect()
    assert sorted(repr((x.doc_id, x.n, x.form, x.prefix_chars, x.middle_chars, x.output, digests[x.restored_sha256])) for x in found) == expected
    assert all(x.output_sha256 == hashlib.sha256(x.output.encode()).hexdigest() for x in found)
    short = fim.fill_in_middle(documents, with_text=False)
    assert "output" not in short.columns
    assert sorted(map(repr, short.collect())) == sorted(repr(row) for row in fim.fill_in_middle(documents).drop("output").collect())


def test_odd_texts(spark):
    texts = ["", None, "\n", "\n\n\n", "one line", "a\nb", "a\nb\n", "é\nü\n\n<P\n>S>\n", "has <M> inside\nb\n", "<", "\r\n\r\n", "a\x00b\n" * 9]
    rows = [(i * 100 + j, text) for j, text in enumerate(texts) for i in range(12)]
    check(spark, rows + rows[:30] + [(None, "a\nb\nc"), (5, "other text\nof the same document id\n")])


def test_texts_of_many_pieces(spark):
    long = "".join(f"line {i} é{'x' * (i % 50)}\n" for i in range(60_000))
    check(spark, [(i, long[i:]) for i in range(4)] + [(9, "é" * 700_000), (10, "short\n" + "ü" * 700_000 + "\nlast"), (11, "\n" * 600_000)])


def test_shares_and_empty_table(spark):
    documents = spark.range(2000).selectExpr("id AS doc_id", "'a\nb\nc\n' AS text")
    forms = fim.fill_in_middle(documents, percent=50, percent_spm=20).groupBy("form").count().collect()
    shares = {row.form: row["count"] / 2000 for row in forms}
    assert abs(shares["plain"] - 0.5) < 0.05 and abs(shares["spm"] - 0.1) < 0.03
    assert fim.fill_in_middle(documents.limit(0)).collect() == []
