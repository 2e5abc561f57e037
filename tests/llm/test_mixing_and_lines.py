"""Source mixing and recurring lines on small invented rows and on the stored documents."""

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from sentiforge.llm.line_templates import drop_recurring_lines
from sentiforge.llm.mixing import count_words, mix_sources
from sentiforge.sources.tables import read_table


def test_mix_follows_the_weights(spark):
    rows = spark.range(20_000).select(
        F.col("id").alias("row_id"), (F.col("id") % 7 + 1).alias("tokens"),
        F.when(F.col("id") < 15_000, "large").when(F.col("id") < 19_000, "middle").when(F.col("id") < 19_990, "small").alias("source"))
    mixed = mix_sources(rows, evenness=0.9, most_repeats=6.0, block_tokens=20_000).collect()
    first = [row.row_id for row in mixed if row["pass"] == 0]
    assert sorted(first) == list(range(20_000))
    assert len({(row.row_id, row["pass"]) for row in mixed}) == len(mixed)
    tokens, passes, by_block = Counter(), Counter(), defaultdict(Counter)
    weights = {row.source: row.weight for row in mixed}
    for row in mixed:
        tokens[row.source] += row.tokens
        passes[row.source] = max(passes[row.source], row["pass"] + 1)
        by_block[row.block][row.source] += row.tokens
    assert abs(sum(weights.values()) - 1) < 1e-9 and passes["large"] == 1 and max(passes.values()) <= 6
    for source in ("large", "middle", "small"):
        assert abs(tokens[source] / sum(tokens.values()) - weights[source]) < 0.01
        assert all(abs(block[source] / sum(block.values()) - weights[source]) < 0.06 for block in by_block.values())


def test_mix_of_odd_sources(spark):
    rows = [(1, None, 5), (2, "", 0), (3, "a", 3), (3, "a", 3), (4, "a", 1)]
    table = spark.createDataFrame(rows, "row_id long, source string, tokens long")
    assert {row.row_id for row in mix_sources(table).collect()} == {1, 2, 3, 4}
    assert mix_sources(table.limit(0)).count() == 0
    one = mix_sources(table.filter("source = 'a'")).collect()
    assert sorted(row.row_id for row in one) == [3, 3, 4]


def test_words_are_counted_between_white_space(spark):
    table = spark.createDataFrame([(None,), ("",), (" a\tb\n\n é ",)], "text string")
    assert [row.n for row in table.select(count_words("text").alias("n")).collect()] == [0, 0, 3]


def test_recurring_lines_go_and_copies_stay(spark):
    notice = "Read {} more articles on this site with a free account before the month ends."  # all made up
    unlike = [f"This is text number{chr(97 + i)} about topic{chr(97 + i)} and nothing else at all." for i in range(20)]
    texts = [f"{'Intro ' * (i + 6)}\n{notice.format(i)}\n{unlike[i]}" for i in range(8)]
    original = "The first line of a story that was copied.\nThe second line of a story that was copied.\nIts end is here, dear reader."
    texts += [original] * 6 + [None, "", "\n\n", "short line\nshort line", "\n".join(["the same line again and again"] * 9)]
    documents = spark.createDataFrame([(i, text, 7) for i, text in enumerate(texts)], "doc_id long, text string, lines_dropped int")
    found = {row.doc_id: row for row in drop_recurring_lines(documents).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        expected = text if i >= 8 else f"{'Intro ' * (i + 6)}\n{unlike[i]}"
        assert (found[i].text, found[i].lines_dropped) == (expected, int(i < 8)), i
    assert drop_recurring_lines(documents.limit(0)).count() == 0


def own_line(i):
    """A line that shares no words with those of other numbers; made up for the tests."""
    return " ".join(f"{chr(97 + i // 26)}{chr(97 + i % 26)}{chr(97 + k)}word" for k in range(4 + i % 9))


def texts_left(spark, texts):
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [row.text for row in sorted(drop_recurring_lines(documents).collect(), key=lambda row: row.doc_id)]


def test_repeated_passages_go_as_a_whole(spark):
    passage = "\n".join(f"{word} part of a notice that many sites show" for word in ("One", "Second another", "The third and last"))
    parts = [(own_line(2 * i), own_line(2 * i + 1)) for i in range(8)]
    assert texts_left(spark, [f"{a}\n{passage}\n{b}" for a, b in parts]) == [f"{a}\n{b}" for a, b in parts]
    assert texts_left(spark, [f"{passage}\n\n{a}" for a, _ in parts]) == [f"\n{a}" for a, _ in parts]
    assert texts_left(spark, [f"{a}\n{passage}" for a, _ in parts]) == [a for a, _ in parts]


def test_copies_do_not_hide_a_notice(spark):
    notice = "This notice stands on many pages of the site"
    parts = [(own_line(2 * i), own_line(2 * i + 1)) for i in range(9)]
    texts = [f"{a}\n{notice}\n{b}" for a, b in parts[:8]] + ["\n".join([parts[8][0], notice, parts[8][1]])] * 60
    assert texts_left(spark, texts) == [f"{a}\n{b}" for a, b in parts[:8] + parts[8:] * 60]
    assert texts_left(spark, texts[8:]) == texts[8:]


def test_short_lines_take_part(spark):
    parts = [(own_line(2 * i), own_line(2 * i + 1)) for i in range(40)]
    texts = [f"{a}\nRead more\nShare\n{b}" for a, b in parts]
    assert texts_left(spark, texts) == [f"{a}\n{b}" for a, b in parts]
    assert texts_left(spark, texts[:8]) == [f"{a}\nShare\n{b}" for a, b in parts[:8]]


def test_short_lines_with_variable_words_go(spark):
    names, parts = "Anna Ben Carla Dan Eva Finn Gina Hugo Ida Jan Kim Lea Max Nina Otto".split(), ["Sports", "Science", "Travel", "Food"]  # made up
    own = [(own_line(2 * i), own_line(2 * i + 1)) for i in range(15)]
    texts = [f"{a}\nPosted by {names[i]} in {parts[i % 4]} today\n{b}" for i, (a, b) in enumerate(own)]
    assert texts_left(spark, texts) == [f"{a}\n{b}" for a, b in own]


def test_menus_go_and_changed_copies_stay(spark):
    for size in (12, 26, 40):
        menu = [own_line(400 + i) for i in range(size)]
        own = [[own_line(4 * i + j) for j in range(4)] for i in range(60)]
        texts = ["\n".join(menu[:size // 2] + lines + menu[size // 2:]) for lines in own]
        assert texts_left(spark, texts) == ["\n".join(lines) for lines in own], size
    random.seed(3)
    story = [[f"w{chr(97 + i)}{chr(97 + j // 26)}{chr(97 + j % 26)}" for j in range(random.choice([4, 9, 30, 80]))] for i in range(26)]
    changed = ["\n".join(" ".join(f"x{chr(97 + n % 26)}{word}" if random.random() < 0.03 else word for word in line) for line in story)
               for n in range(20)]
    copies = ["\n".join(map(" ".join, story))] * 10 + changed
    assert texts_left(spark, copies) == copies


def test_very_long_text(spark):
    notice = "This notice stands on many pages of the site"
    long = "\n".join(f"{chr(97 + i % 26)}{'own' * (i % 7)} line {'abcdefghij'[i % 10]} {i}" for i in range(100_000))
    texts = [f"{notice}\n{long}\n{notice}"] + [f"{own_line(i)}\n{notice}\n{own_line(i + 20)}" for i in range(9)]
    left = texts_left(spark, texts)
    assert left[1:] == [f"{own_line(i)}\n{own_line(i + 20)}" for i in range(9)] and notice not in left[0]


def test_few_documents_lose_lines(spark, sf001):
    documents = read_table(spark, sf001, "documents")
    found = drop_recurring_lines(documents)
    assert found.columns == [*documents.columns, "lines_dropped"] and found.count() == documents.count()
    words = found.agg(F.sum(count_words("text"))).first()[0] / documents.agg(F.sum(count_words("text"))).first()[0]
    assert 0.9 < words < 1
