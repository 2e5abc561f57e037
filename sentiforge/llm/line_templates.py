"""Drop lines whose template recurs across documents.

Templates are the leaves of a tree of fixed depth. A line goes down by its number of words, then by its two leading
words; words with digits are variable fields and count as equal. In its leaf, a longer line belongs to several
templates, each with other words left open as variable fields: two of five groups of words in a line of up to 11 words,
a third of the words in a longer one. A long line also takes the branch for any leading words. The more lines would
share such a template by chance, given how frequent its fixed words are, the more places it needs.

A template that recurs is boilerplate if it stands in different places. Its place in a document is given by the
nearest lines on both sides that are at most half as frequent as itself; so the lines of a repeated passage are
judged by what stands around the whole passage. In copies of a document everything is as frequent as the line
itself, so all of them are one place, and their lines stay unless they recur elsewhere too. Copies in which some words
were changed are one place as well: their changed lines are still recognized, and few of their words are their own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiforge.llm.text_arrays import LOWER_CODES, Slice, find_words, hash_runs, mixed, ranges, slices
from sentiforge.sources.outputs import checkpointed

#: Leading words that choose a branch of the tree.
LEADING = 2
#: Words from which a line has open groups of words, and from which it has open thirds instead.
GROUPS_FROM, OPEN_FROM = 5, 12
#: Longer lines are also recognized by each stretch of about so many words.
STRETCH_WORDS = 20
#: Groups that the words of a shorter line are dealt to.
GROUPS = 5
#: A template with open groups needs so many times the places of others, and so many times those expected by chance.
OPEN_GROUPS, BEYOND_CHANCE = 4, 100
#: Word frequencies are counted for so many groups of words by hash.
FREQUENCIES = 1 << 16
#: A document is a changed copy if fewer than one in so many of its words stand in lines of its own.
OWN_WORDS = 20
#: A line of a single word needs so many times the places of others, as it's more likely to recur by chance.
SINGLE_WORD = 10
#: Lines whose places are looked up together.
LINES_AT_ONCE = 1 << 18
_FIELD, _STEP = np.uint64(0x51ED270B), np.uint64(0x9E3779B97F4A7C15)


def hash_line_words(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Where each word starts, and its hash; all words with digits have the same."""
    words = find_words(part)
    hashes = hash_runs(LOWER_CODES[part.data], words.starts, words.ends)
    digits = np.append(0, np.cumsum((part.data >= 48) & (part.data <= 57)))
    hashes[digits[words.ends] > digits[words.starts]] = _FIELD
    return words.starts, hashes


def word_frequencies(documents: DataFrame) -> tuple[np.ndarray, int]:
    """The log of the share of tokens in each of ``FREQUENCIES`` groups of words, and the number of lines."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENCIES + 1, np.int64)
        for batch in batches:
            for part in slices(batch.column("text")):
                total[:-1] += np.bincount((hash_line_words(part)[1] % np.uint64(FREQUENCIES)).astype(np.int64), minlength=FREQUENCIES)
                total[-1] += np.count_nonzero(part.data == 10) + len(part.offsets) - 1
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["words", "n"])

    found = documents.select("text").mapInArrow(count, "words long, n long").groupBy("words").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(FREQUENCIES + 1)
    total[found["words"].to_numpy()] = found["n"].to_numpy()
    return np.log(np.maximum(total[:-1], 1) / max(total[:-1].sum(), 1)), int(total[-1])


def find_leaves(hashes: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The leaf that each line reaches by its number of words and its leading words."""
    leaves = mixed(count.astype(np.uint64))
    for depth in range(LEADING):
        word = hashes[np.minimum(first + depth, len(hashes) - 1)]
        leaves = np.where(count > depth, mixed(leaves * np.uint64(5) + word), leaves)
    return leaves


def open_groups(leaves: np.ndarray, hashes: np.ndarray, shares: np.ndarray, first: np.ndarray,
                count: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Templates of lines with two groups of words open, and the log of the chance that a line fits each."""
    leading = sum(shares[first + depth] for depth in range(LEADING))
    first, count = first + LEADING, count - LEADING
    at, starts = ranges(first, count), np.cumsum(count) - count
    place = at - np.repeat(first, count)
    words, chances = mixed(hashes[at] + place.astype(np.uint64) * _STEP), shares[at]
    kept = [(np.add.reduceat(np.where(place % GROUPS == i, words, np.uint64(0)), starts),
             np.add.reduceat(np.where(place % GROUPS == i, chances, 0), starts)) for i in range(GROUPS)]
    for chosen in combinations(range(GROUPS), GROUPS - 2):
        key = leaves + np.uint64(sum(1 << i for i in chosen))
        yield mixed(mixed(key) + sum(kept[i][0] for i in chosen)), leading + sum(kept[i][1] for i in chosen)


def line_templates(documents: DataFrame, least_documents: int, least_words: int) -> DataFrame:
    """(text_id, line, place, lines, words, all_words, template, needed, first) for the templates of every line with words.

    ``line`` counts all lines of the text; ``place`` and ``lines`` count those with words; ``words`` are those of the
    line, ``all_words`` those of the text. A template recurs from ``needed`` different places on; 0 marks one that only
    tells which lines are alike. ``first`` marks a template's first line in its text.
    """

    frequencies = documents.sparkSession.sparkContext.broadcast(word_frequencies(documents))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shares, all_lines = frequencies.value
        for batch in batches:
            ids = batch.column("text_id").to_numpy()
            for part in slices(batch.column("text")):
                word_starts, hashes = hash_line_words(part)
                if not len(hashes):
                    continue
                breaks = np.flatnonzero(part.data == 10)
                starts = np.union1d(part.offsets[:-1][np.diff(part.offsets) > 0], breaks + 1)
                first = np.searchsorted(word_starts, starts)
                count = np.diff(np.append(first, len(hashes)))
                starts, first, count = (x[count > 0] for x in (starts, first, count))
                document = np.searchsorted(part.offsets, starts, "right") - 1
                number = np.searchsorted(breaks, starts) - np.searchsorted(breaks, part.offsets[document])
                edges = np.searchsorted(document, np.arange(len(part.offsets)))
                place, size = np.arange(len(document)) - edges[document], np.diff(edges)[document]
                in_text = np.bincount(document, count, len(part.offsets) - 1)[document]

                found, leaves = [], find_leaves(hashes, first, count)
                short = np.flatnonzero(count < OPEN_FROM)
                needed = np.where(count[short] >= least_words, np.where(count[short] > 1, 1, SINGLE_WORD) * least_documents, 0)
                found.append((short, mixed(leaves[short] + hash_runs(hashes, first[short], first[short] + count[short])), needed))
                middle = np.flatnonzero((count >= max(GROUPS_FROM, least_words)) & (count < OPEN_FROM))
                if len(middle):
                    word_shares = shares[(hashes % np.uint64(FREQUENCIES)).astype(np.int64)]
                    for key, chance in open_groups(leaves[middle], hashes, word_shares, first[middle], count[middle]):
                        by_chance = np.minimum(BEYOND_CHANCE * all_lines * np.exp(chance), 1 << 30)
                        found.append((middle, key, np.maximum(by_chance, OPEN_GROUPS * least_documents).astype(np.int64)))
                long = np.flatnonzero(count >= OPEN_FROM)
                begin, words = first[long], count[long]
                # a changed copy of a line still has the smallest hash of four words in a row in some of its stretches
                if len(long):
                    fours = hashes.copy()
                    for i in (1, 2, 3):
                        fours[:-i] = fours[:-i] * _STEP + hashes[i:]
                    fours, spans = mixed(fours), np.column_stack([begin, begin + words - 3]).ravel()
                    count_in = np.maximum(words // STRETCH_WORDS, np.minimum(words // OPEN_FROM, 2))
                    few = np.flatnonzero(count_in <= 2)  # the largest hash is one more chance for few stretches
                    found.append((long[few], np.maximum.reduceat(fours, spans)[::2][few], 0 * few))
                    line = np.repeat(np.arange(len(long)), count_in)
                    stretch = ranges(0 * count_in, count_in)
                    cut = [begin[line] + (words[line] - 3) * (stretch + i) // count_in[line] for i in (0, 1)]
                    found.append((long[line], np.minimum.reduceat(fours, np.column_stack(cut).ravel())[::2], 0 * line))
                cuts = [begin + words * i // 3 for i in range(4)]
                thirds = [hash_runs(hashes, a, b) for a, b in zip(cuts, cuts[1:])]
                needed = np.where(words >= least_words, least_documents, 0)
                for open_ in range(3):
                    # the first third can only be open in the branch for any leading words
                    key = mixed((leaves[long] if open_ else words.astype(np.uint64)) + np.uint64(open_ << 32))
                    for i, third in enumerate(thirds):
                        if i != open_:
                            key = mixed(key * np.uint64(5) + third)
                    found.append((long, key, needed))

                rows, templates, needed = (np.concatenate(column) for column in zip(*found))
                own = mixed(templates + mixed(document[rows].astype(np.uint64)))
                earliest = np.zeros(len(rows), bool)
                earliest[np.unique(own, return_index=True)[1]] = True
                columns = [ids[part.first + document[rows]], *(x[rows].astype(np.int32) for x in (number, place, size, count, in_text)),
                           templates.view(np.int64), needed.astype(np.int32), earliest]
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in columns], names)

    names = ["text_id", "line", "place", "lines", "words", "all_words", "template", "needed", "first"]
    return documents.mapInArrow(describe, "text_id long, line int, place int, lines int, words int, all_words int, "
                                          "template long, needed int, first boolean")


def find_places(frequent: DataFrame) -> DataFrame:
    """(template, around, needed) for every frequent template of a text, from one row per text.

    Takes ``text_id``, ``lines`` and ``all_words`` (their numbers) and ``found``: the place, words, template, needed
    places and number of documents of each frequent template. ``around`` is the same for copies of a document.
    """

    def look_around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = batch.column("lines").to_numpy().astype(np.int64)
            group = np.cumsum(sizes) // LINES_AT_ONCE
            for at in np.unique(group):
                chosen = np.flatnonzero(group == at)
                part = batch.slice(chosen[0], len(chosen))
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in places_of(part, sizes[chosen])], ["template", "around", "needed"])

    return frequent.mapInArrow(look_around, "template long, around long, needed int")


def places_of(texts: pa.RecordBatch, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    found = texts.column("found")
    text = np.repeat(np.arange(len(sizes)), found.value_lengths().to_numpy())
    place, words, template, needed, documents = (x.to_numpy() for x in found.flatten().flatten())
    # all lines in a row, with an edge of frequency 0 before and after each text
    edges = np.append(0, np.cumsum(sizes + 1))
    often = np.ones(edges[-1] + 1, np.int64)
    often[edges] = 0
    at = edges[text] + 1 + place
    name = mixed(np.arange(len(often)).astype(np.uint64) + mixed(np.repeat(
        texts.column("text_id").to_numpy().view(np.uint64), sizes + 1)[np.minimum(np.arange(len(often)), edges[-1] - 1)]))
    name[edges] = 0
    order = np.lexsort((template, documents))  # the most frequent template of a line comes last and names it
    often[at[order]], name[at[order]] = documents[order], template[order].view(np.uint64)

    half = documents // 2
    lowest = [often]  # of 1, 2, 4, ... lines from each one on
    while 1 << len(lowest) <= sizes.max():
        step = 1 << len(lowest) - 1
        lowest.append(np.minimum(lowest[-1], np.append(lowest[-1][step:], np.zeros(step, np.int64))))
    before, after = at - 1, at + 1
    for level in reversed(range(len(lowest))):
        step = 1 << level
        begin = before - step + 1
        before = np.where((begin >= 0) & (lowest[level][np.maximum(begin, 0)] > half), before - step, before)
        after = np.where(lowest[level][np.minimum(after, len(often) - 1)] > half, after + step, after)
    around = mixed(name[before] * np.uint64(3) + mixed(name[after]))

    # words of each text in lines that are at most half as frequent
    inside, line_words = np.ones(len(often), bool), np.zeros(len(often), np.int64)
    inside[edges], line_words[at] = False, words
    ranked = (np.repeat(np.arange(len(sizes)), sizes) << 40) + often[inside]
    order = np.argsort(ranked)
    before_it = np.append(0, np.cumsum(line_words[inside][order]))
    often_used = before_it[edges[text + 1] - text - 1] - before_it[np.searchsorted(ranked[order], (text << 40) + half, "right")]
    all_words = texts.column("all_words").to_numpy()[text]
    around[(all_words - often_used) * OWN_WORDS < all_words] = 0
    return template, around.view(np.int64), needed


def drop_recurring_lines(documents: DataFrame, least_documents: int = 3, least_words: int = 1) -> DataFrame:
    """The documents without lines whose template recurs, with ``lines_dropped`` as one more column.

    Takes ``doc_id`` and ``text``, and returns every row and column; an input column ``lines_dropped`` is
    replaced. A template recurs if it has at least ``least_documents`` different places, however many copies
    of documents it is in; single words and templates with open groups of words need more. Lines with fewer than ``least_words`` words stay. A null text stays null; a text
    may become empty.
    """
    text_id = F.xxhash64("doc_id", "text")
    lines = checkpointed(line_templates(documents.select(text_id.alias("text_id"), "text"), least_documents, least_words))
    # a template that many lines share by chance doesn't tell which lines are alike
    frequent = (lines.filter("first").groupBy("template").agg(F.count("*").alias("documents"), F.max("needed").alias("most"))
                .filter((F.col("documents") > 1) & ((F.col("most") <= SINGLE_WORD * least_documents) | (F.col("documents") >= F.col("most"))))
                .drop("most"))
    found = checkpointed(lines.drop("first").join(frequent, "template"))
    texts = found.groupBy("text_id").agg(F.first("lines").alias("lines"), F.first("all_words").alias("all_words"), F.collect_set(
        F.struct("place", "words", "template", "needed", "documents")).alias("found"))
    recurring = (find_places(texts).filter("needed > 0").groupBy("template", "around").agg(F.first("needed").alias("needed"))
                 .groupBy("template").agg(F.first("needed").alias("needed"), F.count("*").alias("places"))
                 .filter("places >= needed").select("template"))
    dropped = (found.select("text_id", "line", "template").join(recurring, "template").select("text_id", "line").distinct()
               .groupBy("text_id").agg(F.collect_list("line").alias("lines")))
    rows = documents.select(F.struct(*documents.columns).alias("document"), text_id.alias("text_id")).join(dropped, "text_id", "left")
    # the stretches between dropped lines; as a lambda's variable, the text is split only once
    split = F.split("document.text", "\n", -1)
    edges = F.concat(F.array(F.lit(-1)), F.array_sort("lines"), F.array(F.size(split)))
    kept = F.transform(F.array(F.struct(split.alias("all"), edges.alias("edges"))), lambda x: F.array_join(F.flatten(F.transform(
        F.sequence(F.lit(1), F.size(x["edges"]) - 1), lambda i: F.slice(
            x["all"], F.get(x["edges"], i - 1) + 2, F.get(x["edges"], i) - F.get(x["edges"], i - 1) - 1))), "\n"))[0]
    text = F.when(F.col("lines").isNull(), F.col("document.text")).otherwise(kept)
    columns = [text.alias("text") if name == "text" else F.col("document")[name].alias(name)
               for name in documents.columns if name != "lines_dropped"]
    return rows.select(*columns, F.coalesce(F.size("lines"), F.lit(0)).alias("lines_dropped"))
