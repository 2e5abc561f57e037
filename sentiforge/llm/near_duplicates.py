"""Group documents whose texts are nearly the same, by compressed MinHash registers.

The shingle hashes of a text fall into ``REGISTERS`` buckets. Each register keeps its bucket's smallest
hash in 16 bits: how many zeros it begins with and the ten bits after the first one. Bands of registers
name candidates; an estimate of the similarity, corrected for registers that agree by chance, drops
clearly different pairs; the rest are confirmed on the full shingle sets.

Equal sets are joined first. Within a bucket of candidates every text is compared with one leader, the
text that shares most buckets with others, which in a group of copies is the one they stem from. Then
only texts that are not yet connected are compared with each other, and of these only such whose
distances from the leader allow a link: the Jaccard distance obeys the triangle inequality. So a large
group of copies costs about one comparison per text, and no link between different groups is lost.
Where a leader has many companions, these are compared in blocks within a task, which returns links only.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sentiforge.operators.components import connected_components
from sentiforge.llm.text_arrays import Slice, find_words, hash_words, mixed, ranges, slices
from sentiforge.sources.outputs import checkpointed

REGISTERS, MANTISSA_BITS, BAND_ROWS = 128, 10, 4
#: Companions of a leader that are compared pair by pair, and sets in a block where there are more.
FEW, BLOCK = 32, 1000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(part: Slice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle hashes of each document in rising order, and where each document's begin and end.

    A shingle is ``size`` lower-cased words; a text with fewer words is one shingle, one without words none.
    """
    words = find_words(part)
    hashes = hash_words(part, words)
    found = []
    for first, last in zip(words.bounds[:-1], words.bounds[1:]):
        width = min(size, last - first)
        if width:
            shingles = np.full(last - first - width + 1, width, np.uint64)
            for i in range(width):
                shingles = shingles * _STEP + hashes[first + i:last - width + 1 + i]
            shingles = np.sort(mixed(shingles))
            found.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
        else:
            found.append(np.empty(0, np.uint64))
    return np.concatenate(found), np.append(0, np.cumsum([len(x) for x in found]))


def registers_of(sets: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A row of registers for each set; 0 marks an empty bucket."""
    found = np.zeros((len(bounds) - 1, REGISTERS), np.uint16)
    places = np.repeat(np.arange(len(bounds) - 1) * REGISTERS, np.diff(bounds)) + (sets >> np.uint64(57)).astype(np.int64)
    first = np.flatnonzero(np.append(True, places[1:] != places[:-1])) if len(places) else places  # smallest in its bucket
    part, length = np.frexp((sets[first] << np.uint64(7)).astype(np.float64))
    zeros = np.minimum(64 - length, 62)
    found.ravel()[places[first]] = (zeros << MANTISSA_BITS) + ((part - 0.5) * (2 << MANTISSA_BITS)).astype(np.int64) + 1
    return found


def band_keys(registers: np.ndarray) -> np.ndarray:
    """A hash of each band; an empty register borrows from the next filled one before it, with its distance."""
    twice = np.concatenate([registers, registers], axis=1)
    columns = np.arange(2 * REGISTERS)
    source = np.maximum.accumulate(np.where(twice > 0, columns, 0), axis=1)[:, REGISTERS:]
    filled = np.take_along_axis(twice, source, axis=1).astype(np.uint64) + (
        (columns[REGISTERS:] - source).astype(np.uint64) << np.uint64(16))
    bands = filled.reshape(len(registers), -1, BAND_ROWS)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for i in range(BAND_ROWS):
        keys = mixed(keys * _STEP + bands[:, :, i])
    return keys


@cache
def chance_agreement(left: int, right: int) -> float:
    """Probability that registers of disjoint sets with ``2**left`` and ``2**right`` elements agree."""
    edges = 2.0 ** -np.arange(0, 63)[:, None] * np.linspace(1, 0.5, (1 << MANTISSA_BITS) + 1)[None, :]
    loads = [max(2.0**n / REGISTERS, 1e-9) for n in (left, right)]
    boxes = [np.exp(-load * edges[:, 1:]) - np.exp(-load * edges[:, :-1]) for load in loads]
    return float((boxes[0] * boxes[1]).sum() / np.prod([1 - np.exp(-load) for load in loads]))


def highest_similarity(left: np.ndarray, right: np.ndarray, n_left: int, n_right: int) -> float:
    """The estimated similarity plus six standard deviations (of a similarity of one half, the largest)."""
    used = (left > 0) | (right > 0)
    agree = ((left == right) & used).sum() / max(used.sum(), 1)
    chance = chance_agreement(int(np.log2(n_left)), int(np.log2(n_right)))
    return min((agree - chance) / (1 - chance) + 3 / max(used.sum(), 1) ** 0.5, 1.0)


def sketch(documents: DataFrame, shingle_words: int) -> DataFrame:
    """(doc_id, n_shingles, set_hash, set_hash2, registers) of each document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = [[], [], [], []]
            for part in slices(batch.column("text")):
                sets, bounds = shingle_sets(part, shingle_words)
                for i, values in enumerate((sets, mixed(sets * _STEP))):
                    sums = np.append(np.uint64(0), np.cumsum(values, dtype=np.uint64))
                    columns[i + 1].append((sums[bounds[1:]] - sums[bounds[:-1]]).view(np.int64))
                columns[0].append(np.diff(bounds))
                columns[3] += [row.tobytes() for row in registers_of(sets, bounds)]
            arrays = [pa.array(np.concatenate(x) if x else [], pa.int64()) for x in columns[:3]]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *arrays, pa.array(columns[3], pa.binary())],
                                             ["doc_id", "n_shingles", "set_hash", "set_hash2", "registers"])

    key = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        describe, f"doc_id {key}, n_shingles long, set_hash long, set_hash2 long, registers binary")


def explode_bands(sets: DataFrame) -> DataFrame:
    """(band, set_id) for every band of every set."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            registers = np.frombuffer(b"".join(batch.column("registers").to_pylist()), np.uint16).reshape(-1, REGISTERS)
            keys = band_keys(registers)
            rows = pa.array(np.repeat(np.arange(len(keys)), keys.shape[1]))
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), batch.column("set_id").take(rows)],
                                             ["band", "set_id"])

    key = sets.schema["set_id"].dataType.simpleString()
    return sets.select("set_id", "registers").mapInArrow(cut, f"band long, set_id {key}")


def with_both(pairs: DataFrame, sets: DataFrame, column: str) -> DataFrame:
    """``pairs`` (a, b) with the number of shingles and ``column`` of both sets."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("set_id").alias(side), F.col("n_shingles").alias(f"n_{side}"),
                                       F.col(column).alias(f"{column}_{side}")), side)
    return pairs


def compare(pairs: DataFrame, sets: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """(a, b, least, most, linked): bounds of the Jaccard similarity of each pair of ``pairs`` (a, b).

    Both are the exact value on the full shingle sets, unless the estimate rules out ``similarity``.
    """
    key = pairs.schema["a"].dataType.simpleString()
    percent = round(100 * similarity)

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(name).to_pylist() for name in ("registers_a", "registers_b", "n_a", "n_b")))
            most = [highest_similarity(np.frombuffer(a, np.uint16), np.frombuffer(b, np.uint16), n_a, n_b)
                    for a, b, n_a, n_b in rows]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(most, pa.float64())],
                                             ["a", "b", "most"])

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            exact, linked = [], []
            for a, b in zip(batch.column("shingles_a"), batch.column("shingles_b")):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = int((b[np.minimum(np.searchsorted(b, a), len(b) - 1)] == a).sum())
                exact.append(both / (len(a) + len(b) - both))
                linked.append(100 * both >= percent * (len(a) + len(b) - both))
            exact = pa.array(exact, pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), exact, exact, pa.array(linked, pa.bool_())],
                                             ["a", "b", "least", "most", "linked"])

    estimated = checkpointed(with_both(pairs, sets, "registers").mapInArrow(estimate, f"a {key}, b {key}, most double"))
    confirmed = with_both(estimated.filter(F.col("most") >= similarity).select("a", "b"), texts, "shingles").mapInArrow(
        verify, f"a {key}, b {key}, least double, most double, linked boolean")
    return confirmed.union(estimated.filter(F.col("most") < similarity).select(
        "a", "b", F.lit(0.0), "most", F.lit(False)))


def full_sets(documents: DataFrame, wanted: DataFrame, shingle_words: int) -> DataFrame:
    """(set_id, n_shingles, shingles) of the documents in ``wanted`` (set_id)."""

    def list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch.column("text")):
                sets, bounds = shingle_sets(part, shingle_words)
                rows = [sets[first:last].tobytes() for first, last in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("set_id").slice(part.first, len(rows)), pa.array(np.diff(bounds), pa.int64()),
                     pa.array(rows, pa.binary())], ["set_id", "n_shingles", "shingles"])

    key = wanted.schema["set_id"].dataType.simpleString()
    texts = documents.select(F.col("doc_id").alias("set_id"), "text").join(wanted, "set_id", "left_semi")
    return texts.dropDuplicates(["set_id"]).mapInArrow(
        list_shingles, f"set_id {key}, n_shingles long, shingles binary")


def candidate_buckets(sets: DataFrame) -> DataFrame:
    """(band, set_id, leader) of every bucket that several sets share.

    The leader is the set with the most companions over all its buckets; the smaller id if equal.
    """
    bands = checkpointed(explode_bands(sets))
    shared = checkpointed(bands.groupBy("band").agg(F.count("*").alias("size")).filter("size > 1"))
    crowded = checkpointed(bands.join(shared, "band"))
    companions = crowded.groupBy("set_id").agg(F.sum("size").alias("companions"))
    ranked = crowded.select("band", "set_id").join(companions, "set_id")
    leaders = ranked.groupBy("band").agg(F.max("companions").alias("companions")).join(ranked, ["band", "companions"]).groupBy(
        "band").agg(F.min("set_id").alias("leader"))
    return checkpointed(crowded.drop("size").join(leaders, "band"))


def companions_of(compared: DataFrame, groups: DataFrame) -> DataFrame:
    """(leader, set_id, least, most, component, apart) of the sets of each leader that has some ``apart``.

    ``compared`` bounds the similarity of each set and its leader; ``groups`` (node, component) has the
    components so far. A set is apart if it is outside the leader's component.
    """
    placed = (compared.select(F.col("a").alias("leader"), F.col("b").alias("set_id"), "least", "most")
              .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
              .join(groups.select(F.col("node").alias("leader"), F.col("component").alias("main")), "leader", "left")
              .withColumn("component", F.coalesce("component", "set_id"))
              .withColumn("apart", F.col("component") != F.coalesce("main", "leader")).drop("main"))
    placed = checkpointed(placed)
    sizes = placed.groupBy("leader").agg(F.count("*").alias("size"), F.max("apart").alias("open")).filter("open AND size > 1")
    return placed.join(sizes.drop("open"), "leader")


def pairs_left(companions: DataFrame, similarity: float) -> DataFrame:
    """Pairs (a, b) of sets with one leader, in different components, whose distances from it allow a link."""
    apart = companions.filter("apart").select("leader", F.col("set_id").alias("a"), F.col("component").alias("own"),
                                              F.col("least").alias("own_least"), F.col("most").alias("own_most"))
    reach = F.lit(1 - similarity + 1e-9)
    return (apart.join(companions, "leader")
            .filter((F.col("own") != F.col("component")) & (~F.col("apart") | (F.col("a") < F.col("set_id")))
                    & (F.col("least") - F.col("own_most") <= reach) & (F.col("own_least") - F.col("most") <= reach))
            .select("a", F.col("set_id").alias("b")).distinct())


def links_by_block(companions: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) of sets with one leader that lie in different components: one for each set and component.

    Both the sets that are apart and all sets are dealt into blocks of about ``BLOCK`` sets; a task compares
    one block of each on the full shingle sets.
    """
    percent = round(100 * similarity)
    key = companions.schema["set_id"].dataType.simpleString()

    def compare_blocks(table: pa.Table) -> pa.Table:
        side = table.column("apart").to_numpy()
        ids, components = (table.column(name).to_numpy() for name in ("set_id", "component"))
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")]
        others = np.flatnonzero(~side)
        found = []
        if len(others):
            sizes = np.array([len(sets[i]) for i in others])
            values, owners = np.concatenate([sets[i] for i in others]), np.repeat(np.arange(len(others)), sizes)
            order = np.argsort(values)
            values, owners = values[order], owners[order]
            for i in np.flatnonzero(side):
                first = np.searchsorted(values, sets[i])
                hits = owners[ranges(first, np.searchsorted(values, sets[i], "right") - first)]
                both = np.bincount(hits, minlength=len(others))
                linked = others[(100 * both >= percent * (len(sets[i]) + sizes - both)) & (components[others] != components[i])]
                found += [(ids[i], ids[linked[j]]) for j in np.unique(components[linked], return_index=True)[1]]
        return pa.table({"a": pa.array([a for a, _ in found], table.schema.field("set_id").type),
                         "b": pa.array([b for _, b in found], table.schema.field("set_id").type)})

    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    own, each = F.pmod(F.xxhash64("set_id"), blocks).cast("int"), F.explode(F.sequence(F.lit(0), blocks - 1))
    columns = ["leader", "set_id", "component"]
    dealt = companions.filter("apart").select(*columns, F.lit(True).alias("apart"), own.alias("row"), each.alias("column")).union(
        companions.select(*columns, F.lit(False), each.alias("row"), own.alias("column")))
    return dealt.join(texts.select("set_id", "shingles"), "set_id").groupBy("leader", "row", "column").applyInArrow(
        compare_blocks, f"a {key}, b {key}")


def group_near_duplicates(documents: DataFrame, shingle_words: int = 5, similarity: float = 0.8) -> DataFrame:
    """Groups of documents connected by a Jaccard similarity of at least ``similarity``.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns one row per input row: ``doc_id``,
    ``n_shingles`` (distinct runs of ``shingle_words`` lower-cased words; a shorter text is one run),
    ``component_id`` (the smallest ``doc_id`` that links lead to) and ``kept`` (the document is that one).
    Texts without words are linked with nothing. Rows that repeat a ``doc_id`` count as one document. A
    row without ``doc_id`` is linked with nothing and kept, with no component.
    """
    described = checkpointed(sketch(documents, shingle_words))
    content = ["n_shingles", "set_hash", "set_hash2"]
    filled = described.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    # written first, so that the join deals out both sides anew and can split a large group of copies
    copies = checkpointed(filled.groupBy(*content).agg(F.min("doc_id").alias("set_id")))
    members = checkpointed(filled.join(copies, content).select("doc_id", "set_id"))
    sets = checkpointed(filled.join(copies.select("set_id"), F.col("doc_id") == F.col("set_id"), "left_semi")
                        .select(F.col("doc_id").alias("set_id"), "n_shingles", "registers").dropDuplicates(["set_id"]))

    crowded = candidate_buckets(sets)
    texts = checkpointed(full_sets(documents, crowded.select("set_id").distinct(), shingle_words))
    first = crowded.filter("set_id != leader").select(F.col("leader").alias("a"), F.col("set_id").alias("b")).distinct()
    compared = checkpointed(compare(first, sets, texts, similarity))
    links = compared.filter("linked").select("a", "b")
    groups = checkpointed(connected_components(links))
    companions = checkpointed(companions_of(compared, groups))
    few, many = companions.filter(F.col("size") <= FEW), companions.filter(F.col("size") > FEW)
    more = checkpointed(compare(pairs_left(few, similarity), sets, texts, similarity).filter("linked").select("a", "b")
                        .union(links_by_block(many, texts, similarity)))
    groups = connected_components(links.union(more)) if more.take(1) else groups

    components = members.join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "doc_id", F.coalesce("component", "set_id").alias("component_id")).dropDuplicates(["doc_id"])
    return (described.select("doc_id", "n_shingles").join(components, "doc_id", "left")
            .withColumn("component_id", F.coalesce("component_id", "doc_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
