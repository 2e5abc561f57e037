"""Two-word phrases: pairs of words that follow each other more often than chance, and texts with them joined."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sentiforge.functions.text import default_stop_words
from sentiforge.operators.features import term_statistics


def word_pairs(tokens: str) -> Column:
    """(pos, pair) of every two tokens in a row of which neither is a stop word; the pair is written with a space."""
    stop = [word.lower() for word in default_stop_words()]
    following = F.slice(tokens, F.lit(2), F.greatest(F.size(tokens) - 1, F.lit(0)))
    pairs = F.zip_with(F.slice(tokens, F.lit(1), F.greatest(F.size(tokens) - 1, F.lit(0))), following, lambda a, b: F.when(
        ~F.lower(a).isin(stop) & ~F.lower(b).isin(stop), F.concat(a, F.lit(" "), b)))
    return F.filter(F.transform(pairs, lambda pair, pos: F.struct(pos.alias("pos"), pair.alias("pair"))), lambda x: x["pair"].isNotNull())


def log_likelihood(together: Column, first: Column, second: Column, total: Column) -> Column:
    """Twice the log-likelihood ratio of a 2 x 2 table against independent rows and columns; empty cells add 0."""
    cells = [(together, first, second), (first - together, first, total - second), (second - together, total - first, second),
             (total - first - second + together, total - first, total - second)]
    return 2 * sum(F.when(seen > 0, seen * F.log(seen.cast("double") * total / (row.cast("double") * column))).otherwise(0.0)
                   for seen, row, column in cells)


def find_phrases(pairs: DataFrame, least_documents: int = 5, least_score: float = 10.83) -> DataFrame:
    """(first, second, pair_count, doc_freq, score) of the pairs that follow each other more often than chance.

    ``pairs`` holds one array of pairs per text, as in the column ``pairs``. Only the counts of different pairs are
    shuffled a second time, to add up how often each word comes first or second.
    """
    counts = term_statistics(pairs, "pairs").select(
        F.substring_index("term", " ", 1).alias("first"), F.substring_index("term", " ", -1).alias("second"),
        F.col("term_count").alias("pair_count"), "doc_freq")
    total = counts.agg(F.sum("pair_count")).scalar()
    sums = [counts.groupBy(side).agg(F.sum("pair_count").alias(f"n_{side}")) for side in ("first", "second")]
    found = counts.filter(F.col("doc_freq") >= least_documents).join(sums[0], "first").join(sums[1], "second").withColumn("_n", total)
    return (found.withColumn("score", log_likelihood(*map(F.col, ("pair_count", "n_first", "n_second", "_n"))))
            .filter((F.col("pair_count") * F.col("_n").cast("double") > F.col("n_first") * F.col("n_second").cast("double"))
                    & (F.col("score") >= least_score)).select("first", "second", "pair_count", "doc_freq", "score"))


def joined_places(docs: DataFrame, phrases: DataFrame, key: str) -> DataFrame:
    """(key, pos, pair): where phrases are joined when each text is read from its left.

    Takes ``pairs`` of (pos, pair). In a run of phrases that each begin with the last one's second word, every other
    one is joined.
    """
    known = phrases.select(F.concat_ws(" ", "first", "second").alias("pair"))
    found = docs.select(key, F.inline("pairs")).join(known, "pair")
    in_text = Window.partitionBy(key).orderBy("pos")
    runs = found.withColumn("_run", F.col("pos") - F.row_number().over(in_text))
    place = F.row_number().over(Window.partitionBy(key, "_run").orderBy("pos"))
    return runs.withColumn("_place", place).filter("_place % 2 = 1").select(key, "pos", "pair")


def join_tokens(tokens: Column, places: Column) -> Column:
    """``tokens`` with every two from one of the sorted ``places`` on written as one, with an underscore."""
    whole = F.array(F.struct(tokens.alias("all"), F.concat(F.array(F.lit(-2)), places, F.array(F.size(tokens))).alias("at")))

    def pieces(x: Column) -> Column:
        def piece(i: Column) -> Column:  # the tokens since the last joined pair, and the next pair
            begin, end = F.get(x["at"], i - 1) + 2, F.get(x["at"], i)
            pair = F.array_join(F.slice(x["all"], end + 1, F.lit(2)), "_")
            return F.concat(F.slice(x["all"], begin + 1, end - begin), F.when(i < F.size(x["at"]) - 1, F.array(pair)).otherwise(F.array()))
        return F.flatten(F.transform(F.sequence(F.lit(1), F.size(x["at"]) - 1), piece))

    return F.transform(whole, pieces)[0]
