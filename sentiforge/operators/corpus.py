"""The labelled corpus, its label dictionary and the preparation step."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sentiforge.functions.text import remove_stop_words, text_or_empty, tokenize

#: The two class names a labelled review may carry, compared exactly.
CLASSES = ("pos", "neg")


def labelled_reviews(current: DataFrame, category: str = "category", text: str = "comments") -> DataFrame:
    """Rows whose category is exactly one of the two classes, with ``text`` = comments or ''."""
    return (current.filter(F.col(category).isin(*CLASSES))
            .withColumn("text", text_or_empty(text)))


def label_dictionary(labelled: DataFrame, category: str = "category") -> DataFrame:
    """(category, label, n_docs): the more frequent class gets 0.0, ties go to the alphabetically first.

    The same numbering as MLlib's ``StringIndexer`` with its default
    frequency ordering. The result has one row per class, so the unpartitioned
    ranking window runs over at most two rows.
    """
    counts = labelled.groupBy(F.col(category).alias("category")).agg(F.count("*").alias("n_docs"))
    w = Window.orderBy(F.desc("n_docs"), F.asc("category"))
    return counts.select("category", (F.row_number().over(w) - 1).cast("double").alias("label"), "n_docs")


def attach_labels(df: DataFrame, dictionary: DataFrame, category: str = "category") -> DataFrame:
    """Add the numeric ``label`` of each row's class (the dictionary has at most two rows)."""
    small = dictionary.select(F.col("category").alias("_cat"), "label")
    return (df.join(F.broadcast(small), F.col(category) == F.col("_cat"), "inner").drop("_cat"))


def add_tokens(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``tokens`` (training tokenizer) and ``filtered`` (default stop words removed)."""
    return (df.withColumn("tokens", tokenize(text))
            .withColumn("filtered", remove_stop_words(F.col("tokens"))))
