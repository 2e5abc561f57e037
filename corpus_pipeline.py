"""Turn raw documents into encoded training text, in stages that each write a table.

Language identification drops texts in no known language, boilerplate lines go, one document of each group
of near duplicates stays, sources are mixed to their target weights, and the mix is encoded.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiforge.llm.encoding import encode_texts
from sentiforge.llm.language import UNKNOWN, predict_language
from sentiforge.llm.line_templates import drop_recurring_lines
from sentiforge.llm.mixing import count_words, mix_sources
from sentiforge.llm.near_duplicates import group_near_duplicates
from sentiforge.sources.outputs import checkpointed
from sentiforge.sources.tables import read_table

#: A text whose language is less probable than this is in none of the known languages.
LEAST_PROBABILITY = 0.35
#: Passes over a small source for one over the largest.
MOST_REPEATS = 1.5


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents whose language is recognized; null texts and texts without letters go."""
    found = predict_language(docs, whole_rows=True)
    return found.filter((F.col("lang_pred") != UNKNOWN) & (F.col("score") >= LEAST_PROBABILITY)).select("document.*")


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents without recurring lines; a document that held nothing else goes."""
    found = drop_recurring_lines(docs).filter((F.col("lines_dropped") == 0) | (count_words("text") > 0))
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return found.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates; rows without ``doc_id`` stay."""
    kept = group_near_duplicates(docs).filter("kept AND doc_id IS NOT NULL").select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(docs.columns).union(
        docs.filter("doc_id IS NULL"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document once for each pass over its source, in the order of the mix."""
    rows = docs.select(F.struct(*docs.columns).alias("document"), "source", F.col("doc_id").alias("row_id"),
                       count_words("text").alias("tokens"))
    mixed = mix_sources(rows, most_repeats=MOST_REPEATS)
    return mixed.repartition("block").sortWithinPartitions("block", "place").select("document.*")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, in the order given."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).drop("decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", drop_boilerplate),
    ("near_dedup", drop_near_duplicates),
    ("mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES[:-1]:
        docs = checkpointed(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
