"""Jobs over the landing folder of class-labelled review files.

The folder state comes from a listing table with one row per file version
(path, modified_at, length, content), the same shape Spark's ``binaryFile``
reader gives for a real folder (:func:`sentiforge.sources.tables.read_landing_folder`).
"""

from __future__ import annotations

import datetime as dt
import re
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiforge.functions.split import fold_of, split_draw, split_side
from sentiforge.functions.text import extract_words
from sentiforge.operators import files as fo
from sentiforge.operators import metrics, model as mdl
from sentiforge.operators.corpus import add_tokens, attach_labels, label_dictionary
from sentiforge.operators.features import count_vectorizer, fit_vocabulary, vocabulary_terms
from sentiforge.operators.ranking import top_keywords
from sentiforge.operators.upsert import assert_same_rows, upsert_corpus
from sentiforge.operators.weights import log_odds_weights
from sentiforge.plans.context import checkpointed
from sentiforge.session import output_path
from sentiforge.sources.csv import read_corpus_csv, write_corpus_csv
from sentiforge.sources.outputs import write_table
from sentiforge.sources.tables import read_landing_folder, read_review_files

#: Root of the landing folder as it appears in listed paths.
CORPUS_ROOT = "/landing/review_corpus/"


class FolderRun:
    """Stages of one preparation run over a folder listing, built on first use."""

    def __init__(self, spark: SparkSession, data_dir: str, root: str = CORPUS_ROOT,
                 listing: DataFrame | None = None):
        self.spark, self.data_dir, self.root = spark, data_dir, root
        self._listing = listing

    def path(self, *parts: str) -> str:
        return output_path(self.spark, self.data_dir, *parts)

    @cached_property
    def listing(self) -> DataFrame:
        return self._listing if self._listing is not None else read_review_files(self.spark, self.data_dir)

    @cached_property
    def checked(self) -> DataFrame:
        """Current files with their relative path, folder, name and rejection reason; no content is read."""
        return fo.file_reasons(fo.current_files(self.listing, "length"), self.root)

    @cached_property
    def files(self) -> DataFrame:
        """(path, modified_at, folder, category, text, file_no) of the counted files, checkpointed."""
        return checkpointed(fo.counted_files(self.listing, self.root).withColumn("file_no", F.monotonically_increasing_id()))

    @cached_property
    def words(self) -> DataFrame:
        return fo.word_table(self.files)

    @cached_property
    def stems(self) -> DataFrame:
        """(term, stem) of every distinct lower-cased word, written once."""
        return checkpointed(fo.stem_table(self.words))

    @cached_property
    def stemmed(self) -> DataFrame:
        """(path, category, words): the words of every file with their positions and stems."""
        return fo.stem_files(self.files, self.stems)

    @cached_property
    def corpus(self) -> DataFrame:
        """(path, text, category): the stemmed, labelled corpus."""
        return self.stemmed.select("path", fo.stemmed_text().alias("text"), "category")


def scan_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, text): every counted review file with its whole decoded text.

    Files the scan skips are listed with their reason by :func:`validate_files`.
    """
    return FolderRun(spark, data_dir).files.select("path", "text")


def label_from_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, folder, category) of every counted file by the class-folder prefix rule."""
    return (FolderRun(spark, data_dir).checked.filter(F.col("reason").isNull())
            .select("path", "folder", fo.folder_label(F.col("folder")).alias("category")))


def extract_words_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, words): runs of ASCII letters of every counted file, case kept."""
    return FolderRun(spark, data_dir).files.select("path", extract_words(F.col("text")).alias("words"))


def stem_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, pos, term, stem) for every word occurrence of the counted files."""
    return FolderRun(spark, data_dir).stemmed.select("path", F.inline("words"))


def stem_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term, stem, occurrences, n_files) per distinct lower-cased word."""
    run = FolderRun(spark, data_dir)
    return run.words.join(run.stems, "term").select("term", "stem", "occurrences", "n_files")


def assemble_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, text): each file's stems in reading order, space-separated."""
    return FolderRun(spark, data_dir).corpus.select("path", "text")


def prepare_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, text, category): the stemmed, labelled corpus, written as a CSV folder with a header.

    The rejected files are written beside it (see :func:`validate_files`).
    """
    run = FolderRun(spark, data_dir)
    corpus = write_table(run.corpus, run.path("prepared_corpus_table"))
    write_corpus_csv(corpus, run.path("prepared_corpus_csv"))
    write_table(_rejected(run), run.path("rejected_files"))
    return corpus


def prepare_corpus_from_disk(spark: SparkSession, folder: str) -> DataFrame:
    """(file, text, category): the stemmed, labelled corpus of a real folder; ``file`` is relative to it.

    The corpus is also written as a CSV folder with a header. A folder without a usable file is an error.
    """
    root = re.sub("^file:/+", "/", folder).rstrip("/") + "/"
    run = FolderRun(spark, root, root, read_landing_folder(spark, root))
    corpus = write_table(run.corpus.select(F.expr(f"substr(path, {len(root) + 1})").alias("file"), "text", "category"),
                         run.path("prepared_corpus_table"))
    if corpus.isEmpty():
        raise ValueError(f"{folder} has no review file in a class folder")
    write_corpus_csv(corpus, run.path("prepared_corpus_csv"))
    return corpus


def _rejected(run: FolderRun) -> DataFrame:
    return run.checked.filter(F.col("reason").isNotNull()).select("path", "reason")


def validate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """(path, reason) for every current file the corpus scan does not use; written beside the corpus."""
    run = FolderRun(spark, data_dir)
    return write_table(_rejected(run), run.path("rejected_files"))


def folder_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per top-level folder: files, files used, empty files, bytes and the label given."""
    return fo.folder_profile(read_review_files(spark, data_dir), CORPUS_ROOT)


def refresh_corpus_upsert(spark: SparkSession, data_dir: str, cutoff=None) -> DataFrame:
    """The prepared corpus kept current by merging file versions that landed after the last run.

    First load: the corpus of the listing rows before ``cutoff``. Then one
    merge keyed by path of the rows at or after it: new paths are inserted,
    rewritten ones updated, paths whose latest version no longer counts
    (emptied, say) deleted. Only the changed paths are stemmed again. A
    replay of the same merge must leave the table unchanged, which is
    checked before the result is returned.
    """
    cutoff = cutoff or dt.datetime(2026, 4, 1)
    listing = read_review_files(spark, data_dir)
    before = listing.filter(F.col("modified_at") < F.lit(cutoff))
    after = listing.filter(F.col("modified_at") >= F.lit(cutoff))
    base = output_path(spark, data_dir, "corpus_table")
    first = FolderRun(spark, data_dir, listing=before)
    v0 = write_table(first.corpus.join(first.files.select("path", "modified_at"), "path"), f"{base}/v0")
    v1 = write_table(upsert_corpus(spark, v0, after, CORPUS_ROOT), f"{base}/v1")
    v2 = write_table(upsert_corpus(spark, v1, after, CORPUS_ROOT), f"{base}/v2")
    assert_same_rows(v1, v2, "a rerun of the same merge changed the corpus table")
    return v2.select("path", "text", "category", "modified_at")


def stemmed_documents(corpus: DataFrame, seed: int = 100) -> tuple[DataFrame, DataFrame]:
    """Training rows of a prepared corpus keyed by path: tokens, label, split draw, side and fold."""
    labelled = corpus.withColumn("text", F.coalesce("text", F.lit("")))
    dictionary = label_dictionary(labelled)
    docs = (add_tokens(attach_labels(labelled, dictionary))
            .withColumn("h", split_draw("path", seed))
            .withColumn("split", split_side("h"))
            .withColumn("fold", F.when(F.col("split") == "train", fold_of("h"))))
    return docs, dictionary


def stemmed_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The vocabulary the stemmed folder corpus trains on (stop words removed after stemming)."""
    docs, _ = stemmed_documents(FolderRun(spark, data_dir).corpus)
    vocab = checkpointed(fit_vocabulary(checkpointed(docs), "filtered", 0.03))
    vocabulary_terms(vocab)
    return vocab


def stemmed_top_keywords(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Ten keywords per class of the stemmed folder corpus from smoothed log-odds weights."""
    docs, dictionary = stemmed_documents(FolderRun(spark, data_dir).corpus)
    docs = checkpointed(docs)
    vocab = checkpointed(fit_vocabulary(docs, "filtered", 0.03))
    weights = log_odds_weights(docs.filter(F.col("split") == "train"), vocab).select("term", "weight")
    names = {r.label: r.category for r in dictionary.collect()}
    return top_keywords(weights, names, k)


def train_from_folders(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Both programs end to end: folder to stemmed CSV corpus, then training on that CSV.

    Trains the count-feature logistic model on the CSV as read back (split
    keyed by path), writes its metric row and returns the k keywords per class.
    """
    prepare_corpus(spark, data_dir)
    run = FolderRun(spark, data_dir)
    corpus = read_corpus_csv(spark, run.path("prepared_corpus_csv"), infer_schema=False)
    docs, dictionary = stemmed_documents(corpus)
    docs = checkpointed(docs)
    vocab = checkpointed(fit_vocabulary(docs, "filtered", 0.03))
    terms = vocabulary_terms(vocab)
    table = checkpointed(count_vectorizer(terms).transform(docs.select("path", "label", "split", "filtered")))
    model = mdl.fit_logistic(table.filter(F.col("split") == "train"))
    scored = mdl.score_with_model(model, table.filter(F.col("split") == "test"), ["path", "label"])
    write_table(metrics.confusion(scored), run.path("folder_training_metrics"))
    weights = mdl.weights_with_terms(vocab, mdl.model_weights(spark, model)).filter(F.col("term_index") >= 0)
    names = {r.label: r.category for r in dictionary.collect()}
    return top_keywords(weights, names, k)
