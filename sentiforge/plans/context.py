"""Shared, lazily built stages of the review training run."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiforge.functions.split import fold_of, split_draw, split_side
from sentiforge.operators.corpus import CLASSES, add_tokens, attach_labels, label_dictionary, labelled_reviews
from sentiforge.operators.features import fit_vocabulary, vocabulary_terms
from sentiforge.operators.versions import latest_versions
from sentiforge.session import output_path
from sentiforge.sources.outputs import checkpointed
from sentiforge.sources.tables import read_reviews

#: Defaults of the training run: split seed and share, vocabulary floor.
SPLIT_SEED = 100
TRAIN_FRACTION = 0.8
MIN_DF = 0.03
NUM_FOLDS = 5


class ReviewRun:
    """The stages of one training run over a review export, built on first use.

    Every stage is a DataFrame; the preparation table is checkpointed once,
    because the vocabulary, the split, the features and the reports all read
    it again.
    """

    def __init__(self, spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED,
                 train_fraction: float = TRAIN_FRACTION, min_df: float = MIN_DF):
        self.spark, self.data_dir = spark, data_dir
        self.seed, self.train_fraction, self.min_df = seed, train_fraction, min_df

    def path(self, *parts: str) -> str:
        return output_path(self.spark, self.data_dir, *parts)

    @cached_property
    def reviews(self) -> DataFrame:
        return read_reviews(self.spark, self.data_dir)

    @cached_property
    def current(self) -> DataFrame:
        """Latest version of every review, any category."""
        return latest_versions(self.reviews, "review_id", "updated_at")

    def current_with(self, *columns: str) -> DataFrame:
        """Latest version of every review with only ``columns`` besides the key and time.

        Naming the columns before the pick lets the scan read only them.
        """
        return latest_versions(self.reviews, "review_id", "updated_at", list(columns))

    @cached_property
    def labelled(self) -> DataFrame:
        """(review_id, updated_at, category, comments, text) of current reviews whose category is
        exactly 'pos' or 'neg'."""
        return labelled_reviews(self.current_with("category", "comments"))

    @cached_property
    def classes(self) -> DataFrame:
        """(review_id, updated_at, category) of the labelled reviews; no text is read."""
        return self.current_with("category").filter(F.col("category").isin(*CLASSES))

    @cached_property
    def dictionary(self) -> DataFrame:
        return checkpointed(label_dictionary(self.classes))

    def with_sides(self, labelled: DataFrame) -> DataFrame:
        """Add ``label``, the seeded draw ``h``, ``split`` and ``fold`` to labelled reviews."""
        return (attach_labels(labelled, self.dictionary)
                .withColumn("h", split_draw("review_id", self.seed))
                .withColumn("split", split_side("h", self.train_fraction))
                .withColumn("fold", F.when(F.col("split") == "train", fold_of("h", NUM_FOLDS))))

    @cached_property
    def sides(self) -> DataFrame:
        """(review_id, updated_at, category, label, h, split, fold) of the labelled reviews, without text."""
        return self.with_sides(self.classes)

    @cached_property
    def class_names(self) -> dict[float, str]:
        """label -> class name (two rows at most)."""
        return {r.label: r.category for r in self.dictionary.collect()}

    @cached_property
    def prepared(self) -> DataFrame:
        """(review_id, category, comments, text, tokens, filtered, label, h, split, fold), checkpointed."""
        return checkpointed(add_tokens(self.with_sides(self.labelled)).select(
            "review_id", "category", "comments", "text", "tokens", "filtered", "label", "h", "split", "fold"))

    @cached_property
    def train(self) -> DataFrame:
        return self.prepared.filter(F.col("split") == "train")

    @cached_property
    def test(self) -> DataFrame:
        return self.prepared.filter(F.col("split") == "test")

    @cached_property
    def vocabulary(self) -> DataFrame:
        """Fitted on all labelled rows, before the split, as the training run does."""
        return checkpointed(fit_vocabulary(self.prepared, "filtered", self.min_df))

    @cached_property
    def terms(self) -> list[str]:
        return vocabulary_terms(self.vocabulary)
