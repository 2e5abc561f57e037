"""Train the classifier on a corpus CSV that the user names by its path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiforge.functions.split import split_draw, split_side
from sentiforge.operators import metrics, model as mdl
from sentiforge.operators.corpus import add_tokens, attach_labels, label_dictionary, labelled_reviews
from sentiforge.operators.features import count_vectorizer, fit_vocabulary, vocabulary_terms
from sentiforge.plans.context import MIN_DF, SPLIT_SEED
from sentiforge.plans.handoff import read_corpus
from sentiforge.session import output_path
from sentiforge.sources.outputs import checkpointed, write_table


def train_from_csv(spark: SparkSession, path: str) -> DataFrame:
    """(term, doc_freq, weight) of every vocabulary term of the model trained on the CSV at ``path``.

    ``path`` is one file or a folder of them, with the columns Comments and Category. Records have no key,
    so the split goes by text and equal comments fall on the same side. The model, its vocabulary, the
    label dictionary and the metric row of the test records are saved together in the shared folder.
    """
    records = labelled_reviews(read_corpus(spark, path))
    dictionary = checkpointed(label_dictionary(records))
    docs = checkpointed(add_tokens(attach_labels(records, dictionary)).select(
        "label", "filtered", split_side(split_draw("text", SPLIT_SEED)).alias("split"),
        F.monotonically_increasing_id().alias("review_id")))
    vocabulary = write_table(fit_vocabulary(docs, "filtered", MIN_DF), output_path(spark, path, "vocabulary"))
    table = checkpointed(count_vectorizer(vocabulary_terms(vocabulary)).transform(docs).drop("filtered"))
    model = mdl.fit_logistic(table.filter("split = 'train'"))
    model.write().overwrite().save(output_path(spark, path, "model"))
    write_table(dictionary, output_path(spark, path, "labels"))
    write_table(metrics.confusion(mdl.score_with_model(model, table.filter("split = 'test'"), ["label"])),
                output_path(spark, path, "metrics"))
    weights = mdl.model_weights(spark, model)
    return vocabulary.join(F.broadcast(weights), "term_index").select("term", "doc_freq", "weight")
