"""The training run with MLlib: count features, logistic regression, scores, metric and keywords.

Outputs written under the shared folder of the input (see ``ReviewRun.path``):
``features`` (the feature table, written once and read by every pass),
``vocabulary``, ``model``, ``metrics``, ``word_weights``, and for the tuned
run ``cross_validation`` and ``tuned_keywords``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiforge.operators import features as feat
from sentiforge.operators import metrics, model as mdl, ranking
from sentiforge.operators.corpus import add_tokens
from sentiforge.plans.context import NUM_FOLDS, ReviewRun
from sentiforge.sources.outputs import write_table

#: Penalty strengths of the regularization path.
PATH_STRENGTHS = (0.01, 0.1, 0.3, 1.0, 3.0)


class TrainingRun(ReviewRun):
    """A review run with term-count features and the MLlib model on top."""

    @cached_property
    def features(self) -> DataFrame:
        """(review_id, category, label, split, fold, filtered, features), written once for all passes."""
        vec = feat.count_vectorizer(self.terms, "filtered", "features").transform(
            self.prepared.select("review_id", "category", "label", "split", "fold", "filtered"))
        return write_table(vec, self.path("features"))

    @cached_property
    def train_features(self) -> DataFrame:
        return self.features.filter(F.col("split") == "train")

    @cached_property
    def test_features(self) -> DataFrame:
        return self.features.filter(F.col("split") == "test")

    @cached_property
    def train_entries(self) -> DataFrame:
        """Long-form (review_id, term_index, count) of the training rows."""
        return feat.vector_entries(self.train_features, "features", ["review_id"], "term_index", "count")

    @cached_property
    def model(self) -> LogisticRegressionModel:
        """The training run's model (10 iterations, L2 0.3), saved with its vocabulary and label dictionary."""
        m = mdl.fit_logistic(self.train_features)
        m.write().overwrite().save(self.path("model"))
        write_table(self.vocabulary, self.path("vocabulary"))
        write_table(self.dictionary, self.path("labels"))
        return m

    def weights(self, model: LogisticRegressionModel) -> DataFrame:
        return mdl.weights_with_terms(self.vocabulary, mdl.model_weights(self.spark, model))

    def test_scores(self, model: LogisticRegressionModel) -> DataFrame:
        return mdl.score_with_model(model, self.test_features, ["review_id", "label"])


def _report(run: TrainingRun, scored: DataFrame, weights: DataFrame | None, prefix: str = "") -> None:
    """Write the metric row and, for term features, the word-weight table."""
    write_table(metrics.confusion(scored), run.path(prefix + "metrics"))
    if weights is not None:
        write_table(weights.filter(F.col("term_index") >= 0).select("term", "weight"),
                    run.path(prefix + "word_weights"))


def train_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """(term_index, term, weight) of the trained model, intercept as term_index -1; model saved."""
    run = TrainingRun(spark, data_dir)
    return run.weights(run.model)


def classify_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training run: (review_id, label, p1, prediction) for every test review.

    Also writes the feature table, vocabulary, model, metric row (balanced
    accuracy, the figure the original run prints as 'accuracy') and the
    word-weight table.
    """
    run = TrainingRun(spark, data_dir)
    scored = write_table(run.test_scores(run.model), run.path("test_scores"))
    _report(run, scored, run.weights(run.model))
    return scored


def keyword_report(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """(category, rank, term, weight): the k terms whose model weights most signal each class."""
    run = TrainingRun(spark, data_dir)
    w = run.weights(run.model).filter(F.col("term_index") >= 0)
    return ranking.top_keywords(w, run.class_names, k)


def keyword_stability(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """How much the k keywords per class move between the cross-validation folds' models.

    One 10-iteration model per fold, fitted on the training rows outside that fold (the feature
    table is written once and every fit reads it). Output per class and term listed by at least one
    model: (category, term, n_folds, best_rank, mean_rank), where n_folds counts the models that
    list the term and mean_rank averages its rank over those. A term listed by all five models is a
    stable keyword; one listed once depends on which reviews were trained on.
    """
    run = TrainingRun(spark, data_dir)
    names = run.class_names
    lists = None
    for fold in range(NUM_FOLDS):
        model = mdl.fit_logistic(run.train_features.filter(F.col("fold") != fold))
        weights = run.weights(model).filter(F.col("term_index") >= 0)
        listed = ranking.top_keywords(weights, names, k).withColumn("fold", F.lit(fold))
        lists = listed if lists is None else lists.unionByName(listed)
    lists = write_table(lists, run.path("fold_keywords"))
    return (lists.groupBy("category", "term")
            .agg(F.count(F.lit(1)).alias("n_folds"), F.min("rank").alias("best_rank"),
                 F.avg("rank").alias("mean_rank")))


def classify_with_reference_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training run with MLlib's seeded ``randomSplit`` (0.8/0.2, seed 100) instead of the hash split.

    ``randomSplit`` draws per partition, so its sides depend on how the
    feature table is partitioned; the hash split of the default run does not.
    """
    run = TrainingRun(spark, data_dir)
    train, test = run.features.randomSplit([0.8, 0.2], seed=100)
    model = mdl.fit_logistic(train)
    scored = mdl.score_with_model(model, test, ["review_id", "label"])
    _report(run, scored, None, "reference_split_")
    return scored


def classify_hashed_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training run on hashed TF-IDF features (3,000 buckets, IDF fitted on all labelled rows)."""
    run = TrainingRun(spark, data_dir)
    tf, idf = feat.fit_idf(run.prepared, 3000, 2)
    table = write_table(idf.transform(tf.transform(run.prepared.select("review_id", "label", "split", "filtered")))
                        .drop("raw_features"), run.path("tfidf_features"))
    train = table.filter(F.col("split") == "train")
    model = mdl.fit_logistic(train)
    scored = mdl.score_with_model(model, table.filter(F.col("split") == "test"), ["review_id", "label"])
    _report(run, scored, None, "tfidf_")
    return scored


def fit_logistic_converged(spark: SparkSession, data_dir: str, reg: float = mdl.REG_PARAM) -> DataFrame:
    """Weights of the regularized model run to convergence (the unique optimum)."""
    run = TrainingRun(spark, data_dir)
    m = mdl.fit_logistic(run.train_features, max_iter=2000, reg=reg, tol=1e-12)
    return run.weights(m)


def regularization_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """(reg_param, objective, intercept, weight_norm) of the converged model at several strengths."""
    run = TrainingRun(spark, data_dir)
    rows = []
    for r in PATH_STRENGTHS:
        m = mdl.fit_logistic(run.train_features, max_iter=2000, reg=r, tol=1e-12)
        w = mdl.model_weights(spark, m)
        obj = mdl.logistic_objective(run.train_features, run.train_entries, w, r).collect()[0].objective
        norm = float(sum(x * x for x in m.coefficients.toArray()) ** 0.5)
        rows.append((float(r), float(obj), float(m.intercept), norm))
    return spark.createDataFrame(rows, "reg_param double, objective double, intercept double, weight_norm double")


def _tuned(run: TrainingRun):
    table, best, cvm = mdl.cross_validate(run.train_features)
    write_table(table, run.path("cross_validation"))
    return table, best, cvm.bestModel


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """(reg_param, elastic_net, max_iter, mean_metric) for the 27 grid sets, 5 folds of training rows."""
    table, _, _ = _tuned(TrainingRun(spark, data_dir))
    return table


def score_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test rows scored by the best cross-validated set, refitted on all training rows."""
    run = TrainingRun(spark, data_dir)
    _, _, best_model = _tuned(run)
    return run.test_scores(best_model)


def classify_corpus_tuned(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training run with its parameter search on: scores plus the chosen set on every row.

    The keyword table written beside it comes from the tuned model.
    """
    run = TrainingRun(spark, data_dir)
    _, best, best_model = _tuned(run)
    scored = run.test_scores(best_model)
    weights = run.weights(best_model)
    write_table(ranking.top_keywords(weights.filter(F.col("term_index") >= 0), run.class_names),
                run.path("tuned_keywords"))
    _report(run, scored, weights, "tuned_")
    reg, mix, iters, _ = best
    return scored.select("review_id", "label", "p1", "prediction", F.lit(reg).alias("reg_param"),
                         F.lit(mix).alias("elastic_net"), F.lit(iters).cast("int").alias("max_iter"))


def score_new_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the current reviews that carry no category with the saved model and vocabulary.

    Loads the model and vocabulary saved by the training run (training them
    first only when none were saved for this input). Writes the scores.
    """
    run = TrainingRun(spark, data_dir)
    try:
        labels = spark.read.parquet(run.path("labels"))  # written last, so the model and vocabulary are there
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        model, vocab, labels = run.model, run.vocabulary, run.dictionary  # nothing saved yet for this input
    else:
        model, vocab = LogisticRegressionModel.load(run.path("model")), spark.read.parquet(run.path("vocabulary"))
    terms = feat.vocabulary_terms(vocab)
    names = {row.label: row.category for row in labels.collect()}  # two rows
    todo = (run.current_with("category", "comments").filter(F.col("category").isNull())
            .select("review_id", "comments"))
    vec = feat.count_vectorizer(terms, "filtered", "features").transform(
        add_tokens(todo.withColumn("text", F.coalesce("comments", F.lit("")))))
    scored = mdl.score_with_model(model, vec, ["review_id"])
    name_map = F.create_map(*[x for lab, n in sorted(names.items()) for x in (F.lit(lab), F.lit(n))])
    out = scored.withColumn("predicted_category", name_map[F.col("prediction")])
    return write_table(out, run.path("new_review_scores"))
