"""Logistic models with MLlib: fitting, weights, scoring, objective and cross-validation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import Evaluator
from pyspark.ml.functions import vector_to_array
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sentiforge.operators.metrics import confusion
from sentiforge.operators.scoring import hard_prediction

#: The training run's model settings: at most 10 iterations, L2 strength 0.3, pure L2.
MAX_ITER, REG_PARAM, ELASTIC_NET = 10, 0.3, 0.0

#: The disabled tuning grid: strength x elastic-net mix x iterations (27 sets).
GRID_REG = (0.01, 0.5, 2.0)
GRID_ELASTIC = (0.0, 0.5, 1.0)
GRID_ITER = (1, 5, 10)


def logistic(max_iter: int = MAX_ITER, reg: float = REG_PARAM, l1_ratio: float = ELASTIC_NET,
             tol: float = 1e-6, features: str = "features") -> LogisticRegression:
    """Binary logistic regression with intercept and standardized features, threshold 0.5."""
    return LogisticRegression(featuresCol=features, labelCol="label", maxIter=max_iter, regParam=reg,
                              elasticNetParam=l1_ratio, tol=tol, family="binomial", standardization=True,
                              fitIntercept=True, threshold=0.5)


def check_two_classes(train: DataFrame) -> None:
    labels = {r.label for r in train.select("label").distinct().collect()}
    if labels != {0.0, 1.0}:
        raise ValueError(f"training rows must hold both labels 0.0 and 1.0, found {sorted(labels)}")


def fit_logistic(train: DataFrame, max_iter: int = MAX_ITER, reg: float = REG_PARAM,
                 l1_ratio: float = ELASTIC_NET, tol: float = 1e-6) -> LogisticRegressionModel:
    check_two_classes(train)
    return logistic(max_iter, reg, l1_ratio, tol).fit(train)


def model_weights(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    """(term_index, weight) for every feature, plus term_index -1 for the intercept (model-sized)."""
    coef = model.coefficients.toArray().tolist()
    rows = [(i, float(w)) for i, w in enumerate(coef)] + [(-1, float(model.intercept))]
    return spark.createDataFrame(rows, "term_index int, weight double")


def weights_with_terms(vocabulary: DataFrame, weights: DataFrame) -> DataFrame:
    """(term_index, term, weight): vocabulary terms with their weights, intercept row with NULL term."""
    return (weights.join(F.broadcast(vocabulary.select("term_index", "term")), "term_index", "left")
            .select("term_index", "term", "weight"))


def score_with_model(model: LogisticRegressionModel, docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """(keep..., p1, prediction): P(label 1) from the model, class 1 when p1 > 0.5."""
    out = model.transform(docs)
    return (out.select(*keep, vector_to_array(F.col("probability"))[1].alias("p1"))
            .withColumn("prediction", hard_prediction(F.col("p1"))))


def score_out_of_fold(rows: DataFrame, keep: Sequence[str], num_folds: int = 5) -> DataFrame:
    """(keep..., p1): each row of ``rows`` scored by a model trained on the rows of all other ``fold`` values.

    ``p1`` is NULL where the other folds lack a class.
    """
    classes = {(row.fold, row.label) for row in rows.select("fold", "label").distinct().collect()}
    scored = None
    for fold in range(num_folds):
        held = rows.filter(F.col("fold") == fold)
        if len({label for other, label in classes if other != fold}) == 2:
            part = score_with_model(fit_logistic(rows.filter(F.col("fold") != fold)), held, keep).drop("prediction")
        else:
            part = held.select(*keep, F.lit(None).cast("double").alias("p1"))
        scored = part if scored is None else scored.union(part)
    return scored


def feature_moments(train_entries: DataFrame, n_rows: Column) -> DataFrame:
    """(term_index, sigma): sample standard deviation of each feature over the training rows.

    Computed from the long-form nonzero entries: implicit zeros enter through
    the row count, so no dense matrix is ever built.
    """
    s = train_entries.groupBy("term_index").agg(F.sum("count").alias("s1"), F.sum(F.col("count") ** 2).alias("s2"))
    var = (F.col("s2") - F.col("s1") * F.col("s1") / n_rows) / (n_rows - F.lit(1.0))
    return s.select("term_index", F.sqrt(F.greatest(var, F.lit(0.0))).alias("sigma"))


def logistic_objective(train: DataFrame, train_entries: DataFrame, weights: DataFrame, reg: float) -> DataFrame:
    """One row: objective, the regularized mean log-loss of a weight table on the training rows.

    mean log(1 + exp(-y'(w.x + b))) + (reg / 2) * sum (sigma_j * w_j)^2, with
    y' = +1 for label 1 and -1 for label 0. Margins are summed per row from
    the long-form entries (weights broadcast, vocabulary-sized), so the whole
    computation is two aggregations.
    """
    n = train.select(F.count(F.lit(1)).cast("double")).scalar()
    w = weights.filter(F.col("term_index") >= 0).select("term_index", "weight")
    b = weights.filter(F.col("term_index") == -1).select(F.first("weight")).scalar()
    dot = (train_entries.join(F.broadcast(w), "term_index")
           .groupBy("review_id").agg(F.sum(F.col("count") * F.col("weight")).alias("dot")))
    rows = train.select("review_id", "label").join(dot, "review_id", "left")
    m = F.coalesce(F.col("dot"), F.lit(0.0)) + b
    z = F.when(F.col("label") == 1.0, -m).otherwise(m)
    softplus = F.greatest(z, F.lit(0.0)) + F.log1p(F.exp(-F.abs(z)))
    loss = rows.agg((F.sum(softplus) / n).alias("loss"))
    pen = (feature_moments(train_entries, n).join(F.broadcast(w), "term_index")
           .agg(F.coalesce(F.sum((F.col("sigma") * F.col("weight")) ** 2), F.lit(0.0)).alias("pen")))
    return loss.select((F.col("loss") + F.lit(reg / 2.0) * pen.select("pen").scalar()).alias("objective"))


def tuning_grid(est: LogisticRegression, reg: Sequence[float] = GRID_REG, mix: Sequence[float] = GRID_ELASTIC,
                iters: Sequence[int] = GRID_ITER) -> list:
    """Parameter maps with strength varying slowest, then mix, then iterations."""
    return (ParamGridBuilder().addGrid(est.regParam, list(reg)).addGrid(est.elasticNetParam, list(mix))
            .addGrid(est.maxIter, list(iters)).build())


class HardPredictionEvaluator(Evaluator):
    """Area under the ROC curve of the 0/1 prediction column: (TPR + TNR) / 2.

    One aggregate over the scored rows. Without rows of label 1 the area is 0, without rows of label 0 it is 1.
    """

    def _evaluate(self, dataset: DataFrame) -> float:
        row = confusion(dataset).first()
        return row.balanced_accuracy if row.balanced_accuracy is not None else float(row.tp + row.fn > 0)


def cross_validate(train: DataFrame, fold_col: str = "fold", num_folds: int = 5, parallelism: int = 4,
                   reg: Sequence[float] = GRID_REG, mix: Sequence[float] = GRID_ELASTIC,
                   iters: Sequence[int] = GRID_ITER):
    """Mean held-out balanced accuracy of every grid set by k-fold cross-validation on ``train``.

    Folds come from ``fold_col`` (a seeded hash of the key), so they never
    change with partitioning. Returns (table, best parameter map, fitted
    CrossValidatorModel whose best model is refitted on all of ``train``).
    Ties between sets go to the earlier one in grid order.
    """
    check_two_classes(train)
    est = logistic()
    grid = tuning_grid(est, reg, mix, iters)
    cv = CrossValidator(estimator=est, estimatorParamMaps=grid, evaluator=HardPredictionEvaluator(),
                        numFolds=num_folds, foldCol=fold_col, parallelism=parallelism, seed=100)
    cvm = cv.fit(train.select("label", "features", fold_col))  # each fold's rows are cached, so without their words
    metrics = list(cvm.avgMetrics)
    rows = [(float(pm[est.regParam]), float(pm[est.elasticNetParam]), int(pm[est.maxIter]), float(m))
            for pm, m in zip(grid, metrics)]
    best = max(range(len(rows)), key=lambda i: (rows[i][3], -i))
    table = train.sparkSession.createDataFrame(
        rows, "reg_param double, elastic_net double, max_iter int, mean_metric double")
    return table, rows[best], cvm
