"""Fit linear models on Spark and compute out-of-fold predictions.

Fitted models are returned as column expressions, so scoring is a single pass of generated code.
"""

from collections.abc import Callable, Sequence

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from revloom.session import map_in_parallel

FOLDS = 3
REG_PARAM = 0.01


def held_out(
    examples: DataFrame,
    group_col: str,
    fit: Callable[[DataFrame], Column],
    num_folds: int = FOLDS,
) -> Column:
    """Return each example's out-of-fold score, using grouped k-fold cross-fitting.

    Rows are assigned to folds by hashing ``group_col``. Each fold is scored by a model trained on the other folds.
    """
    fold = F.pmod(F.xxhash64(group_col), F.lit(num_folds))
    scores = map_in_parallel(
        examples.sparkSession,
        lambda fold_id: fit(examples.filter(fold != fold_id)),
        range(num_folds),
    )
    return F.coalesce(
        *(F.when(fold == fold_id, score) for fold_id, score in enumerate(scores))
    )


def fit_probability(
    examples: DataFrame, features: Sequence[str], label: Column
) -> Column:
    """Fit a logistic regression and return the probability that ``label`` is true.

    If all examples belong to one class, return the base rate, with Laplace smoothing to avoid 0 and 1.
    """
    count, positives = examples.agg(F.count("*"), F.count_if(label)).first()
    if positives in (0, count):
        return F.lit((positives + 1) / (count + 2))
    model = LogisticRegression(regParam=REG_PARAM, maxIter=50, tol=1e-4).fit(
        _build_training_data(examples, features, label)
    )
    return 1 / (1 + F.exp(-_linear_predictor(model, features)))


def fit_amount(examples: DataFrame, features: Sequence[str], amount: Column) -> Column:
    """Fit a log-linear regression for a positive ``amount`` and clip its predictions to the observed range."""
    min_amount, max_amount = examples.agg(
        F.min(amount).cast("double"), F.max(amount).cast("double")
    ).first()
    if min_amount == max_amount:
        return F.lit(min_amount or 0.0)
    model = LinearRegression(regParam=REG_PARAM, solver="normal").fit(
        _build_training_data(examples, features, F.log(amount))
    )
    return F.greatest(
        F.least(F.exp(_linear_predictor(model, features)), F.lit(max_amount)),
        F.lit(min_amount),
    )


def calibrate_to_total(
    examples: DataFrame, prediction: Column, amount: Column
) -> Column:
    """Scale predictions to the examples' total ``amount``, correcting the downward bias of a log-scale fit."""
    actual, predicted = examples.agg(
        F.sum(amount).cast("double"), F.sum(prediction)
    ).first()
    return prediction * (max(actual, 0.0) / predicted) if predicted else prediction


def as_vector(features: Sequence[str]) -> Column:
    return array_to_vector(
        F.array(*(F.col(name).cast("double") for name in features))
    ).alias("features")


def _build_training_data(
    examples: DataFrame, features: Sequence[str], label: Column
) -> DataFrame:
    return examples.select(as_vector(features), label.cast("double").alias("label"))


def _linear_predictor(model, features: Sequence[str]) -> Column:
    weights = model.coefficients.toArray().tolist()
    terms = [
        f"{model.intercept!r}d",
        *(f"{weight!r}d * {name}" for weight, name in zip(weights, features)),
    ]
    return F.expr(" + ".join(terms))
