"""Linear models over a list of numeric feature expressions, trained with Spark ML."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.scratch import checkpoint

_REGULARISATION = 1e-3
_PRIOR_WEIGHT = 0.01


def _feature_array(features: Sequence[Column]) -> Column:
    return F.array(*(F.zeroifnull(feature.cast("double")) for feature in features))


def _build_training_set(
    examples: DataFrame,
    features: Sequence[Column],
    label: Column,
    prior: Sequence[float],
) -> DataFrame:
    """Return distinct examples weighted by count, plus a weak prior so that scarce or single-class data still fits."""
    observed_df = examples.groupBy(
        _feature_array(features).alias("features"), label.cast("double").alias("label")
    ).count()
    prior_df = examples.sparkSession.range(1, numPartitions=1).select(
        F.array_repeat(F.lit(0.0), len(features)),
        F.explode(F.lit(list(prior))),
        F.lit(_PRIOR_WEIGHT),
    )
    return checkpoint(
        observed_df.union(prior_df).withColumn("features", array_to_vector("features"))
    )


def fit_classifier(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> LogisticRegressionModel:
    """Fit a logistic regression on a boolean ``label``. Null features are treated as 0."""
    estimator = LogisticRegression(
        weightCol="count", regParam=_REGULARISATION, family="binomial", tol=1e-4
    )
    return estimator.fit(
        _build_training_set(examples, features, label, prior=(0.0, 1.0))
    )


def fit_regressor(
    examples: DataFrame, features: Sequence[Column], label: Column
) -> LinearRegressionModel:
    """Fit a ridge regression on a numeric ``label`` in one pass. With no examples, the model predicts 0."""
    estimator = LinearRegression(
        weightCol="count", regParam=_REGULARISATION, solver="normal"
    )
    return estimator.fit(
        _build_training_set(examples, features, label, prior=(-1.0, 1.0))
    )


def with_probability(
    df: DataFrame,
    model: LogisticRegressionModel,
    features: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_col``."""
    scored_df = model.transform(
        df.withColumn("features", array_to_vector(_feature_array(features)))
    )
    return scored_df.select(
        *df.columns, vector_to_array("probability")[1].alias(output_col)
    )


def with_prediction(
    df: DataFrame,
    model: LinearRegressionModel,
    features: Sequence[Column],
    output_col: str,
) -> DataFrame:
    """Add the predicted label as ``output_col``."""
    scored_df = model.transform(
        df.withColumn("features", array_to_vector(_feature_array(features)))
    )
    return scored_df.select(*df.columns, F.col("prediction").alias(output_col))
