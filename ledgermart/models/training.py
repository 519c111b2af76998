"""Shared model training utilities."""

from collections.abc import Sequence

from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PRIOR_WEIGHT = 1e-6


def assemble_features(feature_cols: Sequence[str]) -> Column:
    """Assemble numeric columns into a single `features` vector."""
    return array_to_vector(F.array(*feature_cols).cast("array<double>")).alias(
        "features"
    )


def fit_and_save(estimator: Estimator, train_df: DataFrame, path: str) -> Model:
    """Fit, save and reload a model, so that scoring uses the persisted version."""
    model = estimator.fit(train_df)
    model.save(path)
    return type(model).load(path)


def add_prior_examples(train_df: DataFrame, feature_cols: Sequence[str]) -> DataFrame:
    """Add a `weight` column and two synthetic examples of negligible weight, labelled 0 and 1.

    They keep the fit well defined when a new app has no training data yet, or only one class.
    """
    prior_df = train_df.sparkSession.range(2, numPartitions=1).selectExpr(
        *(f"0 AS {name}" for name in feature_cols),
        "id AS label",
        f"{_PRIOR_WEIGHT}D AS weight",
    )
    weighted_df = train_df.selectExpr(
        *feature_cols, "double(label) AS label", "1D AS weight"
    )
    return weighted_df.union(prior_df).select(
        assemble_features(feature_cols), "label", "weight"
    )
