"""A classifier for raw categorical predictors."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from milepost.functions.sqltext import column
from milepost.operators.joins import skew_safe_join
from milepost.operators.ordering import nulls_last, number_rows
from milepost.runtime.scratch import stage, stage_with_metrics

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class CategoryModel:
    """Multinomial logistic regression on categorical predictors. Each class has an intercept and a
    coefficient for every value seen in training, including null. Unseen values contribute zero.

    ``effects`` is a table of ``predictor_no``, ``value`` and an array of per-class coefficients.
    """

    predictors: Sequence[str]
    intercepts: list[float]
    effects: DataFrame

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        predictors: Sequence[str],
        label_col: str,
        classes: int,
        prior_std: float = 0.3,
        tolerance: float = 1e-6,
        max_iterations: int = 500,
    ) -> CategoryModel:
        """Fit on labels from 0 to ``classes - 1``, aggregating identical rows into sample weights.

        ``prior_std`` is the typical effect of one value on the log odds. It sets the L2 penalty,
        which shrinks the coefficients of rare values and weakens as the training set grows. Logs a
        warning if the fit doesn't converge to ``tolerance``.
        """
        spark = df.sparkSession
        counts_df, metrics = stage_with_metrics(
            df.groupBy(
                *predictors, F.col(label_col).cast("double").alias("_class")
            ).count(),
            examples=F.zeroifnull(F.sum("count")) + classes,
        )
        values_df = counts_df.select(
            F.posexplode(F.array(*predictors)).alias("predictor_no", "value")
        )
        vocabulary = number_rows(
            values_df.distinct(), nulls_last(values_df.columns), "feature", start=0
        )
        training_df = _lookup_predictor_values(
            counts_df, predictors, vocabulary, "feature"
        ).select("_class", "count", "_found")
        # Add one featureless row per class so that every class is represented, even with no data.
        smoothing_df = spark.range(classes, numPartitions=1).selectExpr(
            "double(id)", "1L", "array()"
        )
        features = _one_hot(F.col("_found"), max(vocabulary.count(), 1))
        model = LogisticRegression(
            labelCol="_class",
            weightCol="count",
            family="multinomial",
            regParam=1 / (prior_std**2 * metrics["examples"]),
            standardization=False,
            tol=tolerance,
            maxIter=max_iterations,
        ).fit(stage(training_df.union(smoothing_df)).withColumn("features", features))
        if model.summary.totalIterations >= max_iterations:
            logger.warning(
                "The fit of %s hasn't converged in %d iterations",
                label_col,
                max_iterations,
            )

        coefficients = model.coefficientMatrix.toArray().T
        effect_arrays = pa.ListArray.from_arrays(
            np.arange(len(coefficients) + 1) * classes, coefficients.ravel()
        )
        effects_table = pa.table(
            {"feature": np.arange(len(coefficients)), "effects": effect_arrays}
        )
        effects = vocabulary.join(spark.createDataFrame(effects_table), "feature").drop(
            "feature"
        )
        return cls(predictors, model.interceptVector.toArray().tolist(), stage(effects))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``probabilities``, an array with one entry per class."""
        predictor_effects = [F.col("_found")[i] for i in range(len(self.predictors))]
        exp_logits = [
            F.exp(
                sum(
                    (
                        F.zeroifnull(effects[class_index])
                        for effects in predictor_effects
                    ),
                    F.lit(intercept),
                )
            )
            for class_index, intercept in enumerate(self.intercepts)
        ]
        weighted_df = _lookup_predictor_values(
            df, self.predictors, self.effects, "effects"
        ).withColumn("_weights", F.array(*exp_logits))
        weights = [
            F.col("_weights")[class_index] for class_index in range(len(exp_logits))
        ]
        probabilities = F.array(*(weight / sum(weights) for weight in weights))
        return weighted_df.select(
            *map(column, df.columns), probabilities.alias("probabilities")
        )


def _lookup_predictor_values(
    df: DataFrame, predictors: Sequence[str], lookup_df: DataFrame, lookup_col: str
) -> DataFrame:
    """Add ``_found``, an array of the ``lookup_col`` entry matching each predictor's value."""
    joined_df = df
    temp_cols = [f"_found_{i}" for i in range(len(predictors))]
    for i, (predictor, temp_col) in enumerate(zip(predictors, temp_cols, strict=True)):
        predictor_lookup = (
            lookup_df.filter(F.col("predictor_no") == i)
            .select("value", lookup_col)
            .toDF(predictor, temp_col)
        )
        joined_df = skew_safe_join(
            joined_df, predictor_lookup, [predictor], keys_from=df
        )
    return joined_df.withColumn("_found", F.array(*temp_cols)).drop(*temp_cols)


def _one_hot(indices: Column, size: int) -> Column:
    """Build a sparse MLlib vector with ones at ``indices``, which must be in ascending order.

    Spark SQL can only construct these vectors by parsing JSON.
    """
    vector = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        F.array_repeat(F.lit(1.0), F.size(indices)).alias("values"),
    )
    vector_json = F.to_json(F.struct(vector.alias("vector")))
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]
