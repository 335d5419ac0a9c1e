"""Predict accident and injury outcomes from categorical attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from milepost.analytics.category_model import CategoryModel
from milepost.domains import ROAD_ATTRIBUTES, VICTIM_ATTRIBUTES, cast_column
from milepost.history.current import current_accidents
from milepost.operators.joins import skew_safe_join
from milepost.runtime.scratch import stage

FATALITY_PREDICTORS = (*ROAD_ATTRIBUTES, "tp_acidente", "cond_meteorologica")
SEVERITIES = ("ILESO", "LEVE", "GRAVE", "OBITO")
_VICTIM_PREDICTORS = tuple(
    name for name in VICTIM_ATTRIBUTES if name != "gravidade_lesao"
)
_ACCIDENT_PREDICTORS = ("fase_dia", "lim_velocidade", "tp_acidente")


def score_fatality(accidents: DataFrame, from_year: int) -> DataFrame:
    """Predict fatality probability for accidents since ``from_year``, training on earlier years."""
    current_df = stage(
        current_accidents(
            accidents,
            *FATALITY_PREDICTORS,
            F.year(cast_column("data_acidente")).alias("ano"),
            (cast_column("qtde_obitos") > 0).alias("fatal"),
        )
    )
    in_scoring_period = F.col("ano") >= from_year
    training_df = current_df.filter(~in_scoring_period & F.col("fatal").isNotNull())
    model = CategoryModel.fit(training_df, FATALITY_PREDICTORS, "fatal", classes=2)
    scored_df = model.score(current_df.filter(in_scoring_period))
    return scored_df.select(
        "num_acidente", "fatal", F.get("probabilities", 1).alias("p_fatal")
    )


def impute_severity(victims: DataFrame, accidents: DataFrame, cutoff: str) -> DataFrame:
    """Train a severity model on labelled rows delivered before ``cutoff`` and score the rest."""
    severity = F.col("gravidade_lesao")
    victim_features = victims.select(
        "row_id",
        "num_acidente",
        *_VICTIM_PREDICTORS,
        F.when(severity.isin(*SEVERITIES), severity).alias("label"),
        (F.col("reference_date") < cutoff).alias("is_early"),
    )
    accident_features = current_accidents(accidents, *_ACCIDENT_PREDICTORS).drop(
        "row_id"
    )
    features_df = stage(
        skew_safe_join(victim_features, accident_features, ["num_acidente"]).drop(
            "num_acidente"
        )
    )
    is_training_row = F.col("is_early") & F.col("label").isNotNull()
    class_index = F.array_position(F.lit(list(SEVERITIES)), F.col("label")) - 1
    model = CategoryModel.fit(
        features_df.filter(is_training_row).withColumn("class_no", class_index),
        (*_VICTIM_PREDICTORS, *_ACCIDENT_PREDICTORS),
        "class_no",
        classes=len(SEVERITIES),
    )
    probability_cols = [
        F.get("probabilities", i).alias(f"p_{s.lower()}")
        for i, s in enumerate(SEVERITIES)
    ]
    return model.score(features_df.filter(~is_training_row)).select(
        "row_id", "label", *probability_cols
    )
