"""Estimate each locality's expected accident count from its population and fleet size."""

from __future__ import annotations

import logging
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from milepost.domains import cast_columns
from milepost.history.current import current_accidents, get_current_localities
from milepost.runtime.scratch import stage_with_metrics

logger = logging.getLogger(__name__)

MAX_PASSES = 100

# Convergence threshold: the maximum relative change in any prediction from one more step.
_TOLERANCE = 1e-6


def estimate_expected_accidents(
    accidents: DataFrame, localities: DataFrame
) -> DataFrame:
    """Compare accidents per locality with a Poisson regression on log population and log fleet."""
    observed_df = (
        current_accidents(accidents, "chv_localidade")
        .groupBy("chv_localidade")
        .agg(F.count("*").alias("observed"))
    )
    features_df, means = stage_with_metrics(
        get_current_localities(
            localities, *cast_columns("qtde_habitantes", "frota_total")
        )
        .filter("qtde_habitantes > 0 AND frota_total > 0")
        .join(observed_df, "chv_localidade", "left")
        .selectExpr(
            "chv_localidade",
            "coalesce(observed, 0) AS observed",
            "ln(qtde_habitantes) AS people",
            "ln(frota_total) AS fleet",
        ),
        **{
            name: F.coalesce(F.avg(name), F.lit(0.0))
            for name in ("observed", "people", "fleet")
        },
    )
    # Centring keeps the equations well conditioned without changing the predictions.
    centred_df = features_df.withColumns(
        {name: F.col(name) - means[name] for name in ("people", "fleet")}
    )
    expected = fit_poisson(
        centred_df, "observed", ["people", "fleet"], means["observed"]
    )
    return centred_df.select(
        "chv_localidade", "observed", expected.alias("expected")
    ).withColumn("excess_ratio", F.try_divide("observed", "expected"))


def fit_poisson(
    df: DataFrame, count_col: str, predictors: Sequence[str], mean: float
) -> Column:
    """Predict ``count_col`` with an unpenalized Poisson regression initialized at its ``mean``.

    Uses Newton's method: each iteration aggregates the log-likelihood, gradient and Hessian.
    MLlib's solver doesn't backtrack when a step overshoots, which a dominant locality can cause,
    and is inexact with collinear predictors. Step halving and a least-squares solve handle both.
    """
    if mean == 0:
        return F.lit(0.0)
    terms = ["1D", *predictors]
    agg_exprs = [
        f"sum({count_col} * _log_mean - _mean)",
        f"array({', '.join(f'sum({a} * ({count_col} - _mean))' for a in terms)})",
        f"array({', '.join(f'sum({a} * {b} * _mean)' for a in terms for b in terms)})",
        f"array({', '.join(f'max(abs({a}))' for a in terms)})",
    ]

    def build_linear_predictor(weights: np.ndarray) -> Column:
        return F.expr(
            " + ".join(
                f"{float(w)!r}D * {t}" for w, t in zip(weights, terms, strict=True)
            )
        )

    weights, step = np.zeros(len(terms)), np.zeros(len(terms))
    weights[0], best_log_likelihood = np.log(mean), -np.inf
    for _ in range(MAX_PASSES):
        trial_df = df.withColumn("_log_mean", build_linear_predictor(weights + step))
        totals_df = trial_df.withColumn("_mean", F.exp("_log_mean")).selectExpr(
            *agg_exprs
        )
        log_likelihood, gradient, neg_hessian, max_abs_terms = totals_df.first()
        if not log_likelihood >= best_log_likelihood - 1e-12 * abs(best_log_likelihood):
            step /= 2
            continue
        weights, best_log_likelihood = weights + step, log_likelihood
        step = np.linalg.lstsq(
            np.reshape(neg_hessian, (len(terms), -1)), gradient, rcond=1e-12
        )[0]
        if np.abs(step) @ max_abs_terms < _TOLERANCE:
            return F.exp(build_linear_predictor(weights + step))
    logger.warning("The fit of %s hasn't converged in %d passes", count_col, MAX_PASSES)
    return F.exp(build_linear_predictor(weights))
