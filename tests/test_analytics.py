from __future__ import annotations

import random

import numpy as np
import pandas as pd
import pytest

from milepost.analytics import duckdb_sql, queries
from milepost.analytics.category_model import CategoryModel
from milepost.analytics.exposure import fit_poisson
from milepost.analytics.outcomes import SEVERITIES
from milepost.analytics.segments import SHARE_COLUMNS, segment_localities
from milepost.functions.duckdb_sql import number
from milepost.history.duckdb_sql import CURRENT
from milepost.operators.frames import create_local_dataframe
from tests.builders import make_string_df, collect_sorted_tuples, write_tables
from tests.comparison import assert_matches_sql, run_sql


def report(accident_id, lat, lon, minute=0):
    return {
        "num_acidente": str(accident_id),
        "data_acidente": "2023-01-01",
        "hora_acidente": f"{minute // 60:02}:{minute % 60:02}",
        "latitude_acidente": f"{lat}e-5",
        "longitude_acidente": f"{lon}e-5",
    }


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def within_cluster_sum_of_squares(localities: pd.DataFrame, cluster_labels) -> float:
    shares = localities[list(SHARE_COLUMNS)]
    return (
        ((shares - shares.groupby(cluster_labels).transform("mean")) ** 2)
        .to_numpy()
        .sum()
    )


def test_duplicate_clusters_match_pairwise_comparison(spark, tmp_path):
    """Coordinate step sizes put many report pairs at or just beyond the matching threshold."""
    rng = random.Random(5)

    def sample_with_jitter(step, num_steps):
        return rng.randrange(num_steps) * step + rng.randrange(2)

    reports = [
        report(
            i,
            sample_with_jitter(50, 40) - 999,
            sample_with_jitter(50, 40) - 999,
            sample_with_jitter(15, 40),
        )
        for i in range(1800)
    ]
    reports += [report(f"same{i}", 5000, 5000) for i in range(30)]
    reports += [
        report("origin", 0, 0),
        report(0, 9_000_001, 0),
        report(1, 5, 5) | {"num_acidente": None},
    ]
    tables_dir = write_tables(tmp_path, {"acidentes": reports})
    clusters_df = queries.duplicate_report_clusters(spark, tables_dir)
    assert clusters_df.select("cluster_id").distinct().count() > 100
    assert_matches_sql(clusters_df, duckdb_sql.DUPLICATE_CLUSTERS, tables_dir)


def test_black_spots_connect_diagonal_cells_without_longitude_wraparound(
    spark, tmp_path
):
    cells = [(step, -step) for step in range(-50, 50)] + [
        (7, 89_999),
        (7, -90_000),
        (8, -90_000),
    ]
    reports = [
        report((y, x, i), y * 200 + 1, x * 200 + i) for y, x in cells for i in range(3)
    ]
    reports += [report(i, 50 * 200, -50 * 200) for i in range(2)]
    black_spots_df = queries.accident_black_spots(
        spark, write_tables(tmp_path, {"acidentes": reports})
    )
    assert collect_sorted_tuples(black_spots_df) == [
        (-50, 50, 100, 300, 0),
        (7, -90_000, 2, 6, 0),
        (7, 89_999, 1, 3, 0),
    ]


def test_fatality_model_beats_speed_limit_baseline_on_holdout(spark, medium_tables):
    sql = f"""WITH {CURRENT}
        SELECT num_acidente, coalesce(lim_velocidade, '?') AS speed, year(data) >= 2023 AS is_later,
            killed > 0 AS was_fatal FROM accident WHERE data IS NOT NULL"""
    accidents = run_sql(sql, medium_tables).to_pandas()
    predictions = (
        queries.fatal_accident_model(spark, medium_tables).toArrow().to_pandas()
    )
    assert sorted(predictions.num_acidente) == sorted(
        accidents[accidents.is_later].num_acidente
    )
    assert predictions.p_fatal.between(0, 1).all()

    labelled = accidents.dropna().astype({"was_fatal": bool})
    train = labelled[~labelled.is_later]
    holdout = labelled.merge(predictions)
    baseline_scores = holdout.speed.map(train.groupby("speed").was_fatal.mean()).fillna(
        train.was_fatal.mean()
    )
    assert (holdout.fatal == holdout.was_fatal).all()
    model_auc, baseline_auc = (
        area_under_curve(holdout.was_fatal, s)
        for s in (holdout.p_fatal, baseline_scores)
    )
    assert model_auc > baseline_auc + 0.05


def test_severity_model_beats_class_prior_baseline_on_holdout(spark, medium_tables):
    victims = pd.read_parquet(f"{medium_tables}/vitimas.parquet")
    train_mask = victims.gravidade_lesao.isin(SEVERITIES) & (
        victims.reference_date < "20230701"
    )
    predictions = (
        queries.injury_severity_imputation(spark, medium_tables).toArrow().to_pandas()
    )
    assert sorted(predictions.row_id) == sorted(victims[~train_mask].row_id)
    np.testing.assert_allclose(
        predictions.filter(like="p_").sum(axis=1, skipna=False), 1
    )

    labelled = predictions.dropna()
    class_priors = victims[train_mask].gravidade_lesao.value_counts(normalize=True)
    true_class_probs = [
        row[f"p_{row['label'].lower()}"] for row in labelled.to_dict("records")
    ]
    assert (
        -np.log(true_class_probs).mean()
        < 0.95 * -np.log(labelled.label.map(class_priors)).mean()
    )


@pytest.mark.parametrize("examples", [[], [("x", 1)] * 100])
def test_empty_or_single_class_training_data_yields_valid_probabilities(
    spark, examples
):
    model = CategoryModel.fit(
        create_local_dataframe(spark, examples, "v string, y int"),
        ["v"],
        "y",
        classes=3,
    )
    for _, probabilities in collect_sorted_tuples(
        model.score(make_string_df(spark, v=["x", "unseen", None]))
    ):
        assert sum(probabilities) == pytest.approx(1) and min(probabilities) > 0
        assert probabilities[1] == pytest.approx(max(probabilities))


def test_category_model_learns_rare_values_and_warns_on_non_convergence(spark, caplog):
    # Only null and the 36 rarest of the 100 values are predictive of the class.
    frequent_rows = [(str(i), row % 2) for i in range(64) for row in range(120)]
    rare_rows = [(str(i), i % 2) for i in range(64, 100) for _ in range(40)] + [
        (None, 1)
    ] * 40
    train_df = create_local_dataframe(
        spark, frequent_rows + rare_rows, "v string, y int"
    )
    scored_df = CategoryModel.fit(train_df, ["v"], "y", classes=2).score(train_df)
    positive_probs = {
        row.v: row.probabilities[1] for row in scored_df.distinct().collect()
    }
    assert all(
        positive_probs[value] > 0.7 if y else positive_probs[value] < 0.3
        for value, y in rare_rows
    )
    assert all(
        positive_probs[value] == pytest.approx(0.5, abs=0.01)
        for value, _ in frequent_rows
    )
    assert "converged" not in caplog.text
    CategoryModel.fit(train_df, ["v"], "y", classes=2, max_iterations=1)
    assert "hasn't converged" in caplog.text


def test_poisson_fit_warns_on_non_convergence(spark, monkeypatch, caplog):
    monkeypatch.setattr("milepost.analytics.exposure.MAX_PASSES", 1)
    fit_poisson(
        create_local_dataframe(spark, [(1, 0.0), (9, 1.0)], "y long, a double"),
        "y",
        ["a"],
        mean=5,
    )
    assert "hasn't converged" in caplog.text


def test_expected_accidents_satisfy_maximum_likelihood_conditions(spark, medium_tables):
    sql = f"""WITH {CURRENT}
        SELECT chv_localidade, count(row_id) AS n, ln(qtde_habitantes) AS a, ln(frota_total) AS b
        FROM place LEFT JOIN accident USING (chv_localidade)
        WHERE qtde_habitantes > 0 AND frota_total > 0 GROUP BY ALL"""
    fitted = (
        queries.expected_accidents_model(spark, medium_tables).toArrow().to_pandas()
    )
    localities = (
        run_sql(sql, medium_tables)
        .to_pandas()
        .merge(fitted, how="outer")
        .assign(one=1.0)
    )
    design_matrix = localities[["one", "a", "b"]].to_numpy()
    assert (localities.observed == localities.n).all()
    np.testing.assert_allclose(
        design_matrix.T @ localities.expected,
        design_matrix.T @ localities.observed,
        rtol=1e-9,
    )
    weights = np.linalg.lstsq(design_matrix, np.log(localities.expected))[0]
    np.testing.assert_allclose(
        localities.observed / np.exp(design_matrix @ weights), localities.excess_ratio
    )


def test_poisson_fit_handles_collinear_predictors_and_outlier(spark):
    df = create_local_dataframe(
        spark,
        [(1, 0.0, 0.0)] * 500 + [(90_000, 9.0, 18.0)],
        "y long, a double, b double",
    )
    prediction_col = fit_poisson(df, "y", ["a", "b"], mean=90_500 / 501)
    assert collect_sorted_tuples(df.select(prediction_col).distinct()) == [
        (pytest.approx(1),),
        (pytest.approx(90_000),),
    ]


def test_segments_have_lower_inertia_than_single_feature_quartiles(
    spark, medium_tables
):
    segments_df = queries.locality_risk_segments(spark, medium_tables)
    sql = f"""WITH {CURRENT}
        SELECT chv_localidade,
            count(*) FILTER (fase_dia IN ('NOITE', 'MADRUGADA')) / count(*) AS night_share,
            count(*) FILTER ({number("lim_velocidade")} >= 80) / count(*) AS fast_share,
            count(*) FILTER (killed > 0) / count(*) AS fatal_share
        FROM accident WHERE chv_localidade IS NOT NULL GROUP BY ALL HAVING count(*) >= 10"""
    assert_matches_sql(segments_df.drop("segment"), sql, medium_tables)
    localities = (
        segments_df.toArrow().to_pandas().sort_values(["fast_share", "chv_localidade"])
    )
    quartiles = np.arange(len(localities)) * 4 // len(localities)
    assert set(localities.segment) == {1, 2, 3, 4}
    assert within_cluster_sum_of_squares(
        localities, localities.segment
    ) < within_cluster_sum_of_squares(localities, quartiles)


def test_localities_with_identical_features_get_same_segment(spark):
    localities = [(name, 0.5, 0.5, 0.0) for name in "abcde"] + [("f", 0.5, 0.5, 1.0)]
    schema = ", ".join(
        ["chv_localidade string", *(f"{name} double" for name in SHARE_COLUMNS)]
    )
    actual = collect_sorted_tuples(
        segment_localities(create_local_dataframe(spark, localities, schema)),
        "chv_localidade",
        "segment",
    )
    assert (
        len({segment for _, segment in actual[:5]}) == 1
        and actual[5][1] != actual[0][1]
    )
