"""Tests that compare trained models with reference least-squares fits on the raw training pairs."""

import numpy as np
import pandas as pd
import pytest

from roadpulse import examples
from roadpulse.learning.linear import LinearModel, fit_lasso, fit_ridge
from roadpulse.learning.moments import Moments
from roadpulse.plans import training
from roadpulse.schemas import FEATURES, HORIZONS, SLOT_DURATION
from roadpulse.session import temporary_settings
from roadpulse.sources import storage
from roadpulse.sources.models import (
    COEFFICIENTS,
    coefficients,
    load_models,
    save_models,
)
from roadpulse.sources.tables import TABLE_NAMES, table_path
from tests.brute_force import (
    all_pairs,
    assert_close,
    compute_errors,
    feature_matrix,
    ridge,
    rms,
)
from tests.compare import to_pandas
from tests.tables import SAVED_MODELS, write_tables

PAIR_KEY = ("horizon", "node_id", "slot_ts")


@pytest.fixture(scope="module")
def pairs(dirty_data) -> pd.DataFrame:
    rows = all_pairs(dirty_data)
    return rows.assign(label_ts=rows.ts + rows.horizon * SLOT_DURATION)


def test_merged_moments_match_full_dataset():
    values = np.random.default_rng(1).normal(size=(12, 500)) + 1e9
    merged = (
        Moments.of(values[:, :1])
        + Moments.of(values[:, 1:200])
        + Moments.of(values[:, 200:])
    )
    assert merged.count == 500
    np.testing.assert_allclose(
        merged.scatter / 500, np.cov(values - 1e9, bias=True), atol=1e-6
    )


@pytest.mark.parametrize("fit", [fit_ridge, fit_lasso])
def test_constant_features_get_zero_weight(fit):
    values = np.random.default_rng(2).normal(size=(12, 300))
    values[5], values[-1] = 0.1, 3 * values[0] + values[-1]
    model = fit(Moments.of(values[:, :70]) + Moments.of(values[:, 70:]))
    assert model.weights[FEATURES[5]] == 0
    assert model.weights[FEATURES[0]] > 2


@pytest.mark.parametrize("fit", [fit_ridge, fit_lasso])
def test_constant_label_yields_intercept_only_model(fit):
    values = np.random.default_rng(3).normal(size=(12, 300))
    values[-1] = 42.1
    assert coefficients(fit(Moments.of(values))) == [42.1, *[0] * len(FEATURES)]


def test_pooled_models_are_fitted_and_saved(spark, dirty_data, pairs, work):
    fits = to_pandas(training.ridge_fit_horizons(spark, dirty_data, work), "horizon")
    saved_models = load_models(spark, f"{work}/models")
    assert list(fits.index) == list(HORIZONS)
    for horizon, rows in pairs.groupby("horizon"):
        expected, fit = ridge(rows), fits.loc[horizon]
        assert_close(fit[list(COEFFICIENTS)], expected)
        assert_close(
            [fit.n_pairs, fit.train_rmse],
            [len(rows), rms(compute_errors(expected, rows))],
        )
        assert coefficients(saved_models[horizon]) == list(fit[list(COEFFICIENTS)])


def test_lasso_solutions_are_optimal(spark, dirty_data, pairs):
    fits = to_pandas(training.lasso_feature_selection(spark, dirty_data), "horizon")
    assert (fits.n_selected < len(FEATURES)).any()
    for horizon, rows in pairs.groupby("horizon"):
        fit = fits.loc[horizon]
        solution = fit[list(COEFFICIENTS)].to_numpy()
        x = feature_matrix(rows)
        residuals = compute_errors(solution, rows)
        weights = solution[1:]
        gradient = residuals @ (x - x.mean(axis=0)) / x.std(axis=0) / len(rows)
        assert_close(residuals.mean(), 0)
        assert_close(gradient[weights != 0], -0.1 * np.sign(weights[weights != 0]))
        assert (np.abs(gradient[weights == 0]) <= 0.1).all()
        assert_close(
            fit.objective,
            rms(residuals) ** 2 / 2 + 0.1 * np.abs(weights) @ x.std(axis=0),
        )
        assert fit.n_selected == np.count_nonzero(weights)


def test_penalty_search_uses_time_based_validation_split(spark, dirty_data, pairs):
    results = to_pandas(
        examples.ridge_penalty_search(spark, dirty_data), "horizon", "penalty"
    )
    assert len(results) == 4 * len(HORIZONS)
    for (horizon, penalty), row in results.iterrows():
        rows = pairs[pairs.horizon == horizon]
        train = rows[rows.label_ts < "2025-10-31"]
        valid = rows[rows.ts >= "2025-10-31"]
        expected = [
            len(train),
            len(valid),
            rms(compute_errors(ridge(train, penalty), valid)),
        ]
        assert_close([row.n_train, row.n_valid, row.valid_rmse], expected)
    assert list(results[results.is_best].index) == list(
        results.groupby("horizon").valid_rmse.idxmin()
    )


@pytest.mark.parametrize(("min_gain", "is_promoted"), [(0.01, True), (0.99, False)])
def test_model_promotion_requires_min_gain(
    spark, dirty_data, pairs, tmp_path, min_gain, is_promoted
):
    baseline = (100.0, *[0.0] * len(FEATURES))
    baseline_data = write_tables(
        tmp_path / "saved", saved_models=[(horizon, *baseline) for horizon in HORIZONS]
    )
    data = {
        name: table_path(baseline_data if name == "saved_models" else dirty_data, name)
        for name in TABLE_NAMES
    }

    options = {"validate_from": examples.HOLDOUT_START, "min_gain": min_gain}
    report = to_pandas(
        training.model_promotion(spark, data, str(tmp_path), **options), "horizon"
    )

    selected_models = load_models(spark, f"{tmp_path}/models")
    for horizon, rows in pairs.groupby("horizon"):
        candidate = ridge(rows[rows.label_ts < "2025-10-31"])
        valid = rows[rows.ts >= "2025-10-31"]
        assert_close(
            report.loc[horizon],
            [
                len(valid),
                rms(compute_errors(baseline, valid)),
                rms(compute_errors(candidate, valid)),
                is_promoted,
            ],
        )
        assert_close(
            coefficients(selected_models[horizon]),
            candidate if is_promoted else baseline,
        )


def test_save_models_overwrites_only_model_directories(spark, tmp_path):
    old_models, new_models = (
        {1: LinearModel(intercept, dict.fromkeys(FEATURES, 0.5))}
        for intercept in (1.0, 2.0)
    )
    for models in (old_models, new_models):
        save_models(spark, models, f"{tmp_path}/models")
    spark.range(3).write.parquet(f"{tmp_path}/table")
    for path in (str(tmp_path), f"{tmp_path}/table"):
        with pytest.raises(FileExistsError):
            save_models(spark, old_models, path)
    assert load_models(spark, f"{tmp_path}/models") == new_models


def test_backtest_trains_only_on_labels_before_test_day(spark, dirty_data, pairs):
    backtest = to_pandas(
        training.ridge_daily_backtest(spark, dirty_data), "horizon", "test_day"
    )
    expected = {}
    for (horizon, day), test in pairs.groupby(["horizon", pairs.ts.dt.floor("D")]):
        train = pairs[(pairs.horizon == horizon) & (pairs.label_ts < day)]
        if len(train) >= 100:
            errors = compute_errors(ridge(train), test)
            metrics = [rms(errors), np.abs(errors).mean(), rms(test.speed - test.label)]
            expected[horizon, day.date()] = [len(train), len(test), *metrics]
    assert list(backtest.index) == list(expected)
    assert_close(backtest, list(expected.values()))


def test_fits_separate_model_per_node(spark, dirty_data, pairs):
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}
    ):
        fits = to_pandas(training.ridge_per_node(spark, dirty_data), "node_id")
    pairs_by_node = {
        node_id: rows
        for node_id, rows in pairs[pairs.horizon == 1].groupby("node_id")
        if len(rows) >= 50
    }
    assert list(fits.index) == list(pairs_by_node)
    for node_id, rows in pairs_by_node.items():
        fit = fits.loc[node_id]
        reference_fit = ridge(rows)
        assert_close(fit.reindex(COEFFICIENTS, fill_value=0), reference_fit)
        expected = [
            len(rows),
            rms(compute_errors(reference_fit, rows)),
            rms(compute_errors(SAVED_MODELS[0][1:], rows)),
        ]
        assert_close([fit.n_pairs, fit.train_rmse, fit.pooled_rmse], expected)


def test_training_sets_contain_all_pairs_partitioned_by_horizon_and_split(
    spark, dirty_data, pairs, work
):
    training_sets = to_pandas(
        training.horizon_training_sets(spark, dirty_data, work), *PAIR_KEY
    )
    expected = pairs.set_index(["horizon", "node_id", "ts"]).sort_index()
    assert list(training_sets.index) == list(expected.index)
    assert_close(training_sets[[*FEATURES, "label"]], expected[[*FEATURES, "label"]])
    for keys in (["horizon"], ["horizon", "node_id"]):
        test_flags = training_sets.groupby(keys).is_test
        assert ((test_flags.mean() - 0.2).abs() <= 3 / np.sqrt(test_flags.size())).all()
    assert (
        spark.read.parquet(f"{work}/training_sets/horizon=2/is_test=true").count()
        == training_sets.loc[2].is_test.sum()
    )


def test_training_sets_are_written_without_sorting_pairs(
    spark, dirty_data, work, monkeypatch
):
    plans, original_write = [], storage.write

    def explain_and_write(df, path, *partition_by, **options):
        df.limit(0).write.partitionBy(*partition_by).saveAsTable("sets_by_folder")
        plans.append(
            spark.sql(
                "explain insert into sets_by_folder by name select * from {rows}",
                rows=df,
            ).first()[0]
        )
        spark.sql("drop table sets_by_folder")
        original_write(df, path, *partition_by, **options)

    monkeypatch.setattr(storage, "write", explain_and_write)
    training.horizon_training_sets(spark, dirty_data, work)
    (plan,) = plans
    assert "Sort" not in plan[plan.index("WriteFiles") : plan.index("Generate")]


def test_split_depends_on_seed_but_not_on_partitioning(spark, dirty_data):
    def get_test_flags(seed: int, num_partitions: int) -> pd.Series:
        settings = {
            "spark.sql.shuffle.partitions": str(num_partitions),
            "spark.sql.adaptive.enabled": "false",
        }
        with temporary_settings(spark, settings):
            return to_pandas(
                training.horizon_training_sets(spark, dirty_data, seed=seed), *PAIR_KEY
            ).is_test

    baseline_flags = get_test_flags(42, 1)
    assert baseline_flags.equals(get_test_flags(42, 4))
    assert not baseline_flags.equals(get_test_flags(43, 1))


@pytest.mark.parametrize(
    "job",
    [
        training.ridge_fit_horizons,
        training.ridge_daily_backtest,
        training.ridge_per_node,
    ],
)
def test_empty_input_produces_no_models(spark, empty_data, job):
    assert job(spark, empty_data).collect() == []
