"""Jobs that build training sets and fit models from the archive."""

from collections.abc import Iterator, Mapping, Sequence
from datetime import datetime
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, date_from_unix_date, expr, isnotnull, when

from roadpulse.functions.clock import DAY, shift_timestamp, steps_since_epoch
from roadpulse.learning.linear import (
    DEFAULT_REG_PARAM,
    fit_lasso,
    fit_ridge,
    lasso_objective,
    prediction_column,
)
from roadpulse.learning.metrics import metric_aggregates
from roadpulse.learning.moments import Moments, moments_by_part, pair_moments
from roadpulse.learning.pairs import (
    SPLIT_SEED,
    has_all_features,
    is_held_out,
    is_label_known_before,
    to_pairs,
)
from roadpulse.learning.per_node import fit_per_node
from roadpulse.learning.spark_ml import fit_forest, with_feature_vector
from roadpulse.operators.slots import SLOT_KEY
from roadpulse.plans.archive import labelled_features
from roadpulse.schemas import FEATURES, HORIZONS, SLOT_DURATION, label_name, weight_name
from roadpulse.session import temporary_settings
from roadpulse.sources.local import create_local_df
from roadpulse.sources.models import (
    COEFFICIENT_FIELDS,
    coefficients,
    read_saved_models,
    save_models,
)
from roadpulse.sources.storage import (
    limit_row_group_size,
    materialize,
    resolve_work_dir,
)
from roadpulse.sources.tables import DataDir

# Each task buffers one row group for each of the 12 output partitions. This limit keeps a row group within 20 MB.
PAIRS_PER_ROW_GROUP = 200_000


def horizon_training_sets(
    spark: SparkSession,
    data_dir: DataDir,
    work_dir: str | None = None,
    seed: int = SPLIT_SEED,
) -> DataFrame:
    """Write all pairs to `training_sets`, partitioned by `horizon` and `is_test` (a deterministic 20% holdout).

    Uses concurrent output writers so that Spark does not have to sort the pairs (six per feature row) by partition.
    """
    pairs = to_pairs(labelled_features(spark, data_dir), HORIZONS)
    output_df = pairs.select(
        "horizon",
        *SLOT_KEY,
        *FEATURES,
        "label",
        is_held_out("slot_ts", seed).alias("is_test"),
    )
    # Spark falls back to sorting as soon as this limit is reached, so set it to the output partition count plus one.
    writer_settings = {
        "spark.sql.maxConcurrentOutputFileWriters": str(2 * len(HORIZONS) + 1)
    }
    with temporary_settings(spark, writer_settings), limit_row_group_size(
        spark, PAIRS_PER_ROW_GROUP
    ):
        return materialize(
            output_df,
            f"{resolve_work_dir(spark, work_dir)}/training_sets",
            "horizon",
            "is_test",
        )


def training_moments(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each horizon's sums of products for i <= j. Index 0 is the constant 1, 1-11 the features, 12 the label.

    These are sufficient statistics for refitting a linear model, and they are additive across datasets.
    """
    rows = []
    for horizon, moments in pair_moments(
        labelled_features(spark, data_dir), HORIZONS
    ).items():
        sums = moments.sums_of_products()
        rows += [
            (horizon, i, j, sums[i, j])
            for i in range(len(sums))
            for j in range(i, len(sums))
        ]
    return create_local_df(spark, rows, "horizon int, i int, j int, sum_product double")


def ridge_fit_horizons(
    spark: SparkSession, data_dir: DataDir, work_dir: str | None = None
) -> DataFrame:
    """Fit one ridge model per horizon on all nodes' pairs, and save them in `models` for the scoring jobs."""
    moments = pair_moments(labelled_features(spark, data_dir), HORIZONS)
    models = {
        horizon: fit_ridge(horizon_moments)
        for horizon, horizon_moments in moments.items()
    }
    save_models(spark, models, f"{resolve_work_dir(spark, work_dir)}/models")
    rows = [
        (h, moments[h].count, *coefficients(model), model.rmse(moments[h]))
        for h, model in models.items()
    ]
    return create_local_df(
        spark,
        rows,
        f"horizon int, n_pairs bigint, {COEFFICIENT_FIELDS}, train_rmse double",
    )


def lasso_feature_selection(
    spark: SparkSession, data_dir: DataDir, penalty: float = DEFAULT_REG_PARAM
) -> DataFrame:
    """Fit one lasso (L1) model per horizon. Features that are not selected have weight 0."""
    rows = []
    for horizon, moments in pair_moments(
        labelled_features(spark, data_dir), HORIZONS
    ).items():
        model = fit_lasso(moments, penalty)
        n_selected = sum(weight != 0 for weight in model.weights.values())
        objective = lasso_objective(model, moments, penalty)
        rows.append(
            (horizon, moments.count, *coefficients(model), objective, n_selected)
        )
    schema = f"horizon int, n_pairs bigint, {COEFFICIENT_FIELDS}, objective double, n_selected int"
    return create_local_df(spark, rows, schema)


def _split_moments_by_time(
    spark: SparkSession, data_dir: DataDir, cutoff: datetime
) -> dict[int, tuple[Moments, Moments]]:
    """Return the training and validation moments for each horizon that has both.

    Training pairs have labels known before `cutoff`; validation pairs start at or after it.
    """

    def assign_split(horizon: int) -> Column:
        return when(is_label_known_before(cutoff, horizon), 0).when(
            col("slot_ts") >= cutoff, 1
        )

    moments = moments_by_part(
        labelled_features(spark, data_dir), HORIZONS, assign_split
    )
    return {
        h: (moments[h, 0], moments[h, 1])
        for h in HORIZONS
        if (h, 0) in moments and (h, 1) in moments
    }


def ridge_penalty_search(
    spark: SparkSession,
    data_dir: DataDir,
    *,
    validate_from: datetime,
    penalties: Sequence[float] = (0.01, 0.1, 1.0, 10.0),
) -> DataFrame:
    """Grid-search the ridge penalty, training on labels known before `validate_from` and validating from then on.

    All penalties are evaluated from a single pass over the archive. Ties go to the larger penalty.
    """
    rows = []
    for horizon, (train, valid) in _split_moments_by_time(
        spark, data_dir, validate_from
    ).items():
        errors = {
            penalty: fit_ridge(train, penalty).rmse(valid) for penalty in penalties
        }
        best_penalty = min(errors, key=lambda penalty: (errors[penalty], -penalty))
        rows += [
            (horizon, p, train.count, valid.count, error, p == best_penalty)
            for p, error in errors.items()
        ]
    schema = "horizon int, penalty double, n_train bigint, n_valid bigint, valid_rmse double, is_best boolean"
    return create_local_df(spark, rows, schema)


def model_promotion(
    spark: SparkSession,
    data_dir: DataDir,
    work_dir: str | None = None,
    *,
    validate_from: datetime,
    min_gain: float = 0.01,
) -> DataFrame:
    """Retrain on labels known before `validate_from`, and promote models that outperform the saved ones from then on.

    Promotion requires a relative reduction in validation RMSE greater than `min_gain`. Each horizon's selected model
    is written to `models`; horizons without training or validation data keep the saved model.
    """
    models = read_saved_models(spark, data_dir)
    rows = []
    for horizon, (train, valid) in _split_moments_by_time(
        spark, data_dir, validate_from
    ).items():
        retrained = fit_ridge(train)
        saved_rmse = models[horizon].rmse(valid)
        retrained_rmse = retrained.rmse(valid)
        is_promoted = retrained_rmse < (1 - min_gain) * saved_rmse
        if is_promoted:
            models[horizon] = retrained
        rows.append((horizon, valid.count, saved_rmse, retrained_rmse, is_promoted))
    save_models(spark, models, f"{resolve_work_dir(spark, work_dir)}/models")
    schema = "horizon int, n_valid bigint, saved_rmse double, retrained_rmse double, is_promoted boolean"
    return create_local_df(spark, rows, schema)


def _fit_nightly_models(
    by_label_day: Mapping[tuple[int, int], Moments], min_train: int
) -> Iterator[tuple]:
    """Yield (horizon, day, training pair count, *coefficients) for models fitted on all labels before each day.

    A pair's feature slot falls on its label's day or the day before, so only those days need a model.
    """
    for horizon in HORIZONS:
        days = sorted(day for h, day in by_label_day if h == horizon)
        cumulative_moments = accumulate(by_label_day[horizon, day] for day in days)
        for last_day, next_day, moments in zip(days, days[1:], cumulative_moments):
            if moments.count >= min_train:
                fit = (moments.count, *coefficients(fit_ridge(moments)))
                yield from (
                    (horizon, day, *fit)
                    for day in (next_day - 1, next_day)
                    if day > last_day
                )


def ridge_daily_backtest(
    spark: SparkSession,
    data_dir: DataDir,
    work_dir: str | None = None,
    min_train: int = 100,
) -> DataFrame:
    """Run a walk-forward backtest: forecast each UTC day with a model fitted on all labels known before it starts.

    The first pass aggregates moments by day, and each nightly model is fitted from their cumulative sums.
    The second pass scores the pairs.
    """
    labelled = (
        labelled_features(spark, data_dir).filter(has_all_features()).drop("node_id")
    )
    labelled = materialize(
        labelled, f"{resolve_work_dir(spark, work_dir)}/backtest_rows"
    )
    by_label_day = moments_by_part(
        labelled,
        HORIZONS,
        lambda h: steps_since_epoch(shift_timestamp("slot_ts", h * SLOT_DURATION), DAY),
    )
    fit_schema = f"horizon int, day bigint, n_train bigint, {COEFFICIENT_FIELDS}"
    fits = create_local_df(
        spark, _fit_nightly_models(by_label_day, min_train), fit_schema
    )
    pairs = to_pairs(
        labelled.withColumn("day", steps_since_epoch("slot_ts", DAY)), HORIZONS
    )
    forecast_expr = " + ".join(
        ["intercept", *(f"{weight_name(name)} * {name}" for name in FEATURES)]
    )
    scored = pairs.join(fits, ["horizon", "day"]).withColumn(
        "error", expr(f"{forecast_expr} - label")
    )
    return scored.groupBy(
        "horizon", date_from_unix_date("day").alias("test_day"), "n_train"
    ).agg(
        count("*").alias("n_test"),
        *metric_aggregates("rmse", "mae"),
        expr("sqrt(avg((speed - label) * (speed - label)))").alias("persistence_rmse"),
    )


def ridge_per_node(
    spark: SparkSession, data_dir: DataDir, min_pairs: int = 50
) -> DataFrame:
    """Fit a 5-minute model on each node's own pairs to find where it outperforms the saved pooled model."""
    pairs = to_pairs(labelled_features(spark, data_dir), [1])
    return fit_per_node(pairs, read_saved_models(spark, data_dir)[1], min_pairs)


def tree_ensemble_forecast(
    spark: SparkSession,
    data_dir: DataDir,
    work_dir: str | None = None,
    *,
    test_from: datetime,
    horizon: int = 6,
) -> DataFrame:
    """Compare a random forest with the ridge model, training both on labels known before `test_from`.

    Returns the label and both predictions for every pair from `test_from` on. Predictions are null if the training
    set is empty. The pairs are materialized in `tree_pairs`.
    """
    label_col = label_name(horizon)
    labelled = labelled_features(spark, data_dir).filter(
        has_all_features() & isnotnull(label_col)
    )
    pairs = materialize(
        labelled.select(*SLOT_KEY, *FEATURES, label_col),
        f"{resolve_work_dir(spark, work_dir)}/tree_pairs",
    )
    pairs = pairs.withColumn("label", col(label_col))
    train = pairs.filter(is_label_known_before(test_from, horizon))
    test = pairs.filter(col("slot_ts") >= test_from)
    if moments := pair_moments(train, [horizon]).get(horizon):
        ridge = fit_ridge(moments)
        scored = fit_forest(train, SPLIT_SEED).transform(with_feature_vector(test))
    else:
        ridge = None
        scored = test.withColumn("prediction", prediction_column(None))
    forecasts = (
        prediction_column(ridge).alias("ridge_pred"),
        col("prediction").alias("tree_pred"),
    )
    return scored.select(*SLOT_KEY, "label", *forecasts)
