"""Forecast each sensor's next water level from its recent readings.

Levels follow short-term trends with noise and occasional faults. The model is a linear combination
of trend lines through the last few readings, fitted with large level jumps excluded as outliers.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.holdout import is_training_row
from millrace.operators.timeline import Timeline
from millrace.plans.sensors.readings import SENSOR_KEYS, read_valid_levels
from millrace.scratch import materialize, output_folder
from millrace.sinks.files import write_table
from millrace.sources.logs import EVENT_TIME_ORDER

# Each trend line passes through two previous readings, identified by their lags.
_TRENDS = {
    f"trend_{near}_{far}": (near, far) for near, far in [(1, 2), (1, 4), (2, 5), (3, 7)]
}
_MAX_LAG = max(far for _, far in _TRENDS.values())
# L2 regularisation keeps the system solvable and the weights near zero when data is scarce.
_RIDGE_PENALTY = 1.0


def sensor_level_forecast(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    jump: float = 8.0,
) -> DataFrame:
    """Train on the earliest 80% of the readings and predict the rest.

    A change of more than `jump` centimetres is treated as a fault or reset rather than a trend.
    The `errors` table compares the model with a naive `baseline` that repeats the previous level.
    """
    output = output_folder(spark, output_dir)
    readings = read_valid_levels(spark, input_dir)
    is_training = is_training_row(readings, EVENT_TIME_ORDER)
    features = materialize(_build_features(readings, jump))

    weights = _fit_trend_weights(
        features.filter(is_training & (F.abs("change") <= jump))
    )
    expected_change = sum(F.col(name) * weight for name, weight in weights.items())
    predicted = (F.col("baseline") + expected_change).alias("predicted")
    forecasts = features.filter(~is_training).select(
        "seq", "sensor_id", "actual", "baseline", predicted
    )
    forecasts = write_table(forecasts, output / "forecasts")
    write_table(compute_forecast_errors(forecasts), output / "errors")
    return forecasts


def compute_forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the mean and approximate median absolute error of `predicted` and `baseline`."""
    abs_error = F.abs(F.col("level") - F.col("actual"))
    return (
        forecasts.unpivot("actual", ["predicted", "baseline"], "forecast", "level")
        .groupBy("forecast")
        .agg(
            F.count("*").alias("readings"),
            F.percentile_approx(abs_error, 0.5).alias("median_error"),
            F.avg(abs_error).alias("mean_error"),
        )
    )


def _build_features(readings: DataFrame, jump: float) -> DataFrame:
    """Compute each trend line's predicted change for every reading after a sensor's first."""
    timeline = Timeline.of(readings, SENSOR_KEYS, EVENT_TIME_ORDER)
    with_history = timeline.trailing("recent", F.struct("ts", "vc"), _MAX_LAG + 1).rows
    baseline = _lagged_level(1)["vc"]
    return with_history.filter(F.size("recent") > 1).select(
        *EVENT_TIME_ORDER,
        "sensor_id",
        F.col("vc").alias("actual"),
        baseline.alias("baseline"),
        (F.col("vc") - baseline).alias("change"),
        *[_expected_change(*lags, jump).alias(name) for name, lags in _TRENDS.items()],
    )


def _lagged_level(lag: int) -> Column:
    return F.try_element_at("recent", F.lit(-1 - lag))


def _expected_change(near_lag: int, far_lag: int, jump: float) -> Column:
    """Extrapolate the change from the previous level; 0 if undefined or larger than `jump`."""
    newer = _lagged_level(near_lag)
    older = _lagged_level(far_lag)
    slope = F.try_divide(newer["vc"] - older["vc"], newer["ts"] - older["ts"])
    change = newer["vc"] + slope * (F.col("ts") - newer["ts"]) - _lagged_level(1)["vc"]
    return F.when(F.abs(change) <= jump, change).otherwise(0.0)


def _fit_trend_weights(train_df: DataFrame) -> dict[str, float]:
    """Fit the trend line weights by ridge regression in a single pass over the training rows."""
    product_sums = [
        F.sum(F.col(a) * F.col(b)) for a in _TRENDS for b in (*_TRENDS, "change")
    ]
    sums = np.reshape(
        train_df.agg(*product_sums).fillna(0.0).first(), (len(_TRENDS), -1)
    )
    weights = np.linalg.solve(
        sums[:, :-1] + _RIDGE_PENALTY * np.eye(len(_TRENDS)), sums[:, -1]
    )
    return dict(zip(_TRENDS, weights.tolist()))
