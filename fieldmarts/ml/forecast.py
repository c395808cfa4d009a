"""Forecast next-day flow from the current day's telemetry, without look-ahead bias."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldmarts.functions.numeric import clamp, finite, is_finite
from fieldmarts.functions.temporal import local_time
from fieldmarts.ml.regression import Problem, error_metrics, fit_linear, predict
from fieldmarts.ml.store import write_report
from fieldmarts.operators.statistics import compute_distributions, compute_quantiles
from fieldmarts.schemas import GAUGE_MEASURES, TELEMETRY, WELL_TARGETS
from fieldmarts.sources.scratch import materialize
from fieldmarts.sources.tables import Source, read_table
from fieldmarts.sources.workspace import Target, Workspace

NEXT_DAY = Problem(
    features=(*GAUGE_MEASURES, "downtime_min", "evening_flow"),
    label="actual_flow",
    prediction="forecast_flow",
    key=("id",),
)
TEST_DAYS = 7
EVENING_HOUR = 18


@dataclass(frozen=True)
class PlausibleRange:
    """A measure's median and the bounds outside which a reading is treated as a gauge fault."""

    low: float = 0.0
    middle: float = 0.0
    high: float = 0.0


def compute_plausible_ranges(history_df: DataFrame) -> dict[str, PlausibleRange]:
    """Compute each measure's 5th-95th percentile range, extended by its own width on both sides."""
    quantiles = compute_quantiles(
        history_df, compute_distributions(history_df, GAUGE_MEASURES), [0.05, 0.5, 0.95]
    )
    return {
        name: (
            PlausibleRange()
            if median is None
            else PlausibleRange(2 * p05 - p95, median, 2 * p95 - p05)
        )
        for name, (p05, median, p95) in quantiles.items()
    }


def previous_day_features(
    telemetry_df: DataFrame, ranges: dict[str, PlausibleRange]
) -> DataFrame:
    """Average the previous day's in-range readings for each well and `target_date`."""
    valid_values = {
        name: F.when(finite(name).between(bounds.low, bounds.high), F.col(name))
        for name, bounds in ranges.items()
    }
    means = {
        name: F.coalesce(F.avg(valid_values[name]), F.lit(bounds.middle))
        for name, bounds in ranges.items()
    }
    evening_flow = F.avg(
        F.when(F.hour("ts") >= EVENING_HOUR, valid_values["flow_rate_tpd"])
    )
    return telemetry_df.groupBy("well_id", _day_after()).agg(
        *[mean.alias(name) for name, mean in means.items()],
        F.avg(clamp(F.zeroifnull("downtime_min"), F.lit(0), F.lit(60))).alias(
            "downtime_min"
        ),
        F.coalesce(evening_flow, means["flow_rate_tpd"]).alias("evening_flow"),
    )


def backtest_forecast(
    telemetry_df: DataFrame, targets_df: DataFrame, test_days: int = TEST_DAYS
) -> DataFrame:
    """Forecast the last `test_days` days, fitting both the linear model and outlier bounds on earlier data only."""
    labels_df = targets_df.where(is_finite("daily_flow_tpd")).withColumnRenamed(
        "daily_flow_tpd", NEXT_DAY.label
    )
    join_keys = ["well_id", "target_date"]
    forecastable_df = labels_df.join(
        telemetry_df.select("well_id", _day_after()).distinct(), join_keys
    )
    test_end = forecastable_df.agg(F.max("target_date")).collect()[0][0] or date.max
    test_start = test_end - timedelta(days=test_days - 1)

    ranges = compute_plausible_ranges(
        telemetry_df.where(
            F.col("ts") < local_time(datetime.combine(test_start, time()))
        )
    )
    examples_df = materialize(
        labels_df.join(previous_day_features(telemetry_df, ranges), join_keys)
    )
    model = fit_linear(examples_df.where(F.col("target_date") < test_start), NEXT_DAY)
    # Without training data, fall back to a persistence forecast (the previous day's flow).
    forecast = F.greatest(F.coalesce(NEXT_DAY.prediction, "flow_rate_tpd"), F.lit(0.0))
    return predict(
        model, examples_df.where(F.col("target_date") >= test_start), NEXT_DAY
    ).select(
        "id",
        *join_keys,
        NEXT_DAY.label,
        forecast.alias(NEXT_DAY.prediction),
        (F.col(NEXT_DAY.label) - forecast).alias("forecast_error"),
    )


def next_day_flow_forecast(
    spark: SparkSession, source: Source, target: Target = None
) -> DataFrame:
    """Forecast each well's next-day flow over the last week and write the error metrics to a report."""
    forecasts_df = backtest_forecast(
        read_table(spark, source, TELEMETRY), read_table(spark, source, WELL_TARGETS)
    )
    with Workspace(spark, target).models.release() as models:
        write_report(
            models, "next_day_flow_forecast", error_metrics(forecasts_df, NEXT_DAY)
        )
    return forecasts_df


def _day_after() -> Column:
    return F.date_add(F.col("ts").cast("date"), 1).alias("target_date")
