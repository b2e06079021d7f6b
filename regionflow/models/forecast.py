"""Forecast each state's daily job openings one week ahead.

The forecast for each state and weekday is its exponentially weighted mean over past weeks, scaled
by the pooled growth of all states. The seven values are then shrunk towards the pooled weekday
pattern, to the extent that noise explains their deviation from it. Small states therefore rely on
the pooled pattern, while large or stable ones keep their own.
"""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from regionflow.functions.basics import total
from regionflow.functions.clock import local_day
from regionflow.workspace import materialize, materialize_and_measure

# Exponential decay factors per week. Estimating a trend needs more history than a mean.
WEEKLY_DECAY = 0.7
TREND_DECAY = 0.9

# A daily count above ``factor * baseline + margin`` is a burst, e.g. from a redelivered batch.
BURST_FACTOR = 2
BURST_MARGIN = 10

# Each weekday's baseline is computed within tumbling windows of this many weeks.
SEASON_WEEKS = 13

# A state's own weekday pattern only gets weight above this signal-to-noise ratio.
SIGNAL_TO_NOISE = 2


def forecast_openings(postings: DataFrame, first_day: date) -> DataFrame:
    """Return ``forecast``, ``actual`` and ``last_week`` for the week starting on ``first_day``.

    Training covers every earlier day since the start of the archive, and at least one week.
    """
    # The forecast week is week 0, and weekdays are offsets from its first day.
    offset = F.datediff(local_day("fetched_at"), F.lit(first_day))
    calendar_cols = [
        F.floor(offset / 7).alias("week"),
        F.pmod(offset, F.lit(7)).alias("weekday"),
    ]
    valid_postings = postings.where("state IS NOT NULL AND title IS NOT NULL")
    daily, min_offset = materialize_and_measure(
        valid_postings.groupBy("state", *calendar_cols).count(),
        F.min(F.col("week") * 7 + F.col("weekday")),
    )
    history = materialize(
        _suppress_bursts(_build_daily_history(daily, min(min_offset or 0, -7)))
    )

    observed = daily.groupBy("state", "weekday").agg(
        total("count", F.col("week") == 0).alias("actual"),
        total("count", F.col("week") == -1).alias("last_week"),
    )
    day = F.date_add(F.lit(first_day), "weekday").alias("day")
    comparison = (
        _compute_forecasts(history)
        .join(observed, ["state", "weekday"], "left")
        .fillna(0)
    )
    return comparison.select("state", day, "actual", "last_week", "forecast")


def _build_daily_history(daily: DataFrame, first_offset: int) -> DataFrame:
    """Return zero-filled daily counts from ``first_offset`` for each state with historical data."""
    return (
        daily.where(F.col("week") < 0)
        .select("state")
        .distinct()
        .withColumn("week", F.explode(F.sequence(F.lit(first_offset // 7), F.lit(-1))))
        .withColumn("weekday", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .where(F.col("week") * 7 + F.col("weekday") >= first_offset)
        .join(daily, ["state", "week", "weekday"], "left")
        .fillna(0)
    )


def _suppress_bursts(history: DataFrame) -> DataFrame:
    """Replace bursts with the baseline: the greater of the week's and the weekday's median.

    Comparing against both medians preserves level shifts and weekly seasonality.
    """
    season = F.floor(F.col("week") / SEASON_WEEKS)
    baseline = F.greatest(
        F.median("count").over(Window.partitionBy("state", "week")),
        F.median("count").over(Window.partitionBy("state", "weekday", season)),
    )
    is_burst = F.col("count") > BURST_FACTOR * baseline + BURST_MARGIN
    return history.withColumn(
        "count", F.when(is_burst, baseline).otherwise(F.col("count"))
    )


def _compute_forecasts(history: DataFrame) -> DataFrame:
    pattern, growth = _pooled_pattern_and_growth(history)
    weight = F.pow(WEEKLY_DECAY, -F.col("week"))
    weekday_stats = history.groupBy("state", "weekday").agg(
        (F.sum(weight * F.col("count")) / F.sum(weight)).alias("own"),
        (F.var_samp("count") * F.sum(weight**2) / F.sum(weight) ** 2).alias("noise"),
    )
    state_window = Window.partitionBy("state")
    weighted_mean = F.col("own")
    gap = (
        F.sum(weighted_mean).over(state_window) * F.get(F.lit(pattern), "weekday")
        - weighted_mean
    )
    noise_ratio = F.try_divide(
        F.sum("noise").over(state_window), F.sum(F.pow("gap", 2)).over(state_window)
    )
    shrinkage = F.least(SIGNAL_TO_NOISE * noise_ratio, F.lit(1.0))
    forecast = F.round((weighted_mean + shrinkage * F.col("gap")) * growth, 6)
    return weekday_stats.withColumn("gap", gap).select(
        "state", "weekday", forecast.alias("forecast")
    )


def _pooled_pattern_and_growth(history: DataFrame) -> tuple[list[float], float]:
    """Return each weekday's share of all openings and the pooled growth factor.

    The growth factor is next week's linear trend estimate divided by the weighted weekly mean.
    """
    # Safe to collect: there is only one row per calendar day.
    daily_totals = history.groupBy("week", "weekday").sum("count").collect()
    week, weekday, count = np.array(daily_totals, float).reshape(-1, 3).T
    weekday = weekday.astype(int)

    def weekday_means(decay: float) -> np.ndarray:
        return np.bincount(weekday, decay**-week * count) / np.bincount(
            weekday, decay**-week
        )

    if not (level := weekday_means(WEEKLY_DECAY).sum()):
        return [1 / 7] * 7, 1.0
    pattern = weekday_means(TREND_DECAY) / weekday_means(TREND_DECAY).sum()
    # Model each day as its weekday's share of the weekly total, so a partial first week is usable.
    design_matrix = (
        np.vander(week, 2 if len(daily_totals) >= 14 else 1) * pattern[weekday, None]
    )
    sqrt_weight = np.sqrt(TREND_DECAY**-week)
    trend = np.linalg.lstsq(design_matrix * sqrt_weight[:, None], count * sqrt_weight)[
        0
    ]
    return pattern.tolist(), float(max(trend[-1], 0.0) / level)
