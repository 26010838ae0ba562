"""Daily bandwidth forecasting per domain.

On a domain's active days, log-transformed bytes are modelled as a level, a linear trend and a
weekday effect. Outliers are clipped first, and trend and weekday effects are shrunk towards zero,
so a short history gives a flat forecast. Domains that are mostly idle or have become inactive get a
zero forecast. All domains are fitted at once, with one row per domain and day.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgemeter.defaults import FORECAST_CUTOFF
from edgemeter.sources.warehouse import Warehouse

# Clip daily bytes to between 1/e and e times the domain's median.
_LOG_CLIP = 1.0
# Ridge penalty that halves the slope estimated from about 40 days of history.
_TREND_PENALTY = 5_000.0
# Extrapolate the trend this many days past a domain's last active day, then hold it constant.
_TREND_DAYS = 28
# Prior weight for each weekday effect, as a pseudo-count of days with zero effect.
_WEEKDAY_PRIOR_DAYS = 1.0
# Lookback window for deciding whether a domain is mostly idle.
_RECENT_DAYS = 28
# A domain is inactive if its trailing idle streak is at least this long and the streak's
# probability, given the domain's history, is below this threshold.
_IDLE_DAYS = 3
_IDLE_PROBABILITY = 0.02


def fit_bandwidth(daily_totals: DataFrame, cutoff: date) -> DataFrame:
    """Fit one model per domain on its daily totals through `cutoff`, which is day 0.

    Missing days are treated as unknown rather than idle, and negative byte counts as zero.
    """
    domain_window = Window.partitionBy("domain")
    day = F.col("day")
    log_bytes = F.col("log_bytes")
    is_active = F.col("bytes_out") > 0
    median = F.median(log_bytes).over(domain_window)
    clipped = F.least(F.greatest(log_bytes, median - _LOG_CLIP), median + _LOG_CLIP)
    slope = F.regr_sxy(log_bytes, day).over(domain_window) / (
        F.regr_sxx(log_bytes, day).over(domain_window) + _TREND_PENALTY
    )
    detrended = log_bytes - F.col("slope") * day

    def estimate_weekday_effect(weekday: int) -> Column:
        residual = F.when(_weekday(day) == weekday, detrended - F.col("level"))
        return F.coalesce(F.sum(residual), F.lit(0.0)) / (
            F.count(residual) + _WEEKDAY_PRIOR_DAYS
        )

    return (
        daily_totals.filter(F.col("usage_date") <= F.lit(cutoff))
        .withColumn("day", F.datediff("usage_date", F.lit(cutoff)))
        .withColumn(
            "last_active_day", F.max(F.when(is_active, day)).over(domain_window)
        )
        .withColumn("log_bytes", F.when(is_active, F.log("bytes_out")))
        .withColumn("log_bytes", F.when(is_active, clipped))
        .withColumn("slope", slope)
        .withColumn("level", F.avg(detrended).over(domain_window))
        .groupBy("domain", "level", "slope", "last_active_day")
        .agg(
            F.array(*map(estimate_weekday_effect, range(7))).alias("weekday_effects"),
            _is_predicted_idle(is_active).alias("stays_idle"),
        )
    )


def predict_bandwidth(models: DataFrame, cutoff: date, days: int) -> DataFrame:
    """Predict `forecast_bytes` per modelled domain for each of the `days` days after `cutoff`."""
    day = F.col("day")
    trend = F.col("slope") * F.least(day, F.col("last_active_day") + _TREND_DAYS)
    active_bytes = F.exp(
        F.col("level") + trend + F.col("weekday_effects")[_weekday(day)]
    )
    return models.withColumn(
        "day", F.explode(F.sequence(F.lit(1), F.lit(days)))
    ).select(
        "domain",
        F.date_add(F.lit(cutoff), day).alias("usage_date"),
        F.when(F.col("stays_idle"), 0.0)
        .otherwise(F.rint(active_bytes))
        .alias("forecast_bytes"),
    )


def forecast_domain_usage(
    spark: SparkSession, data_dir: str, cutoff: date = FORECAST_CUTOFF, days: int = 14
) -> DataFrame:
    """Forecast each domain's daily bandwidth after `cutoff`."""
    models = fit_bandwidth(Warehouse(spark, data_dir).daily_totals(), cutoff)
    return predict_bandwidth(models, cutoff, days)


def _weekday(day: Column) -> Column:
    return F.pmod(day, F.lit(7))


def _is_predicted_idle(is_active: Column) -> Column:
    """Build a per-domain aggregate expression that is true if the forecast should be zero."""
    day = F.col("day")
    active_days = F.count_if(is_active)
    idle_streak = F.count_if(day > F.col("last_active_day"))
    days_before_streak = F.count("*") - idle_streak
    idle_prob = (days_before_streak - active_days + 0.5) / (days_before_streak + 1)
    recent_active_rate = F.avg(F.when(day > -_RECENT_DAYS, is_active.cast("double")))
    is_mostly_idle = (idle_prob > 0.5) & (
        F.coalesce(recent_active_rate, F.lit(0.0)) < 0.5
    )
    is_dormant = (idle_streak >= _IDLE_DAYS) & (
        F.pow(idle_prob, idle_streak) < _IDLE_PROBABILITY
    )
    return (active_days == 0) | is_mostly_idle | is_dormant
