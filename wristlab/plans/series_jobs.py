"""Series-feature jobs: read the wrist samples under `root` and reduce them.

Each job takes a SparkSession and the folder holding the input tables
(`<root>/wrist_samples.parquet`, ...) and returns a DataFrame; nothing is
collected.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wristlab.functions import columns as C
from wristlab.operators import series
from wristlab.session import shared_copy, spread
from wristlab.sources.participants import load_participants
from wristlab.sources.samples import chunked_samples, distinct_samples, load_samples, load_worn
from wristlab.sources.landing import scratch_path
from wristlab.sources.tables import read_csv


def _from_copy(worn: DataFrame, feature: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """`feature` of a copy of `worn`, so that the samples are read and de-duplicated once however often it needs them."""
    with shared_copy(worn) as copy:
        return feature(copy).checkpoint()


def _from_ordered_copy(spark: SparkSession, root: str, feature: Callable[[DataFrame], DataFrame], *columns: str) -> DataFrame:
    """`feature` of the worn samples in step order, with `columns` beside those that tell the order."""
    worn = load_worn(spark, root).select("id", "chunk", "step", "m", "anglez", *columns)
    return _from_copy(series.in_step_order(worn), feature)


def period_stats(spark: SparkSession, root: str) -> DataFrame:
    """Mean and spread of movement and enmo in each part of the day, per subject."""
    return series.period_stats(load_worn(spark, root))


def activity_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Each subject's activity threshold, mean plus one standard deviation of movement."""
    return series.activity_threshold(load_worn(spark, root))


def sleep_quality(spark: SparkSession, root: str) -> DataFrame:
    """Night-time movement, disruptions, light and position changes per subject."""
    return _from_ordered_copy(spark, root, series.sleep_quality, "light", "night")


def position_changes(spark: SparkSession, root: str) -> DataFrame:
    """Night-time wrist turns per subject, signed as recorded and in absolute terms."""
    return _from_ordered_copy(spark, root, series.position_changes, "night")


def intensity_shares(spark: SparkSession, root: str) -> DataFrame:
    """Shares of worn time spent sedentary, moderate and vigorous."""
    return _from_copy(load_worn(spark, root).select("id", "chunk", "m"), series.intensity_shares)


def peaks_per_day(spark: SparkSession, root: str) -> DataFrame:
    """Activity peaks above the subject's 95th percentile per worn day."""
    return _from_copy(load_worn(spark, root).select("id", "chunk", "m", "relative_day"), series.peaks_per_day)


def hourly_profile(spark: SparkSession, root: str) -> DataFrame:
    """Mean movement per subject per hour of day."""
    return series.hourly_profile(load_worn(spark, root))


def circadian_rhythm(spark: SparkSession, root: str) -> DataFrame:
    """Regularity, peak hour, low hour and range of each subject's hourly profile."""
    return series.circadian_rhythm(load_worn(spark, root))


def quantile_entropy(spark: SparkSession, root: str) -> DataFrame:
    """Entropy of movement over each subject's own decile bins."""
    return _from_copy(load_worn(spark, root).select("id", "chunk", "m"), series.quantile_entropy)


def weekend_contrast(spark: SparkSession, root: str) -> DataFrame:
    """Weekend against weekday movement, overall and at night."""
    return series.weekend_contrast(load_worn(spark, root))


def wear_stats(spark: SparkSession, root: str) -> DataFrame:
    """Worn share of recorded samples and number of distinct wear states."""
    return series.wear_stats(distinct_samples(load_samples(spark, root)))


def light_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Bright-light share, darkness share and light variation per subject."""
    return _from_copy(load_worn(spark, root).select("id", "chunk", "light"), series.light_exposure)


def battery_usage(spark: SparkSession, root: str) -> DataFrame:
    """Battery drain rate, variability and low-battery share per subject."""
    return _from_ordered_copy(spark, root, series.battery_usage, "battery")


def coverage(spark: SparkSession, root: str) -> DataFrame:
    """Worn days and active hours per subject."""
    return _from_copy(load_worn(spark, root).select("id", "chunk", "m", "relative_day"), series.coverage)


def weekday_regularity(spark: SparkSession, root: str) -> DataFrame:
    """Spread of mean movement across weekdays per subject."""
    return series.weekday_regularity(load_worn(spark, root))


def shape_moments(spark: SparkSession, root: str) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis of each channel per subject."""
    return series.shape_moments(load_worn(spark, root))


def linear_trend(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares trend of each channel against sample position per subject."""
    return _from_ordered_copy(spark, root, series.linear_trend, "x", "y", "z", "enmo")


def direction_changes(spark: SparkSession, root: str) -> DataFrame:
    """Share of worn samples with a sharp change in wrist angle."""
    return _from_ordered_copy(spark, root, series.direction_changes)


def sustained_activity(spark: SparkSession, root: str) -> DataFrame:
    """Share of worn samples inside a sustained bout of activity."""
    return _from_ordered_copy(spark, root, series.sustained_activity)


def daily_distance(spark: SparkSession, root: str) -> DataFrame:
    """Total distance moved per subject per day."""
    return series.daily_distance(load_worn(spark, root))


def monthly_distance(spark: SparkSession, root: str) -> DataFrame:
    """Total distance moved per subject per calendar month."""
    return series.monthly_distance(load_worn(spark, root))


def approx_magnitude_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based movement quantiles per subject for profiling long recordings."""
    return series.approx_magnitude_quantiles(load_worn(spark, root))


def sample_time(spark: SparkSession, root: str) -> DataFrame:
    """Timestamp, date, month and hour of every distinct sample."""
    raw = load_samples(spark, root).select("id", "step", "relative_day", "time_of_day")
    rows = spread(raw, "id", "step").dropDuplicates(["id", "step"])
    ts = C.sample_timestamp()
    return rows.select(
        "id", "step",
        ts.alias("ts"),
        C.day_from_offset("relative_day").alias("day"),
        F.trunc(C.day_from_offset("relative_day"), "month").alias("month"),
        C.hour_of_day().alias("hour"),
    )


def series_features(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The 49-column per-subject feature table, saved as headered CSV at `out` or in a fresh folder and read back."""
    out = out or scratch_path(spark, "series-features")
    with shared_copy(series.in_step_order(load_worn(spark, root).select(*series.FEATURE_INPUTS))) as worn:
        series.subject_features(worn).write.mode("overwrite").option("header", True).csv(out)
    return saved_series_features(spark, out)


def saved_series_features(spark: SparkSession, path: str) -> DataFrame:
    """Read back a feature table saved by `series_features(out=...)`."""
    return read_csv(spark, path, series.feature_schema())


def duplicate_samples(spark: SparkSession, root: str) -> DataFrame:
    """Repeated deliveries of wrist samples per subject."""
    return series.duplicate_counts(load_samples(spark, root))


def longest_wear_streak(spark: SparkSession, root: str) -> DataFrame:
    """Longest run of consecutive worn samples per subject, before wear filtering."""
    return series.longest_wear_streak(chunked_samples(load_samples(spark, root)))


def cohort_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    """Movement and worn days summarised by age band and class over participants with recordings."""
    per_subject = load_worn(spark, root).groupBy("id").agg(
        F.avg("m").alias("mean_m"), F.count_distinct("relative_day").alias("days"))
    people = load_participants(spark, root).select("id", C.age_band("age").alias("age_band"), "sii")
    joined = per_subject.join(people, "id")
    return joined.groupBy("age_band", "sii").agg(
        F.count(F.lit(1)).alias("n_subjects"),
        F.avg("mean_m").alias("mean_magnitude"),
        F.avg("days").alias("mean_days"))
