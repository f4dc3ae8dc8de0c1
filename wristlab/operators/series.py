"""Per-subject activity, sleep and rhythm features from worn wrist samples.

Every function takes the worn-sample view of `wristlab.sources.samples.worn_samples`
(distinct rows with non_wear = 0 and the derived columns m, hour, night,
period) and returns one row per subject (`id`), or per subject and a second
key.

Per-subject statistics are computed with `groupBy` (partial aggregation on the
map side) and joined back, chunk by chunk, to the rows where a row-level
comparison needs them, so a long recording is never in one task.
Order-dependent features work inside chunks of steps and carry the end of each
chunk over to the next (`wristlab.operators.sequence`), and quantiles use the distributed
`wristlab.operators.quantiles.exact_quantiles`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wristlab.functions import columns as C
from wristlab.functions.stats import corrected_kurtosis, corrected_skewness, count_if
from wristlab.operators.quantiles import approx_quantiles, exact_quantiles
from wristlab.session import ensure_checkpoint_dir, spread
from wristlab.operators.sequence import with_chunk_history, with_key_values

CHANNELS = ("x", "y", "z", "enmo", "anglez")
ROLLING_ROWS = 12
DIRECTION_CHANGE_DEG = 30
POSITION_CHANGE_DEG = 45
DARK_NIGHT_LUX = 50
DECILES = tuple(i / 10 for i in range(11))


# ---------------------------------------------------------------- building blocks

def subject_threshold(worn: DataFrame) -> DataFrame:
    """id, mean_m, std_m and threshold = mean(m) + sample std(m) (NULL with one row)."""
    return worn.groupBy("id").agg(
        F.avg("m").alias("mean_m"),
        F.stddev_samp("m").alias("std_m"),
    ).withColumn("threshold", F.col("mean_m") + F.col("std_m"))


def with_threshold(worn: DataFrame) -> DataFrame:
    return with_key_values(worn, subject_threshold(worn).select("id", "threshold"))


def in_step_order(worn: DataFrame, chunk_steps: int | None = None) -> DataFrame:
    """Add what the rows of a chunk tell about each other, in step order.

    These are chunk_row (from 0), chunk_end (one of the last 11 rows), delta
    (anglez change since the previous row), and the sum and count of m over
    the row and its 11 predecessors.  `with_sequence` completes them across chunks.
    With `chunk_steps`, chunks of that size replace those of the rows.
    """
    if chunk_steps is not None:
        worn = worn.withColumn("chunk", F.floor(F.col("step") / F.lit(chunk_steps)))
    w = Window.partitionBy("id", "chunk").orderBy("step")
    trailing = w.rowsBetween(1 - ROLLING_ROWS, 0)
    return worn.withColumns({
        "chunk_row": F.row_number().over(w) - 1,
        "chunk_end": F.lead("step", ROLLING_ROWS - 1).over(w).isNull(),
        "delta": F.col("anglez") - F.lag("anglez").over(w),
        "m_sum": F.sum("m").over(trailing),
        "m_count": F.count("m").over(trailing)})


def with_sequence(worn: DataFrame, chunk_steps: int | None = None, per_subject: DataFrame | None = None) -> DataFrame:
    """Add pos (row position in step order), delta (anglez change since the
    previous worn row) and roll_mean (mean m over the row and its 11
    predecessors, NULL for the first 11 rows), and the columns of `per_subject`.

    `worn` may come from `in_step_order` already, best as a saved copy."""
    rows = worn if "chunk_row" in worn.columns else in_step_order(worn, chunk_steps)
    lookback = ROLLING_ROWS - 1
    rows = with_chunk_history(rows, ["m", "anglez"], lookback, per_key=per_subject)
    row, pos = F.col("chunk_row"), F.col("rows_before") + F.col("chunk_row")
    # the rows of earlier chunks that the trailing mean still covers
    before = F.filter(F.slice("last_before", F.lit(1), F.greatest(lookback - row, F.lit(0))), lambda r: r["m"].isNotNull())
    total = F.aggregate(before, F.coalesce("m_sum", F.lit(0.0)), lambda s, r: s + r["m"])
    return rows.withColumns({
        "pos": pos.cast("long"),
        "delta": F.when(row == 0, F.col("anglez") - F.get("last_before", F.lit(0))["anglez"]).otherwise(F.col("delta")),
        "roll_mean": F.when(row >= lookback, F.try_divide("m_sum", "m_count")).when(
            pos >= lookback, F.try_divide(total, F.col("m_count") + F.size(before))),
    }).drop("rows_before", "last_before", "chunk_row", "chunk_end", "m_sum", "m_count")


def subject_quantiles(worn: DataFrame, channel_probs: dict[str, Sequence[float]]) -> DataFrame:
    """Wide table of exact per-subject quantiles, columns `<channel>_q<percent>`."""
    channels = list(channel_probs)
    probs = sorted({float(q) for qs in channel_probs.values() for q in qs})
    long = worn.select("id", "chunk", F.explode(F.array(*[
        F.struct(F.lit(c).alias("channel"), F.col(c).cast("double").alias("v")) for c in channels
    ])).alias("_s")).select("id", "chunk", "_s.channel", "_s.v")
    qs = exact_quantiles(long, ["id", "channel"], "v", probs, spread="chunk")
    return qs.groupBy("id").agg(*[
        F.max(F.when((F.col("channel") == c) & (F.col("q") == F.lit(float(q))), F.col("value")))
         .alias(quantile_name(c, q))
        for c, cqs in channel_probs.items() for q in cqs])


def quantile_name(channel: str, q: float) -> str:
    return f"{channel}_q{round(q * 100)}"


# ---------------------------------------------------------------- feature groups

def period_stats(worn: DataFrame) -> DataFrame:
    """Mean and sample std of m and enmo in each part of the day."""
    aggs = []
    for p in C.PERIODS:
        in_p = F.col("period") == p
        aggs += [
            F.avg(F.when(in_p, F.col("m"))).alias(f"{p}_activity_mean"),
            F.stddev_samp(F.when(in_p, F.col("m"))).alias(f"{p}_activity_std"),
            F.avg(F.when(in_p, F.col("enmo"))).alias(f"{p}_enmo_mean"),
            F.stddev_samp(F.when(in_p, F.col("enmo"))).alias(f"{p}_enmo_std"),
        ]
    return worn.groupBy("id").agg(*aggs)


def activity_threshold(worn: DataFrame) -> DataFrame:
    return subject_threshold(worn).select("id", "threshold")


def position_changes(worn: DataFrame, **chunks) -> DataFrame:
    """Night rows whose wrist angle rose (rising) or moved either way (either_way)
    by more than 45 degrees since the previous worn row."""
    seq = with_sequence(worn, **chunks)
    return seq.groupBy("id").agg(
        count_if(F.col("night") & (F.col("delta") > POSITION_CHANGE_DEG)).alias("rising"),
        count_if(F.col("night") & (F.abs(F.col("delta")) > POSITION_CHANGE_DEG)).alias("either_way"),
    )


def sleep_quality(worn: DataFrame, **chunks) -> DataFrame:
    """Night movement, disruptions above the subject threshold, night light and turns."""
    rows = with_sequence(worn, per_subject=subject_threshold(worn).select("id", "threshold"), **chunks)
    night = F.col("night")
    out = rows.groupBy("id").agg(
        F.avg(F.when(night, F.col("m"))).alias("sleep_movement_mean"),
        F.stddev_samp(F.when(night, F.col("m"))).alias("sleep_movement_std"),
        count_if(night & (F.col("m") > F.col("threshold"))).alias("sleep_disruption_count"),
        F.avg(F.when(night, F.col("light"))).alias("light_exposure_during_sleep"),
        count_if(night & (F.col("delta") > POSITION_CHANGE_DEG)).alias("sleep_position_changes"),
    )
    return out.select(
        "id", "sleep_movement_mean", "sleep_movement_std", "sleep_disruption_count",
        "light_exposure_during_sleep",
        F.when(F.col("light_exposure_during_sleep") < DARK_NIGHT_LUX, 1).otherwise(0).alias("good_sleep_cycle"),
        "sleep_position_changes")


def intensity_shares(worn: DataFrame) -> DataFrame:
    """Shares of rows below 0.5T, between 0.5T and 1.5T, and at or above 1.5T."""
    rows = with_threshold(worn)
    m, t = F.col("m"), F.col("threshold")
    n = F.count(F.lit(1))
    return rows.groupBy("id").agg(
        (count_if(m < 0.5 * t) / n).alias("sedentary_time_ratio"),
        (count_if((m >= 0.5 * t) & (m < 1.5 * t)) / n).alias("moderate_activity_ratio"),
        (count_if(m >= 1.5 * t) / n).alias("vigorous_activity_ratio"),
    )


def peaks_per_day(worn: DataFrame) -> DataFrame:
    """Rows above the subject's exact 0.95 quantile of m, per distinct worn day."""
    q = subject_quantiles(worn, {"m": [0.95]})
    rows = with_key_values(worn, q)
    return rows.groupBy("id").agg(
        (count_if(F.col("m") > F.col("m_q95")) / F.count_distinct("relative_day"))
        .alias("activity_peaks_per_day"))


def hourly_profile(worn: DataFrame) -> DataFrame:
    return worn.groupBy("id", "hour").agg(
        F.avg("m").alias("mean_magnitude"),
        F.count(F.lit(1)).alias("n_rows"))


def circadian_rhythm(worn: DataFrame) -> DataFrame:
    """Regularity (std / mean of hourly means), peak and low hour, range."""
    prof = hourly_profile(worn)
    v = F.col("mean_magnitude")
    return prof.groupBy("id").agg(
        F.try_divide(F.stddev_samp(v), F.avg(v)).alias("circadian_regularity"),
        F.min_by("hour", F.struct(-v, F.col("hour"))).alias("peak_activity_hour"),
        F.min_by("hour", F.struct(v, F.col("hour"))).alias("low_activity_hour"),
        (F.max(v) - F.min(v)).alias("activity_range"),
    )


def quantile_entropy(worn: DataFrame) -> DataFrame:
    """Entropy of m over the subject's own decile bins (merged where edges coincide)."""
    q = subject_quantiles(worn, {"m": DECILES})
    rows = with_key_values(worn.select("id", "chunk", "m"), q).withColumn("bin", decile_bin())
    return rows.groupBy("id").agg(bin_entropy("bin").alias("movement_entropy"))


def weekend_contrast(worn: DataFrame) -> DataFrame:
    weekend, night = C.is_weekend("weekday"), F.col("night")
    return worn.groupBy("id").agg(
        F.try_divide(F.avg(F.when(weekend, F.col("m"))), F.avg(F.when(~weekend, F.col("m"))))
        .alias("weekend_activity_ratio"),
        (F.avg(F.when(weekend & night, F.col("m"))) - F.avg(F.when(~weekend & night, F.col("m"))))
        .alias("weekend_sleep_difference"),
    )


def wear_stats(distinct: DataFrame) -> DataFrame:
    """Over all distinct samples (worn or not): worn share and distinct wear states."""
    return distinct.groupBy("id").agg(
        (count_if(F.col("non_wear") == 0) / F.count(F.lit(1))).alias("wear_time_ratio"),
        F.count_distinct("non_wear").alias("wear_consistency"),
    )


def light_exposure(worn: DataFrame) -> DataFrame:
    """Bright share (> q0.75), dark share (< q0.25) and light std / mean."""
    q = subject_quantiles(worn, {"light": [0.25, 0.75]})
    rows = with_key_values(worn, q)
    light = F.col("light")
    n = F.count(F.lit(1))
    mean, std = F.avg(light), F.stddev_samp(light)
    return rows.groupBy("id").agg(
        (count_if(light > F.col("light_q75")) / n).alias("screen_time_proxy"),
        (count_if(light < F.col("light_q25")) / n).alias("dark_environment_ratio"),
        F.when(mean == 0, F.lit(0.0)).otherwise(std / mean).alias("light_variation"),
    )


def battery_usage(worn: DataFrame, **chunks) -> DataFrame:
    """Negated battery slope against row position, its std, and share below q0.1."""
    rows = with_sequence(worn, per_subject=subject_quantiles(worn, {"battery": [0.1]}), **chunks)
    b = F.col("battery")
    return rows.groupBy("id").agg(
        (-F.regr_slope(b, F.col("pos").cast("double"))).alias("battery_drain_rate"),
        F.stddev_samp(b).alias("battery_variability"),
        (count_if(b < F.col("battery_q10")) / F.count(F.lit(1))).alias("low_battery_time"),
    )


def coverage(worn: DataFrame) -> DataFrame:
    rows = with_threshold(worn)
    return rows.groupBy("id").agg(
        F.count_distinct("relative_day").alias("days_monitored"),
        (count_if(F.col("m") > 0.5 * F.col("threshold")) * C.SECONDS_PER_SAMPLE / 3600.0)
        .alias("total_active_hours"),
    )


def weekday_regularity(worn: DataFrame) -> DataFrame:
    per_day = worn.groupBy("id", "weekday").agg(F.avg("m").alias("u"))
    return per_day.groupBy("id").agg(F.stddev_samp("u").alias("activity_regularity"))


def _per_channel(rows: DataFrame, channels: Sequence[str], measures: dict[str, Callable[[str], Column]]) -> DataFrame:
    """One row per (id, channel): all channels are aggregated side by side, then turned into rows."""
    wide = rows.groupBy("id").agg(*[
        F.struct(F.lit(c).alias("channel"), *[f(c).alias(name) for name, f in measures.items()]).alias(f"_{c}")
        for c in channels])
    return wide.select("id", F.inline(F.array(*[F.col(f"_{c}") for c in channels])))


def shape_moments(worn: DataFrame, channels: Sequence[str] = CHANNELS) -> DataFrame:
    """Bias-corrected skewness and excess kurtosis per (id, channel)."""
    return _per_channel(worn, channels, {"skewness": corrected_skewness, "kurtosis": corrected_kurtosis})


def linear_trend(worn: DataFrame, channels: Sequence[str] = CHANNELS, **chunks) -> DataFrame:
    """Least-squares slope of each channel against the worn-row position."""
    rows = with_sequence(worn, **chunks)
    return _per_channel(rows, channels, {
        "trend": lambda c: F.regr_slope(F.col(c).cast("double"), F.col("pos").cast("double"))})


def direction_changes(worn: DataFrame, **chunks) -> DataFrame:
    seq = with_sequence(worn, **chunks)
    return seq.groupBy("id").agg(
        (count_if(F.abs(F.col("delta")) > DIRECTION_CHANGE_DEG) / F.count(F.lit(1)))
        .alias("direction_changes"))


def sustained_activity(worn: DataFrame, **chunks) -> DataFrame:
    """Share of rows whose trailing 12-row mean of m exceeds the subject threshold."""
    rows = with_sequence(worn, per_subject=subject_threshold(worn).select("id", "threshold"), **chunks)
    return rows.groupBy("id").agg(
        (count_if(F.col("roll_mean") > F.col("threshold")) / F.count(F.lit(1)))
        .alias("sustained_activity_periods"))


def daily_distance(worn: DataFrame) -> DataFrame:
    return worn.groupBy("id", C.day_from_offset("relative_day").alias("day")).agg(
        F.sum(5 * F.col("m")).alias("distance"))


def monthly_distance(worn: DataFrame) -> DataFrame:
    month = F.trunc(C.day_from_offset("relative_day"), "month")
    return worn.groupBy("id", month.alias("month")).agg(F.sum(5 * F.col("m")).alias("distance"))


def approx_magnitude_quantiles(worn: DataFrame, probs: Sequence[float] = (0.05, 0.25, 0.5, 0.75, 0.95),
                               accuracy: int = 10_000) -> DataFrame:
    """Sketch-based quantiles of m per subject, each an observed m value, plus the exact row count."""
    q = approx_quantiles(worn, ["id"], "m", probs, accuracy)
    return q.select("id", "q", "value", F.col("n").alias("n_rows"))


# ---------------------------------------------------------------- whole feature table

# The 49 feature columns in their canonical order.
FEATURE_COLUMNS = (
    *[f"{p}_{kind}" for p in C.PERIODS
      for kind in ("activity_mean", "activity_std", "enmo_mean", "enmo_std")],
    "sleep_movement_mean", "sleep_movement_std", "sleep_disruption_count", "light_exposure_during_sleep",
    "sleep_position_changes", "good_sleep_cycle",
    "sedentary_time_ratio", "moderate_activity_ratio", "vigorous_activity_ratio", "activity_peaks_per_day",
    "circadian_regularity", "peak_activity_hour", "low_activity_hour", "activity_range",
    "movement_entropy", "direction_changes", "sustained_activity_periods",
    "weekend_activity_ratio", "weekend_sleep_difference", "wear_time_ratio", "wear_consistency",
    "screen_time_proxy", "dark_environment_ratio", "light_variation",
    "battery_drain_rate", "battery_variability", "low_battery_time",
    "days_monitored", "total_active_hours", "activity_regularity",
    "x_skewness", "x_kurtosis", "x_trend",
)

# The columns of worn samples that the feature table is made from.
FEATURE_INPUTS = ("id", "chunk", "step", "x", "m", "enmo", "anglez", "non_wear", "light", "battery", "weekday", "relative_day",
                  "hour", "night", "period")

# Whole-number features of the table; every other feature is a double.
COUNT_FEATURES = ("sleep_disruption_count", "sleep_position_changes", "wear_consistency", "days_monitored")
FLAG_FEATURES = ("good_sleep_cycle", "peak_activity_hour", "low_activity_hour")


def feature_schema() -> T.StructType:
    """Schema of the feature table (id first), for reading a saved copy back."""
    def kind(name: str) -> T.DataType:
        if name in COUNT_FEATURES:
            return T.LongType()
        return T.IntegerType() if name in FLAG_FEATURES else T.DoubleType()
    return T.StructType([T.StructField("id", T.StringType()),
                         *[T.StructField(c, kind(c)) for c in FEATURE_COLUMNS]])


def subject_features(worn: DataFrame, **chunks) -> DataFrame:
    """The whole per-subject feature table (id plus FEATURE_COLUMNS).

    `worn` is read several times, so it should be a saved copy, best in step
    order (`in_step_order`).  The subject threshold, the quantiles and the end
    of the chunk before are saved once and joined to the rows.  Three aggregates
    compute most features: Spark compiles an aggregate only up to a number of
    fields, and one for all features is beyond it.  Hourly and weekday features need a second
    grouping level and are joined by id.  Wear statistics are taken
    over worn rows, as the feature table has always done (1.0 and 1).
    """
    probs = {"m": [*DECILES, 0.95], "light": [0.25, 0.75], "battery": [0.1]}
    # One small row per subject, read by two branches: written once.
    ensure_checkpoint_dir(worn.sparkSession)
    q = subject_quantiles(worn, probs).checkpoint()
    per_subject = subject_threshold(worn).select("id", "threshold").join(q, "id", "left")
    rows = with_sequence(worn, per_subject=per_subject, **chunks).withColumn("bin", decile_bin())
    m, t, night = F.col("m"), F.col("threshold"), F.col("night")
    weekend = C.is_weekend("weekday")
    light, battery = F.col("light"), F.col("battery")
    n = F.count(F.lit(1))
    pos = F.col("pos").cast("double")
    levels = [
        F.avg(F.when(night, m)).alias("sleep_movement_mean"),
        F.stddev_samp(F.when(night, m)).alias("sleep_movement_std"),
        count_if(night & (m > t)).alias("sleep_disruption_count"),
        F.avg(F.when(night, light)).alias("light_exposure_during_sleep"),
        (count_if(m < 0.5 * t) / n).alias("sedentary_time_ratio"),
        (count_if((m >= 0.5 * t) & (m < 1.5 * t)) / n).alias("moderate_activity_ratio"),
        (count_if(m >= 1.5 * t) / n).alias("vigorous_activity_ratio"),
        count_if(m > F.col("m_q95")).alias("_peaks"),
        F.try_divide(F.avg(F.when(weekend, m)), F.avg(F.when(~weekend, m))).alias("weekend_activity_ratio"),
        (F.avg(F.when(weekend & night, m)) - F.avg(F.when(~weekend & night, m))).alias("weekend_sleep_difference"),
        (count_if(F.col("non_wear") == 0) / n).alias("wear_time_ratio"),
        (count_if(light > F.col("light_q75")) / n).alias("screen_time_proxy"),
        (count_if(light < F.col("light_q25")) / n).alias("dark_environment_ratio"),
        F.when(F.avg(light) == 0, F.lit(0.0)).otherwise(F.stddev_samp(light) / F.avg(light)).alias("light_variation"),
        F.stddev_samp(battery).alias("battery_variability"),
        (count_if(battery < F.col("battery_q10")) / n).alias("low_battery_time"),
        (count_if(m > 0.5 * t) * C.SECONDS_PER_SAMPLE / 3600.0).alias("total_active_hours"),
        corrected_skewness("x").alias("x_skewness"),
        corrected_kurtosis("x").alias("x_kurtosis"),
        bin_entropy("bin").alias("movement_entropy"),
    ]
    in_order = [
        count_if(night & (F.col("delta") > POSITION_CHANGE_DEG)).alias("sleep_position_changes"),
        (count_if(F.abs(F.col("delta")) > DIRECTION_CHANGE_DEG) / n).alias("direction_changes"),
        (count_if(F.col("roll_mean") > t) / n).alias("sustained_activity_periods"),
        (-F.regr_slope(battery, pos)).alias("battery_drain_rate"),
        F.regr_slope(F.col("x"), pos).alias("x_trend"),
    ]
    # Distinct counts come from their own narrow aggregates: two distinct
    # columns inside the wide aggregate would make Spark copy every wide row
    # once per distinct column before the shuffle.
    main = (rows.groupBy("id").agg(*levels)
            .join(rows.groupBy("id").agg(*in_order), "id")
            .join(period_stats(rows), "id")
            .join(distinct_count(worn, "relative_day", "days_monitored"), "id", "left")
            .join(distinct_count(worn, "non_wear", "wear_consistency"), "id", "left")
            .withColumn("activity_peaks_per_day", F.col("_peaks") / F.col("days_monitored"))
            .withColumn("good_sleep_cycle",
                        F.when(F.col("light_exposure_during_sleep") < DARK_NIGHT_LUX, 1).otherwise(0)))
    out = (main.join(circadian_rhythm(worn), "id", "left")
           .join(weekday_regularity(worn), "id", "left"))
    return out.select("id", *FEATURE_COLUMNS)


def distinct_count(rows: DataFrame, column: str, name: str) -> DataFrame:
    """Distinct non-NULL values of `column` per id, as two narrow aggregates."""
    return (rows.select("id", column).distinct()
            .groupBy("id").agg(F.coalesce(F.count(column), F.lit(0)).alias(name)))


def decile_bin() -> Column:
    """The bin of m between the subject's distinct inner deciles, from 0 (also for a missing m)."""
    edges = [F.col(quantile_name("m", d)) for d in DECILES]
    return sum(F.when((low < edge) & (edge < edges[-1]) & (edge < F.col("m")), 1).otherwise(0)
               for low, edge in zip(edges, edges[1:-1]))


def bin_entropy(column: str) -> Column:
    """Entropy of the rows over the bins of `column`, as an aggregate; 0 for a single bin."""
    counts = F.array(*[count_if(F.col(column) == i) for i in range(len(DECILES) - 1)])
    share = lambda c: c / F.count(column)
    return F.aggregate(F.filter(counts, lambda c: c > 0), F.lit(0.0), lambda total, c: total - share(c) * F.ln(share(c)))


def positional_names(features: DataFrame) -> DataFrame:
    """The feature table with features renamed stat_0 .. stat_48, id last."""
    return features.select(*[F.col(c).alias(f"stat_{i}") for i, c in enumerate(FEATURE_COLUMNS)], "id")


def longest_wear_streak(distinct: DataFrame) -> DataFrame:
    """Longest run of consecutive worn rows (in step order, gaps ignored); 0 when never worn.

    Takes `wristlab.sources.samples.chunked_samples`.  Each chunk is summed up by its row count, its
    longest run and the runs open at its two ends; folding these in step order joins runs across chunks.
    """
    w = Window.partitionBy("id", "chunk").orderBy("step")
    worn = F.coalesce(F.col("non_wear") == 0, F.lit(False))
    # rows that are not worn count up, so the worn rows of one run share a number
    rows = distinct.select("id", "chunk", "step", worn.alias("worn")).withColumn("run", F.sum((~F.col("worn")).cast("long")).over(w))
    runs = rows.groupBy("id", "chunk", "run").agg(F.count(F.lit(1)).alias("rows"), count_if(F.col("worn")).alias("length"))
    chunks = runs.groupBy("id", "chunk").agg(
        F.sum("rows").alias("rows"), F.max("length").alias("longest"),
        F.coalesce(F.max(F.when(F.col("run") == 0, F.col("length"))), F.lit(0)).alias("first"),
        F.max_by("length", "run").alias("last"))
    start = F.struct(F.lit(0).cast("long").alias("open"), F.lit(0).cast("long").alias("longest"))

    def extend(state: Column, c: Column) -> Column:
        joined = state["open"] + c["first"]
        return F.struct(F.when(c["first"] == c["rows"], joined).otherwise(c["last"]).alias("open"),
                        F.greatest(state["longest"], joined, c["longest"]).alias("longest"))

    return chunks.groupBy("id").agg(F.aggregate(
        F.sort_array(F.collect_list(F.struct("chunk", "rows", "longest", "first", "last"))), start, extend,
        lambda s: s["longest"]).alias("longest_wear_streak"))


def duplicate_counts(raw: DataFrame) -> DataFrame:
    """Delivered rows, distinct rows (every column compared) and repeats per subject."""
    # equal rows meet by their whole numbers and text, as equal floats may differ in their bits
    exact = [c for c, kind in raw.dtypes if kind not in ("float", "double")]
    per_row = spread(raw, *exact).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("_c"))
    return per_row.groupBy("id").agg(
        F.sum("_c").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct")
    ).withColumn("n_repeats", F.col("n_rows") - F.col("n_distinct"))
