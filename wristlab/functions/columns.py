"""Scalar column expressions shared by the operators.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

NS_PER_HOUR = 3_600_000_000_000
NS_PER_DAY = 86_400_000_000_000
SECONDS_PER_SAMPLE = 5

# Parts of the day by hour of day: morning [6, 12), afternoon [12, 18), evening [18, 22), night otherwise.
PERIODS = ("morning", "afternoon", "evening", "night")

# Age bands used as a categorical feature: (4, 11] -> 0, (11, 17] -> 1, (17, 25] -> 2.
AGE_BAND_EDGES = (4, 11, 17, 25)

# Questionnaire total to impairment class: 0-30 -> 0, 31-49 -> 1, 50-79 -> 2, 80-100 -> 3.
SCORE_BAND_UPPER = (30, 49, 79, 100)

# Default cut points that turn a continuous score into the four classes.
DEFAULT_CUTS = (0.5, 1.5, 2.5)

# Class names of the impairment index, in class order.
CLASS_NAMES = ("None", "Mild", "Moderate", "Severe")


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: str | Column) -> Column:
    """NaN compares above every number in Spark; treat it as missing instead."""
    c = col(c)
    return F.when(~F.isnan(c), c)


def magnitude(x: str | Column = "x", y: str | Column = "y", z: str | Column = "z") -> Column:
    """Euclidean norm of the three acceleration axes, in double precision."""
    x, y, z = (col(v).cast("double") for v in (x, y, z))
    return F.sqrt(x * x + y * y + z * z)


def hour_of_day(time_of_day: str | Column = "time_of_day") -> Column:
    """Hour 0-23 from nanoseconds since midnight."""
    return F.floor(col(time_of_day) / F.lit(NS_PER_HOUR)).cast("int")


def is_night(hour: str | Column = "hour") -> Column:
    h = col(hour)
    return (h >= 22) | (h < 6)


def day_period(hour: str | Column = "hour") -> Column:
    h = col(hour)
    return (F.when((h >= 6) & (h < 12), F.lit("morning"))
            .when((h >= 12) & (h < 18), F.lit("afternoon"))
            .when((h >= 18) & (h < 22), F.lit("evening"))
            .otherwise(F.lit("night")))


def is_weekend(weekday: str | Column = "weekday") -> Column:
    return col(weekday).isin(6, 7)


def day_from_offset(relative_day: str | Column = "relative_day") -> Column:
    """Calendar date 1970-01-01 plus a day offset (negative offsets go back)."""
    return F.date_add(F.lit("1970-01-01").cast("date"), col(relative_day))


def sample_timestamp(relative_day: str | Column = "relative_day",
                     time_of_day: str | Column = "time_of_day") -> Column:
    """1970-01-01 (no time zone) + day offset + nanoseconds of day, truncated to microseconds."""
    micros = col(relative_day).cast("long") * F.lit(86_400_000_000) + F.floor(col(time_of_day) / 1000)
    return F.timestamp_add("MICROSECOND", micros, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))


def band(value: str | Column, edges: Sequence[float], right_closed: bool = True) -> Column:
    """Index of the interval (edges[i], edges[i+1]] holding the value; NULL outside."""
    v = col(value)
    out = None
    for i in range(len(edges) - 1):
        lo, hi = edges[i], edges[i + 1]
        cond = (v > lo) & (v <= hi) if right_closed else (v >= lo) & (v < hi)
        out = F.when(cond, F.lit(i)) if out is None else out.when(cond, F.lit(i))
    return out.cast("int")


def age_band(age: str | Column = "age") -> Column:
    return band(age, AGE_BAND_EDGES)


def score_band(score: str | Column = "pciat_total") -> Column:
    """Impairment class from the questionnaire total; NULL when missing or outside 0-100."""
    s = col(score)
    out = F.when((s >= 0) & (s <= SCORE_BAND_UPPER[0]), F.lit(0))
    for i in range(1, len(SCORE_BAND_UPPER)):
        out = out.when((s > SCORE_BAND_UPPER[i - 1]) & (s <= SCORE_BAND_UPPER[i]), F.lit(i))
    return out.cast("int")


def class_from_cuts(score: str | Column, cuts: Sequence[float | Column] = DEFAULT_CUTS) -> Column:
    """Index of the first cut the score is strictly below, else len(cuts); NULL stays NULL."""
    s = col(score)
    out = F.when(s.isNull(), F.lit(None))
    for i, cut in enumerate(cuts):
        out = out.when(s < (cut if isinstance(cut, Column) else F.lit(float(cut))), F.lit(i))
    return out.otherwise(F.lit(len(cuts))).cast("int")


def round_half_even(score: str | Column) -> Column:
    """Nearest integer, halves to the even neighbour, never clamped."""
    return F.bround(col(score), 0).cast("int")


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den, NULL when either side is NULL or the divisor is zero."""
    return F.try_divide(col(num).cast("double"), col(den).cast("double"))


def agreement_band(kappa: str | Column) -> Column:
    """Verbal agreement level of a kappa value (the usual Landis-Koch bands)."""
    k = col(kappa)
    return (F.when(k.isNull(), F.lit(None))
            .when(k < 0, F.lit("poor"))
            .when(k <= 0.2, F.lit("slight"))
            .when(k <= 0.4, F.lit("fair"))
            .when(k <= 0.6, F.lit("moderate"))
            .when(k <= 0.8, F.lit("substantial"))
            .otherwise(F.lit("almost perfect")))


def season_text(c: str | Column) -> Column:
    """Trim and case-fold season text to 'Spring'; an empty string becomes NULL."""
    t = F.regexp_replace(col(c), r"^\s+|\s+$", "")
    return F.when(F.length(t) > 0, F.initcap(F.lower(t)))
