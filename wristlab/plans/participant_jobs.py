"""Participant-table jobs: loading, bands, profiling, selection and cleaning.

Each job takes a SparkSession and the folder holding the input tables and
returns a DataFrame.  Jobs that persist a result take the output path as an
extra argument and write to a fresh folder without it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wristlab.functions import columns as C
from wristlab.operators import neighbours, preprocess, profiling, selection
from wristlab.operators.codebook import codebook_counts as count_codes
from wristlab.operators.folds import stratified_folds as assign_folds
from wristlab.operators.label_audit import audit_labels
from wristlab.operators.quantiles import approx_quantiles
from wristlab.sources.participants import (CATEGORICAL_COLUMNS, LABEL, SCORE, double_columns, labelled,
                                           load_combined, load_participants, load_participants_test,
                                           numeric_columns)
from wristlab.sources.landing import scratch_path
from wristlab.sources.tables import SEASON_COLUMNS, column_names, read_table

QUESTIONNAIRE = tuple(f"pciat_{i:02d}" for i in range(1, 21))


def _both(spark: SparkSession, root: str) -> DataFrame:
    train = load_participants(spark, root).withColumn("split", F.lit("train"))
    test = load_participants_test(spark, root).withColumn("split", F.lit("test"))
    return train.unionByName(test, allowMissingColumns=True)


def participant_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Both participant tables as one typed table with a split column and clean season text.

    The whole combined table is written to `out`, or to a fresh folder, and
    read back; it overwrites, so a rerun never duplicates rows.
    """
    combined, out = load_combined(spark, root), out or scratch_path(spark, "participants")
    combined.write.mode("overwrite").partitionBy("split").parquet(out)
    combined = spark.read.parquet(out)
    return combined.select("id", "split", *SEASON_COLUMNS)


def age_band(spark: SparkSession, root: str) -> DataFrame:
    """Age band (4, 11], (11, 17], (17, 25] -> 0, 1, 2 of every participant, by its own age."""
    return _both(spark, root).select("id", "split", "age", C.age_band("age").alias("age_band"))


def ratio_features(spark: SparkSession, root: str) -> DataFrame:
    """Five body-composition ratios; NULL for a missing side or a zero divisor."""
    return _both(spark, root).select("id", "split", *ratio_columns())


def ratio_columns() -> list:
    return [
        C.safe_ratio("bia_fat", "bia_bmi").alias("bfp_bmi"),
        C.safe_ratio("bia_ffmi", "bia_fat").alias("ffmi_bfp"),
        C.safe_ratio("bia_fmi", "bia_fat").alias("fmi_bfp"),
        C.safe_ratio("bia_smm", "bia_fmi").alias("muscle_to_fat"),
        C.safe_ratio("bia_tbw", "weight").alias("hydration_status"),
    ]


def score_band(spark: SparkSession, root: str) -> DataFrame:
    """Questionnaire total banded into the four classes, compared with the recorded class."""
    p = load_participants(spark, root)
    band = C.score_band(SCORE)
    return p.select("id", SCORE, LABEL, band.alias("band"),
                    band.eqNullSafe(F.col(LABEL)).alias("agrees"))


def align_schemas(spark: SparkSession, root: str) -> DataFrame:
    """Which training columns survive alignment to the test schema."""
    return selection.align_schemas(spark, column_names(spark, root, "participants"), column_names(spark, root, "participants_test"))


def column_roles(spark: SparkSession, root: str) -> DataFrame:
    """Numeric or categorical role of each described test column."""
    return selection.column_roles(read_table(spark, root, "data_dictionary"), column_names(spark, root, "participants_test"))


def data_dictionary_check(spark: SparkSession, root: str) -> DataFrame:
    """Every name of the dictionary or the participant tables, and where it occurs."""
    return selection.dictionary_check(read_table(spark, root, "data_dictionary"),
                                      column_names(spark, root, "participants"), column_names(spark, root, "participants_test"))


def missing_profile(spark: SparkSession, root: str) -> DataFrame:
    """Percent missing per column over labelled rows, sparse at 60 or more."""
    p = load_participants(spark, root)
    return profiling.missing_profile(labelled(p), [c for c in p.columns if c != "id"])


def correlation_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Pearson r of every pair of numeric columns, each pair over its own complete rows."""
    p = load_participants(spark, root)
    return profiling.correlation_matrix(p, numeric_columns(p))


def target_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Correlation of each numeric column with the class, questionnaire items excluded."""
    p = load_participants(spark, root)
    return profiling.target_correlation(p, numeric_columns(p), LABEL, exclude_prefix="pciat")


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Counts by class and sex, internet hours and age band, class and age band."""
    p = load_participants(spark, root)
    band = C.age_band("age")
    return profiling.pair_counts(p, {"sii_sex": (LABEL, "sex"), "hours_age": ("internet_hours", band),
                                     "sii_age": (LABEL, band)})


def score_by_class(spark: SparkSession, root: str) -> DataFrame:
    """Distribution of the questionnaire total within each class."""
    return profiling.value_counts(load_participants(spark, root), LABEL, SCORE)


def score_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Twenty-five equal-width bins of the questionnaire total per sex."""
    return profiling.histogram(load_participants(spark, root), SCORE, "sex", bins=25)


def density_curve(spark: SparkSession, root: str) -> DataFrame:
    """Gaussian kernel density of the questionnaire total per sex on 200 points."""
    return profiling.density_curve(load_participants(spark, root), SCORE, "sex", points=200)


def dispersion_screen(spark: SparkSession, root: str) -> DataFrame:
    """Columns whose spread is large against their mean: the clipping candidates."""
    p = load_participants(spark, root)
    return preprocess.dispersion_screen(labelled(p), double_columns(p))


def winsorize(spark: SparkSession, root: str) -> DataFrame:
    """Flagged columns of labelled rows clipped to their exact 5th and 95th percentiles."""
    p = load_participants(spark, root)
    rows, cols = labelled(p), double_columns(p)
    flagged = preprocess.dispersion_screen(rows, cols).where("flagged").select("column")
    bounds = preprocess.quantile_bounds(rows, cols).join(flagged, "column")
    return preprocess.winsorize(rows, cols, bounds)


def approx_winsor_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Sketch-based 5th and 95th percentiles of every double column over labelled rows."""
    p = load_participants(spark, root)
    cols = double_columns(p)
    long = profiling.to_long(labelled(p), cols)
    q = approx_quantiles(long, ["column"], "value", [0.05, 0.95], accuracy=10_000)
    bounds = q.groupBy("column").agg(
        F.max(F.when(F.col("q") == 0.05, F.col("value"))).alias("lo"),
        F.max(F.when(F.col("q") == 0.95, F.col("value"))).alias("hi"),
        F.max("n").alias("n"))
    names = selection.names_frame(spark, cols)
    return names.join(bounds, "column", "left").select(
        "column", "lo", "hi", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def zero_to_mean(spark: SparkSession, root: str) -> DataFrame:
    """Zeros of labelled rows replaced by the column mean."""
    p = load_participants(spark, root)
    rows, cols = labelled(p), double_columns(p)
    return preprocess.zero_to_mean(rows, cols, preprocess.column_means(rows, cols))


def _shared_doubles(train: DataFrame, test: DataFrame) -> list[str]:
    test_cols = set(test.columns)
    return [c for c in double_columns(train) if c in test_cols]


def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    """Test participants' missing numbers filled with the labelled training mean."""
    train, test = load_participants(spark, root), load_participants_test(spark, root)
    cols = _shared_doubles(train, test)
    return preprocess.impute_mean(test, cols, preprocess.column_means(labelled(train), cols))


def impute_mode(spark: SparkSession, root: str) -> DataFrame:
    """Test participants' missing categories filled with the most frequent training value."""
    train, test = load_participants(spark, root), load_participants_test(spark, root)
    cols = list(CATEGORICAL_COLUMNS)
    return preprocess.impute_mode(test, cols, preprocess.column_modes(labelled(train), cols))


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """Test participants scaled by the labelled training minimum and range."""
    train, test = load_participants(spark, root), load_participants_test(spark, root)
    cols = _shared_doubles(train, test)
    return preprocess.minmax_scale(test, cols, preprocess.minmax_stats(labelled(train), cols))


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """All participants standardised by labelled-row mean and population std."""
    p = load_participants(spark, root)
    cols = double_columns(p)
    return preprocess.standard_scale(p, cols, preprocess.standard_stats(labelled(p), cols))


def robust_scale(spark: SparkSession, root: str) -> DataFrame:
    """All participants scaled by labelled-row median and interquartile range."""
    p = load_participants(spark, root)
    cols = double_columns(p)
    return preprocess.robust_scale(p, cols, preprocess.robust_stats(labelled(p), cols))


def impute_knn(spark: SparkSession, root: str) -> DataFrame:
    """All participants' missing numbers filled from their five nearest labelled rows."""
    p = load_participants(spark, root)
    cols = double_columns(p)
    return neighbours.knn_impute(p, labelled(p), cols, k=neighbours.NEIGHBOURS)


def stratified_folds(spark: SparkSession, root: str) -> DataFrame:
    """Labelled participants dealt to five class-balanced folds (seed 10)."""
    rows = labelled(load_participants(spark, root)).select("id", LABEL)
    return assign_folds(rows, LABEL, k=5, seed=10).select("id", LABEL, "fold")


def feature_selection(spark: SparkSession, root: str, manifest_path: str | None = None) -> DataFrame:
    """The feature manifest: dictionary roles screened for sparsity and weak correlation.

    The manifest is also saved as JSON lists of numeric and categorical names,
    at `manifest_path` or in a fresh folder.
    """
    train, test = load_participants(spark, root), load_participants_test(spark, root)
    roles = selection.column_roles(read_table(spark, root, "data_dictionary"), test.columns)
    missing = profiling.missing_profile(labelled(train), [c for c in train.columns if c != "id"])
    corr = profiling.target_correlation(train, numeric_columns(train), LABEL, exclude_prefix="pciat")
    manifest = selection.select_features(roles, missing, corr)
    selection.write_manifest(manifest, manifest_path or scratch_path(spark, "manifest"))
    return manifest


def codebook_counts(spark: SparkSession, root: str) -> DataFrame:
    """Coded participant answers decoded by the data dictionary and counted, values that it doesn't allow included."""
    return count_codes(read_table(spark, root, "data_dictionary"), load_participants(spark, root), load_participants_test(spark, root))


def label_audit(spark: SparkSession, root: str) -> DataFrame:
    """Whether each participant's impairment class agrees with the questionnaire answers."""
    return audit_labels(load_participants(spark, root), QUESTIONNAIRE, LABEL, SCORE)
