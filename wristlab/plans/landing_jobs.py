"""Landing-area jobs: clean sample table, subject ids, current files, feature refresh."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wristlab.operators import series
from wristlab.operators.reconciliation import reconcile_subjects
from wristlab.session import shared_copy
from wristlab.sources import landing, snapshots
from wristlab.sources.samples import SAMPLE_COLUMNS, load_samples, worn_samples
from wristlab.sources.tables import read_table

NEW_SINCE = datetime(2024, 1, 1, tzinfo=timezone.utc)


def clean_samples(spark: SparkSession, root: str, out: str | None = None,
                  quarantine: str | None = None) -> DataFrame:
    """Validated, de-duplicated wrist samples landed as a table partitioned by subject.

    Invalid rows are written to `quarantine` with their reason.  Both outputs
    are overwritten, so a rerun never appends twice.  The result is read back
    from the clean table.  Without paths, fresh folders under the session's
    checkpoint folder are used.
    """
    out = out or landing.scratch_path(spark, "clean_samples")
    quarantine = quarantine or landing.scratch_path(spark, "quarantine")
    clean, _ = landing.split_samples(
        load_samples(spark, root), lambda bad: bad.write.mode("overwrite").parquet(quarantine), ranged=True)
    landing.write_clean(clean, out, ranged=True)
    return read_clean(spark, out)


def read_clean(spark: SparkSession, path: str) -> DataFrame:
    """The clean table in its column order, id as text."""
    df = spark.read.option("basePath", path).schema(CLEAN_SCHEMA).parquet(path)
    return df.select(*SAMPLE_COLUMNS)


CLEAN_SCHEMA = (
    "step bigint, x double, y double, z double, enmo double, anglez double, non_wear int, light double, "
    "battery double, time_of_day bigint, weekday int, quarter int, relative_day int, id string")


def series_ids(spark: SparkSession, root: str) -> DataFrame:
    """Subjects with a recording, the id taken from each file path."""
    return landing.subject_ids_from_paths(read_table(spark, root, "series_files"))


def latest_series_files(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The current-files table: the latest upload of each path and its upload count.

    The listing is merged into the saved table at `table`, or into a new one.
    """
    listing = read_table(spark, root, "series_files")
    return landing.upsert_current_files(spark, listing, table or landing.scratch_path(spark, "current-files"))


def _refresh(spark: SparkSession, root: str, table: str | None, since: datetime | None) -> tuple[DataFrame, DataFrame]:
    """Recompute the features of subjects with new uploads and publish them in `table`: (its new version, the subjects)."""
    listing = read_table(spark, root, "series_files")
    new = F.lit(True) if since is None else F.col("uploaded_at").isNull() | (F.col("uploaded_at") >= F.lit(since))
    changed = listing.where(new).select("id").distinct()
    samples = load_samples(spark, root).join(changed, "id", "left_semi")
    table = table or landing.scratch_path(spark, "subject-features")
    current = snapshots.current(spark, table)
    with shared_copy(series.in_step_order(worn_samples(samples).select(*series.FEATURE_INPUTS))) as worn:
        merged = series.subject_features(worn)
        if current is not None:
            merged = current.join(changed, "id", "left_anti").unionByName(merged)
        return snapshots.publish(merged, table), changed


def subject_feature_refresh(spark: SparkSession, root: str, table: str | None = None, since: datetime | None = None) -> DataFrame:
    """Recompute series features for subjects with uploads at or after `since` and upsert them.

    Subjects with such an upload (or every listed subject when `since` is None)
    are recomputed from all their samples; rows of other subjects are kept from
    the feature table at `table`, of which the result is the new version; without
    `table` a new one is made.  An upload without a time counts as new.  A saved
    table with other columns is an error.
    """
    return _refresh(spark, root, table, since)[0]


def subject_feature_refresh_since(spark: SparkSession, root: str, table: str | None = None, since: datetime = NEW_SINCE) -> DataFrame:
    """The refreshed rows alone: features of the subjects with an upload at or after `since`, upserted into `table`."""
    saved, changed = _refresh(spark, root, table, since)
    return saved.join(changed, "id", "left_semi")


def subject_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Where each subject is known, and why it has or lacks series features."""
    return reconcile_subjects(*[read_table(spark, root, name) for name in ("participants", "participants_test", "series_files", "wrist_samples")])
