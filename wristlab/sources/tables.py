"""Declared schemas and readers for the input tables.

Ids are 8-character hex strings, some of which look like numbers
(`00731946`, `4e000123`).  Every reader declares `id` as a string so no
inference can turn them into numbers.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WRIST_SAMPLES_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("step", T.LongType()),
    T.StructField("x", T.FloatType()),
    T.StructField("y", T.FloatType()),
    T.StructField("z", T.FloatType()),
    T.StructField("enmo", T.FloatType()),
    T.StructField("anglez", T.FloatType()),
    T.StructField("non_wear", T.IntegerType()),
    T.StructField("light", T.FloatType()),
    T.StructField("battery", T.FloatType()),
    T.StructField("time_of_day", T.LongType()),
    T.StructField("weekday", T.IntegerType()),
    T.StructField("quarter", T.IntegerType()),
    T.StructField("relative_day", T.IntegerType()),
])

SAMPLE_FLOAT_COLUMNS = ("x", "y", "z", "enmo", "anglez", "light", "battery")

SEASON_COLUMNS = ("enroll_season", "cgas_season", "physical_season", "fgc_season", "bia_season",
                  "pciat_season", "sds_season", "preint_season")

PCIAT_ITEMS = tuple(f"pciat_{i:02d}" for i in range(1, 21))

# Participant columns in file order, with their types.
_PARTICIPANT_FIELDS = (
    [("id", "string"), ("enroll_season", "string"), ("age", "int"), ("sex", "int"),
     ("cgas_season", "string"), ("cgas_score", "double"), ("physical_season", "string"),
     ("bmi", "double"), ("height", "double"), ("weight", "double"), ("waist", "double"),
     ("diastolic_bp", "double"), ("heart_rate", "double"), ("systolic_bp", "double"),
     ("endurance_time_sec", "double"), ("fgc_season", "string"), ("fgc_cu", "double"),
     ("fgc_gsd", "double"), ("fgc_gsnd", "double"), ("fgc_pu", "double"), ("fgc_srl", "double"),
     ("fgc_srl_zone", "int"), ("fgc_srr", "double"), ("fgc_srr_zone", "int"), ("fgc_tl", "double"),
     ("bia_season", "string"), ("bia_activity_level_num", "int"), ("bia_bmi", "double"),
     ("bia_frame_num", "int"), ("bia_fat", "double"), ("bia_ffmi", "double"), ("bia_fmi", "double"),
     ("bia_lst", "double"), ("bia_smm", "double"), ("bia_tbw", "double"), ("paq_total", "double"),
     ("pciat_season", "string")]
    + [(c, "int") for c in PCIAT_ITEMS]
    + [("pciat_total", "int"), ("sds_season", "string"), ("sds_total_raw", "double"),
       ("sds_total_t", "double"), ("preint_season", "string"), ("internet_hours", "int"), ("sii", "int")]
)

TRAIN_ONLY_COLUMNS = ("pciat_season", *PCIAT_ITEMS, "pciat_total", "sii")

_TYPES = {"string": T.StringType(), "int": T.IntegerType(), "double": T.DoubleType(),
          "long": T.LongType(), "timestamp": T.TimestampType()}

PARTICIPANTS_SCHEMA = T.StructType([T.StructField(n, _TYPES[t]) for n, t in _PARTICIPANT_FIELDS])
PARTICIPANTS_TEST_SCHEMA = T.StructType(
    [T.StructField(n, _TYPES[t]) for n, t in _PARTICIPANT_FIELDS if n not in TRAIN_ONLY_COLUMNS])

DATA_DICTIONARY_SCHEMA = T.StructType([
    T.StructField(n, T.StringType())
    for n in ("instrument", "field", "description", "type", "field_values", "value_labels")])

SERIES_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("uploaded_at", T.TimestampType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("checksum", T.StringType()),
    T.StructField("note", T.StringType()),
])

SCHEMAS = {
    "wrist_samples": WRIST_SAMPLES_SCHEMA,
    "participants": PARTICIPANTS_SCHEMA,
    "participants_test": PARTICIPANTS_TEST_SCHEMA,
    "data_dictionary": DATA_DICTIONARY_SCHEMA,
    "series_files": SERIES_FILES_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from `root/<name>.parquet` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def column_names(spark: SparkSession, root: str, name: str) -> list[str]:
    """The columns that the file of a table really has, declared or not."""
    return spark.read.parquet(table_path(root, name)).columns


def saved_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at `path`, or None if nothing is there; an unreadable table is an error."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    there = place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)
    return spark.read.parquet(path) if there else None


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a headered CSV folder written by a job, with its declared schema.

    Types are never inferred, so an id like "00115b9f" stays text and an
    empty cell reads as NULL.
    """
    return spark.read.schema(schema).option("header", True).option("mode", "FAILFAST").csv(path)
