"""Column-level decisions: schema alignment, dictionary roles, the feature manifest.

These act on column names, so their inputs are schemas and the small data
dictionary; the screens they apply come from profiling aggregates.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wristlab.sources.participants import LABEL

# The five body-composition ratios added to the manifest as numeric features.
RATIO_FEATURES = ("bfp_bmi", "ffmi_bfp", "fmi_bfp", "muscle_to_fat", "hydration_status")

NUMERIC_TYPES = ("float", "int")
CATEGORICAL_TYPE = "categorical int"
WEAK_CORRELATION = 0.05


def names_frame(spark: SparkSession, names: Sequence[str], column: str = "column") -> DataFrame:
    """A one-column DataFrame of schema names (bounded by the schema width)."""
    return spark.createDataFrame([(n,) for n in names], f"`{column}` string")


def align_schemas(spark: SparkSession, train: Sequence[str], test: Sequence[str], label: str = LABEL) -> DataFrame:
    """Per train column: kept when the test table has it or it is the label."""
    rows = [(c, c in test or c == label) for c in train]
    return spark.createDataFrame(rows, "column string, kept boolean")


def dictionary_types(dictionary: DataFrame) -> DataFrame:
    """field -> type, both trimmed; a field listed twice takes its smallest type text."""
    return (dictionary.select(F.trim("field").alias("field"), F.trim("type").alias("type"))
            .groupBy("field").agg(F.min("type").alias("type")))


def column_roles(dictionary: DataFrame, test: Sequence[str]) -> DataFrame:
    """numeric for float/int fields and categorical for categorical int, among test columns."""
    fields = names_frame(dictionary.sparkSession, test, "field")
    typed = dictionary_types(dictionary).join(fields, "field")
    role = (F.when(F.col("type").isin(*NUMERIC_TYPES), F.lit("numeric"))
            .when(F.col("type") == CATEGORICAL_TYPE, F.lit("categorical")))
    return typed.select("field", role.alias("role")).where(F.col("role").isNotNull())


def dictionary_check(dictionary: DataFrame, train: Sequence[str], test: Sequence[str]) -> DataFrame:
    """Where each name occurs: dictionary, train table, test table, with its dictionary type."""
    spark = dictionary.sparkSession
    d = dictionary_types(dictionary).withColumn("in_dictionary", F.lit(True)).withColumnRenamed("type", "dict_type")
    tr = names_frame(spark, train, "field").withColumn("in_train", F.lit(True))
    te = names_frame(spark, test, "field").withColumn("in_test", F.lit(True))
    both = d.join(tr, "field", "full").join(te, "field", "full")
    return both.select(
        "field",
        F.coalesce("in_dictionary", F.lit(False)).alias("in_dictionary"),
        F.coalesce("in_train", F.lit(False)).alias("in_train"),
        F.coalesce("in_test", F.lit(False)).alias("in_test"),
        "dict_type")


def select_features(roles: DataFrame, missing: DataFrame, target_corr: DataFrame,
                    weak: float = WEAK_CORRELATION) -> DataFrame:
    """The manifest rows (feature, role).

    Drops sparse fields and numeric fields whose correlation with the label is
    defined and strictly inside (-weak, weak); replaces age by its band
    (categorical) and adds the ratio features as numeric.
    """
    spark = roles.sparkSession
    sparse = missing.where(F.col("sparse")).select(F.col("column").alias("field"))
    weak_cols = (target_corr.where(F.col("r").isNotNull() & (F.col("r") > -weak) & (F.col("r") < weak))
                 .select(F.col("column").alias("field")))
    kept = roles.join(sparse, "field", "left_anti")
    kept = kept.join(weak_cols.withColumn("_weak", F.lit(True)), "field", "left") \
        .where(~((F.col("role") == "numeric") & F.coalesce(F.col("_weak"), F.lit(False)))).drop("_weak")
    banded = kept.select(
        F.when(F.col("field") == "age", F.lit("age_band")).otherwise(F.col("field")).alias("feature"),
        F.when(F.col("field") == "age", F.lit("categorical")).otherwise(F.col("role")).alias("role"))
    ratios = spark.createDataFrame([(r, "numeric") for r in RATIO_FEATURES], "feature string, role string")
    return banded.unionByName(ratios).dropDuplicates(["feature"])


def manifest_json(manifest_rows: Sequence[tuple[str, str]], extra_numeric: Sequence[str] = ()) -> str:
    """JSON object with sorted `numerical` and `categorical` name lists."""
    numeric = sorted({f for f, r in manifest_rows if r == "numeric"} | set(extra_numeric))
    categorical = sorted(f for f, r in manifest_rows if r == "categorical")
    return json.dumps({"numerical": numeric, "categorical": categorical})


def write_manifest(manifest: DataFrame, path: str) -> None:
    """Save the manifest as one JSON object of two name lists (numerical, categorical)."""
    (manifest.agg(
        F.array_sort(F.collect_set(F.when(F.col("role") == "numeric", F.col("feature")))).alias("numerical"),
        F.array_sort(F.collect_set(F.when(F.col("role") == "categorical", F.col("feature")))).alias("categorical"))
     .coalesce(1).write.mode("overwrite").json(path))


def read_manifest(spark: SparkSession, path: str) -> tuple[list[str], list[str]]:
    """Names of the numeric and categorical features of a saved manifest."""
    row = spark.read.json(path).first()
    return list(row["numerical"] or []), list(row["categorical"] or [])
