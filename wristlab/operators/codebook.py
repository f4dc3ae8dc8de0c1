"""Decoding coded answers with the data dictionary.

A dictionary row lists a field's allowed values, separated by commas, and may
label them by `value=label` pairs.  Answers and values are compared as text,
trimmed and without regard to case.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _trimmed(text: str | Column) -> Column:
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def _parts(text: str) -> Column:
    """The non-empty parts between commas, trimmed."""
    return F.filter(F.transform(F.split(text, ","), _trimmed), lambda part: part != "")


def allowed_values(dictionary: DataFrame) -> DataFrame:
    """(field, code, value, label) of every allowed value; `code` is the value in lower case."""
    labels = F.transform(_parts("value_labels"), lambda pair: F.struct(
        F.lower(_trimmed(F.substring_index(pair, "=", 1))).alias("code"),
        _trimmed(F.substr(pair, F.position(F.lit("="), pair) + 1)).alias("label")))
    fields = dictionary.where(F.col("field_values").isNotNull()).select(
        _trimmed("field").alias("field"), _parts("field_values").alias("values"), labels.alias("labels"))
    fields = fields.select("field", F.explode("values").alias("value"), "labels")
    code = F.lower("value")
    label = F.get(F.filter("labels", lambda pair: pair["code"] == code), F.lit(0))["label"]
    return fields.select("field", code.alias("code"), "value", label.alias("label")).groupBy("field", "code").agg(
        F.min("value").alias("value"), F.min("label").alias("label"))


def answer_counts(people: DataFrame, fields: Sequence[str]) -> DataFrame:
    """(field, code, n): how often each answer occurs, counted for all `fields` in one pass over `people`."""
    def text(name: str) -> Column:
        value = F.col(name)
        if people.schema[name].dataType.typeName() in ("double", "float"):
            whole = value == F.floor(value)
            value = F.when(whole, value.cast("long").cast("string")).otherwise(value.cast("string"))
        return F.lower(_trimmed(value.cast("string")))

    if not fields:
        return people.sparkSession.createDataFrame([], "field string, code string, n long")
    answers = people.select(*[text(c).alias(c) for c in fields]).unpivot([], list(fields), "field", "code")
    return answers.where(F.col("code") != "").groupBy("field", "code").agg(F.count("*").alias("n"))


def codebook_counts(dictionary: DataFrame, train: DataFrame, test: DataFrame) -> DataFrame:
    """Every allowed or occurring value of each coded field, with its label and its number of rows in both tables.

    A count is NULL if that table lacks the column.  `value` has the dictionary's
    spelling, or is the answer in lower case if the dictionary doesn't allow it.
    """
    coded = dictionary.where(F.col("field_values").isNotNull()).select(_trimmed("field").alias("field")).distinct()
    known = coded.where(F.col("field").isin(*train.columns, *test.columns))
    fields = [r["field"] for r in known.collect()]   # no more than the two tables have columns
    counts = [answer_counts(rows, [f for f in fields if f in rows.columns]).withColumnRenamed("n", name)
              for rows, name in ((train, "n_train"), (test, "n_test"))]
    allowed = allowed_values(dictionary).join(known, "field", "left_semi").withColumn("allowed", F.lit(True))
    every = allowed.join(counts[0], ["field", "code"], "full").join(counts[1], ["field", "code"], "full")

    def count(name: str, rows: DataFrame) -> Column:
        return F.when(F.col("field").isin(*rows.columns), F.coalesce(name, F.lit(0))).alias(name)
    return every.select("field", F.coalesce("value", "code").alias("value"), "label",
                        F.coalesce("allowed", F.lit(False)).alias("allowed"), count("n_train", train), count("n_test", test))
