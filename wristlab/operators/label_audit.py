"""Checking impairment labels against the questionnaire answers behind them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wristlab.functions import columns as C

TOP_ANSWER = 5


def audit_labels(people: DataFrame, items: Sequence[str], label: str, total: str) -> DataFrame:
    """How many answers each row lacks, the range its true total lies in, and whether its label agrees.

    An answer outside 0 to 5 counts as missing.  A label is uncertain if the missing answers could change it.
    """
    answers = F.filter(F.array(*[F.col(c).cast("int") for c in items]), lambda a: a.between(0, TOP_ANSWER))
    rows = people.select("id", label, total, (len(items) - F.size(answers)).alias("n_missing"),
                         F.aggregate(answers, F.lit(0), lambda a, b: a + b).alias("low"))
    rows = rows.withColumn("high", F.col("low") + TOP_ANSWER * F.col("n_missing"))
    rows = rows.withColumns({"class_low": C.score_band("low"), "class_high": C.score_band("high")})
    contradicted = ((F.col(label) < F.col("class_low")) | (F.col(label) > F.col("class_high"))
                    | F.coalesce((F.col(total) < F.col("low")) | (F.col(total) > F.col("high")), F.lit(False)))
    status = (F.when(F.col(label).isNull(), "unlabelled")
              .when(F.col("n_missing") == len(items), "unsupported")
              .when(contradicted, "contradicted")
              .when(F.col("class_low") != F.col("class_high"), "uncertain")
              .otherwise("certain"))
    return rows.select("id", label, "n_missing", "low", "high", "class_low", "class_high", status.alias("status"))
