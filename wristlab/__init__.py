"""wristlab: wrist-sensor activity features and ordinal outcome modelling on Spark.

The library reduces raw 5-second wrist-device samples to per-subject activity,
sleep and daily-rhythm features, prepares participant tables (profiling,
feature selection, cleaning, per-fold preprocessing) and predicts an ordinal
impairment class with cross-validated boosted trees, tuned cut points and
agreement metrics such as quadratic weighted kappa.

Every operator is a DataFrame -> DataFrame function built from Spark SQL
expressions so that Catalyst can prune, push down and pipeline the work.
"""

__version__ = "0.1.0"
