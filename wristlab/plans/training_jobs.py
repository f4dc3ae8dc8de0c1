"""Training jobs: the training table, cleaning, boosted regression and cross-validation.

The training table joins per-subject series features to the participants,
keeps labelled rows, aligns them to the test schema, adds the age band and
body-composition ratios and projects onto the feature manifest.  The
manifest is derived from the data by `feature_selection`; only its column
names (bounded by the schema) reach the driver.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wristlab.functions import columns as C
from wristlab.operators import models, selection, series
from wristlab.operators.folds import stratified_folds
from wristlab.operators.preprocess import cleaning_exprs
from wristlab.plans.participant_jobs import feature_selection, ratio_columns
from wristlab.plans.series_jobs import saved_series_features, series_features
from wristlab.session import ensure_checkpoint_dir
from wristlab.sources.participants import LABEL, labelled, load_participants, load_participants_test
from wristlab.sources.landing import scratch_path
from wristlab.sources.tables import TRAIN_ONLY_COLUMNS, read_csv

SEED = 10
FOLDS = 5


def manifest_names(spark: SparkSession, root: str) -> tuple[list[str], list[str]]:
    """Numeric and categorical feature names: the selected fields plus the series features."""
    rows = feature_selection(spark, root).collect()
    numeric = sorted(r["feature"] for r in rows if r["role"] == "numeric")
    categorical = sorted(r["feature"] for r in rows if r["role"] == "categorical")
    return numeric + list(series.FEATURE_COLUMNS), categorical


def feature_rows(participants: DataFrame, features: DataFrame, keep_label: bool) -> DataFrame:
    """Participants joined to their series features (NULL without a recording),
    train-only columns dropped, age band and ratios added."""
    joined = participants.join(features, "id", "left")
    drop = [c for c in TRAIN_ONLY_COLUMNS if c in joined.columns and not (keep_label and c == LABEL)]
    return joined.drop(*drop).select("*", C.age_band("age").alias("age_band"), *ratio_columns())


def training_frames(spark: SparkSession, root: str, features: str | None = None
                    ) -> tuple[DataFrame, DataFrame, list[str], list[str]]:
    """(labelled training rows, test rows, numeric names, categorical names), both projected.

    The series features are read from the table saved at `features`, or
    computed and saved first, so that no later pass computes them again.
    """
    numeric, categorical = manifest_names(spark, root)
    features = saved_series_features(spark, features) if features else series_features(spark, root)
    train = feature_rows(labelled(load_participants(spark, root)), features, keep_label=True)
    test = feature_rows(load_participants_test(spark, root), features, keep_label=False)
    cols = [*categorical, *numeric]
    return (train.select("id", LABEL, *[F.col(c) for c in cols]),
            test.select("id", *[F.col(c) for c in cols]), numeric, categorical)


def training_table(spark: SparkSession, root: str, features: str | None = None) -> DataFrame:
    """Labelled participants with their series features, projected onto the manifest."""
    train, _, _, _ = training_frames(spark, root, features)
    return train


def typed_features(rows: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """id, label if any, the categorical block as whole numbers and the numeric block as doubles."""
    return rows.select("id", *[c for c in (LABEL,) if c in rows.columns],
                       *[F.col(c).cast("long").alias(c) for c in categorical],
                       *[F.col(c).cast("double").alias(c) for c in numeric])


def clean(rows: DataFrame, numeric: Sequence[str], categorical: Sequence[str]) -> DataFrame:
    """Cast categories to integers, clip widely spread numerics, replace zeros by the
    column mean, and return id, label, categorical block, numeric block."""
    typed = typed_features(rows, numeric, categorical)
    return typed.select("id", LABEL, *categorical, *cleaning_exprs(typed, numeric))


def clean_features(spark: SparkSession, root: str, features: str | None = None) -> DataFrame:
    """The cleaned training table: categorical block then numeric block."""
    train, _, numeric, categorical = training_frames(spark, root, features)
    return clean(train, numeric, categorical)


def _prepared(spark: SparkSession, root: str, features: str | None = None):
    """Fold-assigned training rows and test rows, checkpointed once, not yet cleaned."""
    ensure_checkpoint_dir(spark)
    train, test, numeric, categorical = training_frames(spark, root, features)
    return _with_folds(train, test, numeric, categorical)


def _with_folds(train: DataFrame, test: DataFrame, numeric: Sequence[str], categorical: Sequence[str]):
    with_folds = stratified_folds(typed_features(train, numeric, categorical), LABEL, k=FOLDS, seed=SEED).checkpoint()
    return with_folds, typed_features(test, numeric, categorical).checkpoint(), numeric, categorical


def _on_all_rows(rows: DataFrame, test: DataFrame, numeric: Sequence[str], categorical: Sequence[str]
                 ) -> tuple[DataFrame, DataFrame]:
    """(training rows, test rows) as feature vectors, cleaned and scaled as fitted on all training rows."""
    rows = rows.withColumns({"fold": F.lit(-1), "label": F.col(LABEL).cast("double")})
    prepare, = models.fold_preprocessing(rows, numeric, categorical, folds=1)
    return prepare(rows, "label"), prepare(test)


def cross_validated_training(spark: SparkSession, root: str, features: str | None = None,
                             report: str | None = None) -> DataFrame:
    """Out-of-fold ensemble scores and tuned classes for every labelled participant.

    The training and validation kappa of every fold is written as JSON to
    `report` or a fresh folder.
    """
    rows, test, numeric, categorical = _prepared(spark, root, features)
    cv = models.cross_validate(rows, None, numeric, categorical, folds=FOLDS)
    models.fold_kappas(cv).write.mode("overwrite").json(report or scratch_path(spark, "fold-kappas"))
    return cv.oof.select("id", "fold", "sii", "oof_score", C.class_from_cuts("oof_score", cv.cuts).alias("oof_class"))


def cross_validation_report(spark: SparkSession, root: str) -> DataFrame:
    """Training and validation kappa per fold of the ensemble, and their means."""
    rows, test, numeric, categorical = _prepared(spark, root)
    cv = models.cross_validate(rows, None, numeric, categorical, folds=FOLDS)
    return models.fold_kappas(cv)


def test_predictions(spark: SparkSession, root: str, out: str | None = None, features: str | None = None) -> DataFrame:
    """Class of every test participant: fold ensembles averaged, tuned cuts applied.

    The predictions are written as headered CSV (id, sii) to `out` or a fresh
    folder, and read back.
    """
    rows, test, numeric, categorical = _prepared(spark, root, features)
    cv = models.cross_validate(rows, test, numeric, categorical, folds=FOLDS)
    mean = cv.test_scores.groupBy("id").agg(F.avg("score").alias("score"))
    ids = test.select("id")
    preds = ids.join(mean, "id", "left").select(
        "id", C.class_from_cuts("score", cv.cuts).alias("sii"))
    out = out or scratch_path(spark, "predictions")
    preds.write.mode("overwrite").option("header", True).csv(out)
    return read_csv(spark, out, preds.schema)


def feature_importance(spark: SparkSession, root: str, features: str | None = None) -> DataFrame:
    """Kappa that the cross-validated ensemble loses when a feature's values are exchanged at random within each fold."""
    rows, _, numeric, categorical = _prepared(spark, root, features)
    cv = models.cross_validate(rows, None, numeric, categorical, folds=FOLDS)
    return models.permuted_kappas(cv, [*numeric, *categorical])


# ---------------------------------------------------------------- training in separate stages

def save_training_inputs(spark: SparkSession, root: str, folder: str) -> None:
    """First stage: reduce the raw samples to features and choose the features to train on; save both below `folder`."""
    series_features(spark, root, f"{folder}/features")
    feature_selection(spark, root, f"{folder}/manifest")


def train_saved_model(spark: SparkSession, root: str, folder: str, presets: Sequence[models.Preset] = models.ENSEMBLE) -> None:
    """Second stage: train on the saved features and manifest, and save the fitted pipeline below `folder`.

    The cuts are tuned on out-of-fold scores, then the ensemble is fitted on all
    labelled rows.  A model that is there already is an error.
    """
    ensure_checkpoint_dir(spark)
    selected, categorical = selection.read_manifest(spark, f"{folder}/manifest")
    saved = saved_series_features(spark, f"{folder}/features")
    numeric = [*selected, *[c for c in saved.columns if c != "id"]]
    train = feature_rows(labelled(load_participants(spark, root)), saved, keep_label=True)
    rows = stratified_folds(typed_features(train, numeric, categorical), LABEL, k=FOLDS, seed=SEED).checkpoint()
    cuts = models.cross_validate(rows, None, numeric, categorical, folds=FOLDS, presets=presets).cuts
    models.scoring_pipeline(rows, numeric, categorical, cuts, presets).save(f"{folder}/model")


def score_with_saved_model(people: DataFrame, features: DataFrame, model: str) -> DataFrame:
    """Third stage: `people` with the score and class that the pipeline saved at `model` gives them."""
    rows = feature_rows(people.drop(LABEL), features, keep_label=False)
    return PipelineModel.load(model).transform(rows)


def train_from_saved_features(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Score and class of every participant without a label, by a model trained from saved features.

    Each stage reads what the one before saved below `folder` (or a fresh one), so
    any of them can be run again, or elsewhere, by itself.
    """
    folder = folder or scratch_path(spark, "trained")
    save_training_inputs(spark, root, folder)
    train_saved_model(spark, root, folder)
    people = load_participants(spark, root).where(F.col(LABEL).isNull()).withColumn("split", F.lit("train")).unionByName(
        load_participants_test(spark, root).withColumn("split", F.lit("test")), allowMissingColumns=True)
    return score_with_saved_model(people, saved_series_features(spark, f"{folder}/features"), f"{folder}/model").select(
        "id", "split", "score", "sii")


def boosted_regression(spark: SparkSession, root: str, preset: models.Preset = models.ENSEMBLE[0]) -> DataFrame:
    """One boosted-tree regressor fitted on all labelled rows; a score for every test row."""
    rows, test, numeric, categorical = _prepared(spark, root)
    train, test = _on_all_rows(rows, test, numeric, categorical)
    model = models.fit(preset, train)
    return model.transform(test).select("id", F.col("prediction").alias("score"))


def training_curve(spark: SparkSession, root: str, rounds: int = 339) -> DataFrame:
    """Training RMSE after each round of one boosted fit on all labelled rows."""
    rows, test, numeric, categorical = _prepared(spark, root)
    train, _ = _on_all_rows(rows, test, numeric, categorical)
    train = train.cache()
    preset = models.Preset("curve", rounds=rounds, depth=4, learning_rate=0.03, row_share=0.77)
    model = models.fit(preset, train)
    curve = models.training_curve(model, train)
    train.unpersist()
    return spark.createDataFrame(curve, "round int, rmse double")


# Search ranges (low, high) of each family of boosted trees.  Learning rates are drawn on a
# log scale; min_rows, the smallest leaf, stands for the penalties that MLlib has not.
SEARCH_SPACE = {
    "level_wise": {"depth": (5, 10), "learning_rate": (0.001, 0.1), "row_share": (0.5, 1.0), "column_share": (0.5, 1.0), "min_rows": (1, 5)},
    "leaf_wise": {"depth": (5, 10), "learning_rate": (0.001, 0.1), "row_share": (0.5, 1.0), "column_share": (0.5, 1.0), "min_rows": (1, 5)},
    "symmetric": {"depth": (4, 10), "learning_rate": (0.01, 0.1), "row_share": (0.5, 1.0), "column_share": (1.0, 1.0), "min_rows": (1, 5)},
    "histogram": {"depth": (5, 15), "learning_rate": (0.01, 0.1), "row_share": (1.0, 1.0), "column_share": (0.5, 1.0), "min_rows": (1, 5)},
}
MIN_ROUNDS = 50
SEARCH_RUNGS = ((4, 1), (20, 2), (100, 5))   # (rounds, folds) after which weak trials stop
SETTINGS = ("depth", "learning_rate", "row_share", "column_share", "min_rows")


def sample_trials(spark: SparkSession, n_trials: int, seed: int = SEED, families: Sequence[str] = tuple(SEARCH_SPACE)) -> DataFrame:
    """Seeded random settings, one row per trial: the families in turn, settings from hash-derived uniforms.

    An unknown family is an error.
    """
    unknown = set(families) - set(SEARCH_SPACE)
    if unknown:
        raise ValueError(f"unknown families {sorted(unknown)}; known are {sorted(SEARCH_SPACE)}")
    trials = spark.range(n_trials).select(
        F.col("id").cast("int").alias("trial"),
        F.get(F.array(*map(F.lit, families)), (F.col("id") % len(families)).cast("int")).alias("family"))

    def bound(name: str, end: int) -> Column:
        return F.element_at(F.create_map(*[F.lit(x) for f in families for x in (f, float(SEARCH_SPACE[f][name][end]))]), F.col("family"))

    def drawn(name: str) -> Column:
        low, high = bound(name, 0), bound(name, 1)
        u = F.pmod(F.xxhash64(F.lit(seed), F.lit(name), F.col("trial")), F.lit(1_000_003)) / 1_000_003
        if name in ("depth", "min_rows"):
            return F.floor(low + u * (high - low + 1)).cast("int")
        if name == "learning_rate":
            return low * F.pow(high / low, u)
        return low + u * (high - low)
    return trials.select("*", *[drawn(name).alias(name) for name in SETTINGS])


def parameter_search(spark: SparkSession, root: str, n_trials: int = 50, folds: int = FOLDS, rungs: Sequence[tuple[int, int]] = SEARCH_RUNGS,
                     out: str | None = None) -> DataFrame:
    """Search boosted-tree settings by successive halving; save the best as JSON to `out` or a fresh folder.

    All trials are fitted for a few rounds on some of the folds; a fifth goes on to
    each next pair in `rungs`, the last of which names all folds.  The result lists every trial with the rounds that served
    it best and the validation error there.  Those that reach the end also have
    the kappa of their classes, which decides.
    """
    rows, _, numeric, categorical = _prepared(spark, root)
    rows = stratified_folds(rows.drop("fold"), LABEL, k=folds, seed=SEED)
    settings = {f"{s['family']}-{s['trial']}": s for s in sample_trials(spark, n_trials).collect()}
    # MLlib moves by twice the step under squared loss
    presets = [models.Preset(name, rounds=0, depth=s["depth"], learning_rate=s["learning_rate"] / 2, row_share=s["row_share"],
                             column_share=str(s["column_share"]), min_rows=s["min_rows"]) for name, s in settings.items()]
    done = models.halving_search(presets, models.fold_vectors(rows, None, numeric, categorical, folds), rungs, 5, MIN_ROUNDS)
    best = max(done, key=lambda t: (t.fitted, -math.inf if t.qwk is None else t.qwk, -t.rmse))
    results = [(*settings[t.preset.name], t.fitted, t.rounds, t.rmse, t.qwk, t is best) for t in done]
    chosen = {"family": settings[best.preset.name]["family"], "rounds": best.rounds,
              **{name: settings[best.preset.name][name] for name in SETTINGS}}
    spark.createDataFrame([(json.dumps(chosen),)], "value string") \
        .coalesce(1).write.mode("overwrite").text(out or scratch_path(spark, "best-settings"))
    return spark.createDataFrame(results, "trial int, family string, depth int, learning_rate double, row_share double, column_share double, "
                                          "min_rows int, fitted_rounds int, rounds int, rmse double, qwk double, best boolean")
