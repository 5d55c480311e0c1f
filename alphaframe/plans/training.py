"""End-to-end model jobs: selection, tuned boosted trees, hold-out evaluation.

The modelling panel is materialised once in the shared checkpoint folder and
every fit reads the assembled rows from there. Only names,
settings, fold scores and fitted models reach the driver; predictions and
metrics stay DataFrames.

Selection looks at the whole panel, hold-out period included, as the study
design prescribes; ``select_on="train"`` restricts it to training rows.
Training labels near the split look 21 rows ahead, so they overlap the first
hold-out rows; there is no gap between train and hold-out.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, fields
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alphaframe.operators import model as mdl
from alphaframe.operators import selection, splits
from alphaframe.operators.metrics import accuracy, classification_report, confusion_matrix
from alphaframe.operators.universe import rows_in_universes, universe_members
from alphaframe.plans import panel as pn
from alphaframe.plans.sizing import broadcast_if_small

# Studies trained at once by the per-study run.
STUDY_PARALLELISM = 4


@dataclass
class ModelInputs:
    panel: DataFrame
    selected: DataFrame
    features: list[str]
    train: DataFrame
    test: DataFrame
    positive_weight: float
    n_train: int
    folds: list[int]
    learn: pd.DataFrame


@dataclass
class SearchResult:
    fold_scores: list[dict]
    summary: DataFrame
    best: mdl.TreeSetting


@dataclass
class TrainingResult:
    """Everything a training run produces; ``predictions`` is the main output."""
    selected: DataFrame
    search: SearchResult
    importance: DataFrame
    top: DataFrame
    predictions: DataFrame
    confusion: DataFrame
    report: DataFrame
    accuracy: DataFrame
    final_model: mdl.BoostedTrees
    final_features: list[str]
    extras: dict = field(default_factory=dict)


def prepare(panel: DataFrame, split_date: str = pn.DEFAULT_SPLIT_DATE, n_splits: int = 5,
            select_on: str = "all", peeking: bool = True) -> ModelInputs:
    """Select features, weigh classes and assemble fold-tagged training rows.

    Without ``peeking``, nothing is learned from the days on which it is judged: features are selected
    on training rows, and rows whose label ends (``label_end``) in the hold-out period, or in a
    fold's validation period, don't train for it. Folds that are left without a class don't count.
    """
    sample = F.col("date") < F.lit(split_date).cast("date")
    if not peeking:
        select_on, panel = "train", panel.where(~sample | (F.col("label_end") < F.lit(split_date).cast("date")))
    basis = panel.where(sample) if select_on == "train" else panel
    _, _, selected = selection.selection_for_panel(basis)
    names = selection.selected_names(selected)
    train_rows = panel.where(sample)
    weight = splits.positive_class_weight(train_rows)
    folded = splits.with_folds(train_rows, n_splits)
    keep, folds = ["ticker", "date", "target_class", "weight", "fold"], list(range(1, n_splits + 1))
    if not peeking:
        folded, folds = _without_overlap(folded, folds)
        keep.append("learn_after")
    train = mdl.assemble(mdl.with_class_weight(folded, weight), names, keep)
    train = pn.materialize(train)
    test = mdl.assemble(mdl.with_class_weight(panel.where(~sample), weight), names,
                        ["ticker", "date", "target_class", "weight"])
    return ModelInputs(panel, selected, names, train, test, weight, train.count(), folds, mdl.fit_rows(train))


def _without_overlap(folded: DataFrame, folds: list[int]) -> tuple[DataFrame, list[int]]:
    """Add ``learn_after``, the last fold that a row's label reaches into; the folds that still have both classes."""
    first = folded.where("fold > 0").groupBy("fold").agg(F.min("date").alias("date")).collect()
    reached = [F.when(F.col("label_end") >= F.lit(r["date"]), F.lit(r["fold"])) for r in first]
    rows = folded.withColumn("learn_after", F.greatest("fold", *reached))
    since = {r["target_class"]: r["since"] for r in rows.groupBy("target_class").agg(F.min("learn_after").alias("since")).collect()}
    left = [f for f in folds if f > max(since.values())]
    if not left:
        raise ValueError("no fold has training rows of both classes")
    return rows, left


def tuned_search(spark: SparkSession, inputs: ModelInputs, n_iter: int = mdl.SEARCH_DRAWS, n_splits: int = 5,
                 seed: int = mdl.SEED) -> SearchResult:
    """Seeded random search on expanding folds."""
    scores = mdl.search_scores(inputs.train, mdl.draw_settings(n_iter, seed), n_splits, seed, folds=inputs.folds,
                               learn=inputs.learn)
    summary = mdl.summarize_search(spark, scores)
    best = summary.where("best").first()
    return SearchResult(scores, summary, mdl.TreeSetting(*(best[f.name] for f in fields(mdl.TreeSetting))))


def refit(inputs: ModelInputs, setting: mdl.TreeSetting, features: Sequence[str], seed: int = mdl.SEED) -> mdl.BoostedTrees:
    """Fit ``setting`` on all training rows using ``features``."""
    at = [inputs.features.index(f) for f in features]
    learn = inputs.learn.assign(features=list(np.stack(inputs.learn["features"])[:, at]))
    return mdl.fit_all(inputs.train.sparkSession, learn, [(setting, None)], seed)[0]


def refit_and_score(inputs: ModelInputs, setting: mdl.TreeSetting, features: Sequence[str],
                    seed: int = mdl.SEED) -> tuple[mdl.BoostedTrees, DataFrame]:
    """Fit ``setting`` on all training rows using ``features`` and score the hold-out rows."""
    test = _assemble_subset(inputs, inputs.test, features, ["ticker", "date", "target_class", "weight"])
    model = refit(inputs, setting, features, seed)
    scored = mdl.score(model, test).select("ticker", "date", "target_class", "probability", "prediction")
    return model, scored


def _assemble_subset(inputs: ModelInputs, rows: DataFrame, features: Sequence[str],
                     keep: Sequence[str]) -> DataFrame:
    if list(features) == inputs.features:
        return rows.select(*keep, "features")
    from pyspark.ml.functions import vector_to_array
    idx = [inputs.features.index(f) for f in features]
    arr = vector_to_array(F.col("features"))
    from pyspark.ml.functions import array_to_vector
    return rows.select(*keep, array_to_vector(F.array(*[arr[i] for i in idx])).alias("features"))


def fit_default(panel: DataFrame, split_date: str = pn.DEFAULT_SPLIT_DATE,
                setting: mdl.TreeSetting = mdl.DEFAULT_SETTING) -> DataFrame:
    """One fixed setting on all selected features; scored hold-out rows."""
    inputs = prepare(panel, split_date)
    _, scored = refit_and_score(inputs, setting, inputs.features)
    return scored


def run_training(spark: SparkSession, panel: DataFrame, split_date: str = pn.DEFAULT_SPLIT_DATE, n_iter: int = mdl.SEARCH_DRAWS,
                 n_splits: int = 5, top_k: int = 10, seed: int = mdl.SEED, peeking: bool = True) -> TrainingResult:
    """Selection, search, importance, top-k refit, hold-out predictions and metrics."""
    inputs = prepare(panel, split_date, n_splits, peeking=peeking)
    search = tuned_search(spark, inputs, n_iter, n_splits, seed)
    best_model = refit(inputs, search.best, inputs.features, seed)
    importance = mdl.feature_importance(spark, best_model, inputs.features)
    top = mdl.top_features(importance, top_k)
    top_names = [r["feature"] for r in top.orderBy("rank").collect()]
    final, scored = refit_and_score(inputs, search.best, top_names, seed)
    scored = pn.materialize(scored)
    return TrainingResult(
        selected=inputs.selected, search=search, importance=importance.select("feature", "importance"),
        top=top, predictions=scored, confusion=confusion_matrix(scored),
        report=classification_report(scored), accuracy=accuracy(scored), final_model=final, final_features=top_names,
        extras={"n_train": inputs.n_train})


def leakage_report(spark: SparkSession, panel: DataFrame, split_date: str = pn.DEFAULT_SPLIT_DATE,
                   n_iter: int = mdl.SEARCH_DRAWS) -> DataFrame:
    """The training run as it is, beside one that learns nothing from the days it is judged on (see ``prepare``).

    ``panel`` has ``label_end``, the date on which each forward return ends. Where the second run
    selects no feature, its lists are empty and its accuracies null.
    """
    split = F.lit(split_date).cast("date")
    n = panel.agg(F.count_if(F.col("date") < split).alias("as_is"), F.count_if(F.col("date") >= split).alias("test"),
                  F.count_if((F.col("date") < split) & (F.col("label_end") < split)).alias("no_peeking")).first()
    rows = []
    for run in ("as_is", "no_peeking"):
        try:
            result = run_training(spark, panel, split_date, n_iter, peeking=run == "as_is")
        except selection.NoFeatures:
            if run == "as_is":
                raise
            rows.append((run, n[run], n["test"], [], [], None, None))
            continue
        tested = result.accuracy.first()
        rows.append((run, n[run], n["test"], selection.selected_names(result.selected), result.final_features,
                     result.search.summary.where("best").first()["mean_accuracy"], tested["accuracy"] if tested else None))
    return spark.createDataFrame(rows, "run string, train_rows bigint, test_rows bigint, selected_features array<string>, "
                                       "top_features array<string>, fold_accuracy double, test_accuracy double")


def walk_forward_predictions(panel: DataFrame, setting: mdl.TreeSetting = mdl.DEFAULT_SETTING, seed: int = mdl.SEED,
                             parallelism: int = 4, keep: Sequence[str] = ()) -> DataFrame:
    """Every year's panel rows, predicted by a model that was trained on the years before it.

    Years whose earlier rows lack a class are left out. ``keep`` names further panel columns to return.
    """
    _, _, selected = selection.selection_for_panel(panel)
    names = selection.selected_names(selected)
    years = panel.groupBy(F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("target_class") == 1).alias("positives")).orderBy("year").collect()
    weights, negatives, positives = {}, 0, 0
    for r in years:
        if negatives and positives:
            weights[r["year"]] = negatives / positives
        negatives, positives = negatives + r["rows"] - r["positives"], positives + r["positives"]
    # Kept columns may be features too, so they get names of their own while both are present.
    kept = {f"kept_{c}": c for c in keep}
    rows = pn.materialize(mdl.assemble(panel.withColumns({k: F.col(c) for k, c in kept.items()}), names,
                                       ["ticker", "date", "target_class", *kept])).withColumn("year", F.year("date"))

    def predicted(year: int) -> DataFrame:
        train = mdl.with_class_weight(rows.where(F.col("year") < year), weights[year])
        return mdl.score(mdl.fit(train, setting, seed), rows.where(F.col("year") == year))

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        found = list(pool.map(predicted, weights))
    none = rows.where("false").withColumns({"probability": F.lit(0.0), "prediction": F.lit(0)})
    return reduce(DataFrame.unionByName, found or [none]).select(
        "ticker", "date", "year", "target_class", "probability", "prediction", *[F.col(k).alias(c) for k, c in kept.items()])


def walk_forward(panel: DataFrame, setting: mdl.TreeSetting = mdl.DEFAULT_SETTING,
                 seed: int = mdl.SEED, parallelism: int = 4) -> DataFrame:
    """Yearly walk-forward check: for each year Y whose earlier rows hold both
    classes, train on rows before 1 January of Y and predict Y."""
    correct = F.count_if(F.col("prediction") == F.col("target_class"))
    return walk_forward_predictions(panel, setting, seed, parallelism).groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("target_class") == 1).alias("positives"),
        correct.alias("correct"), (correct / F.count(F.lit(1))).alias("accuracy"))


# Share of a study's window that trains when the study sets no split date.
DEFAULT_TRAIN_SHARE = 0.8

# The smallest number of training rows that fills five folds.
LEAST_TRAIN_ROWS = 6

_UNIVERSE_REPORT_SCHEMA = (
    "universe_id bigint, status string, split_date date, train_rows bigint, test_rows bigint, "
    "selected_features array<string>, top_features array<string>, n_estimators int, max_depth int, "
    "learning_rate double, subsample double, colsample_bytree double, fold_accuracy array<double>, "
    "test_accuracy double")


def study_split_date(start, end, split):
    """The study's own split date; without one, the date ``DEFAULT_TRAIN_SHARE``
    of the way through its calendar window, rounded down to a day."""
    if split is not None:
        return split
    return start + (end - start) * DEFAULT_TRAIN_SHARE


def study_panels(labelled: DataFrame, rates: DataFrame, universes: DataFrame) -> DataFrame:
    """The modelling panels of all studies in one table, tagged with ``universe_id``.

    A study's panel holds its tickers' labelled rows in its window, without its latest date and
    dates that have no rate.
    """
    tagged = pn.materialize(rows_in_universes(labelled, universe_members(universes)))
    last = tagged.groupBy("universe_id").agg(F.max("date").alias("last_date"))
    rated = tagged.join(broadcast_if_small(rates.select("date", "rfr_21d"), pn.MAX_BROADCAST_DATES), "date")
    rows = rated.join(last, "universe_id").where(F.col("date") < F.col("last_date")).drop("last_date")
    return rows.withColumn("target_class", (F.col("forward_return") > F.col("rfr_21d")).cast("int"))


def universe_training(spark: SparkSession, labelled: DataFrame, rates: DataFrame,
                      universes: DataFrame, n_iter: int = mdl.SEARCH_DRAWS,
                      n_splits: int = 5, top_k: int = 10, seed: int = mdl.SEED,
                      parallelism: int = STUDY_PARALLELISM,
                      keep: Callable[[int, TrainingResult], object] | None = None) -> DataFrame:
    """The full training run once per study universe, on its tickers inside its
    window and with its own split date; one report row per study.

    The panels of all studies are written once, and counted in one pass. A study that can't be
    trained is reported with the first status that holds: ``too_few_rows`` to fill the folds,
    ``missing_class`` in its training rows, or ``no_features`` selected. Any other error fails
    the job. ``keep`` gets each finished study's id and whole result, for example to store it.
    """
    panels = pn.materialize(study_panels(labelled, rates, universes))
    studies = universes.select("universe_id", "start_date", "end_date", "split_date").orderBy("universe_id").collect()
    splits_of = {s["universe_id"]: study_split_date(s["start_date"], s["end_date"], s["split_date"]) for s in studies}
    if not studies:
        return spark.createDataFrame([], _UNIVERSE_REPORT_SCHEMA)
    split_dates = spark.createDataFrame(list(splits_of.items()), "universe_id bigint, split date")
    is_train = F.col("date") < F.col("split")
    counts = {r["universe_id"]: r for r in panels.join(split_dates, "universe_id").groupBy("universe_id").agg(
        F.count_if(is_train).alias("train"), F.count_if(~is_train).alias("test"),
        F.count_if(is_train & (F.col("target_class") == 1)).alias("positives")).collect()}

    def run(universe_id: int) -> dict:
        split, found = splits_of[universe_id], counts.get(universe_id)
        train, test, positives = (found["train"], found["test"], found["positives"]) if found else (0, 0, 0)
        base = {"universe_id": universe_id, "split_date": split, "train_rows": train, "test_rows": test}
        if train < LEAST_TRAIN_ROWS:
            return {**base, "status": "too_few_rows"}
        if positives in (0, train):
            return {**base, "status": "missing_class"}
        panel = panels.where(F.col("universe_id") == universe_id).drop("universe_id")
        try:
            result = run_training(spark, panel, split.isoformat(), n_iter, n_splits, top_k, seed)
        except selection.NoFeatures:
            return {**base, "status": "no_features"}
        if keep:
            keep(universe_id, result)
        best = result.search.best
        own = sorted((r["fold"], r["accuracy"]) for r in result.search.fold_scores
                     if all(r[f.name] == getattr(best, f.name) for f in fields(best)))
        return {**base, **asdict(best), "status": "ok", "top_features": result.final_features,
                "selected_features": selection.selected_names(result.selected),
                "fold_accuracy": [accuracy_of_fold for _, accuracy_of_fold in own],
                "test_accuracy": result.accuracy.first()["accuracy"]}

    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        reports = list(pool.map(run, splits_of))
    return spark.createDataFrame(reports, _UNIVERSE_REPORT_SCHEMA)
