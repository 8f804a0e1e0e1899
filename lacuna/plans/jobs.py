"""Jobs: each reads the tables under ``root`` and returns one result DataFrame.

A job only wires tables to operators; the work is in ``lacuna.operators``, ``lacuna.imputers``
and ``lacuna.models``. Every job takes ``(spark, root)`` where ``root`` is the folder holding
``<table>.parquet``; parameters are keyword arguments with the study's defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lacuna import presets
from lacuna.imputers import registry, simple, store
from lacuna.models import classifier
from lacuna.operators import (candidates, cleaning, cohort, completed, late_readings, ledger, links, masking, metrics,
                              profiling, readings, representation, reshape, sampling, scoring, study_reports)
from lacuna.plans import downstream, experiment, prediction, reconstruction
from lacuna.session import materialize, scratch_dir
from lacuna.sources import sinks
from lacuna.streaming import readings as stream_readings
from lacuna.sources.tables import RAW_TABLES, Tables


# ---- shared stages -------------------------------------------------------------------------

def cohort_table(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cohort.build_cohort(t.patients, t.admissions, t.icustays)


def cohort_event_table(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return readings.cohort_events(t.chartevents, t.measurement_items, cohort_table(spark, root))


def wide_table(spark: SparkSession, root: str, hours: float = presets.WINDOW_HOURS) -> DataFrame:
    return readings.worst_feature_table(cohort_event_table(spark, root), hours=hours)


def clean_table(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.clean_feature_table(wide_table(spark, root))


def tier_table(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.missingness_tiers(clean_table(spark, root))


def ground_truth(spark: SparkSession, root: str) -> DataFrame:
    """Tier 0: cleaned rows without any null."""
    return cleaning.tier(tier_table(spark, root), 0)


def window_readings(spark: SparkSession, root: str, hours: float = presets.WINDOW_HOURS):
    t = Tables(spark, root)
    return readings.windowed_readings(t.chartevents, t.measurement_items, t.admissions, hours)


# ---- checks of the raw tables --------------------------------------------------------------

def link_check(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return links.link_check({name: getattr(t, name) for link in links.LINKS for name in (link[0], link[2])})


def unit_check(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return links.unit_check(t.chartevents, t.measurement_items, t.d_items)


# ---- cohort --------------------------------------------------------------------------------

def admin_join(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cohort.admin_join(t.patients, t.admissions, t.icustays)


def adult_filter(spark: SparkSession, root: str) -> DataFrame:
    return cohort.adult_filter(Tables(spark, root).read("patients", ["subject_id", "anchor_age"]))


def first_stay(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    adm = cohort.unique_admissions(t.admissions, ["hadm_id", "admittime"])
    stays = t.read("icustays", ["subject_id", "hadm_id", "stay_id", "los"]).join(adm, "hadm_id")
    out = cohort.first_stay(stays, carry=("hadm_id", "los"))
    return out.select("subject_id", "stay_id", "hadm_id", "admittime", "los")


def stay_length_filter(spark: SparkSession, root: str) -> DataFrame:
    stays = Tables(spark, root).read("icustays", ["stay_id", "subject_id", "los"])
    return cohort.stay_length_filter(stays)


def outcome_label(spark: SparkSession, root: str) -> DataFrame:
    return cohort.outcome_label(Tables(spark, root).admissions)


def cohort_attrition(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return cohort.cohort_attrition(t.patients, t.admissions, t.icustays)


def build_cohort(spark: SparkSession, root: str) -> DataFrame:
    return cohort_table(spark, root)


# ---- readings ------------------------------------------------------------------------------

def item_selection(spark: SparkSession, root: str) -> DataFrame:
    return readings.item_selection(Tables(spark, root).d_items)


def item_usage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return readings.item_usage(t.chartevents, t.measurement_items)


def feature_candidates(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return candidates.feature_candidates(t.chartevents, t.d_items, t.measurement_items, cohort_table(spark, root))


def observation_window(spark: SparkSession, root: str, hours: float = presets.WINDOW_HOURS):
    t = Tables(spark, root)
    return readings.observation_window(t.chartevents, t.admissions, hours)


def parse_values(spark: SparkSession, root: str) -> DataFrame:
    return readings.parse_values(Tables(spark, root).read("chartevents", ["value"]))


def cohort_events(spark: SparkSession, root: str) -> DataFrame:
    return cohort_event_table(spark, root)


def worst_reading(spark: SparkSession, root: str) -> DataFrame:
    return readings.worst_reading(window_readings(spark, root))


def worst_rows(spark: SparkSession, root: str) -> DataFrame:
    return readings.worst_rows(window_readings(spark, root))


def hourly_mean(spark: SparkSession, root: str) -> DataFrame:
    return readings.hourly_mean(window_readings(spark, root))


def worst_feature_table(spark: SparkSession, root: str) -> DataFrame:
    return wide_table(spark, root)


def pivot_first(spark: SparkSession, root: str) -> DataFrame:
    return readings.pivot_first(cohort_event_table(spark, root))


def hourly_panel(spark: SparkSession, root: str) -> DataFrame:
    return readings.hourly_panel(cohort_event_table(spark, root))


def hourly_series(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The regular hourly series of every subject, written to ``out``."""
    series = readings.hourly_series(hourly_panel(spark, root))
    path = out or scratch_dir(spark, "series")
    sinks.write_table(series, path)
    return sinks.read_written(spark, path, series)


# ---- cleaning and tiers --------------------------------------------------------------------

def clean_feature_table(spark: SparkSession, root: str) -> DataFrame:
    return clean_table(spark, root)


def missingness_tiers(spark: SparkSession, root: str) -> DataFrame:
    return tier_table(spark, root)


def missing_budget(spark: SparkSession, root: str, limit: int = 0) -> DataFrame:
    return cleaning.missing_budget(clean_table(spark, root), limit)


def missing_mask(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.missing_mask(clean_table(spark, root))


def missingness_dependence(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.missingness_dependence(clean_table(spark, root))


def feature_ranges(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.feature_ranges(clean_table(spark, root))


def cleaning_audit(spark: SparkSession, root: str) -> DataFrame:
    return cleaning.cleaning_audit(wide_table(spark, root))


# ---- profiling -----------------------------------------------------------------------------

def numeric_profile(spark: SparkSession, root: str) -> DataFrame:
    return profiling.numeric_profile(clean_table(spark, root))


def category_counts(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return profiling.category_counts({"admissions": t.admissions, "patients": t.patients})


def duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return profiling.duplicate_rows({n: t.read(n) for n in RAW_TABLES})


def null_counts(spark: SparkSession, root: str) -> DataFrame:
    return profiling.null_counts(Tables(spark, root).chartevents)


def outcome_stats(spark: SparkSession, root: str) -> DataFrame:
    return profiling.outcome_stats(cohort_table(spark, root))


def feature_bounds(spark: SparkSession, root: str) -> DataFrame:
    return profiling.feature_bounds(ground_truth(spark, root))


def box_summary(spark: SparkSession, root: str) -> DataFrame:
    return profiling.box_summary(clean_table(spark, root))


def kernel_density(spark: SparkSession, root: str) -> DataFrame:
    return profiling.kernel_density(clean_table(spark, root))


# ---- masking and sampling ------------------------------------------------------------------

DEFAULT_SCENARIO = ("mcar", 0.2)


def truth_long(spark: SparkSession, root: str) -> DataFrame:
    return reshape.to_long(ground_truth(spark, root), ["subject_id"], presets.IMPUTED_COLUMNS)


def mask_suite(spark: SparkSession, root: str, seed: int = presets.MASK_SEED) -> DataFrame:
    return masking.mask_suite(ground_truth(spark, root), seed=seed)


def _single_mask(spark, root, mechanism, level=0.2, seed=presets.MASK_SEED):
    masks = masking.mask_suite(ground_truth(spark, root), [(mechanism, level)], seed=seed)
    return masks.select("subject_id", "feature", "true_value", "observed")


def mask_mcar(spark: SparkSession, root: str, level: float = 0.2) -> DataFrame:
    return _single_mask(spark, root, "mcar", level)


def mask_central(spark: SparkSession, root: str, level: float = 0.2) -> DataFrame:
    return _single_mask(spark, root, "mnar_central", level)


def mask_lower(spark: SparkSession, root: str, level: float = 0.2) -> DataFrame:
    return _single_mask(spark, root, "mnar_lower", level)


def mask_upper(spark: SparkSession, root: str, level: float = 0.2) -> DataFrame:
    return _single_mask(spark, root, "mnar_upper", level)


def labelled_tier(spark: SparkSession, root: str, limit: int = 2) -> DataFrame:
    return cleaning.tier(tier_table(spark, root), limit)


def undersample(spark: SparkSession, root: str, limit: int = 2) -> DataFrame:
    return sampling.undersample(labelled_tier(spark, root, limit)).select("subject_id", "outcome")


def oversample(spark: SparkSession, root: str, limit: int = 2) -> DataFrame:
    return sampling.oversample(labelled_tier(spark, root, limit)).select(
        "subject_id", "outcome", F.col("copy").cast("int"))


def stratified_folds(spark: SparkSession, root: str, k: int = 5, limit: int = 2) -> DataFrame:
    return sampling.stratified_folds(labelled_tier(spark, root, limit), k).select(
        "subject_id", "outcome", "fold")


def seeded_shuffle(spark: SparkSession, root: str) -> DataFrame:
    return sampling.seeded_shuffle(ground_truth(spark, root)).select("subject_id", "position")


# ---- imputation ----------------------------------------------------------------------------

def scenario_wide(spark: SparkSession, root: str, scenario=DEFAULT_SCENARIO) -> DataFrame:
    masks = masking.mask_suite(ground_truth(spark, root), [scenario])
    return masking.masked_wide(masks, *scenario)


def _impute_query(spark, root, name, param=None):
    wide = scenario_wide(spark, root)
    return registry.imputed_long(wide, registry.impute_table(wide, name, param))


def impute_mean(spark: SparkSession, root: str) -> DataFrame:
    return _impute_query(spark, root, "mean")


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    return _impute_query(spark, root, "median")


def impute_knn(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    return _impute_query(spark, root, "knn", str(k))


def impute_mice_linear(spark: SparkSession, root: str, rounds: int = 20) -> DataFrame:
    return _impute_query(spark, root, "mice_linear", str(rounds))


def impute_mice_forest(spark: SparkSession, root: str, rounds: int = 20) -> DataFrame:
    return _impute_query(spark, root, "mice_forest", str(rounds))


def impute_mice_matching(spark: SparkSession, root: str, rounds: int = 20) -> DataFrame:
    return _impute_query(spark, root, "mice_matching", str(rounds))


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    clean = clean_table(spark, root)
    model = simple.fit_minmax(clean)
    long = reshape.to_long(clean, ["subject_id"], presets.IMPUTED_COLUMNS)
    scaled, restored = F.lit(None).cast("double"), F.lit(None).cast("double")
    for c in presets.IMPUTED_COLUMNS:
        is_c = F.col("feature") == c
        scaled = F.when(is_c, model.scale_column(c, F.col("value"))).otherwise(scaled)
    out = long.withColumn("scaled", scaled)
    for c in presets.IMPUTED_COLUMNS:
        restored = F.when(F.col("feature") == c,
                          model.restore_column(c, F.col("scaled"))).otherwise(restored)
    return out.withColumn("restored", restored)


def truth_study(spark: SparkSession, root: str, folder: str | None = None,
                specs: list[reconstruction.Setting] = registry.DEFAULT_SPECS) -> reconstruction.Study:
    """The reconstruction study of the ground truth; give a ``folder`` to keep it and to go on with it."""
    truth = ground_truth(spark, root).select("subject_id", *presets.IMPUTED_COLUMNS)
    return reconstruction.run_study(truth, folder or scratch_dir(spark, "study"), specs)


def impute_datasets(spark: SparkSession, root: str, folder: str | None = None, specs=registry.DEFAULT_SPECS) -> DataFrame:
    return truth_study(spark, root, folder, specs).filled


def align_truth(spark: SparkSession, root: str, folder: str | None = None, specs=registry.DEFAULT_SPECS) -> DataFrame:
    study = truth_study(spark, root, folder, specs)
    return metrics.align_truth(study.masks, study.filled)


def error_sweep(spark: SparkSession, root: str, folder: str | None = None, specs=registry.DEFAULT_SPECS) -> DataFrame:
    return truth_study(spark, root, folder, specs).errors


def reconstruction_study(spark: SparkSession, root: str, folder: str | None = None) -> reconstruction.Study:
    """The study of rows that are complete but for hematocrit, whose limit leaves few values."""
    truth = reconstruction.complete_without(clean_table(spark, root), ["hematocrit"])
    return reconstruction.run_study(truth, folder or scratch_dir(spark, "study"))


def reconstruction_ground_truth(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return reconstruction_study(spark, root, folder).cells()


def imputer_agreement(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return metrics.imputer_agreement(reconstruction_study(spark, root, folder).cells(), registry.DEFAULT_SPECS)


def imputed_covariance(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    study = reconstruction_study(spark, root, folder)
    return completed.imputed_covariance(study.truth, study.filled)


def imputed_severity(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Total points per subject; the points of each measurement are written to ``severity`` in the study's folder."""
    folder = folder or scratch_dir(spark, "study")
    study = reconstruction_study(spark, root, folder)
    points = completed.filled_severity_points(study.truth, study.filled)
    sinks.write_variants(points.hint("rebalance", "imputer", "param"), f"{folder}/severity", ["imputer", "param"])
    return completed.imputed_severity(study.truth, sinks.read_written(spark, f"{folder}/severity", points))


def _aligned_default(spark, root):
    masks = masking.mask_suite(ground_truth(spark, root), [DEFAULT_SCENARIO])
    return metrics.align_truth(masks, registry.impute_scenarios(masks, [("mean", None)]))


def masked_mae(spark: SparkSession, root: str) -> DataFrame:
    return metrics.masked_mae(_aligned_default(spark, root)).select("feature", "masked", "mae")


def nmae(spark: SparkSession, root: str) -> DataFrame:
    mae = metrics.masked_mae(_aligned_default(spark, root))
    return metrics.nmae(mae, truth_long(spark, root))


def nmae_masked_iqr(spark: SparkSession, root: str) -> DataFrame:
    return metrics.nmae_masked_iqr(_aligned_default(spark, root))


def density_histogram(spark: SparkSession, root: str) -> DataFrame:
    original = truth_long(spark, root).withColumn("series", F.lit("original"))
    masks = masking.mask_suite(ground_truth(spark, root), [DEFAULT_SCENARIO])
    imputed = registry.impute_scenarios(masks, [("mean", None)]).select(
        "feature", "value", F.lit("imputed").alias("series"))
    return profiling.density_histogram(original.select("feature", "series", "value")
                                       .unionByName(imputed.select("feature", "series", "value")))


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Tiers 2, 5 and 10 split into training and test rows, a fifth of each outcome held out."""
    tiers, parts = materialize(tier_table(spark, root)), []
    for n in (2, 5, 10):
        split = sampling.stratified_split(cleaning.tier(tiers, n))
        parts.append(split.select(F.lit(n).alias("tier"), "subject_id", "outcome",
                                  (F.col("split") == "test").alias("held_out")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# ---- classifier scores on one feature ------------------------------------------------------

SCORE_FEATURE = "heart_rate"
SCORE_THRESHOLD = 110.0


def scored_rows(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    rows = sampling.stratified_folds(clean_table(spark, root), k).where(F.col(SCORE_FEATURE).isNotNull())
    return rows.withColumn("predicted", F.when(F.col(SCORE_FEATURE) >= SCORE_THRESHOLD, "DIED")
                           .otherwise("SURVIVED"))


def roc_auc(spark: SparkSession, root: str) -> DataFrame:
    return metrics.roc_auc(clean_table(spark, root), score=SCORE_FEATURE)


def roc_curve(spark: SparkSession, root: str) -> DataFrame:
    return metrics.roc_curve(clean_table(spark, root), score=SCORE_FEATURE)


def classification_metrics(spark: SparkSession, root: str) -> DataFrame:
    return metrics.classification_metrics(scored_rows(spark, root))


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return metrics.confusion_matrix(scored_rows(spark, root))


# ---- trial ledger --------------------------------------------------------------------------

def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return Tables(spark, root).trial_scores


def best_feature_error(spark: SparkSession, root: str) -> DataFrame:
    return ledger.best_feature_error(_ledger(spark, root))


def error_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return ledger.error_leaderboard(_ledger(spark, root))


def downstream_leaderboard(spark: SparkSession, root: str) -> DataFrame:
    return ledger.downstream_leaderboard(_ledger(spark, root))


def error_drivers(spark: SparkSession, root: str) -> DataFrame:
    return study_reports.error_drivers(_ledger(spark, root))


def error_against_prediction(spark: SparkSession, root: str) -> DataFrame:
    return study_reports.error_against_prediction(_ledger(spark, root))


def parameter_sensitivity(spark: SparkSession, root: str) -> DataFrame:
    return ledger.parameter_sensitivity(_ledger(spark, root))


def best_trial(spark: SparkSession, root: str) -> DataFrame:
    return ledger.best_trial(_ledger(spark, root))


def top_trials(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return ledger.top_trials(_ledger(spark, root), n)


def scenario_labels(spark: SparkSession, root: str) -> DataFrame:
    return ledger.scenario_labels(_ledger(spark, root))


def ledger_quality(spark: SparkSession, root: str) -> DataFrame:
    return ledger.ledger_quality(_ledger(spark, root))


def resume_search(spark: SparkSession, root: str) -> DataFrame:
    return ledger.resume_search(_ledger(spark, root))


def pending_scenarios(spark: SparkSession, root: str) -> DataFrame:
    return ledger.pending_scenarios(_ledger(spark, root))


def ledger_append(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Append the trial table to a new ledger twice and read it back."""
    store = sinks.Ledger(spark, path or scratch_dir(spark, "ledger") + "/ledger")
    batch = _ledger(spark, root)
    store.append(batch)
    store.append(batch)
    return store.trials()


# ---- severity scoring ----------------------------------------------------------------------

def coma_points(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    events = readings.mapped_events(t.chartevents, t.measurement_items,
                                    ["subject_id", "charttime", "itemid", "value"])
    return scoring.coma_scale_rows(events)


def oxygenation(spark: SparkSession, root: str) -> DataFrame:
    return scoring.oxygenation_table(clean_table(spark, root))


def band_points(spark: SparkSession, root: str) -> DataFrame:
    return scoring.heart_rate_points(clean_table(spark, root))


def severity_table(spark: SparkSession, root: str) -> DataFrame:
    return scoring.severity_table(clean_table(spark, root))


# ---- streaming -----------------------------------------------------------------------------

def _stream_job(spark: SparkSession, root: str, build, keys, folder: str | None = None):
    out = folder or scratch_dir(spark, "stream")
    events = stream_readings.event_stream(spark, f"{root}/chartevents.parque[t]")  # a file or a folder
    query = stream_readings.run_to_table(build(events, Tables(spark, root).measurement_items),
                                         f"{out}/state", f"{out}/checkpoint")
    query.awaitTermination()
    return stream_readings.latest_state(spark, f"{out}/state", keys)


def stream_worst_reading(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return _stream_job(spark, root, stream_readings.worst_reading_stream,
                       ["subject_id", "measurement"], folder)


def stream_hourly_mean(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    return _stream_job(spark, root, stream_readings.hourly_mean_stream,
                       ["subject_id", "measurement", "window_start"], folder)


# ---- downstream prediction -----------------------------------------------------------------

# Registered runs use a small search: every MLlib fit is tens of Spark jobs, so the study's
# full search (20 trials x 10 folds x up to 300 trees per grid point) is a parameter.
DEMO_TRIALS, DEMO_FOLDS = 2, 3
SWEEP_GRID = {"gamma": [0.01], "learning_rate": [0.1], "max_depth": [3], "n_trees": [10]}


def imputed_default_tier(spark: SparkSession, root: str, tier: int = 2) -> DataFrame:
    return downstream.imputed_tier(tier_table(spark, root), tier, "mean", None)


def boosted_classifier(spark: SparkSession, root: str) -> DataFrame:
    return classifier.boosted_classifier(imputed_default_tier(spark, root))


def cross_validate(spark: SparkSession, root: str, folds: int = 5) -> DataFrame:
    return classifier.cross_validate(imputed_default_tier(spark, root), folds=folds)


def tune_classifier(spark: SparkSession, root: str, trials: int = DEMO_TRIALS,
                    folds: int = DEMO_FOLDS) -> DataFrame:
    return classifier.tune_classifier(imputed_default_tier(spark, root), trials, folds)


def feature_importance(spark: SparkSession, root: str) -> DataFrame:
    tiers = materialize(tier_table(spark, root))
    out = None
    for tier in presets.DOWNSTREAM_TIERS:
        for imputer, param in [("mean", None), ("median", None)]:
            data = downstream.imputed_tier(tiers, tier, imputer, param)
            part = classifier.feature_importance(data).select(
                F.lit(imputer).alias("imputer"), F.lit(tier).cast("int").alias("tier"), "*")
            out = part if out is None else out.unionByName(part)
    return out


def downstream_score(spark: SparkSession, root: str, tier: int = 2, imputer: str = "mean",
                     param: str | None = None, undersampled: bool = False,
                     trials: int = DEMO_TRIALS, folds: int = DEMO_FOLDS) -> DataFrame:
    return downstream.downstream_score(tier_table(spark, root), tier, imputer, param,
                                       undersampled, trials, folds)


def downstream_sweep(spark: SparkSession, root: str, results_path: str | None = None,
                     trials: int = 1, folds: int = 2) -> DataFrame:
    path = results_path or scratch_dir(spark, "sweep") + "/results"
    return downstream.downstream_sweep(tier_table(spark, root), path, trials=trials, folds=folds,
                                       grid=SWEEP_GRID)


def refit_best(spark: SparkSession, root: str, folds: int = DEMO_FOLDS) -> DataFrame:
    settings = classifier.BoostedSettings(n_trees=20)
    return downstream.refit_best(tier_table(spark, root), _ledger(spark, root), settings, folds)


def importance_matrix(spark: SparkSession, root: str) -> DataFrame:
    settings = classifier.BoostedSettings(n_trees=20)
    return downstream.importance_matrix(downstream.refit_importances(
        tier_table(spark, root), _ledger(spark, root), settings))


def prediction_datasets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return prediction.prediction_datasets(tier_table(spark, root), out or scratch_dir(spark, "prediction"))


def rebalanced_datasets(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return prediction.rebalanced_datasets(tier_table(spark, root), out or scratch_dir(spark, "rebalanced"))


def late_reading_update(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    t = Tables(spark, root)
    events = readings.cohort_events(t.chartevents, t.measurement_items, cohort_table(spark, root), ("storetime",))
    return late_readings.update_feature_table(events, out or scratch_dir(spark, "features"))


def tier_representation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    who = representation.cohort_attributes(cohort_table(spark, root), t.patients, t.admissions, t.icustays)
    return representation.tier_representation(who, tier_table(spark, root))


# ---- experiment data and stored models -----------------------------------------------------

def prepare_experiment_data(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    return experiment.prepare_experiment_data(spark, root, out or scratch_dir(spark, "experiment"))


def model_store(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Fit linear chained equations on tier 2, store, reload and fill with both."""
    rows = materialize(cleaning.tier(tier_table(spark, root), 2).select(
        "subject_id", *presets.IMPUTED_COLUMNS))
    from lacuna.imputers import mice
    model = mice.fit_mice_linear(rows, max_iter=20)
    return store.reload_and_compare(spark, model, rows,
                                    path or scratch_dir(spark, "model") + "/mice_linear")
