"""Runnable jobs over a folder of tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds ``users.parquet``, ``engagement.parquet``,
``landing_files.parquet`` and ``param_space.parquet``. Jobs read whole tables
and leave all planning to Spark; jobs that write (profiles, reports, models,
ingested tables, streams) write under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adoptscope.modeling import evaluation, forecast, forest, search, study
from adoptscope.operators import adoption, features, histories, invitations, profile, quality, segments, trends, visits
from adoptscope.session import new_work_dir, use_utc
from adoptscope.streaming import visits as streaming
from adoptscope.sources import csv_io, ingest, landing, tables


def _inputs(spark: SparkSession, tables_dir: str, *names: str) -> list[DataFrame]:
    use_utc(spark)
    return [tables.read_table(spark, tables_dir, n) for n in names]


# ---- visit-log cuts and gaps ----------------------------------------------------------

def truncate_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit row with its UTC day."""
    (e,) = _inputs(spark, tables_dir, "engagement")
    return visits.truncate_day(e)


def truncate_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every visit row with its time floored to the hour."""
    (e,) = _inputs(spark, tables_dir, "engagement")
    return visits.truncate_hour(e)


def daily_distinct_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active (account, day) pairs with their row counts."""
    (e,) = _inputs(spark, tables_dir, "engagement")
    return adoption.daily_distinct_visits(e)


def session_gaps_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days since the previous visit, per visit row."""
    (e,) = _inputs(spark, tables_dir, "engagement")
    return visits.session_gaps_daily(e)


def session_gaps_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hours since the previous visit, per visit row."""
    (e,) = _inputs(spark, tables_dir, "engagement")
    return visits.session_gaps_hourly(e)


def rolling_gap_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The gap-sum window ending on each visit row (k = 3)."""
    (e,) = _inputs(spark, tables_dir, "engagement")
    return adoption.rolling_gap_sum(e, 3)


def visit_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    (e,) = _inputs(spark, tables_dir, "engagement")
    return visits.visit_counts(e)


def mean_session_gap(spark: SparkSession, tables_dir: str) -> DataFrame:
    (e,) = _inputs(spark, tables_dir, "engagement")
    return visits.mean_session_gap(e, include_first_gap=True)


def mean_session_gap_true(spark: SparkSession, tables_dir: str) -> DataFrame:
    (e,) = _inputs(spark, tables_dir, "engagement")
    return visits.mean_session_gap(e, include_first_gap=False)


def join_visit_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    (e,) = _inputs(spark, tables_dir, "engagement")
    return visits.join_visit_aggregates(e)


def gap_sentinel(spark: SparkSession, tables_dir: str) -> DataFrame:
    (e,) = _inputs(spark, tables_dir, "engagement")
    return visits.gap_sentinel(e)


def join_user_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    u, e = _inputs(spark, tables_dir, "users", "engagement")
    return visits.join_user_stats(u, e)


def fill_missing(spark: SparkSession, tables_dir: str) -> DataFrame:
    u, e = _inputs(spark, tables_dir, "users", "engagement")
    return visits.fill_missing(visits.join_user_stats(u, e))


def visit_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    u, e = _inputs(spark, tables_dir, "users", "engagement")
    return visits.visit_stats(u, e)


# ---- the adoption rule --------------------------------------------------------------

def qualifying_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    (e,) = _inputs(spark, tables_dir, "engagement")
    return adoption.qualifying_users(e, 3)


def qualifying_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    (e,) = _inputs(spark, tables_dir, "engagement")
    return adoption.qualifying_visits(e, 3)


def adoption_flag(spark: SparkSession, tables_dir: str) -> DataFrame:
    (e,) = _inputs(spark, tables_dir, "engagement")
    return adoption.adoption_flag(e, 3, 7)


def any_window_hit(spark: SparkSession, tables_dir: str) -> DataFrame:
    (e,) = _inputs(spark, tables_dir, "engagement")
    return adoption.any_window_hit(e, 3, 7)


def split_by_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    (e,) = _inputs(spark, tables_dir, "engagement")
    return adoption.split_by_adoption(adoption.adoption_flag(e, 3, 7))


def low_activity_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    (e,) = _inputs(spark, tables_dir, "engagement")
    return adoption.low_activity_users(e, 3)


def tag_segment(spark: SparkSession, tables_dir: str) -> DataFrame:
    (e,) = _inputs(spark, tables_dir, "engagement")
    return adoption.tag_segment(e, 3, 7)


def visits_with_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    (e,) = _inputs(spark, tables_dir, "engagement")
    return adoption.visits_with_adoption(e, 3, 7)


def score_adopted(spark: SparkSession, tables_dir: str) -> DataFrame:
    (e,) = _inputs(spark, tables_dir, "engagement")
    return adoption.score_adopted(e, 3, 7, adoption.GAP_SUM)


def score_adopted_distinct_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    (e,) = _inputs(spark, tables_dir, "engagement")
    return adoption.score_adopted(e, 3, 7, adoption.DISTINCT_DAYS)


def score_adopted_with_inactive(spark: SparkSession, tables_dir: str) -> DataFrame:
    u, e = _inputs(spark, tables_dir, "users", "engagement")
    return adoption.score_adopted_with_inactive(u, e, 3, 7)


def adoption_rule_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    (e,) = _inputs(spark, tables_dir, "engagement")
    return adoption.adoption_rule_sweep(e)


def cohort_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many logged accounts are adopted, sporadic and low under the default rule."""
    (e,) = _inputs(spark, tables_dir, "engagement")
    return adoption.cohort_counts(adoption.score_adopted(e, 3, 7))


# ---- account features ----------------------------------------------------------------

def parse_user_times(spark: SparkSession, tables_dir: str) -> DataFrame:
    (u,) = _inputs(spark, tables_dir, "users")
    return features.parse_user_times(u)


def usage_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    (u,) = _inputs(spark, tables_dir, "users")
    return features.usage_tenure(u)


def binarize_invited(spark: SparkSession, tables_dir: str) -> DataFrame:
    (u,) = _inputs(spark, tables_dir, "users")
    return features.binarize_invited(u).select("user_id", "invited_by_user_id")


def one_hot_creation_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    (u,) = _inputs(spark, tables_dir, "users")
    levels = features.category_levels(u, "creation_source")
    return features.one_hot(u.select("user_id", "creation_source"), "creation_source", levels)


def drop_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    (u,) = _inputs(spark, tables_dir, "users")
    return features.drop_features(u)


def user_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The eleven-feature table, ordered by account."""
    u, e = _inputs(spark, tables_dir, "users", "engagement")
    return features.user_features(u, e).orderBy("user_id")


# ---- cohorts joined to features -----------------------------------------------------

def _segmented(spark: SparkSession, tables_dir: str, **kw) -> tuple[DataFrame, list[str]]:
    u, e = _inputs(spark, tables_dir, "users", "engagement")
    levels = features.category_levels(u, "creation_source")
    seg = segments.segment_engagement(u, e, levels=levels, **kw)
    return seg, features.feature_names(levels)


def cohort_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    u, e = _inputs(spark, tables_dir, "users", "engagement")
    return segments.cohort_features(u, e)


def segment_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    seg, _ = _segmented(spark, tables_dir)
    return seg.orderBy("user_id")


def union_cohorts(spark: SparkSession, tables_dir: str) -> DataFrame:
    seg, _ = _segmented(spark, tables_dir)
    return segments.select_cohorts(seg, ["adopted", "sporadic"])


def sort_by_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    u, e = _inputs(spark, tables_dir, "users", "engagement")
    return segments.sort_by_user(
        segments.cohort_features(u, e).select("user_id", "user_segment", "adopted"))


def label_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    seg, _ = _segmented(spark, tables_dir)
    return segments.label_cast(seg)


def training_set(spark: SparkSession, tables_dir: str) -> DataFrame:
    seg, names = _segmented(spark, tables_dir)
    return segments.training_set(seg, names).orderBy("user_id")


# ---- cohort profiles ----------------------------------------------------------------

def cohort_describe(spark: SparkSession, tables_dir: str) -> DataFrame:
    seg, names = _segmented(spark, tables_dir)
    return profile.cohort_describe(seg, names)


def approx_cohort_quartiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    seg, names = _segmented(spark, tables_dir)
    return profile.approx_cohort_quartiles(seg, names)


def cohort_percents(spark: SparkSession, tables_dir: str) -> DataFrame:
    seg, names = _segmented(spark, tables_dir)
    return profile.cohort_percents(seg, names)


def melt_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    seg, names = _segmented(spark, tables_dir)
    return profile.melt_profile(profile.cohort_percents(seg, names))


def cohort_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort profile, written as a table and read back."""
    seg, names = _segmented(spark, tables_dir)
    path = new_work_dir(spark, "cohort_profile")
    profile.cohort_profile(seg, names).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def inviter_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    u, e = _inputs(spark, tables_dir, "users", "engagement")
    members = segments.cohort_features(u, e).select("user_id", "user_segment")
    return profile.inviter_fanout(members, u)


def reengagement_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    u, e = _inputs(spark, tables_dir, "users", "engagement")
    as_of = e.agg(F.max("time_stamp")).first()[0]
    feats = features.user_features(u, e)
    return profile.reengagement_list(feats, e, F.lit(as_of).cast("timestamp"))


def coded_user_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table with the sign-up source and both mailing flags as 0/1 columns per value."""
    u, e = _inputs(spark, tables_dir, "users", "engagement")
    return features.coded_user_features(
        u, e, ["creation_source", "opted_in_to_mailing_list", "enabled_for_marketing_drip"])


# ---- data quality ---------------------------------------------------------------------

def users_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    (u,) = _inputs(spark, tables_dir, "users")
    return quality.users_quality_report(u)


def engagement_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    (u,) = _inputs(spark, tables_dir, "users")
    ordered = tables.engagement_in_file_order(spark, tables_dir)
    return quality.engagement_quality_report(ordered, u)


# ---- landing batches --------------------------------------------------------------------

def csv_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landing CSV files with their table names and data-line counts."""
    (lf,) = _inputs(spark, tables_dir, "landing_files")
    return landing.csv_catalog(lf)


def landing_users_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    (lf,) = _inputs(spark, tables_dir, "landing_files")
    return landing.landing_users_rows(lf)


def landing_engagement_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    (lf,) = _inputs(spark, tables_dir, "landing_files")
    return landing.landing_engagement_rows(lf)


def quarantine_bad_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Invalid landing lines, written to their own table and read back."""
    (lf,) = _inputs(spark, tables_dir, "landing_files")
    path = new_work_dir(spark, "quarantine")
    landing.quarantine_bad_lines(lf).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def upsert_landing_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """users merged with the valid landing account rows, written as a new table version."""
    u, lf = _inputs(spark, tables_dir, "users", "landing_files")
    path = new_work_dir(spark, "users_merged")
    ingest.upsert_users(u, landing.landing_users_rows(lf)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def append_landing_engagement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visit log with every landing visit file appended once (a second append adds nothing)."""
    e, lf = _inputs(spark, tables_dir, "engagement", "landing_files")
    table_dir = new_work_dir(spark, "engagement_table")
    ingest.append_engagement(spark, table_dir, lf, base=e)
    return ingest.append_engagement(spark, table_dir, lf, base=e)


def refresh_after_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Take landed files into users and the log, and list the accounts whose cohort changed.

    The merged accounts, landed visits, invalid lines and refreshed features with cohorts
    are kept as tables of one folder.
    """
    u, e, lf = _inputs(spark, tables_dir, "users", "engagement", "landing_files")
    folder = new_work_dir(spark, "refresh")
    landing.quarantine_bad_lines(lf).write.parquet(f"{folder}/quarantine")
    ingest.upsert_users(u, landing.landing_users_rows(lf)).write.parquet(f"{folder}/users")
    log = ingest.append_engagement(spark, f"{folder}/landed_visits", lf, base=e)
    segments.segment_engagement(spark.read.parquet(f"{folder}/users"), log).write.parquet(f"{folder}/cohorts")
    return segments.cohort_changes(segments.segment_engagement(u, e), spark.read.parquet(f"{folder}/cohorts"))


def resume_ingest_after_stop(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest log of a run stopped after its first chunk and then resumed to the end."""
    (lf,) = _inputs(spark, tables_dir, "landing_files")
    out_dir = new_work_dir(spark, "ingest")
    ingest.ingest_landing(spark, lf, out_dir, files_per_chunk=4, max_chunks=1)
    return ingest.ingest_landing(spark, lf, out_dir)


def export_csv_inputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of users and engagement written as headed CSV files and read back by name."""
    u, e = _inputs(spark, tables_dir, "users", "engagement")
    folder = new_work_dir(spark, "csv_export")
    csv_io.export_csv_inputs(spark, u, e, folder)
    back = csv_io.read_csv_folder(spark, folder)
    counts = [df.select(F.lit(name).alias("table_name"), F.count(F.lit(1)).cast("long").alias("rows"))
              .groupBy("table_name").agg(F.sum("rows").cast("long").alias("rows"))
              for name, df in sorted(back.items())]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def study_from_csv_folder(spark: SparkSession, folder: str) -> DataFrame:
    """``segment_engagement`` of the study's CSV files in ``folder``.

    The tables read are kept as a table folder, which every other job takes as well.
    """
    use_utc(spark)
    tables_dir = new_work_dir(spark, "csv_study")
    csv_io.import_csv_folder(spark, folder, tables_dir)
    return segment_engagement(spark, tables_dir)


# ---- the adoption model -------------------------------------------------------------------

JOB_SPEC = study.SearchSpec()
ABLATED = ("n_visits", "intersession_mu", "usage_tenure")


def _training(spark: SparkSession, tables_dir: str, spec: study.SearchSpec = JOB_SPEC):
    u, e = _inputs(spark, tables_dir, "users", "engagement")
    return study.study_data(u, e, spec)


def _with_folds(spark: SparkSession, tables_dir: str) -> DataFrame:
    data = _training(spark, tables_dir)
    return data.training.withColumn("fold", evaluation.fold_of(F.col("user_id"), 5))


def group_kfold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.group_kfold(_training(spark, tables_dir).training, 5)


def class_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.class_weights(_training(spark, tables_dir).training)


def fold_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.fold_summary(_with_folds(spark, tables_dir))


def classification_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fold scores of the rules "adopted if n_visits >= t", t = 2..9."""
    return evaluation.threshold_scores(_with_folds(spark, tables_dir))


def threshold_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.threshold_metrics(evaluation.threshold_scores(_with_folds(spark, tables_dir)))


def cv_score_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.cv_score_summary(evaluation.threshold_scores(_with_folds(spark, tables_dir)))


def top_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    scores = evaluation.threshold_scores(_with_folds(spark, tables_dir))
    return evaluation.top_models(evaluation.cv_score_summary(scores))


def sample_search_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The default 1000 seeded draws from the stored search space."""
    (space,) = _inputs(spark, tables_dir, "param_space")
    return search.draw_candidates(space)


def random_forest_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The study's best setting fitted on all training rows and saved, scoring its own rows."""
    data = _training(spark, tables_dir)
    training = forest.in_fixed_order(data.training).cache()
    path = new_work_dir(spark, "forest_fit")
    try:
        model = forest.fit_pipeline(training, data.features, forest.ForestSettings(),
                                    forest.DEFAULT_SEED)
        out = forest.scored(model, training).select("user_id", "label", "probability", "prediction")
        out.write.parquet(f"{path}/scores")
        forest.save_model(spark, model, f"{path}/model", data.features, data.levels, forest.ForestSettings())
    finally:
        training.unpersist()
    return spark.read.parquet(f"{path}/scores")


def random_search_cv(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return study.stored_search(spark, tables_dir, JOB_SPEC).drop("roc_auc")


def search_by_scoring(spark: SparkSession, tables_dir: str, scoring: str = "f1") -> DataFrame:
    """The search's best settings under every scoring; the winner by ``scoring`` is refitted and saved."""
    use_utc(spark)
    spec = study.SearchSpec(scoring=scoring)
    study.saved_model(spark, tables_dir, spec)
    return study.best_by_scoring(study.stored_search(spark, tables_dir, spec))


def early_adoption_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which accounts will adopt within 60 days, forecast from their first three."""
    u, e = _inputs(spark, tables_dir, "users", "engagement")
    return forecast.early_adoption_forecast(u, e, new_work_dir(spark, "early_forecast"))


def best_model_refit(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return study.best_model_refit(spark, tables_dir, JOB_SPEC)


def feature_importances(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return study.feature_importances(spark, tables_dir, JOB_SPEC)


def search_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return study.search_report(spark, tables_dir, JOB_SPEC, new_work_dir(spark, "search_report"))


def predict_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return study.predict_adoption(spark, tables_dir, JOB_SPEC)


def feature_ablation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and spread of F1 per candidate, with all features and without the engineered three."""
    use_utc(spark)
    runs = []
    for name, drop in (("all", ()), ("without_engineered", ABLATED)):
        spec = study.SearchSpec(drop=drop)
        summary = evaluation.cv_score_summary(study.stored_search(spark, tables_dir, spec))
        runs.append(summary.select(F.lit(name).alias("feature_set"), "candidate", "mean_score",
                                   "std_score"))
    return runs[0].unionByName(runs[1])


def cohort_subset_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The search on the adopted and sporadic cohorts only."""
    use_utc(spark)
    spec = study.SearchSpec(segments=("adopted", "sporadic"))
    top = evaluation.top_models(evaluation.cv_score_summary(study.stored_search(spark, tables_dir, spec)))
    n_rows = _training(spark, tables_dir, spec).training.count()
    return top.withColumn("n_rows", F.lit(n_rows).cast("long"))


# ---- streams ----------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, name: str) -> tuple[str, str]:
    base = new_work_dir(spark, name)
    return f"{base}/output", f"{base}/checkpoint"


def streaming_visit_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Visit statistics kept current by a stream over the visit log, read after it has caught up."""
    use_utc(spark)
    out, ckpt = _stream_dirs(spark, "stream_visit_stats")
    return streaming.streaming_visit_stats(spark, tables.table_path(tables_dir, "engagement"), out, ckpt)


def streaming_adoption_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohorts kept current by a stream over the visit log."""
    use_utc(spark)
    out, ckpt = _stream_dirs(spark, "stream_cohorts")
    return streaming.streaming_adoption_flags(spark, tables.table_path(tables_dir, "engagement"),
                                              out, ckpt)


def streaming_reengagement_alerts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Idle-return alerts from a stream over the visit log."""
    use_utc(spark)
    out, ckpt = _stream_dirs(spark, "stream_alerts")
    return streaming.streaming_reengagement_alerts(
        spark, tables.table_path(tables_dir, "engagement"), out, ckpt)


# ---- the whole study ---------------------------------------------------------------------

def full_adoption_study(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Features, cohorts and profile, then the full, ablated and cohort-subset searches with reports.

    Every table and report is written under one study folder; the result lists
    the five best settings of each search with its training-row count.
    """
    use_utc(spark)
    folder = new_work_dir(spark, "adoption_study")
    u, e = _inputs(spark, tables_dir, "users", "engagement")
    levels = features.category_levels(u, "creation_source")
    features.user_features(u, e, levels).write.mode("overwrite").parquet(f"{folder}/user_features")
    adoption.score_adopted(e).write.mode("overwrite").parquet(f"{folder}/cohorts")
    seg = segments.segment_engagement(u, e, levels=levels)
    profile.cohort_profile(seg, features.feature_names(levels)).write.mode("overwrite").parquet(
        f"{folder}/cohort_profile")
    runs = (("all_features", JOB_SPEC),
            ("without_engineered", study.SearchSpec(drop=ABLATED)),
            ("adopted_and_sporadic", study.SearchSpec(segments=("adopted", "sporadic"))))
    summaries = []
    for name, spec in runs:
        study.search_report(spark, tables_dir, spec, f"{folder}/{name}")
        board = evaluation.top_models(evaluation.cv_score_summary(
            study.stored_search(spark, tables_dir, spec)))
        n_rows = study.study_data(u, e, spec).training.count()
        summaries.append(board.select(F.lit(name).alias("run"), "rank", "candidate", "mean_score",
                                      "std_score", F.lit(n_rows).cast("long").alias("n_rows")))
    out = summaries[0]
    for s in summaries[1:]:
        out = out.unionByName(s)
    out.write.mode("overwrite").parquet(f"{folder}/summary")
    return spark.read.parquet(f"{folder}/summary")


# ---- trends -----------------------------------------------------------------------------

def adoption_by_signup_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort sizes and adoption rate per sign-up month, accounts that never visited as low."""
    u, e = _inputs(spark, tables_dir, "users", "engagement")
    return trends.adoption_by_signup_month(u, adoption.score_adopted(e))


def org_adoption_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort sizes and adoption share per workspace."""
    u, e = _inputs(spark, tables_dir, "users", "engagement")
    return trends.org_adoption_share(u, adoption.score_adopted(e))


def weekly_active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active accounts, visits and rows per week."""
    (e,) = _inputs(spark, tables_dir, "engagement")
    return trends.weekly_active_accounts(e)


def inviter_adoption_lift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adoption of invited accounts by their inviter's cohort."""
    u, e = _inputs(spark, tables_dir, "users", "engagement")
    return trends.inviter_adoption_lift(u, adoption.score_adopted(e))


def signup_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each sign-up month's accounts that visit in each later month."""
    u, e = _inputs(spark, tables_dir, "users", "engagement")
    return trends.signup_retention(u, e)


def time_to_adoption(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How soon accounts adopt after sign-up, per sign-up source."""
    u, e = _inputs(spark, tables_dir, "users", "engagement")
    return trends.time_to_adoption(u, e)


def invitation_trees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, depth and adopters of each chain of invitations."""
    u, e = _inputs(spark, tables_dir, "users", "engagement")
    return invitations.invitation_trees(u, adoption.score_adopted(e))


# ---- accounts over time --------------------------------------------------------------------

def merge_repeat_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accounts that share an email, merged, with their cohorts before and after."""
    u, e = _inputs(spark, tables_dir, "users", "engagement")
    return histories.merge_repeat_accounts(u, e, new_work_dir(spark, "merged_accounts"))


def account_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state that accounts have had, with the visits made in each."""
    u, lf = _inputs(spark, tables_dir, "users", "landing_files")
    return histories.account_history(u, landing.landing_users_rows(lf), append_landing_engagement(spark, tables_dir))


def usage_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When each adopted account's visiting habit changed most."""
    (e,) = _inputs(spark, tables_dir, "engagement")
    return histories.usage_changes(e)


def rolling_active_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct active accounts in the last 1, 7 and 28 days, from a stored summary per date."""
    e, lf = _inputs(spark, tables_dir, "engagement", "landing_files")
    folder = new_work_dir(spark, "active_accounts")
    histories.add_active_accounts(e, folder)
    histories.add_active_accounts(landing.landing_engagement_rows(lf), folder)
    return histories.rolling_active_accounts(spark, folder)
