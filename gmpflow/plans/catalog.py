"""Named jobs over a folder of stored tables: each takes ``(spark, root)`` and returns a DataFrame.

``root`` holds ``feed_payloads``, ``ipo_master``, ``gmp_history``, ``market_bars`` and
``feed_catalog`` as Parquet. Jobs that write (a refresh, a model, a quarantine) do so
in a fresh folder under the session's shared checkpoint folder and return what they
wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gmpflow.operators import analytics, backfill, cleaning, enrich, feeds, history, market, master, matching, model, quality
from gmpflow.plans import forecast as forecast_plan
from gmpflow.plans import refresh as refresh_plan
from gmpflow.session import materialize, shared_dir
from gmpflow.sources import payloads as P
from gmpflow.sources import tables as T

AS_OF = P.DEFAULT_AS_OF
AS_OF_DATE = market.DEFAULT_DATE


def _records(spark, root):
    return P.feed_records(T.read_payloads(spark, root))


def _snapshot(spark, root, as_of=AS_OF):
    return P.latest_feed_snapshot(T.read_payloads(spark, root), as_of)


# --- sources -------------------------------------------------------------------

def feed_records(spark: SparkSession, root: str) -> DataFrame:
    """All records; the number of payloads whose body doesn't parse is written to ``unparsable-payloads`` in the shared folder."""
    P.unparsable_count(T.read_payloads(spark, root)).write.json(shared_dir(spark, "unparsable-payloads"))
    return _records(spark, root)


def payload_health(spark, root):
    return P.payload_health(T.read_payloads(spark, root))


def feed_poll_status(spark, root, as_of=AS_OF):
    return P.feed_poll_status(T.read_catalog(spark, root), T.read_payloads(spark, root), as_of)


def quarantine_payloads(spark, root):
    return P.write_quarantine(T.read_payloads(spark, root), shared_dir(spark, "quarantine"))


def latest_feed_snapshot(spark, root, as_of=AS_OF):
    return _snapshot(spark, root, as_of)


def market_window(spark, root, as_of=AS_OF_DATE):
    return market.market_window(T.read_bars(spark, root), as_of)


# --- cleaning ------------------------------------------------------------------

def strip_html_cells(spark, root):
    return cleaning.strip_html_cells(_records(spark, root))


def clean_feed_names(spark, root):
    return cleaning.clean_feed_names(_records(spark, root))


def parse_gmp_amounts(spark, root):
    return cleaning.parse_gmp_amounts(_records(spark, root))


def parse_price_bands(spark, root):
    return cleaning.parse_price_bands(_records(spark, root))


def parse_issue_sizes(spark, root):
    return cleaning.parse_issue_sizes(_records(spark, root))


def parse_multiples(spark, root):
    return cleaning.parse_multiples(_records(spark, root))


def parse_listing_dates(spark, root, year: int = 2025):
    return cleaning.parse_listing_dates(_records(spark, root), year)


def extract_listing_status(spark, root):
    return cleaning.extract_listing_status(_records(spark, root))


def fiscal_year_labels(spark, root):
    return history.fiscal_year_labels(T.read_history(spark, root))


def tag_sector_keywords(spark, root):
    return master.tag_sector_keywords(T.read_master(spark, root))


# --- feeds ---------------------------------------------------------------------

def normalize_premium_feed(spark, root):
    return feeds.normalize_premium_feed(_records(spark, root)).select(
        "payload_id", "pos", "name", "issue_price", "gmp", "listing_price", "listing_date", "status")


def normalize_subscription_feed(spark, root):
    return feeds.normalize_subscription_feed(_records(spark, root)).select(
        "payload_id", "pos", "name", "price", "qib", "nii", "retail", "size_cr", "stage", "category")


def union_fundamentals(spark, root, as_of=AS_OF):
    return feeds.union_fundamentals(_snapshot(spark, root, as_of))


def normalize_price_feed(spark, root):
    return feeds.normalize_price_feed(_records(spark, root))


# --- matching --------------------------------------------------------------------

def _fuzzy_inputs(spark, root):
    recs = materialize(_records(spark, root))
    names = cleaning.clean_feed_names(recs)
    subs = feeds.normalize_subscription_feed(recs).select(F.col("name").alias("candidate")).distinct()
    prem = names.filter(F.col("feed") == "premium").select(F.col("name").alias("probe")).distinct()
    probes = prem.join(subs, prem["probe"] == subs["candidate"], "left_anti")
    return probes, subs


def fuzzy_name_match(spark, root, cutoff: float = 0.55):
    probes, cands = _fuzzy_inputs(spark, root)
    return matching.best_matches(probes, cands, cutoff, "exact")


def fuzzy_name_match_blocked(spark, root, cutoff: float = 0.55):
    probes, cands = _fuzzy_inputs(spark, root)
    return matching.best_matches(probes, cands, cutoff, "blocked")


def name_entity_clusters(spark, root, threshold: float = 0.9):
    # written first: the filter would otherwise clean every name again for each of its conditions
    names = materialize(cleaning.clean_feed_names(_records(spark, root)).select("name").distinct())
    names = names.filter((F.col("name") != "Unknown") & (F.col("name") != ""))
    return matching.name_entity_clusters(names, threshold)


def exact_name_coverage(spark, root, as_of=AS_OF):
    return enrich.exact_name_coverage(_snapshot(spark, root, as_of))


def merge_subscription_fundamentals(spark, root, as_of=AS_OF):
    return enrich.merge_subscription_fundamentals(_snapshot(spark, root, as_of)).select(
        "pos", "name", "source", "matched_name", "size_cr", "qib", "nii", "retail")


def backfill_issue_price(spark, root, as_of=AS_OF):
    return enrich.backfill_issue_price(_snapshot(spark, root, as_of))


# --- time series -----------------------------------------------------------------

def latest_gmp_state(spark, root):
    return history.latest_gmp_state(T.read_history(spark, root))


def gmp_momentum_asof(spark, root, as_of=AS_OF, days: int = 3):
    prem = feeds.normalize_premium_feed(_snapshot(spark, root, as_of)).select("pos", "name", "gmp")
    out = history.momentum_asof(prem, T.read_history(spark, root), as_of, days)
    return out.select("pos", "name", "gmp", "momentum")


def index_trailing_return(spark, root, as_of=AS_OF_DATE):
    return market.index_trailing_return(T.read_bars(spark, root), as_of)


def latest_vix_level(spark, root, as_of=AS_OF_DATE):
    return market.latest_vix_level(T.read_bars(spark, root), as_of)


def gmp_first_last_trend(spark, root):
    return history.first_last_trend(T.read_master(spark, root), T.read_history(spark, root))


def market_context_backfill(spark, root):
    return market.market_context_backfill(T.read_bars(spark, root))


def daily_gmp_snapshot(spark, root):
    return history.daily_gmp_snapshot(T.read_history(spark, root))


def momentum_daily(spark, root):
    return history.momentum_daily(T.read_history(spark, root))


def history_duplicates(spark, root):
    return history.history_duplicates(T.read_history(spark, root))


def late_history_rows(spark, root, delay_seconds: int = 3600):
    return history.late_history_rows(T.read_history(spark, root), delay_seconds)


def gmp_rolling_volatility(spark, root):
    return history.gmp_rolling_volatility(T.read_history(spark, root))


def replay_change_log(spark, root):
    return history.replay_change_log(T.read_history(spark, root))


def approx_distinct_names(spark, root):
    return history.approx_distinct_names(T.read_history(spark, root))


def approx_gmp_percentiles(spark, root):
    return history.approx_gmp_percentiles(T.read_history(spark, root))


def history_vix_check(spark, root):
    return market.history_vix_check(T.read_history(spark, root), T.read_bars(spark, root))


def market_bar_gaps(spark, root):
    return market.market_bar_gaps(T.read_bars(spark, root))


# --- enrichment and master -------------------------------------------------------

def enrich_premium_batch(spark, root, as_of=AS_OF):
    b = enrich.enrich_premium_batch(_snapshot(spark, root, as_of), T.read_bars(spark, root),
                                    T.read_history(spark, root), as_of)
    return b.drop("fund_source_type")


def enrichment_summary(spark, root, as_of=AS_OF):
    b = enrich.enrich_premium_batch(_snapshot(spark, root, as_of), T.read_bars(spark, root),
                                    T.read_history(spark, root), as_of)
    return enrich.enrichment_summary(b)


def conform_master(spark, root):
    return master.conform_master(T.read_master(spark, root)).select("seq", "name", "listing_date", "status", "data_stage")


def reduce_duplicate_names(spark, root):
    r = master.reduce_duplicate_names(master.conform_master(T.read_master(spark, root)))
    return r.select("name", "seq", "first_seq", "copies", "status", "issue_price", "gmp", "listing_price", "sub_qib")


def classify_stage(spark, root):
    return master.classify_stage(T.read_master(spark, root)).select(
        "seq", F.col("new_stage").alias("data_stage"), "changed")


def flag_corrupted(spark, root):
    return master.flag_corrupted(T.read_master(spark, root)).select(
        "seq", F.col("final_stage").alias("data_stage"), "flagged")


def fill_defaults(spark, root):
    cols = ["issue_price", "gmp", "listing_price", "ipo_size_cr", "sub_qib", "sub_nii", "sub_retail",
            "nifty_trend_30d", "avg_vix", "current_vix", "gmp_momentum"]
    return master.fill_defaults(T.read_master(spark, root), cols).select("seq", *cols)


def _batch(spark, root, as_of):
    return enrich.enrich_premium_batch(_snapshot(spark, root, as_of), T.read_bars(spark, root),
                                       T.read_history(spark, root), as_of)


def upsert_master(spark, root, as_of=AS_OF):
    prepared = refresh_plan.prepare_master(T.read_master(spark, root))
    return master.upsert_master(prepared, _batch(spark, root, as_of)).select(*refresh_plan.MASTER_OUT)


def capture_changes(spark, root, as_of=AS_OF):
    """Changed rows of one refresh, also written to a fresh shared folder that adds to the stored log."""
    hist = T.read_history(spark, root)
    rows = materialize(master.capture_changes(_batch(spark, root, as_of), hist, as_of).drop("pos"))
    if not rows.isEmpty():
        rows.write.parquet(shared_dir(spark, "logged-changes"))
    return rows


def change_summary(spark, root, as_of=AS_OF):
    return master.change_summary(_batch(spark, root, as_of), T.read_history(spark, root), as_of)


def refresh_master(spark, root, as_of=AS_OF):
    state = shared_dir(spark, "refresh")
    res = refresh_plan.refresh(
        spark, T.read_payloads(spark, root), T.read_bars(spark, root), T.read_master(spark, root),
        T.read_history(spark, root), as_of, state,
    )
    return res["master"].select(*refresh_plan.MASTER_OUT)


# --- model -----------------------------------------------------------------------

def coerce_features(spark, root):
    return model.coerce_features(T.read_master(spark, root)).select("seq", *model.NUMERIC)


def label_listing_gain(spark, root):
    return model.label_listing_gain(T.read_master(spark, root))


def training_set(spark, root):
    return model.training_set(T.read_master(spark, root)).select("seq", "name", "reason", "gain")


def early_stage_estimate(spark, root):
    return model.early_stage_estimate(T.read_master(spark, root))


def guarded_model_price(spark, root):
    m = T.read_master(spark, root).withColumn("model_gain", F.coalesce(F.nanvl("gmp_momentum", F.lit(0.0)), F.lit(0.0)))
    return model.guarded_model_price(m)


def route_predictions(spark, root, as_of=AS_OF):
    m = T.read_master(spark, root).withColumn("model_gain", F.coalesce(F.nanvl("gmp_momentum", F.lit(0.0)), F.lit(0.0)))
    preds = model.route_predictions(m, as_of)
    return forecast_plan.replace_predictions(materialize(preds), shared_dir(spark, "predictions"))


def train_gain_model(spark, root):
    path = shared_dir(spark, "model")
    fitted = model.train_gain_model(T.read_master(spark, root), path)
    if fitted is None:
        return spark.createDataFrame([], "feature string, importance double")
    return model.importances(fitted)


def train_or_reuse_model(spark, root, models=None):
    """Importances of a new model or, with too few training rows, of the last one saved under ``models``."""
    fitted, origin = forecast_plan.fit_or_reuse(spark, T.read_master(spark, root), models or shared_dir(spark, "models"))
    imp = model.importances(fitted) if fitted is not None else spark.createDataFrame([], "feature string, importance double")
    return imp.withColumn("origin", F.lit(origin))


def recent_error_report(spark, root):
    m = T.read_master(spark, root)
    fitted = model.train_gain_model(m)
    if fitted is None:
        return spark.createDataFrame([], "seq bigint, name string, issue_price double, actual_price double, "
                                         "predicted_gain double, predicted_price double, abs_error double, mape double")
    return model.recent_error_report(m, fitted)


def score_upcoming(spark, root):
    m = T.read_master(spark, root)
    fitted = model.train_gain_model(m)
    if fitted is None:
        return spark.createDataFrame([], "seq bigint, name string, gain double")
    return model.score_upcoming(m, fitted)


def holdout_error_report(spark, root):
    return model.holdout_error_report(T.read_master(spark, root))


def rank_feature_importance(spark, root):
    return model.rank_feature_importance(T.read_master(spark, root))


def forecast_listing_prices(spark, root, as_of=AS_OF):
    state = shared_dir(spark, "forecast")
    res = forecast_plan.forecast(spark, T.read_master(spark, root), as_of, state)
    return res["predictions"]


# --- quality -----------------------------------------------------------------------

def status_counts(spark, root):
    return quality.status_counts(T.read_master(spark, root))


def explain_corruption(spark, root):
    return quality.explain_corruption(T.read_master(spark, root))


def audit_zero_values(spark, root):
    return quality.audit_zero_values(T.read_master(spark, root))


def search_raw_records(spark, root, keywords=("Solar", "Green")):
    return quality.search_raw_records(_records(spark, root), list(keywords))


def health_check(spark, root, as_of=AS_OF):
    """The verdict row; corruption reasons and zero values are written beside it in a fresh shared folder."""
    stored, out = T.read_master(spark, root), shared_dir(spark, "health")
    quality.explain_corruption(stored).write.parquet(f"{out}/corruption")
    quality.audit_zero_values(stored).write.parquet(f"{out}/zero_values")
    return quality.health_check(T.read_catalog(spark, root), T.read_payloads(spark, root), stored, as_of)


# --- reports -------------------------------------------------------------------------

def listing_gain_by_sector_year(spark, root):
    return analytics.listing_gain_by_sector_year(T.read_master(spark, root))


def top_subscribed_per_year(spark, root, k: int = 10):
    return analytics.top_subscribed_per_year(T.read_master(spark, root), k)


def price_band_revisions(spark, root):
    return analytics.price_band_revisions(_records(spark, root))


def gmp_listing_lead(spark, root):
    """The premium's lead on each listing; its correlation and mean error are written to a fresh shared folder."""
    lead = materialize(analytics.gmp_listing_lead(T.read_master(spark, root), T.read_history(spark, root)))
    analytics.gmp_lead_summary(lead).write.parquet(shared_dir(spark, "gmp-lead-summary"))
    return lead


def listing_lead_time(spark, root):
    return analytics.listing_lead_time(_records(spark, root))


def feed_match_rate(spark, root):
    pl = T.read_payloads(spark, root)
    return analytics.feed_match_rate(pl, P.feed_records(pl))


def feed_key_drift(spark, root):
    return quality.feed_key_drift(_records(spark, root))


def feed_outages(spark, root):
    """Every outage of every feed; the number of unparsable bodies of each feed is written to a fresh shared folder."""
    outages = materialize(quality.feed_outages(T.read_payloads(spark, root)))
    outages.groupBy("feed").agg(F.sum("unparsable").alias("unparsable")).write.parquet(shared_dir(spark, "unparsable-by-feed"))
    return outages


def feature_drift(spark, root):
    return model.feature_drift(T.read_master(spark, root))


def borrowed_figures(spark, root, as_of=AS_OF):
    """Issues with figures found under another name; how many forecasts that misleads is written to a fresh shared folder."""
    figures = materialize(enrich.borrowed_figures(_snapshot(spark, root, as_of)))
    enrich.misled_forecasts(figures).write.parquet(shared_dir(spark, "misled-forecasts"))
    return figures


def issue_versions(spark, root):
    return history.issue_versions(_records(spark, root))


# --- backfills -------------------------------------------------------------------------

def repair_master(spark, root):
    """The repaired master, written as a new version with the number of filled values beside it."""
    state = shared_dir(spark, "repair")
    repaired = materialize(backfill.repair_master(T.read_master(spark, root), _records(spark, root)))
    backfill.fill_counts(repaired).write.parquet(f"{state}/fill_counts")
    written, _ = refresh_plan.write_master_version(spark, repaired, state)
    return written.select("seq", "name", "issue_price", "ipo_size_cr", "sub_qib", "sub_nii", "sub_retail", "listing_date", "data_stage")


def listing_eve_training_set(spark, root):
    return backfill.listing_eve_training_set(T.read_master(spark, root), T.read_history(spark, root), T.read_bars(spark, root))


def repair_history(spark, root):
    """The repaired change log, written as a new version with the number of repairs beside it."""
    out = shared_dir(spark, "repaired-history")
    repaired = materialize(backfill.repair_history(T.read_history(spark, root), T.read_bars(spark, root)))
    backfill.history_repairs(repaired).write.parquet(f"{out}/repairs")
    repaired.drop("copies", "renamed", "new_trend", "new_vix").write.parquet(f"{out}/history")
    return spark.read.parquet(f"{out}/history")


# --- streaming -------------------------------------------------------------------------

def stream_feed_records(spark, root, max_files_per_trigger: int | None = None):
    """Ingest the landed payloads as a stream into a fresh record table and read it back."""
    from gmpflow.streaming import ingest

    out = shared_dir(spark, "stream-records")
    q = ingest.start_record_ingest(spark, T.table_path(root, "feed_payloads"), out, f"{out}/_checkpoint",
                                   max_files_per_trigger)
    q.awaitTermination()
    return ingest.read_records(spark, out)


def stream_daily_gmp_stats(spark, root, max_files_per_trigger: int | None = None):
    """Stream the change log through the per-name daily statistics and read the result."""
    from gmpflow.streaming import daily_stats

    out = shared_dir(spark, "stream-daily-stats")
    q = daily_stats.start_daily_stats(spark, T.table_path(root, "gmp_history"), out, f"{out}/_checkpoint",
                                      max_files_per_trigger)
    q.awaitTermination()
    return daily_stats.read_daily_stats(spark, out)


def refresh_replay(spark, root):
    """Replay the refresh over every landed poll in time order; the rebuilt master, as written."""
    from gmpflow.plans import replay as replay_plan

    payloads = T.read_payloads(spark, root)
    res = replay_plan.replay(payloads, replay_plan.poll_runs(payloads), T.read_bars(spark, root),
                             T.read_master(spark, root), T.read_history(spark, root))
    state = shared_dir(spark, "replay")
    res["appended"].write.mode("overwrite").parquet(f"{state}/history_appended")
    res["master"].write.mode("overwrite").parquet(f"{state}/master")
    return spark.read.parquet(f"{state}/master").select(*refresh_plan.MASTER_OUT)


def refresh_replay_history(spark, root):
    """The log rows that replaying all polls appends, also written to a fresh shared folder that adds to the stored log."""
    from gmpflow.plans import replay as replay_plan

    payloads, log = T.read_payloads(spark, root), T.read_history(spark, root)
    runs = replay_plan.requested_runs(payloads, T.read_table(spark, root, "feed_polls"))
    appended = replay_plan.replay(payloads, runs, T.read_bars(spark, root), T.read_master(spark, root), log)["appended"]
    rows = materialize(appended.join(runs, appended["date_time"] == runs["run_at"]).select("id", "poll_id", *replay_plan.HISTORY_OUT[1:]))
    rows.select(log.columns).write.parquet(shared_dir(spark, "logged-changes"))
    return rows


def refresh_stream(spark, root, max_files_per_trigger: int | None = None):
    """Run the streaming refresh over the landed payloads until caught up; the final master."""
    from gmpflow.streaming import refresh as stream_refresh

    state = shared_dir(spark, "refresh-stream")
    seed_m, seed_h = T.read_master(spark, root), T.read_history(spark, root)
    q = stream_refresh.start_refresh_stream(spark, T.table_path(root, "feed_payloads"), state,
                                            T.read_bars(spark, root), seed_m, seed_h, max_files_per_trigger)
    q.awaitTermination()
    return stream_refresh.read_state(spark, state, seed_m, seed_h)["master"].select(*refresh_plan.MASTER_OUT)
