"""Read-only jobs over a folder of landed tables, one function per report.

Each job takes a ``SparkSession`` and the folder holding ``<table>.parquet`` inputs
(``match_history``, ``match_stage``, ``feed_requests``, ``feed_responses``,
``alert_outbox``) and returns a lazy DataFrame. Parameters that a job needs are
derived from the data when not given: the run is the most recent run id, and the club
is the home team with the most stored matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchledger.operators import alerts as alert_ops
from matchledger.operators import keys as key_ops
from matchledger.operators import selection
from matchledger.plans import feed_reports as feed
from matchledger.plans import history_reports as hist
from matchledger.plans import versions
from matchledger.schema import HISTORY_NAMES, KEY
from matchledger.sources import responses as resp_src
from matchledger.sources.tables import read_table


class Tables:
    """Lazy handles on the landed tables of one folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark, self.base = spark, base

    def __getattr__(self, name: str) -> DataFrame:
        return read_table(self.spark, self.base, name)


def _batch(t: Tables, run_id: str | None = None):
    run_id = run_id or feed.latest_run_id(t.feed_requests)
    return run_id, feed.run_batch(t.feed_requests, t.feed_responses, run_id)


def _club(t: Tables, teams: list[str] | None) -> list[str]:
    if teams is not None:
        return teams
    team = selection.most_frequent_home_team(t.match_history)
    return [] if team is None else [team]


# -------------------------------------------------------------- one run's batch


def new_scored_matches(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Which matches of a run are new, and did the home side win (writes nothing)."""
    t = Tables(spark, base)
    _, batch = _batch(t, run_id)
    return key_ops.anti_join_new(batch, t.match_history).select(
        "idevent", "dateevent", "idhometeam", "inthomescore", "intawayscore", "result", "strvideo"
    )


def anti_join_new(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """A run's records whose key is not stored yet, repeats kept."""
    t = Tables(spark, base)
    _, batch = _batch(t, run_id)
    return key_ops.anti_join_new(batch, t.match_history).select("response_id", "pos", *HISTORY_NAMES)


def left_join_indicator(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Every record of a run marked 'both' (stored) or 'left_only' (new)."""
    t = Tables(spark, base)
    _, batch = _batch(t, run_id)
    return key_ops.mark_stored(batch, t.match_history).select("response_id", "pos", KEY, "result", "merge")


def keep_unmatched(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """The 'left_only' records of a run, without the marker."""
    t = Tables(spark, base)
    _, batch = _batch(t, run_id)
    marked = key_ops.mark_stored(batch.select("response_id", "pos", KEY, "result"), t.match_history)
    return key_ops.keep_unmatched(marked)


def filter_losses(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Lost matches of a run's whole batch, stored or new, repeats kept."""
    t = Tables(spark, base)
    _, batch = _batch(t, run_id)
    return selection.filter_losses(batch).select("response_id", "pos", *HISTORY_NAMES)


def any_losses(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """Whether a run's batch holds a home loss, and how many loss rows."""
    t = Tables(spark, base)
    run_id, batch = _batch(t, run_id)
    return alert_ops.any_losses(batch, run_id)


def alerts_batch_scope(spark: SparkSession, base: str, run_id: str | None = None) -> DataFrame:
    """The original alerting: one alert per lost match seen in the run."""
    t = Tables(spark, base)
    run_id, batch = _batch(t, run_id)
    return alert_ops.batch_scope_alerts(batch, run_id)


def new_loss_alerts(spark: SparkSession, base: str, run_id: str | None = None,
                    teams: list[str] | None = None) -> DataFrame:
    """Alerts for the club's lost matches in a run that were never alerted (writes nothing)."""
    t = Tables(spark, base)
    run_id, batch = _batch(t, run_id)
    return alert_ops.new_alerts(batch, t.alert_outbox, run_id, _club(t, teams))


# -------------------------------------------------------------- responses


def parse_responses(spark: SparkSession, base: str) -> DataFrame:
    """Every record of every usable response, fields as text."""
    return resp_src.parse_responses(Tables(spark, base).feed_responses)


def record_fields_long(spark: SparkSession, base: str) -> DataFrame:
    """One row per record and field name."""
    return resp_src.record_fields_long(Tables(spark, base).feed_responses)


def response_errors(spark: SparkSession, base: str) -> DataFrame:
    """Responses that cannot deliver records, with reason and message."""
    return resp_src.response_errors(Tables(spark, base).feed_responses)


def conform_feed_records(spark: SparkSession, base: str) -> DataFrame:
    """Every record typed as a history row, with its refusal reason (null if accepted)."""
    return feed.conformed(Tables(spark, base).feed_responses)


def reject_quarantine(spark: SparkSession, base: str) -> DataFrame:
    """Every refused record with reason and raw JSON."""
    return feed.reject_quarantine(Tables(spark, base).feed_responses)


def with_result(spark: SparkSession, base: str) -> DataFrame:
    """Every record's scores and the home side's outcome."""
    return feed.with_result(Tables(spark, base).feed_responses)


def response_gate(spark: SparkSession, base: str, strict: bool = False) -> DataFrame:
    """Each response accepted or rejected by status; strict mode fails on any rejection."""
    return feed.response_gate(Tables(spark, base).feed_responses, strict)


def build_url(spark: SparkSession, base: str) -> DataFrame:
    """The feed address of every planned request."""
    return feed.build_urls(Tables(spark, base).feed_requests)


def render_error(spark: SparkSession, base: str) -> DataFrame:
    """The failure text of every non-200 response."""
    return feed.render_errors(Tables(spark, base).feed_responses)


def run_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per-run counts of requests, responses, failures, records and new matches."""
    t = Tables(spark, base)
    return feed.run_summary(t.feed_requests, t.feed_responses, t.match_history)


def retry_stats(spark: SparkSession, base: str) -> DataFrame:
    """Per-run fetch reliability."""
    t = Tables(spark, base)
    return feed.retry_stats(t.feed_requests, t.feed_responses)


def late_landings(spark: SparkSession, base: str) -> DataFrame:
    """Responses that landed more than a day after their run."""
    t = Tables(spark, base)
    return feed.late_landings(t.feed_requests, t.feed_responses)


def schema_variants_by_run(spark: SparkSession, base: str) -> DataFrame:
    """Per-run feed schema drift counters."""
    t = Tables(spark, base)
    return feed.schema_variants_by_run(t.feed_requests, t.feed_responses)


def unknown_fields_report(spark: SparkSession, base: str) -> DataFrame:
    """Fields that arrive in records but have no history column."""
    return feed.unknown_fields_report(Tables(spark, base).feed_responses)


def score_corrections(spark: SparkSession, base: str) -> DataFrame:
    """Matches whose score changed between polls."""
    return feed.score_corrections(Tables(spark, base).feed_responses)


def late_arrivals(spark: SparkSession, base: str) -> DataFrame:
    """Matches seen in the feed but missing from the history."""
    t = Tables(spark, base)
    return feed.late_arrivals(t.feed_responses, t.match_history)


def upcoming_fixtures(spark: SparkSession, base: str) -> DataFrame:
    """Announced fixtures not yet played as of their latest poll."""
    return feed.upcoming_fixtures(Tables(spark, base).feed_responses)


def video_link_updates(spark: SparkSession, base: str) -> DataFrame:
    """Stored matches without a link that a later poll published."""
    t = Tables(spark, base)
    return feed.video_link_updates(t.feed_responses, t.match_history)


def feed_vs_history_drift(spark: SparkSession, base: str) -> DataFrame:
    """Stored matches whose latest feed version differs."""
    t = Tables(spark, base)
    return feed.feed_vs_history_drift(t.feed_responses, t.match_history)


def approx_distinct_matches_per_run(spark: SparkSession, base: str) -> DataFrame:
    """Sketch-based distinct match count per run."""
    t = Tables(spark, base)
    return feed.approx_distinct_matches_per_run(t.feed_requests, t.feed_responses)


def approx_busiest_teams(spark: SparkSession, base: str) -> DataFrame:
    """Teams holding at least about 5% of all requests."""
    return feed.approx_busiest_teams(Tables(spark, base).feed_requests)


# -------------------------------------------------------------- history


def key_scan(spark: SparkSession, base: str) -> DataFrame:
    """Every stored event id."""
    return key_ops.key_scan(Tables(spark, base).match_history)


def classify_outcome(spark: SparkSession, base: str) -> DataFrame:
    """Every stored row's outcome from integer scores."""
    return hist.classify_outcome(Tables(spark, base).match_history)


def classify_outcome_raw(spark: SparkSession, base: str) -> DataFrame:
    """Every stored row's outcome by the original text rule."""
    return hist.classify_outcome_raw(Tables(spark, base).match_history)


def video_links(spark: SparkSession, base: str) -> DataFrame:
    """Every stored row's highlights link."""
    return selection.video_links(Tables(spark, base).match_history)


def filter_home_team(spark: SparkSession, base: str, teams: list[str] | None = None) -> DataFrame:
    """The club's stored home matches."""
    t = Tables(spark, base)
    return selection.filter_home_team(t.match_history, _club(t, teams)).select(*HISTORY_NAMES)


def latest_n_per_team(spark: SparkSession, base: str, n: int = 5) -> DataFrame:
    """Each home team's n latest stored matches."""
    h = Tables(spark, base).match_history
    return selection.latest_n_per_team(key_ops.dedupe_history(h, selection.LATEST_COLUMNS), n)


def dedupe_history(spark: SparkSession, base: str) -> DataFrame:
    """One row per stored match (writes nothing; see the load jobs for the rewrite)."""
    return key_ops.dedupe_history(Tables(spark, base).match_history)


def relabel_history(spark: SparkSession, base: str) -> DataFrame:
    """One row per match with the outcome recomputed (writes nothing)."""
    return hist.relabel_history(Tables(spark, base).match_history)


def stored_label_drift(spark: SparkSession, base: str) -> DataFrame:
    """Stored outcomes that disagree with the integer scores."""
    return hist.stored_label_drift(Tables(spark, base).match_history)


def postponed_matches(spark: SparkSession, base: str) -> DataFrame:
    """Postponed or unplayed stored matches."""
    return hist.postponed_matches(Tables(spark, base).match_history)


def home_record_by_season(spark: SparkSession, base: str) -> DataFrame:
    """Each team's home record per season."""
    return hist.home_record_by_season(Tables(spark, base).match_history)


def scoreline_frequency(spark: SparkSession, base: str) -> DataFrame:
    """Scoreline counts and shares per league."""
    return hist.scoreline_frequency(Tables(spark, base).match_history)


def head_to_head(spark: SparkSession, base: str) -> DataFrame:
    """All-time record of every pair of teams."""
    return hist.head_to_head(Tables(spark, base).match_history)


def recent_form(spark: SparkSession, base: str) -> DataFrame:
    """Each home team's last five outcomes."""
    return hist.recent_form(Tables(spark, base).match_history)


def home_loss_streaks(spark: SparkSession, base: str) -> DataFrame:
    """Each team's longest home losing run."""
    return hist.home_loss_streaks(Tables(spark, base).match_history)


def home_loss_streaks_by_season(spark: SparkSession, base: str) -> DataFrame:
    """Each team's longest home losing run within each season."""
    return hist.home_loss_streaks_by_season(Tables(spark, base).match_history)


def attendance_by_venue_season(spark: SparkSession, base: str) -> DataFrame:
    """Crowd sizes per venue and season."""
    return hist.attendance_by_venue_season(Tables(spark, base).match_history)


def conflicting_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Event ids stored more than once and how their versions differ."""
    return hist.conflicting_duplicates(Tables(spark, base).match_history)


def team_name_variants(spark: SparkSession, base: str) -> DataFrame:
    """Spellings of each home team's name."""
    return hist.team_name_variants(Tables(spark, base).match_history)


def monthly_goal_trends(spark: SparkSession, base: str) -> DataFrame:
    """Goals and outcome shares per league and month."""
    return hist.monthly_goal_trends(Tables(spark, base).match_history)


def season_standings(spark: SparkSession, base: str) -> DataFrame:
    """League tables per season."""
    return hist.season_standings(Tables(spark, base).match_history)


def approx_spectator_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Attendance percentiles per league."""
    return hist.approx_spectator_quantiles(Tables(spark, base).match_history)


def render_alert(spark: SparkSession, base: str) -> DataFrame:
    """Alert text for every stored lost match."""
    return hist.render_alert(Tables(spark, base).match_history)


def missing_alerts(spark: SparkSession, base: str, lookback_days: int = 28) -> DataFrame:
    """Stored losses since alerting began (first run minus the lookback) without an alert."""
    t = Tables(spark, base)
    first = t.feed_requests.agg(F.min("run_id")).first()[0]
    start = spark.range(1).select(
        F.date_sub(F.to_date(F.regexp_extract(F.lit(first), r"__([0-9]{4}-[0-9]{2}-[0-9]{2})", 1)),
                   lookback_days)
    ).first()[0]
    return hist.missing_alerts(t.match_history, t.alert_outbox, start)


def repeated_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Matches alerted in more than one run."""
    return alert_ops.repeated_alerts(Tables(spark, base).alert_outbox)


def outbox_dedupe(spark: SparkSession, base: str) -> DataFrame:
    """The outbox reduced to each match's first alert (writes nothing)."""
    return alert_ops.dedupe_outbox(Tables(spark, base).alert_outbox)


def stage_already_stored(spark: SparkSession, base: str) -> DataFrame:
    """Staged matches of the stopped load that already reached the history."""
    t = Tables(spark, base)
    return hist.stage_already_stored(t.match_stage, t.match_history)


def resume_rows(spark: SparkSession, base: str) -> DataFrame:
    """Staged rows of the stopped load still missing from the history (writes nothing)."""
    t = Tables(spark, base)
    return hist.resume_rows(t.match_stage, t.match_history)


def history_backfill_rows(spark: SparkSession, base: str) -> DataFrame:
    """Matches seen in the feed but never stored (writes nothing)."""
    t = Tables(spark, base)
    return feed.backfill_rows(t.feed_responses, t.match_history)


def title_race(spark: SparkSession, base: str) -> DataFrame:
    """Who led each league after every match day."""
    return hist.title_race(Tables(spark, base).match_history)


def matches_under_two_ids(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of stored matches that look like one match under two ids."""
    return hist.matches_under_two_ids(Tables(spark, base).match_history)


def alert_delivery_status(spark: SparkSession, base: str) -> DataFrame:
    """Whether a receipt confirms each alert's delivery."""
    t = Tables(spark, base)
    return hist.alert_delivery_status(t.alert_outbox, t.alert_receipts)


# -------------------------------------------------------------- the feed over time


def match_version_timeline(spark: SparkSession, base: str) -> DataFrame:
    """Every version of a match the feed has shown, with its period of validity."""
    return versions.match_version_timeline(Tables(spark, base).feed_responses)


def request_plan_by_run(spark: SparkSession, base: str, teams: list[str] | None = None) -> DataFrame:
    """The teams each run should ask the feed for, known at the run's time."""
    t = Tables(spark, base)
    return versions.request_plan_by_run(t.feed_requests, t.feed_responses, _club(t, teams))


def poll_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Successive polls of a team that share no match."""
    return versions.poll_gaps(Tables(spark, base).feed_responses)


def new_versions_by_response(spark: SparkSession, base: str) -> DataFrame:
    """Which landed responses first show a version of a match (writes nothing)."""
    return versions.new_versions_by_response(Tables(spark, base).feed_responses)


def feed_field_types(spark: SparkSession, base: str) -> DataFrame:
    """The column type each feed field needs."""
    return feed.feed_field_types(Tables(spark, base).feed_responses)


def latest_history(spark: SparkSession, base: str) -> DataFrame:
    """The history with every match in its latest version (writes nothing)."""
    t = Tables(spark, base)
    return feed.latest_history(t.feed_responses, t.match_history)
