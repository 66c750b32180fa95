"""Every read-only report against its reference SQL in DuckDB, on two table sets.

``odd`` holds nulls, repeated rows and repeated keys; ``sf0.01`` is a regular scale.
"""

from __future__ import annotations

import pytest
from compare import data_dir, diff, duck, rows_of_duck, rows_of_spark

from matchledger.plans import feed_sql as FS
from matchledger.plans import history_sql as HS
from matchledger.plans import jobs

CASES = {
    "classify_outcome": HS.CLASSIFY_OUTCOME_SQL,
    "classify_outcome_raw": HS.CLASSIFY_OUTCOME_LITERAL_SQL,
    "video_links": HS.VIDEO_LINKS_SQL,
    "key_scan": HS.KEY_SCAN_SQL,
    "filter_home_team": HS.HOME_TEAM_MATCHES_SQL,
    "latest_n_per_team": HS.LATEST_FIVE_PER_TEAM_SQL,
    "home_record_by_season": HS.HOME_RECORD_BY_SEASON_SQL,
    "scoreline_frequency": HS.SCORELINE_FREQUENCY_SQL,
    "head_to_head": HS.HEAD_TO_HEAD_SQL,
    "postponed_matches": HS.POSTPONED_MATCHES_SQL,
    "stored_label_drift": HS.STORED_LABEL_DRIFT_SQL,
    "relabel_history": HS.RELABELLED_HISTORY_SQL,
    "recent_form": HS.RECENT_FORM_SQL,
    "home_loss_streaks": HS.HOME_LOSS_STREAKS_SQL,
    "home_loss_streaks_by_season": HS.HOME_LOSS_STREAKS_BY_SEASON_SQL,
    "attendance_by_venue_season": HS.ATTENDANCE_BY_VENUE_SEASON_SQL,
    "conflicting_duplicates": HS.CONFLICTING_DUPLICATES_SQL,
    "team_name_variants": HS.TEAM_NAME_VARIANTS_SQL,
    "monthly_goal_trends": HS.MONTHLY_GOAL_TRENDS_SQL,
    "season_standings": HS.SEASON_STANDINGS_SQL,
    "missing_alerts": HS.MISSING_ALERTS_SQL,
    "repeated_alerts": HS.REPEATED_ALERTS_SQL,
    "outbox_dedupe": HS.FIRST_ALERT_PER_MATCH_SQL,
    "stage_already_stored": HS.STAGE_ALREADY_STORED_SQL,
    "resume_rows": HS.STAGED_ROWS_TO_RESUME_SQL,
    "dedupe_history": HS.ONE_ROW_PER_MATCH_SQL,
    "parse_responses": FS.PARSED_RESPONSES_SQL,
    "conform_feed_records": FS.CONFORMED_FEED_RECORDS_SQL,
    "new_scored_matches": FS.NEW_SCORED_MATCHES_SQL,
    "anti_join_new": FS.NEW_BATCH_RECORDS_SQL,
    "left_join_indicator": FS.BATCH_STORED_MARKER_SQL,
    "keep_unmatched": FS.UNMATCHED_BATCH_RECORDS_SQL,
    "filter_losses": FS.BATCH_LOSSES_SQL,
    "any_losses": FS.BATCH_LOSS_COUNT_SQL,
    "with_result": FS.RECORD_OUTCOMES_SQL,
    "history_backfill_rows": FS.BACKFILL_ROWS_SQL,
    "response_errors": FS.RESPONSE_ERRORS_SQL,
    "render_error": FS.RENDERED_ERRORS_SQL,
    "response_gate": FS.RESPONSE_ACCEPTANCE_SQL,
    "retry_stats": FS.RETRY_STATS_SQL,
    "late_landings": FS.LATE_LANDINGS_SQL,
    "build_url": FS.FEED_URLS_SQL,
    "unknown_fields_report": FS.UNKNOWN_FIELDS_SQL,
    "score_corrections": FS.SCORE_CORRECTIONS_SQL,
    "late_arrivals": FS.LATE_ARRIVALS_SQL,
    "upcoming_fixtures": FS.UPCOMING_FIXTURES_SQL,
    "video_link_updates": FS.VIDEO_LINK_UPDATES_SQL,
    "feed_vs_history_drift": FS.FEED_HISTORY_DRIFT_SQL,
    "run_summary": FS.RUN_SUMMARY_SQL,
    "approx_distinct_matches_per_run": FS.DISTINCT_MATCHES_PER_RUN_SQL,
    "schema_variants_by_run": FS.SCHEMA_VARIANTS_SQL,
    "match_version_timeline": FS.MATCH_VERSIONS_SQL,
    "request_plan_by_run": FS.REQUEST_PLAN_SQL,
    "new_versions_by_response": FS.NEW_VERSIONS_BY_RESPONSE_SQL,
    "poll_gaps": FS.POLL_GAPS_SQL,
    "latest_history": FS.LATEST_HISTORY_SQL,
    "feed_field_types": FS.FEED_FIELD_TYPES_SQL,
    "title_race": HS.TITLE_RACE_SQL,
    "matches_under_two_ids": HS.MATCHES_UNDER_TWO_IDS_SQL,
    "alert_delivery_status": HS.ALERT_DELIVERY_SQL,
}

_CONNECTIONS = {}


def _duck(name):
    if name not in _CONNECTIONS:
        _CONNECTIONS[name] = duck(data_dir(name))
    return _CONNECTIONS[name]


@pytest.mark.parametrize("tables", ["odd", "sf0.01"])
@pytest.mark.parametrize("query", sorted(CASES))
def test_report_matches_reference_sql(spark, tables, query):
    got = rows_of_spark(getattr(jobs, query)(spark, data_dir(tables)))
    want = rows_of_duck(_duck(tables), CASES[query])
    assert not diff(got, want), diff(got, want)


def test_literal_rule_reproduces_stored_labels(spark):
    from pyspark.sql import functions as F

    from matchledger.functions import outcome_literal

    h = spark.read.parquet(f"{data_dir('sf0.01')}/match_history.parquet")
    assert h.where(~outcome_literal("inthomescore", "intawayscore").eqNullSafe(F.col("result"))).count() == 0


def test_busiest_teams_bounds(spark):
    from pyspark.sql import functions as F

    req = spark.read.parquet(f"{data_dir('sf0.01')}/feed_requests.parquet")
    total = req.count()
    exact = {r[0]: r[1] for r in req.groupBy(F.trim("team_id")).count().collect()}
    got = {r.team_id: r.est_requests for r in jobs.approx_busiest_teams(spark, data_dir("sf0.01")).collect()}
    assert all(t in got for t, n in exact.items() if n >= 0.05 * total)
    assert all(exact[t] >= 0.04 * total and abs(n - exact[t]) <= 0.01 * total for t, n in got.items())


def test_spectator_quantiles_within_rank_error(spark):
    import numpy as np

    h = spark.read.parquet(f"{data_dir('sf0.01')}/match_history.parquet").toPandas()
    got = jobs.approx_spectator_quantiles(spark, data_dir("sf0.01")).toPandas()
    for _, row in got.iterrows():
        vals = np.sort(h.loc[(h.idleague == row.idleague) & h.intspectators.notna(), "intspectators"].to_numpy())
        assert len(vals) == row.n
        for q, col in ((0.25, "p25"), (0.5, "p50"), (0.75, "p75"), (0.9, "p90"), (0.99, "p99")):
            lo, hi = np.searchsorted(vals, row[col], "left"), np.searchsorted(vals, row[col], "right")
            assert lo - 0.01 * len(vals) <= q * len(vals) <= hi + 0.01 * len(vals)


def test_built_urls_equal_landed_urls(spark):
    from pyspark.sql import functions as F

    base = data_dir("sf0.01")
    landed = spark.read.parquet(f"{base}/feed_responses.parquet").select("request_id", F.col("url").alias("landed"))
    joined = jobs.build_url(spark, base).join(landed, "request_id")
    assert joined.count() > 0 and joined.where(F.col("url") != F.col("landed")).count() == 0
