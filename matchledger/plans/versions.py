"""What the feed said about a match over time: versions, known fixtures, gaps and thinning.

An observation is one record of a match in one landed response. A match's observations are
ordered by ``fetched_at``, ``response_id`` and ``pos``, so responses that land late take their
place by the time they were fetched.

Comparing each row with the one before it needs all rows of a key in order. To keep a key with
very many rows out of a single task, rows are first compared within each month. What is left
to compare over the whole key are rows that start a series or stand at the edge of a month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchledger.functions.scores import date_from_text, is_blank
from matchledger.operators.conform import accepted_values
from matchledger.plans.feed_reports import FIXTURE_FIELDS, scheduled_time, unplayed, utc_date
from matchledger.schema import FEED_FIELDS, KEY
from matchledger.sources.responses import field_values, parse_responses, record_maps

ORDER = ["fetched_at", "response_id", "pos"]
#: The fields whose change makes a new version of a match.
VERSION_FIELDS = ["dateevent", "inthomescore", "intawayscore", "strvideo", "strstatus"]


def _month(ts: str) -> Column:
    return F.floor(F.unix_seconds(F.col(ts)) / (30 * 86400))


def _differs(value: Column, window) -> Column:
    """True where ``value`` is not that of the row before, or no row is before it."""
    return F.lag(F.lit(1)).over(window).isNull() | ~value.eqNullSafe(F.lag(value).over(window))


def series_starts(rows: DataFrame, key: str, values: list[str], order: list[str]) -> DataFrame:
    """The first row of every unbroken series of rows of a ``key`` that agree in ``values``.

    Values compare exactly; null equals only null. ``order`` starts with a timestamp.
    """
    value = F.struct(*values)
    monthly = Window.partitionBy(key, "_month").orderBy(*order)
    whole = Window.partitionBy(key).orderBy(*order)
    first = rows.withColumn("_month", _month(order[0])).withColumn("_new", _differs(value, monthly)).where("_new")
    return first.withColumn("_new", _differs(value, whole)).where("_new").drop("_new", "_month")


def all_observations(responses: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Every record with an event id, played or not, with its trimmed id and ``fetched_at``."""
    records = parse_responses(responses, ("fetched_at",), fields or FEED_FIELDS)
    return records.where(~is_blank(KEY)).withColumn(KEY, F.trim(KEY))


def match_version_timeline(responses: DataFrame) -> DataFrame:
    """Every version of a match that the feed has shown, with its period of validity.

    A version lasts from its first observation (``valid_from``) until the first one of the next
    version (``valid_to``, null for the latest). A return to earlier values is a new version.
    """
    starts = series_starts(all_observations(responses, [KEY, *VERSION_FIELDS]), KEY, VERSION_FIELDS, ORDER)
    w = Window.partitionBy(KEY).orderBy(*ORDER)
    return starts.select(
        KEY, F.row_number().over(w).alias("version"), *VERSION_FIELDS,
        F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(w).alias("valid_to"),
    )


def known_fixtures(responses: DataFrame) -> DataFrame:
    """Periods in which the feed's latest word on a match was that it is yet to be played.

    Columns: ``idevent``, ``day`` (its date then), ``home``, ``away``, ``valid_from``, ``valid_to``.
    """
    fields = ["day", "home", "away", "open"]
    seen = all_observations(responses, FIXTURE_FIELDS).select(
        KEY, *ORDER, date_from_text("dateevent").alias("day"), F.trim("idhometeam").alias("home"),
        F.trim("idawayteam").alias("away"), unplayed().alias("open"))
    w = Window.partitionBy(KEY).orderBy(*ORDER)
    periods = series_starts(seen, KEY, fields, ORDER).withColumn("valid_to", F.lead("fetched_at").over(w))
    return periods.where("open").select(KEY, "day", "home", "away", F.col("fetched_at").alias("valid_from"), "valid_to")


def request_plan_by_run(requests: DataFrame, responses: DataFrame, teams: list[str], days: int = 7) -> DataFrame:
    """The teams each run should ask the feed for: ``teams``, and those with a fixture soon.

    A run knows the responses fetched before its scheduled time. Fixtures count if they are
    dated within ``days`` days from the run's date. A fixture meets the runs of those days by
    an equality join on the date; the run's time then picks the version it knew.
    """
    runs = requests.select("run_id").distinct().withColumn("at", scheduled_time(F.col("run_id")))
    runs = runs.withColumn("run_day", utc_date(F.col("at")))
    fixtures = known_fixtures(responses).where(F.col("day").isNotNull()).withColumn(
        "run_day", F.explode(F.transform(F.sequence(F.lit(0), F.lit(days - 1)), lambda n: F.date_sub("day", n))))
    known = (F.col("valid_from") < F.col("at")) & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("at")))
    sides = fixtures.join(runs, "run_day").where(known).select(
        "run_id", F.explode(F.array_distinct(F.array("home", "away"))).alias("team_id"),
        F.lit(False).alias("followed"), F.lit(1).alias("n"))
    asked = runs.select("run_id", F.explode(F.lit(sorted({t.strip() for t in teams})).cast("array<string>")).alias("team_id"),
                        F.lit(True).alias("followed"), F.lit(0).alias("n"))
    return sides.union(asked).where(~is_blank("team_id")).groupBy("run_id", "team_id").agg(
        F.bool_or("followed").alias("followed"), F.sum("n").cast("bigint").alias("fixtures"))


def new_versions_by_response(responses: DataFrame) -> DataFrame:
    """Per response: its records of matches, how many show something new, and ``kept``.

    A record is new if any of its feed fields differs from the match's record before it. Only
    responses with one are needed to tell a match's past. Records travel as a 256-bit digest of
    their fields, not with the fields themselves.
    """
    digest = F.sha2(F.to_json(F.struct(*[f for f in FEED_FIELDS if f != KEY]), {"ignoreNullFields": "false"}), 256)
    seen = all_observations(responses).select(KEY, *ORDER, digest.alias("digest"))
    new = series_starts(seen, KEY, ["digest"], ORDER).groupBy("response_id").agg(F.count("*").alias("new_records"))
    maps = F.when(F.col("status") == 200, record_maps("body"))
    count = F.size(F.filter(field_values(maps, (KEY,)), lambda v: ~is_blank(v[KEY])))
    out = responses.select("response_id", F.coalesce(count, F.lit(0)).cast("bigint").alias("records"))
    new_records = F.coalesce("new_records", F.lit(0)).cast("bigint")
    return out.join(new, "response_id", "left").select(
        "response_id", "records", new_records.alias("new_records"), (new_records > 0).alias("kept"))


def poll_gaps(responses: DataFrame) -> DataFrame:
    """Polls of a team that share no match with its poll before, so that matches may be missing.

    Polls are responses with an accepted record. ``last_before`` is the latest date in the
    earlier poll, ``first_after`` the earliest in the later one.
    """
    found = responses.where("status = 200").select(
        F.trim("team_id").alias("team_id"), "fetched_at", "response_id", F.explode(F.array(F.transform(
            accepted_values(record_maps("body")),
            lambda v: F.struct(F.trim(v[KEY]).alias("id"), date_from_text(v["dateevent"]).alias("day"))))).alias("r"))
    polls = found.where(F.size("r") > 0).select(
        "team_id", "fetched_at", "response_id", F.array_distinct("r.id").alias("ids"),
        F.array_min("r.day").alias("first"), F.array_max("r.day").alias("last"), _month("fetched_at").alias("month"))
    order = ["fetched_at", "response_id"]
    before = F.struct("response_id", "ids", "last")
    monthly, whole = Window.partitionBy("team_id", "month").orderBy(*order), Window.partitionBy("team_id").orderBy(*order)
    apart = F.col("before").isNotNull() & ~F.arrays_overlap("ids", "before.ids")
    within = polls.withColumn("before", F.lag(before).over(monthly)).withColumn("gap", apart)
    edges = within.withColumn("ends", F.lead("response_id").over(monthly).isNull()).where("gap OR ends OR before IS NULL")
    # A month's first poll follows the last one of an earlier month, which is the row before it here.
    joined = edges.withColumn("before", F.coalesce("before", F.lag(before).over(whole))).where(apart)
    return joined.select("team_id", "response_id", F.col("before.response_id").alias("previous_id"),
                         F.col("before.last").alias("last_before"), F.col("first").alias("first_after"))
