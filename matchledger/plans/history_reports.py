"""Reports over the stored match history.

Most reports first reduce the history to one row per event id (the least row by the
other columns, see ``operators.keys``), because earlier loads stored some matches twice.
Scores are read as integers: the home score is stored as text and is trimmed first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchledger.functions.scores import outcome_from_text, outcome_literal
from matchledger.functions.text import DEFAULT_ALERT_LEAD, DEFAULT_ALERT_SUBJECT
from matchledger.operators.alerts import render_alerts
from matchledger.operators.keys import dedupe_history, least_row_per_key
from matchledger.operators.selection import scored
from matchledger.schema import HISTORY_NAMES, KEY


def classify_outcome(history: DataFrame) -> DataFrame:
    """Every stored row with its outcome from the integer scores (stored label ignored)."""
    return history.select(
        "idevent", "inthomescore", "intawayscore",
        outcome_from_text("inthomescore", "intawayscore").alias("result_int"),
    )


def classify_outcome_raw(history: DataFrame) -> DataFrame:
    """Every stored row with the original text-comparison outcome."""
    return history.select(
        "idevent", "inthomescore", "intawayscore",
        outcome_literal("inthomescore", "intawayscore").alias("result_raw"),
    )


def relabel_history(history: DataFrame) -> DataFrame:
    """One row per match with ``result`` recomputed from integer scores (null if unplayed)."""
    one = dedupe_history(history)
    return one.withColumn("result", outcome_from_text("inthomescore", "intawayscore")).select(*HISTORY_NAMES)


def stored_label_drift(history: DataFrame) -> DataFrame:
    """Matches whose stored outcome is not the one the integer scores give."""
    one = dedupe_history(history)
    expected = outcome_from_text("inthomescore", "intawayscore")
    return (
        one.select("idevent", "inthomescore", "intawayscore", F.col("result").alias("stored"),
                   expected.alias("expected"))
        .where(F.col("expected").isNull() | ~F.col("expected").eqNullSafe(F.col("stored")))
    )


def postponed_matches(history: DataFrame) -> DataFrame:
    """Matches postponed or never played (the old rule stored them as ties)."""
    one = dedupe_history(history)
    h = F.col("inthomescore")
    cond = (
        (F.lower(F.trim("strpostponed")) == "yes")
        | (F.lower(F.trim("strstatus")) == "postponed")
        | h.isNull()
        | (F.trim(h) == "")
    )
    return one.where(cond).select(
        "idevent", "dateevent", "idhometeam", "strstatus", "strpostponed",
        F.col("result").alias("stored_result"),
    )


def home_record_by_season(history: DataFrame) -> DataFrame:
    """Each team's home record per season: played, wins, losses, ties, goals for and against."""
    s = scored(dedupe_history(history))
    return s.groupBy(F.trim("idhometeam").alias("idhometeam"), "strseason").agg(
        F.count("*").alias("played"),
        F.count_if(F.col("_outcome") == "W").cast("bigint").alias("wins"),
        F.count_if(F.col("_outcome") == "L").cast("bigint").alias("losses"),
        F.count_if(F.col("_outcome") == "T").cast("bigint").alias("ties"),
        F.sum("_hs").cast("bigint").alias("goals_for"),
        F.sum("_as").cast("bigint").alias("goals_against"),
    )


def scoreline_frequency(history: DataFrame) -> DataFrame:
    """How often each final scoreline occurs per league, and its share of the league."""
    s = scored(dedupe_history(history))
    counts = s.groupBy("idleague", F.col("_hs").alias("home"), F.col("_as").alias("away")).agg(
        F.count("*").alias("matches")
    )
    league = Window.partitionBy("idleague")
    return counts.withColumn(
        "share", F.col("matches").cast("double") / F.sum("matches").over(league)
    )


def head_to_head(history: DataFrame) -> DataFrame:
    """All-time record of every pair of teams that met, whoever was at home."""
    s = scored(dedupe_history(history))
    s = s.withColumn("_h", F.trim("idhometeam")).withColumn("_a", F.trim("idawayteam")).where(
        F.col("_h") != F.col("_a")
    )
    a_home = F.col("_h") <= F.col("_a")
    a_goals = F.when(a_home, F.col("_hs")).otherwise(F.col("_as"))
    b_goals = F.when(a_home, F.col("_as")).otherwise(F.col("_hs"))
    pairs = s.select(
        F.least("_h", "_a").alias("team_a"), F.greatest("_h", "_a").alias("team_b"),
        a_goals.alias("_ag"), b_goals.alias("_bg"),
    )
    return pairs.groupBy("team_a", "team_b").agg(
        F.count("*").alias("matches"),
        F.count_if(F.col("_ag") > F.col("_bg")).cast("bigint").alias("a_wins"),
        F.count_if(F.col("_ag") < F.col("_bg")).cast("bigint").alias("b_wins"),
        F.count_if(F.col("_ag") == F.col("_bg")).cast("bigint").alias("draws"),
        F.sum("_ag").cast("bigint").alias("a_goals"),
        F.sum("_bg").cast("bigint").alias("b_goals"),
    )


def recent_form(history: DataFrame, n: int = 5) -> DataFrame:
    """Each home team's outcomes over its last ``n`` scored home matches, newest first."""
    s = scored(dedupe_history(history)).withColumn("_team", F.trim("idhometeam"))
    w = Window.partitionBy("_team").orderBy(F.col("dateevent").desc_nulls_last(), F.col("idevent").desc())
    top = s.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") <= n)
    return top.groupBy(F.col("_team").alias("idhometeam")).agg(
        F.array_join(
            F.transform(F.array_sort(F.collect_list(F.struct("_rn", "_outcome"))), lambda x: x["_outcome"]),
            "",
        ).alias("form"),
        F.min_by("dateevent", "_rn").alias("last_date"),
    )


_KEY_TYPE = "struct<dateevent:date,idevent:string>"


def _run_state(bl, bk, bs, be, rl, rk, rs, re):
    """Fold state: best run (length, start key, start, end) and the run still open."""
    return F.struct(
        bl.cast("int").alias("bl"), bk.cast(_KEY_TYPE).alias("bk"), bs.cast("date").alias("bs"),
        be.cast("date").alias("be"), rl.cast("int").alias("rl"), rk.cast(_KEY_TYPE).alias("rk"),
        rs.cast("date").alias("rs"), re.cast("date").alias("re"),
    )


def _offered(acc, length, key, start, end):
    """The best-run fields after offering a run: longer wins, on equal length the earlier start."""
    better = (length > 0) & ((length > acc["bl"]) | ((length == acc["bl"]) & (key < acc["bk"])))

    def pick(new, old):
        return F.when(better, new).otherwise(old)

    return pick(length, acc["bl"]), pick(key, acc["bk"]), pick(start, acc["bs"]), pick(end, acc["be"])


def _key(date, idevent):
    return F.struct(date.alias("dateevent"), idevent.alias("idevent"))


def _step(acc, m):
    """Fold one month (in order): extend the open run, or close it and open the next."""
    open_run = acc["rl"] > 0
    # A month of losses only extends the open run (or opens one at its first match).
    extended = _run_state(
        acc["bl"], acc["bk"], acc["bs"], acc["be"], acc["rl"] + m["n"],
        F.when(open_run, acc["rk"]).otherwise(_key(m["first_date"], m["first_id"])),
        F.when(open_run, acc["rs"]).otherwise(m["first_date"]), m["last_date"],
    )
    # Otherwise the open run ends in this month's leading losses (if any), and the month's
    # trailing losses open the next run.
    best = _offered(
        acc, F.when(open_run, acc["rl"] + m["prefix"]).otherwise(F.lit(0)), acc["rk"], acc["rs"],
        F.when(m["prefix"] > 0, m["prefix_end"]).otherwise(acc["re"]),
    )
    closed = _run_state(*best, m["suffix"], _key(m["suffix_date"], m["suffix_id"]), m["suffix_date"],
                        m["last_date"])
    return F.when(m["all_loss"], extended).otherwise(closed)


def _finish(acc):
    bl, bk, bs, be = _offered(acc, acc["rl"], acc["rk"], acc["rs"], acc["re"])
    return F.struct(bl.alias("bl"), bk.alias("bk"), bs.alias("bs"), be.alias("be"))


def home_loss_streaks(history: DataFrame) -> DataFrame:
    """Each team's longest run of consecutive home losses, with its first and last date.

    Matches order by date, then id. Runs are found per team and calendar month (windows
    over small groups, so a club with a large share of all matches is spread over many
    tasks), summarised as leading run, trailing run and longest run per month; one team's
    months (one small row each) are then folded in order with ``aggregate``, which joins
    runs that cross month ends. Ties go to the earliest run.
    """
    return _longest_home_loss_runs(history, {})


def home_loss_streaks_by_season(history: DataFrame) -> DataFrame:
    """Each team's longest run of consecutive home losses within each season.

    The same runs as ``home_loss_streaks``, but a run ends with its season (``strseason``
    as stored; a null season is its own group). Columns: ``idhometeam``, ``strseason``,
    ``streak``, ``start_date``, ``end_date``; team-seasons without a home loss are absent.
    """
    return _longest_home_loss_runs(history, {"strseason": F.col("strseason")})


def _same(left: DataFrame, right: DataFrame, pairs: list[tuple[str, str]]):
    cond = None
    for a, b in pairs:
        c = left[a].eqNullSafe(right[b])
        cond = c if cond is None else cond & c
    return cond


def _longest_home_loss_runs(history: DataFrame, extra: dict[str, Column]) -> DataFrame:
    """Longest home losing run per trimmed home team and the ``extra`` grouping columns."""
    groups = ["team", *extra]
    s = (
        scored(dedupe_history(history))
        .where(F.col("dateevent").isNotNull())
        .select(F.trim("idhometeam").alias("team"), *[c.alias(n) for n, c in extra.items()],
                F.trunc("dateevent", "month").alias("month"),
                "dateevent", "idevent", (F.col("_outcome") == "L").alias("_loss"))
    )
    order = [F.col("dateevent"), F.col("idevent")]
    w_all = Window.partitionBy(*groups, "month").orderBy(*order)
    w_kind = Window.partitionBy(*groups, "month", "_loss").orderBy(*order)
    rows = s.withColumn("_n", F.row_number().over(w_all)).withColumn("_k", F.row_number().over(w_kind))
    months = rows.groupBy(*groups, "month").agg(
        F.count("*").alias("n"),
        F.min(F.struct("dateevent", "idevent")).alias("_first"),
        F.max("dateevent").alias("last_date"),
        F.count_if(F.col("_loss")).alias("_losses"),
    )
    runs = rows.where("_loss").groupBy(*groups, "month", (F.col("_n") - F.col("_k")).alias("_island")).agg(
        F.count("*").alias("len"),
        F.min("_n").alias("first_n"),
        F.max("_n").alias("last_n"),
        F.min(F.struct("dateevent", "idevent")).alias("start"),
        F.max("dateevent").alias("end"),
    )
    keys = [*groups, "month"]
    renamed = {k: f"_{k}" for k in keys}
    sizes = months.select(*[F.col(k).alias(renamed[k]) for k in keys], "n")
    runs = runs.join(sizes, _same(runs, sizes, list(renamed.items()))).drop(*renamed.values())
    per_month = runs.groupBy(*keys).agg(
        F.min(F.struct((-F.col("len")).alias("neg"), F.col("first_n"), F.col("start"), F.col("end"))).alias("_best"),
        F.max(F.when(F.col("first_n") == 1, F.struct("len", "end"))).alias("_prefix"),
        F.max(F.when(F.col("last_n") == F.col("n"), F.struct("len", "start"))).alias("_suffix"),
    )
    per_month = per_month.withColumnsRenamed(renamed)
    joined = months.join(per_month, _same(months, per_month, list(renamed.items())), "left")
    summary = joined.select(
        *groups, "month", "n", "last_date",
        (F.col("_losses") == F.col("n")).alias("all_loss"),
        F.col("_first.dateevent").alias("first_date"), F.col("_first.idevent").alias("first_id"),
        F.coalesce(-F.col("_best.neg"), F.lit(0)).cast("int").alias("best_len"),
        F.col("_best.start.dateevent").alias("best_date"), F.col("_best.start.idevent").alias("best_id"),
        F.col("_best.end").alias("best_end"),
        F.coalesce(F.col("_prefix.len"), F.lit(0)).cast("int").alias("prefix"), F.col("_prefix.end").alias("prefix_end"),
        F.coalesce(F.col("_suffix.len"), F.lit(0)).cast("int").alias("suffix"),
        F.col("_suffix.start.dateevent").alias("suffix_date"), F.col("_suffix.start.idevent").alias("suffix_id"),
    )
    months_in_order = F.array_sort(F.collect_list(F.struct(*[F.col(c) for c in summary.columns if c not in groups])))
    start = _run_state(F.lit(0), F.lit(None).cast(_KEY_TYPE), F.lit(None).cast("date"), F.lit(None).cast("date"),
                       F.lit(0), F.lit(None).cast(_KEY_TYPE), F.lit(None).cast("date"), F.lit(None).cast("date"))
    inside = F.when(F.col("best_len") > 0, F.struct(
        (-F.col("best_len")).alias("neg"), _key(F.col("best_date"), F.col("best_id")).alias("k"),
        F.col("best_date").alias("s"), F.col("best_end").alias("e")))
    per_team = summary.groupBy(*groups).agg(
        F.aggregate(months_in_order, start, _step, _finish).alias("_x"), F.min(inside).alias("_i"),
    )
    # Runs within one month compete with runs crossing month ends.
    cross_wins = F.col("_i").isNull() | (F.col("_x.bl") > -F.col("_i.neg")) | (
        (F.col("_x.bl") == -F.col("_i.neg")) & (F.col("_x.bk") < F.col("_i.k")))
    length = F.when(cross_wins, F.col("_x.bl")).otherwise(-F.col("_i.neg"))
    return per_team.select(
        F.col("team").alias("idhometeam"), *extra, length.cast("int").alias("streak"),
        F.when(cross_wins, F.col("_x.bs")).otherwise(F.col("_i.s")).alias("start_date"),
        F.when(cross_wins, F.col("_x.be")).otherwise(F.col("_i.e")).alias("end_date"),
    ).where(F.col("streak") > 0)


def attendance_by_venue_season(history: DataFrame) -> DataFrame:
    """Crowd sizes per venue and season over matches with a known attendance."""
    one = dedupe_history(history).where(F.col("intspectators").isNotNull())
    return one.groupBy("strvenue", "strseason").agg(
        F.count("*").alias("matches"),
        F.avg("intspectators").cast("double").alias("avg_spectators"),
        F.max("intspectators").alias("max_spectators"),
        F.sum("intspectators").cast("bigint").alias("total_spectators"),
    )


def conflicting_duplicates(history: DataFrame) -> DataFrame:
    """Event ids stored more than once: row count, distinct versions and differing columns.

    Only the repeated ids go through the wide comparison; a column differs when its
    non-null values disagree or only some versions are null.
    """
    h = history.select(*HISTORY_NAMES)
    repeated = h.groupBy(KEY).count().where(F.col("count") >= 2).select(KEY)
    dups = h.join(repeated, KEY, "left_semi")
    versions = dups.groupBy(*HISTORY_NAMES).agg(F.count("*").alias("_rows"))
    others = [c for c in HISTORY_NAMES if c != KEY]
    aggs = [F.sum("_rows").alias("rows"), F.count("*").alias("versions")]
    for i, c in enumerate(others):
        aggs += [F.min(c).alias(f"_mn{i}"), F.max(c).alias(f"_mx{i}"), F.count(c).alias(f"_c{i}")]
    per_key = versions.groupBy(KEY).agg(*aggs)
    flags = [
        F.when(
            (F.col(f"_mn{i}") != F.col(f"_mx{i}"))
            | ((F.col(f"_c{i}") > 0) & (F.col(f"_c{i}") < F.col("versions"))),
            F.lit(c),
        )
        for i, c in enumerate(others)
    ]
    differing = F.array_sort(F.filter(F.array(*flags), lambda x: x.isNotNull()))
    return per_key.select(KEY, F.col("rows").cast("bigint").alias("rows"), "versions",
                          differing.alias("differing"))


def team_name_variants(history: DataFrame) -> DataFrame:
    """Per home team id: stored spellings, the canonical one and case-insensitive variants."""
    base = history.where(F.col("idhometeam").isNotNull() & F.col("strhometeam").isNotNull())
    spellings = base.groupBy(F.trim("idhometeam").alias("idhometeam"), F.col("strhometeam").alias("_raw")).agg(
        F.count("*").alias("_n")
    )
    norm = F.regexp_replace(F.regexp_replace(F.col("_raw"), r"^\s+|\s+$", ""), r"\s+", " ")
    spellings = spellings.withColumn("_norm", norm)
    counts = spellings.groupBy("idhometeam").agg(
        F.count("*").alias("raw_variants"),
        F.count_distinct(F.lower("_norm")).alias("variants"),
    )
    canonical = (
        spellings.groupBy("idhometeam", "_norm")
        .agg(F.sum("_n").alias("_n"))
        .groupBy("idhometeam")
        .agg(F.min(F.struct(-F.col("_n"), F.col("_norm"))).alias("_c"))
        .select("idhometeam", F.col("_c._norm").alias("canonical"))
    )
    return canonical.join(counts, "idhometeam").select(
        "idhometeam", "canonical", F.col("raw_variants").cast("bigint"), F.col("variants").cast("bigint")
    )


def monthly_goal_trends(history: DataFrame) -> DataFrame:
    """Matches, goals and outcome shares per league and calendar month."""
    s = scored(dedupe_history(history)).where(F.col("dateevent").isNotNull())
    return s.groupBy("idleague", F.trunc("dateevent", "month").alias("month")).agg(
        F.count("*").alias("matches"),
        F.sum(F.col("_hs") + F.col("_as")).cast("bigint").alias("goals"),
        F.avg((F.col("_outcome") == "W").cast("double")).alias("home_win_share"),
        F.avg((F.col("_outcome") == "T").cast("double")).alias("tie_share"),
        F.avg((F.col("_outcome") == "L").cast("double")).alias("home_loss_share"),
    )


def season_standings(history: DataFrame) -> DataFrame:
    """League tables per season: points (3/1/0), goal difference and shared positions."""
    s = scored(dedupe_history(history))
    sides = s.select(
        "idleague", "strseason",
        F.explode(
            F.array(
                F.struct(F.trim("idhometeam").alias("team_id"), F.col("_hs").alias("gf"), F.col("_as").alias("ga")),
                F.struct(F.trim("idawayteam").alias("team_id"), F.col("_as").alias("gf"), F.col("_hs").alias("ga")),
            )
        ).alias("_s"),
    ).select("idleague", "strseason", "_s.*")
    table = sides.groupBy("idleague", "strseason", "team_id").agg(
        F.count("*").alias("played"),
        F.count_if(F.col("gf") > F.col("ga")).cast("bigint").alias("wins"),
        F.count_if(F.col("gf") == F.col("ga")).cast("bigint").alias("ties"),
        F.count_if(F.col("gf") < F.col("ga")).cast("bigint").alias("losses"),
        F.sum("gf").cast("bigint").alias("goals_for"),
        F.sum("ga").cast("bigint").alias("goals_against"),
    ).withColumn("points", (F.col("wins") * 3 + F.col("ties")).cast("bigint"))
    w = Window.partitionBy("idleague", "strseason").orderBy(
        F.col("points").desc(),
        (F.col("goals_for") - F.col("goals_against")).desc(),
        F.col("goals_for").desc(),
    )
    return table.withColumn("position", F.rank().over(w).cast("int"))


_LEAGUE = ["idleague", "strseason"]


def title_race(history: DataFrame) -> DataFrame:
    """Who led each league after every match day: teams, matches, points and lead.

    Each team's running totals hold until its next match, and are repeated on the league's match
    days in between. ``lead`` is in points over the best team that doesn't lead, null if there
    is none.
    """
    s = scored(dedupe_history(history)).where(F.col("dateevent").isNotNull())
    h, a = F.col("_hs"), F.col("_as")
    side = lambda team, gf, ga: F.struct(F.trim(team).alias("team_id"), gf.alias("gf"), ga.alias("ga"))
    sides = s.select(*_LEAGUE, "dateevent", F.explode(F.array(side("idhometeam", h, a), side("idawayteam", a, h))).alias("s"))
    won = F.when(F.col("s.gf") > F.col("s.ga"), 3).when(F.col("s.gf") == F.col("s.ga"), 1).otherwise(0)
    daily = sides.groupBy(*_LEAGUE, F.col("s.team_id").alias("team_id"), "dateevent").agg(
        F.count("*").alias("played"), F.sum(won).alias("points"),
        F.sum(F.col("s.gf") - F.col("s.ga")).alias("difference"), F.sum("s.gf").alias("goals"))
    team = Window.partitionBy(*_LEAGUE, "team_id").orderBy("dateevent")
    totals = ["played", "points", "difference", "goals"]
    running = daily.select(*_LEAGUE, "team_id", "dateevent", F.lead("dateevent").over(team).alias("until"),
                           *[F.sum(c).over(team).alias(c) for c in totals])
    days = daily.groupBy(*[F.col(c).alias(f"_{c}") for c in _LEAGUE]).agg(F.collect_set("dateevent").alias("days"))
    same = F.col(_LEAGUE[0]).eqNullSafe(F.col(f"_{_LEAGUE[0]}")) & F.col(_LEAGUE[1]).eqNullSafe(F.col(f"_{_LEAGUE[1]}"))
    holds = F.filter("days", lambda d: (d >= F.col("dateevent")) & (F.col("until").isNull() | (d < F.col("until"))))
    table = running.join(days, same).select(*_LEAGUE, "team_id", *totals, F.explode(holds).alias("dateevent"))
    day = Window.partitionBy(*_LEAGUE, "dateevent")
    ranked = table.withColumn("position", F.rank().over(day.orderBy(*[F.desc(c) for c in totals[1:]])))
    behind = F.max(F.when(F.col("position") > 1, F.col("points"))).over(day)
    return ranked.withColumn("lead", F.col("points") - behind).where("position = 1").select(
        *_LEAGUE, "dateevent", "team_id", "played", "points", "lead")


def matches_under_two_ids(history: DataFrame) -> DataFrame:
    """Pairs of stored matches with the same teams and score, at most a day apart.

    Rows meet by equality on teams, score and date; the later row of a pair is also looked up
    under the day before its own.
    """
    one = scored(dedupe_history(history.withColumn(KEY, F.trim(KEY)))).where(F.col("dateevent").isNotNull()).select(
        KEY, "dateevent", F.trim("idhometeam").alias("home"), F.trim("idawayteam").alias("away"), "_hs", "_as"
    ).where("home != '' AND away != ''")
    later = one.withColumn("days_apart", F.explode(F.array(F.lit(0), F.lit(1)))).select(
        F.col(KEY).alias("_other"), "home", "away", "_hs", "_as", "days_apart",
        F.date_sub("dateevent", F.col("days_apart")).alias("dateevent"))
    pairs = one.join(later, ["home", "away", "_hs", "_as", "dateevent"]).where(
        ((F.col("days_apart") == 1) & (F.col(KEY) != F.col("_other"))) | (F.col(KEY) < F.col("_other")))
    return pairs.select(F.least(KEY, "_other").alias(KEY), F.greatest(KEY, "_other").alias("other_idevent"), "days_apart")


def alert_delivery_status(outbox: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per alert: its receipts, whether one confirms delivery, and the earliest time of delivery.

    A later receipt of another status takes nothing back.
    """
    key = ["run_id", "idevent"]
    confirmed = F.lower(F.trim("status")) == "delivered"
    reported = receipts.groupBy(*[F.trim(c).alias(f"_{c}") for c in key]).agg(
        F.count("*").alias("n"), F.count_if(confirmed).alias("ok"), F.min(F.when(confirmed, F.col("delivered_at"))).alias("delivered_at"))
    same = (F.trim("run_id") == F.col("_run_id")) & (F.trim("idevent") == F.col("_idevent"))
    return outbox.select(*key).join(reported, same, "left").select(
        *key, F.coalesce("n", F.lit(0)).alias("receipts"), (F.coalesce("ok", F.lit(0)) > 0).alias("delivered"), "delivered_at")


def approx_spectator_quantiles(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Attendance quartiles, 90th and 99th percentiles per league (rank error 1/accuracy)."""
    qs = [0.25, 0.5, 0.75, 0.9, 0.99]
    names = ["p25", "p50", "p75", "p90", "p99"]
    agg = history.where(F.col("intspectators").isNotNull()).groupBy("idleague").agg(
        F.count("*").alias("n"),
        F.percentile_approx("intspectators", qs, accuracy).alias("_p"),
    )
    return agg.select("idleague", "n", *[F.col("_p")[i].cast("int").alias(n) for i, n in enumerate(names)])


def render_alert(
    history: DataFrame, subject: str = DEFAULT_ALERT_SUBJECT, lead: str = DEFAULT_ALERT_LEAD
) -> DataFrame:
    """Alert text for every stored lost match, one per event id."""
    losses = history.where(F.col("result") == "L").select(*HISTORY_NAMES)
    one = least_row_per_key(losses, KEY, HISTORY_NAMES)
    return render_alerts(one, subject, lead)


def missing_alerts(history: DataFrame, outbox: DataFrame, since) -> DataFrame:
    """Stored home losses dated on or after ``since`` that never got an alert."""
    one = scored(dedupe_history(history)).where(
        (F.col("_outcome") == "L") & (F.col("dateevent") >= F.lit(since))
    )
    alerted = outbox.select(F.trim("idevent").alias("_k"))
    return one.join(alerted, F.trim(one["idevent"]) == alerted["_k"], "left_anti").select(
        "idevent", "dateevent", "idhometeam"
    )


def stage_already_stored(stage: DataFrame, history: DataFrame) -> DataFrame:
    """Staged matches already in the history, how often, and whether a stored copy is identical."""
    counts = history.groupBy(F.trim(KEY).alias("_k")).agg(F.count("*").alias("history_rows"))
    st = stage.select(*HISTORY_NAMES)
    h = history.select(*HISTORY_NAMES)
    identical = st.join(h, [st[c].eqNullSafe(h[c]) for c in HISTORY_NAMES], "left_semi").select(
        F.col(KEY).alias("_same_key")
    ).distinct()
    found = st.join(counts, F.trim(st[KEY]) == counts["_k"])
    return found.join(identical, found[KEY].eqNullSafe(identical["_same_key"]), "left").select(
        KEY, "history_rows", F.col("_same_key").isNotNull().alias("same")
    )


def resume_rows(stage: DataFrame, history: DataFrame) -> DataFrame:
    """Staged rows whose trimmed key is not stored yet: what a stopped load still has to append."""
    keys = history.select(F.trim(KEY).alias("_k"))
    st = stage.select(*HISTORY_NAMES)
    return st.join(keys, F.trim(st[KEY]) == keys["_k"], "left_anti")


def scored_outcome_columns(rows: DataFrame) -> DataFrame:
    """History-shaped rows with integer scores, keeping dates and team ids (for models)."""
    return scored(rows).select(
        "idevent", "dateevent", F.trim("idhometeam").alias("home"), F.trim("idawayteam").alias("away"),
        "_hs", "_as", "_outcome",
    )

