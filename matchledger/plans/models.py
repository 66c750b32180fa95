"""Team strength ratings and outcome forecasts learned from the stored history.

Ratings replay every scored match in date order with a fixed update (an Elo rule:
start at 1500, expected score ``1 / (1 + 10^((a - h) / 400))``, step 20). The replay
is sequential only within a group of teams that met, so it goes season by season: the
teams of a season are split into connected components with an iterative min-label join,
each component is replayed in its own task with ``applyInPandas``, and only the table of
ratings is carried into the next season.

Forecasts map the home-minus-away rating difference before a match to outcome
probabilities: label frequencies per difference bin, shrunk toward the overall
frequencies, so sparse bins fall back to the base rates.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from matchledger.operators.keys import dedupe_history
from matchledger.plans.feed_reports import upcoming_fixtures
from matchledger.plans.history_reports import scored_outcome_columns
from matchledger.sources.tables import read_table

START = 1500.0
STEP = 20.0
SCALE = 400.0

_REPLAY_SCHEMA = T.StructType(
    [
        T.StructField("idevent", T.StringType()),
        T.StructField("dateevent", T.DateType()),
        T.StructField("home", T.StringType()),
        T.StructField("away", T.StringType()),
        T.StructField("pre_home", T.DoubleType()),
        T.StructField("pre_away", T.DoubleType()),
        T.StructField("post_home", T.DoubleType()),
        T.StructField("post_away", T.DoubleType()),
        T.StructField("label", T.StringType()),
    ]
)


def scored_matches(history: DataFrame) -> DataFrame:
    """One row per scored, dated match: ``idevent, dateevent, home, away, _hs, _as, _outcome``."""
    return scored_outcome_columns(dedupe_history(history)).where(
        F.col("dateevent").isNotNull() & F.col("home").isNotNull() & F.col("away").isNotNull()
    )


def team_components(matches: DataFrame) -> DataFrame:
    """``team, component``: teams linked by any match share the least team id as label.

    Each round takes the least label among a team's opponents, then that label's own label,
    so labels travel further every round. Rounds go on until no label changes; each is cut
    from its lineage with a checkpoint.
    """
    edges = matches.select(F.col("home").alias("a"), F.col("away").alias("b")).distinct()
    edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    edges = edges.checkpoint(eager=True)
    labels = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("label")).withColumnRenamed("a", "team")
    labels = labels.checkpoint(eager=True)
    while True:
        near = edges.join(labels.toDF("b", "cand"), "b").groupBy("a").agg(F.min("cand").alias("cand")).withColumnRenamed("a", "team")
        nxt = labels.join(near, "team").select("team", F.col("label").alias("old"), F.least("label", "cand").alias("near"))
        nxt = nxt.join(labels.toDF("near", "far"), "near").select("team", "old", F.least("near", "far").alias("label")).checkpoint(eager=True)
        labels = nxt.select("team", "label")
        if nxt.where("label < old").isEmpty():
            return labels.withColumnRenamed("label", "component")


def _replay(pdf: pd.DataFrame) -> pd.DataFrame:
    """Replay one component's season from the ratings that its rows bring along."""
    pdf = pdf.sort_values(["dateevent", "idevent"], kind="mergesort")
    rating = dict(zip(pdf["home"], pdf["start_home"])) | dict(zip(pdf["away"], pdf["start_away"]))
    pre_h, pre_a, post_h, post_a, labels = [], [], [], [], []
    for home, away, hs, as_ in zip(pdf["home"], pdf["away"], pdf["_hs"], pdf["_as"]):
        h, a = rating[home], rating[away]
        e = 1.0 / (1.0 + 10.0 ** ((a - h) / SCALE))
        s = 1.0 if hs > as_ else (0.5 if hs == as_ else 0.0)
        delta = STEP * (s - e)
        rating[home], rating[away] = h + delta, a - delta
        pre_h.append(h), pre_a.append(a), post_h.append(rating[home]), post_a.append(rating[away])
        labels.append("W" if hs > as_ else ("T" if hs == as_ else "L"))
    return pd.DataFrame(
        {"idevent": pdf["idevent"].values, "dateevent": pdf["dateevent"].values, "home": pdf["home"].values,
         "away": pdf["away"].values, "pre_home": pre_h, "pre_away": pre_a, "post_home": post_h,
         "post_away": post_a, "label": labels}
    )


def _season(date: Column) -> Column:
    """The season of a date, from July to June, as the year in which it ends."""
    return F.year(F.add_months(date, 6))


def _last_ratings(played: DataFrame) -> DataFrame:
    """``team_id, rating, matches, last_date`` over replayed matches."""
    sides = [F.struct(F.col(side).alias("team_id"), "dateevent", "idevent", F.col(f"post_{side}").alias("r")) for side in ("home", "away")]
    return played.select(F.explode(F.array(*sides)).alias("s")).select("s.*").groupBy("team_id").agg(
        F.max_by("r", F.struct("dateevent", "idevent")).alias("rating"),
        F.count("*").alias("matches"),
        F.max("dateevent").alias("last_date"),
    )


def replay(matches: DataFrame) -> DataFrame:
    """Every scored match with both teams' ratings before and after it.

    A task holds one component of one season, never a component's whole history.
    """
    spark = matches.sparkSession
    rows = matches.select("idevent", "dateevent", "home", "away", "_hs", "_as", _season(F.col("dateevent")).alias("season"))
    rows = rows.checkpoint(eager=True)
    # A team of one season is a node of its own, so that one search finds the components of all seasons.
    home, away = (F.concat(F.col("season").cast("string"), F.lit(":"), F.col(side)) for side in ("home", "away"))
    groups = team_components(rows.select(home.alias("home"), away.alias("away"))).toDF("node", "component")
    placed = rows.withColumn("node", home).join(groups, "node").drop("node").checkpoint(eager=True)
    ratings = spark.createDataFrame([], "team_id string, rating double")
    played = spark.createDataFrame([], _REPLAY_SCHEMA)
    for (season,) in rows.select("season").distinct().orderBy("season").collect():  # one row a year
        now = placed.where(F.col("season") == season)
        for side in ("home", "away"):
            now = now.join(ratings.toDF(side, f"start_{side}"), side, "left")
        now = now.fillna(START, ["start_home", "start_away"])
        done = now.groupBy("component").applyInPandas(_replay, _REPLAY_SCHEMA).checkpoint(eager=True)
        latest = _last_ratings(done).select("team_id", "rating")
        ratings = ratings.join(latest, "team_id", "left_anti").unionByName(latest).checkpoint(eager=True)
        played = played.unionByName(done)
    return played


def team_strength_ratings(history: DataFrame) -> DataFrame:
    """Each team's rating after its last match, its match count and latest match date."""
    return _last_ratings(replay(scored_matches(history)))


def _bin(diff):
    return F.least(F.greatest(F.round(diff / 50.0), F.lit(-8.0)), F.lit(8.0)).cast("int")


def _before(facts: DataFrame, asked: DataFrame, keys: list[str], sums: list[str]) -> DataFrame:
    """``asked`` (keys, ``_date``) with the sums of ``facts`` of the same keys dated before ``_date``.

    Both sides hold at most one row for each key and date.
    """
    zero = asked.select(*keys, "_date", *[F.lit(0).cast("long").alias(c) for c in sums], F.lit(0).alias("_fact"))
    rows = facts.select(*keys, F.col("dateevent").alias("_date"), *sums, F.lit(1).alias("_fact")).unionByName(zero)
    earlier = Window.partitionBy(*keys).orderBy("_date", "_fact").rowsBetween(Window.unboundedPreceding, 0)
    return rows.select(*keys, "_date", "_fact", *[F.sum(c).over(earlier).alias(c) for c in sums]).where("_fact = 0").drop("_fact")


def forecast(training: DataFrame, targets: DataFrame, prior_weight: float = 20.0) -> DataFrame:
    """``targets`` with ``p_home, p_tie, p_away`` and the base rates ``base_home, base_tie, base_away``.

    ``training`` has ``dateevent``, ``diff`` (home minus away rating before the match) and
    ``label``; ``targets`` has ``_date`` and ``diff``. A target's probabilities are the label
    frequencies of its difference bin, shrunk toward the base rates, both counted over
    matches dated before ``_date`` only. Without any, the three outcomes are equally likely.
    """
    labels = {"home": "W", "tie": "T", "away": "L"}
    daily = training.groupBy(_bin(F.col("diff")).alias("bin"), "dateevent").agg(
        *[F.count_if(F.col("label") == v).alias(f"n_{k}") for k, v in labels.items()])
    counts = [f"n_{k}" for k in labels]
    targets = targets.withColumn("bin", _bin(F.col("diff")))
    by_bin = _before(daily, targets.select("bin", "_date").distinct(), ["bin"], counts)
    # One row for each date: the totals of all bins.
    days = daily.groupBy("dateevent").agg(*[F.sum(c).alias(c) for c in counts]).withColumn("all", F.lit(1))
    overall = _before(days, targets.select(F.lit(1).alias("all"), "_date").distinct(), ["all"], counts)
    total = F.col("n_home") + F.col("n_tie") + F.col("n_away")
    rates = overall.select("_date", *[F.when(total > 0, F.col(f"n_{k}") / total).otherwise(F.lit(1 / 3)).alias(f"base_{k}") for k in labels])
    found = targets.join(by_bin, ["bin", "_date"]).join(rates, "_date")
    m = prior_weight
    return found.select("*", *[((F.col(f"n_{k}") + m * F.col(f"base_{k}")) / (total + m)).alias(f"p_{k}") for k in labels]).drop("bin", *counts)


def with_ratings(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """``targets`` (idevent, home, away, ``_date``, ...) with ``rating_home`` and ``rating_away``.

    Each is the team's rating after its last replayed match dated before ``_date``. Matches
    and targets are read once in order of date, so no target meets all earlier matches.
    """
    side = lambda c: F.struct(F.col(c).alias("team"), "dateevent", F.lit(1).alias("_fact"), "idevent", F.col(f"post_{c}").alias("r"))
    known = rows.select(F.explode(F.array(side("home"), side("away"))).alias("s")).select("s.*")
    asked = targets.select(F.explode(F.array("home", "away")).alias("team"), F.col("_date").alias("dateevent")).distinct()
    asked = asked.select("team", "dateevent", F.lit(0).alias("_fact"), F.lit(None).cast("string").alias("idevent"), F.lit(None).cast("double").alias("r"))
    order = Window.partitionBy("team").orderBy("dateevent", "_fact", "idevent").rowsBetween(Window.unboundedPreceding, 0)
    rated = known.unionByName(asked).withColumn("r", F.last("r", ignorenulls=True).over(order)).where("_fact = 0").select(
        "team", F.col("dateevent").alias("_date"), F.coalesce("r", F.lit(START)).alias("r"))
    for c in ("home", "away"):
        targets = targets.join(rated.toDF(c, "_date", f"rating_{c}"), [c, "_date"], "left").fillna(START, [f"rating_{c}"])
    return targets


def outcome_forecast(history: DataFrame, responses: DataFrame) -> DataFrame:
    """Home win, tie and away win probabilities for the feed's unplayed fixtures.

    Only matches dated before a fixture enter its forecast; a fixture without a date is
    taken to follow all matches.
    """
    rows = replay(scored_matches(history)).checkpoint(eager=True)
    fixtures = upcoming_fixtures(responses).select(
        "idevent", F.trim("idhometeam").alias("home"), F.trim("idawayteam").alias("away"),
        F.coalesce(F.col("dateevent"), F.lit("9999-12-31").cast("date")).alias("_date"),
    )
    return _forecast_rated(rows, fixtures).select("idevent", "p_home", "p_tie", "p_away")


def _forecast_rated(rows: DataFrame, targets: DataFrame) -> DataFrame:
    training = rows.select("dateevent", (F.col("pre_home") - F.col("pre_away")).alias("diff"), "label")
    return forecast(training, with_ratings(rows, targets).withColumn("diff", F.col("rating_home") - F.col("rating_away")))


def holdout_report(history: DataFrame, cutoff: str = "2025-07-01") -> DataFrame:
    """Mean log loss on matches from ``cutoff`` on, trained only on matches before it.

    Test matches are rated with the ratings frozen at the cutoff; the constant forecast
    uses the training label frequencies. One row: ``n_train, n_test, model_log_loss,
    constant_log_loss``.
    """
    matches = scored_matches(history)
    day = F.lit(cutoff).cast("date")
    rows = replay(matches.where(F.col("dateevent") < day)).checkpoint(eager=True)
    test = matches.where(F.col("dateevent") >= day).select("idevent", "home", "away", "_outcome", day.alias("_date"))
    found = _forecast_rated(rows, test)
    chance = lambda p: F.greatest(F.lit(1e-15), F.when(F.col("_outcome") == "W", F.col(f"{p}_home")).when(
        F.col("_outcome") == "T", F.col(f"{p}_tie")).otherwise(F.col(f"{p}_away")))
    return found.agg(
        F.lit(rows.count()).cast("bigint").alias("n_train"),
        F.count("*").alias("n_test"),
        F.avg(-F.log(chance("p"))).alias("model_log_loss"),
        F.avg(-F.log(chance("base"))).alias("constant_log_loss"),
    )


def team_strength_ratings_job(spark: SparkSession, base: str) -> DataFrame:
    """Current strength of every team, replayed from the stored history."""
    return team_strength_ratings(read_table(spark, base, "match_history"))


def outcome_forecast_job(spark: SparkSession, base: str) -> DataFrame:
    """Forecasts for the feed's unplayed fixtures; ``outcome_forecast_holdout_job`` reports how good they are."""
    return outcome_forecast(read_table(spark, base, "match_history"), read_table(spark, base, "feed_responses"))


def outcome_forecast_holdout_job(spark: SparkSession, base: str) -> DataFrame:
    """The forecast's held-out log loss beside the constant forecast's."""
    return holdout_report(read_table(spark, base, "match_history"))
