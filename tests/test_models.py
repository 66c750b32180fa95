"""Ratings against a plain sequential replay; forecasts are distributions that beat base rates."""

from __future__ import annotations

import math

from compare import data_dir, duck

from matchledger.plans import history_sql as HS
from matchledger.plans import models


def _brute_force_ratings(rows):
    rating, count, last = {}, {}, {}
    for idevent, date, home, away, hs, as_ in sorted(rows, key=lambda r: (r[1], r[0])):
        h, a = rating.get(home, 1500.0), rating.get(away, 1500.0)
        e = 1 / (1 + 10 ** ((a - h) / 400))
        s = 1.0 if hs > as_ else 0.5 if hs == as_ else 0.0
        rating[home], rating[away] = h + 20 * (s - e), a - 20 * (s - e)
        for t in (home, away):
            count[t] = count.get(t, 0) + 1
            last[t] = date
    return {t: (rating[t], count[t], last[t]) for t in rating}


def test_ratings_equal_sequential_replay(spark):
    con = duck(data_dir("sf0.01"))
    rows = con.sql(f"""
        SELECT idevent, dateevent, trim(idhometeam), trim(idawayteam), hs, intawayscore
        FROM ({HS.SCORED_MATCHES_SQL}) s
        WHERE dateevent IS NOT NULL AND idhometeam IS NOT NULL AND idawayteam IS NOT NULL""").fetchall()
    want = _brute_force_ratings(rows)
    got = {r.team_id: (r.rating, r.matches, r.last_date)
           for r in models.team_strength_ratings_job(spark, data_dir("sf0.01")).collect()}
    assert got.keys() == want.keys()
    for team, (rating, n, last) in want.items():
        assert math.isclose(got[team][0], rating, abs_tol=1e-6) and got[team][1:] == (n, last)


def test_forecast_is_a_distribution_and_beats_base_rates(spark):
    base = data_dir("sf0.01")
    fc = models.outcome_forecast_job(spark, base).collect()
    assert fc and all(min(r.p_home, r.p_tie, r.p_away) >= 0 for r in fc)
    assert all(abs(r.p_home + r.p_tie + r.p_away - 1) < 1e-9 for r in fc)
    report = models.outcome_forecast_holdout_job(spark, base).first()
    assert report.n_test > 0 and report.model_log_loss <= report.constant_log_loss


def _matches(spark, rows):
    """Made-up matches: (idevent, day of January 2024, home, away, home score, away score)."""
    from datetime import date

    return spark.createDataFrame([(i, date(2024, 1, d), h, a, hs, as_) for i, d, h, a, hs, as_ in rows],
                                 "idevent string, dateevent date, home string, away string, _hs int, _as int")


def test_a_long_chain_of_teams_is_one_component(spark):
    chain = _matches(spark, [(str(i), 1, f"t{i:03}", f"t{i + 1:03}", 1, 0) for i in range(70)] + [("x", 1, "u", "v", 1, 0)])
    got = {r.team: r.component for r in models.team_components(chain).collect()}
    assert got == {f"t{i:03}": "t000" for i in range(71)} | {"u": "u", "v": "u"}


def test_forecasts_use_ratings_and_results_from_before_the_fixture_only(spark):
    from datetime import date

    early = [(str(i), 1 + i % 9, f"t{i % 5}", f"t{(i + 1 + i % 3) % 5}", i % 4, i % 3) for i in range(40)]
    late = [(f"z{i}", 10 + i % 9, f"t{i % 5}", f"t{(i + 2) % 5}", 9, 0) for i in range(30)]
    fixtures = spark.createDataFrame([(f"f{i}", f"t{i}", f"t{(i + 1) % 5}", date(2024, 1, 10)) for i in range(5)] + [("new", "n1", "t0", date(2023, 1, 1))],
                                     "idevent string, home string, away string, _date date")
    found = []
    for rows in (early, early + late):
        done = models.replay(_matches(spark, rows))
        rated = models.with_ratings(done, fixtures)
        want = _brute_force_ratings([(i, d, h, a, hs, as_) for i, d, h, a, hs, as_ in early])
        for r in rated.where("idevent != 'new'").collect():
            assert math.isclose(r.rating_home, want[r.home][0]) and math.isclose(r.rating_away, want[r.away][0])
        out = models._forecast_rated(done, fixtures).collect()
        found.append({r.idevent: tuple(round(p, 12) for p in (r.p_home, r.p_tie, r.p_away)) for r in out})
    assert found[0] == found[1] and found[0]["new"] == (round(1 / 3, 12),) * 3


def test_ratings_carry_over_from_season_to_season(spark):
    from datetime import date

    # Made-up matches: two groups that meet in the second season, a team that skips it, and a match a day each side of July.
    rows = [("1", date(2022, 8, 1), "a", "b", 1, 0), ("2", date(2022, 8, 1), "c", "d", 2, 2), ("3", date(2023, 6, 30), "b", "a", 3, 0),
            ("4", date(2023, 7, 1), "a", "c", 0, 1), ("5", date(2023, 7, 1), "c", "b", 1, 1), ("6", date(2024, 9, 1), "d", "a", 1, 0)]
    matches = spark.createDataFrame(rows, "idevent string, dateevent date, home string, away string, _hs int, _as int")
    want = _brute_force_ratings(rows)
    played = models.replay(matches)
    got = {r.team_id: (r.rating, r.matches, r.last_date) for r in models._last_ratings(played).collect()}
    assert got.keys() == want.keys()
    assert all(math.isclose(got[t][0], want[t][0], abs_tol=1e-9) and got[t][1:] == want[t][1:] for t in want)
    assert models.replay(matches.limit(0)).count() == 0
