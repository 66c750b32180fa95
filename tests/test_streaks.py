"""Home losing runs on hand-built histories, checked against a brute-force scan."""

from __future__ import annotations

import datetime as dt
import random

from matchledger.plans import history_reports as hist
from matchledger.schema import HISTORY_NAMES, history_schema


def _history(spark, rows):
    base = {n: None for n in HISTORY_NAMES}
    return spark.createDataFrame([{**base, **r} for r in rows], history_schema()).select(*HISTORY_NAMES)


def _brute(rows, by_season):
    """Longest run per group by scanning each group's matches in (date, id) order."""
    def order(r):
        return [(r.get(c) is None, r.get(c) or 0) for c in HISTORY_NAMES if c != "idevent"]

    one = {}
    for r in sorted(rows, key=order):
        one.setdefault(r["idevent"], r)
    groups = {}
    for r in one.values():
        hs = (r["inthomescore"] or "").strip()
        if r["dateevent"] is None or r["intawayscore"] is None or not hs.lstrip("-").isdigit():
            continue
        key = (r["idhometeam"].strip(), r["strseason"]) if by_season else (r["idhometeam"].strip(),)
        groups.setdefault(key, []).append((r["dateevent"], r["idevent"], int(hs) < r["intawayscore"]))
    out = set()
    for key, ms in groups.items():
        best, run = None, []
        for d, i, loss in sorted(ms):
            if loss:
                run.append(d)
                if best is None or len(run) > best[0]:
                    best = (len(run), run[0], run[-1])
            else:
                run = []
        if best:
            out.add((*key, *best))
    return out


def _got(df):
    return {tuple(r) for r in df.collect()}


def _random_rows(seed, n=400):
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        day = dt.date(2020, 7, 1) + dt.timedelta(days=rng.randrange(0, 700))
        season = f"{day.year - (day.month < 7)}-{day.year + (day.month >= 7)}"
        rows.append({
            "idevent": str(rng.randrange(0, n)),  # repeated ids on purpose
            "idhometeam": rng.choice(["1", " 1", "2", "3 "]),
            "strseason": season if rng.random() > 0.05 else None,
            "dateevent": day if rng.random() > 0.03 else None,
            "inthomescore": rng.choice(["0", "1", " 2", "3", "x", None]),
            "intawayscore": rng.choice([0, 1, 2, 3, None]),
            "strvideo": str(k),
        })
    return rows


def test_runs_cross_months_but_not_seasons(spark):
    loss, win = ("0", 1), ("2", 1)
    spec = [
        ("a", dt.date(2021, 4, 30), "2020-2021", loss),
        ("b", dt.date(2021, 5, 1), "2020-2021", loss),
        ("c", dt.date(2021, 5, 20), "2020-2021", loss),
        ("d", dt.date(2021, 8, 10), "2021-2022", loss),
        ("e", dt.date(2021, 9, 1), "2021-2022", loss),
        ("f", dt.date(2021, 9, 5), "2021-2022", win),
        ("g", dt.date(2021, 10, 1), "2021-2022", loss),
        ("h", dt.date(2021, 10, 2), "2021-2022", loss),
    ]
    rows = [{"idevent": i, "idhometeam": "7", "strseason": s, "dateevent": d, "inthomescore": h, "intawayscore": a}
            for i, d, s, (h, a) in spec]
    h = _history(spark, rows)
    assert _got(hist.home_loss_streaks(h)) == {("7", 5, dt.date(2021, 4, 30), dt.date(2021, 9, 1))}
    assert _got(hist.home_loss_streaks_by_season(h)) == {
        ("7", "2020-2021", 3, dt.date(2021, 4, 30), dt.date(2021, 5, 20)),
        # Two runs of two in 2021-2022: the earlier one wins the tie.
        ("7", "2021-2022", 2, dt.date(2021, 8, 10), dt.date(2021, 9, 1)),
    }


def test_random_histories_match_brute_force(spark):
    for seed in range(3):
        rows = _random_rows(seed)
        h = _history(spark, rows)
        assert _got(hist.home_loss_streaks(h)) == _brute(rows, False)
        assert _got(hist.home_loss_streaks_by_season(h)) == _brute(rows, True)
