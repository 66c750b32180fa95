"""Reference SQL (DuckDB dialect) for the history reports, used to test the Spark jobs.

Each constant states one report's answer over tables registered under their own names
(``match_history``, ``match_stage``, ``alert_outbox``, ``feed_requests``).
"""

from __future__ import annotations

from matchledger.schema import HISTORY_NAMES, NON_KEY_NAMES

_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in NON_KEY_NAMES)
_COLS = ", ".join(HISTORY_NAMES)

# One row per idevent: the least by the other columns in table order, nulls last.
ONE_ROW_PER_MATCH_SQL = f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY idevent ORDER BY {_ORDER}) AS rn__
  FROM match_history) t
WHERE rn__ = 1
"""

# Home score read as a trimmed base-10 integer.
_HS = "(CASE WHEN regexp_full_match(trim(inthomescore), '[+-]?[0-9]+') THEN TRY_CAST(trim(inthomescore) AS INTEGER) END)"

# History rows with both scores as integers, with the home side's outcome.
SCORED_MATCHES_SQL = f"""
SELECT *, CASE WHEN hs > intawayscore THEN 'W' WHEN hs < intawayscore THEN 'L' ELSE 'T' END AS outcome
FROM (SELECT *, {_HS} AS hs FROM ({ONE_ROW_PER_MATCH_SQL}) o) s
WHERE hs IS NOT NULL AND intawayscore IS NOT NULL
"""

CLASSIFY_OUTCOME_SQL = f"""
SELECT idevent, inthomescore, intawayscore,
       CASE WHEN {_HS} > intawayscore THEN 'W' WHEN {_HS} < intawayscore THEN 'L'
            WHEN {_HS} = intawayscore THEN 'T' END AS result_int
FROM match_history
"""

CLASSIFY_OUTCOME_LITERAL_SQL = """
SELECT idevent, inthomescore, intawayscore,
       CASE WHEN inthomescore IS NULL OR intawayscore IS NULL THEN 'T'
            WHEN inthomescore > CAST(intawayscore AS VARCHAR) THEN 'W'
            WHEN inthomescore < CAST(intawayscore AS VARCHAR) THEN 'L' ELSE 'T' END AS result_raw
FROM match_history
"""

VIDEO_LINKS_SQL = """
SELECT idevent, strvideo, (strvideo IS NOT NULL AND trim(strvideo) <> '') AS has_link FROM match_history
"""

KEY_SCAN_SQL = "SELECT idevent FROM match_history"

HOME_TEAM_MATCHES_SQL = f"""
SELECT {_COLS} FROM match_history
WHERE trim(idhometeam) = (SELECT t FROM (SELECT trim(idhometeam) AS t, count(*) AS n FROM match_history
                          WHERE idhometeam IS NOT NULL GROUP BY 1 ORDER BY n DESC, t LIMIT 1))
"""

LATEST_FIVE_PER_TEAM_SQL = f"""
SELECT idhometeam, CAST(rank AS INTEGER) AS rank, idevent, dateevent, inthomescore, intawayscore, result FROM (
  SELECT *, row_number() OVER (PARTITION BY idhometeam ORDER BY dateevent DESC NULLS LAST, idevent DESC) AS rank
  FROM ({ONE_ROW_PER_MATCH_SQL}) o) r
WHERE rank <= 5
"""

HOME_RECORD_BY_SEASON_SQL = f"""
SELECT trim(idhometeam) AS idhometeam, strseason, count(*) AS played,
       count(*) FILTER (WHERE outcome = 'W') AS wins, count(*) FILTER (WHERE outcome = 'L') AS losses,
       count(*) FILTER (WHERE outcome = 'T') AS ties,
       CAST(sum(hs) AS BIGINT) AS goals_for, CAST(sum(intawayscore) AS BIGINT) AS goals_against
FROM ({SCORED_MATCHES_SQL}) s GROUP BY 1, 2
"""

SCORELINE_FREQUENCY_SQL = f"""
SELECT idleague, hs AS home, intawayscore AS away, count(*) AS matches,
       count(*) / sum(count(*)) OVER (PARTITION BY idleague) AS share
FROM ({SCORED_MATCHES_SQL}) s GROUP BY idleague, hs, intawayscore
"""

HEAD_TO_HEAD_SQL = f"""
WITH p AS (
  SELECT trim(idhometeam) AS h, trim(idawayteam) AS a, hs, intawayscore AS aws FROM ({SCORED_MATCHES_SQL}) s
  WHERE trim(idhometeam) <> trim(idawayteam)),
q AS (
  SELECT least(h, a) AS team_a, greatest(h, a) AS team_b,
         CASE WHEN h <= a THEN hs ELSE aws END AS ag, CASE WHEN h <= a THEN aws ELSE hs END AS bg FROM p)
SELECT team_a, team_b, count(*) AS matches, count(*) FILTER (WHERE ag > bg) AS a_wins,
       count(*) FILTER (WHERE ag < bg) AS b_wins, count(*) FILTER (WHERE ag = bg) AS draws,
       CAST(sum(ag) AS BIGINT) AS a_goals, CAST(sum(bg) AS BIGINT) AS b_goals
FROM q GROUP BY 1, 2
"""

POSTPONED_MATCHES_SQL = f"""
SELECT idevent, dateevent, idhometeam, strstatus, strpostponed, result AS stored_result
FROM ({ONE_ROW_PER_MATCH_SQL}) o
WHERE lower(trim(strpostponed)) = 'yes' OR lower(trim(strstatus)) = 'postponed'
   OR inthomescore IS NULL OR trim(inthomescore) = ''
"""

STORED_LABEL_DRIFT_SQL = f"""
SELECT * FROM (
  SELECT idevent, inthomescore, intawayscore, result AS stored,
         CASE WHEN {_HS} > intawayscore THEN 'W' WHEN {_HS} < intawayscore THEN 'L'
              WHEN {_HS} = intawayscore THEN 'T' END AS expected
  FROM ({ONE_ROW_PER_MATCH_SQL}) o) d
WHERE expected IS NULL OR expected IS DISTINCT FROM stored
"""

RELABELLED_HISTORY_SQL = f"""
SELECT * REPLACE (CASE WHEN {_HS} > intawayscore THEN 'W' WHEN {_HS} < intawayscore THEN 'L'
                       WHEN {_HS} = intawayscore THEN 'T' END AS result)
FROM ({ONE_ROW_PER_MATCH_SQL}) o
"""

RECENT_FORM_SQL = f"""
WITH r AS (
  SELECT trim(idhometeam) AS team, outcome, dateevent,
         row_number() OVER (PARTITION BY trim(idhometeam) ORDER BY dateevent DESC NULLS LAST, idevent DESC) AS rn
  FROM ({SCORED_MATCHES_SQL}) s)
SELECT team AS idhometeam, string_agg(outcome, '' ORDER BY rn) AS form,
       arg_min(dateevent, rn) AS last_date
FROM r WHERE rn <= 5 GROUP BY team
"""

HOME_LOSS_STREAKS_SQL = f"""
WITH s AS (
  SELECT trim(idhometeam) AS team, dateevent, idevent, outcome = 'L' AS loss,
         row_number() OVER (PARTITION BY trim(idhometeam) ORDER BY dateevent, idevent) AS n
  FROM ({SCORED_MATCHES_SQL}) x WHERE dateevent IS NOT NULL),
l AS (
  SELECT *, n - row_number() OVER (PARTITION BY team ORDER BY n) AS island FROM s WHERE loss),
runs AS (
  SELECT team, island, count(*) AS streak, min(n) AS first_n, min(dateevent) AS start_date,
         max(dateevent) AS end_date FROM l GROUP BY team, island)
SELECT team AS idhometeam, CAST(streak AS INTEGER) AS streak, start_date, end_date FROM (
  SELECT *, row_number() OVER (PARTITION BY team ORDER BY streak DESC, first_n) AS k FROM runs) b
WHERE k = 1
"""

HOME_LOSS_STREAKS_BY_SEASON_SQL = f"""
WITH s AS (
  SELECT trim(idhometeam) AS team, strseason, dateevent, idevent, outcome = 'L' AS loss,
         row_number() OVER (PARTITION BY trim(idhometeam), strseason ORDER BY dateevent, idevent) AS n
  FROM ({SCORED_MATCHES_SQL}) x WHERE dateevent IS NOT NULL),
l AS (
  SELECT *, n - row_number() OVER (PARTITION BY team, strseason ORDER BY n) AS island FROM s WHERE loss),
runs AS (
  SELECT team, strseason, island, count(*) AS streak, min(n) AS first_n, min(dateevent) AS start_date,
         max(dateevent) AS end_date FROM l GROUP BY team, strseason, island)
SELECT team AS idhometeam, strseason, CAST(streak AS INTEGER) AS streak, start_date, end_date FROM (
  SELECT *, row_number() OVER (PARTITION BY team, strseason ORDER BY streak DESC, first_n) AS k FROM runs) b
WHERE k = 1
"""

ATTENDANCE_BY_VENUE_SEASON_SQL = f"""
SELECT strvenue, strseason, count(*) AS matches, avg(intspectators) AS avg_spectators,
       max(intspectators) AS max_spectators, CAST(sum(intspectators) AS BIGINT) AS total_spectators
FROM ({ONE_ROW_PER_MATCH_SQL}) o WHERE intspectators IS NOT NULL GROUP BY strvenue, strseason
"""

_DIFF_FLAGS = ", ".join(
    f"CASE WHEN count(DISTINCT coalesce(CAST({c} AS VARCHAR), '\x00null')) > 1 THEN '{c}' END" for c in NON_KEY_NAMES
)
CONFLICTING_DUPLICATES_SQL = f"""
WITH d AS (SELECT * FROM match_history WHERE idevent IN
           (SELECT idevent FROM match_history GROUP BY idevent HAVING count(*) >= 2)),
v AS (SELECT {_COLS}, count(*) AS c FROM d GROUP BY ALL)
SELECT idevent, CAST(sum(c) AS BIGINT) AS rows, count(*) AS versions,
       list_sort(list_filter([{_DIFF_FLAGS}], lambda x: x IS NOT NULL)) AS differing
FROM v GROUP BY idevent
"""

TEAM_NAME_VARIANTS_SQL = """
WITH b AS (
  SELECT trim(idhometeam) AS team, strhometeam AS raw,
         regexp_replace(regexp_replace(strhometeam, '^\\s+|\\s+$', '', 'g'), '\\s+', ' ', 'g') AS norm
  FROM match_history WHERE idhometeam IS NOT NULL AND strhometeam IS NOT NULL),
c AS (SELECT team, norm, count(*) AS n FROM b GROUP BY ALL),
best AS (SELECT team, norm AS canonical FROM (
  SELECT *, row_number() OVER (PARTITION BY team ORDER BY n DESC, norm) AS k FROM c) x WHERE k = 1)
SELECT best.team AS idhometeam, canonical, count(DISTINCT raw) AS raw_variants,
       count(DISTINCT lower(norm)) AS variants
FROM best JOIN b ON b.team = best.team GROUP BY best.team, canonical
"""

MONTHLY_GOAL_TRENDS_SQL = f"""
SELECT idleague, CAST(date_trunc('month', dateevent) AS DATE) AS month, count(*) AS matches,
       CAST(sum(hs + intawayscore) AS BIGINT) AS goals,
       avg(CASE WHEN outcome = 'W' THEN 1.0 ELSE 0.0 END) AS home_win_share,
       avg(CASE WHEN outcome = 'T' THEN 1.0 ELSE 0.0 END) AS tie_share,
       avg(CASE WHEN outcome = 'L' THEN 1.0 ELSE 0.0 END) AS home_loss_share
FROM ({SCORED_MATCHES_SQL}) s WHERE dateevent IS NOT NULL GROUP BY 1, 2
"""

SEASON_STANDINGS_SQL = f"""
WITH sides AS (
  SELECT idleague, strseason, trim(idhometeam) AS team_id, hs AS gf, intawayscore AS ga FROM ({SCORED_MATCHES_SQL}) s
  UNION ALL
  SELECT idleague, strseason, trim(idawayteam), intawayscore, hs FROM ({SCORED_MATCHES_SQL}) s),
t AS (
  SELECT idleague, strseason, team_id, count(*) AS played, count(*) FILTER (WHERE gf > ga) AS wins,
         count(*) FILTER (WHERE gf = ga) AS ties, count(*) FILTER (WHERE gf < ga) AS losses,
         CAST(sum(gf) AS BIGINT) AS goals_for, CAST(sum(ga) AS BIGINT) AS goals_against
  FROM sides GROUP BY ALL)
SELECT *, wins * 3 + ties AS points,
       CAST(rank() OVER (PARTITION BY idleague, strseason
                         ORDER BY wins * 3 + ties DESC, goals_for - goals_against DESC, goals_for DESC) AS INTEGER)
         AS position
FROM t
"""

LOST_MATCH_ALERT_KEYS_SQL = f"""
SELECT idevent FROM (
  SELECT {_COLS}, row_number() OVER (PARTITION BY idevent ORDER BY {_ORDER}) AS rn__
  FROM match_history WHERE result = 'L') t WHERE rn__ = 1
"""

MISSING_ALERTS_SQL = f"""
SELECT idevent, dateevent, idhometeam FROM ({SCORED_MATCHES_SQL}) s
WHERE outcome = 'L'
  AND dateevent >= CAST(substr((SELECT min(run_id) FROM feed_requests), 12, 10) AS DATE) - INTERVAL 28 DAY
  AND trim(idevent) NOT IN (SELECT trim(idevent) FROM alert_outbox)
"""

REPEATED_ALERTS_SQL = """
SELECT idevent, count(DISTINCT run_id) AS runs, min(run_id) AS first_run, max(run_id) AS last_run
FROM alert_outbox GROUP BY idevent HAVING count(DISTINCT run_id) >= 2
"""

FIRST_ALERT_PER_MATCH_SQL = """
SELECT run_id, idevent, subject, body FROM (
  SELECT *, row_number() OVER (PARTITION BY idevent ORDER BY run_id, subject, body) AS k FROM alert_outbox) x
WHERE k = 1
"""

STAGE_ALREADY_STORED_SQL = f"""
SELECT s.idevent,
       (SELECT count(*) FROM match_history h WHERE trim(h.idevent) = trim(s.idevent)) AS history_rows,
       EXISTS (SELECT 1 FROM match_history h WHERE {' AND '.join(f'h.{c} IS NOT DISTINCT FROM s.{c}' for c in HISTORY_NAMES)})
         AS same
FROM match_stage s
WHERE EXISTS (SELECT 1 FROM match_history h WHERE trim(h.idevent) = trim(s.idevent))
"""

STAGED_ROWS_TO_RESUME_SQL = f"""
SELECT {_COLS} FROM match_stage s
WHERE NOT EXISTS (SELECT 1 FROM match_history h WHERE trim(h.idevent) = trim(s.idevent))
"""

HISTORY_WITH_STAGE_SQL = f"SELECT {_COLS} FROM match_history UNION ALL SELECT {_COLS} FROM match_stage"

HISTORY_COPY_SQL = f"SELECT {_COLS} FROM match_history"

EMPTY_STAGE_SQL = f"SELECT {_COLS} FROM match_history WHERE false"

ONE_ROW_PER_MATCH_REPORT_SQL = ONE_ROW_PER_MATCH_SQL

# Every match day's table by counting all matches up to that day again.
TITLE_RACE_SQL = f"""
WITH m AS (SELECT *, row(idleague, strseason) AS ls FROM ({SCORED_MATCHES_SQL}) s WHERE dateevent IS NOT NULL),
sides AS (SELECT ls, dateevent AS d, trim(idhometeam) AS team_id, hs AS gf, intawayscore AS ga FROM m
          UNION ALL SELECT ls, dateevent, trim(idawayteam), intawayscore, hs FROM m),
t AS (SELECT y.ls, y.d, s.team_id, count(*) AS played,
             CAST(sum(CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END) AS BIGINT) AS points, sum(gf - ga) AS gd, sum(gf) AS gf
      FROM (SELECT DISTINCT ls, d FROM sides) y JOIN sides s ON s.ls IS NOT DISTINCT FROM y.ls AND s.d <= y.d GROUP BY ALL),
r AS (SELECT *, rank() OVER (PARTITION BY ls, d ORDER BY points DESC, gd DESC, gf DESC) AS p FROM t)
SELECT ls[1] AS idleague, ls[2] AS strseason, d AS dateevent, team_id, played, points,
       points - (SELECT max(points) FROM r b WHERE b.ls IS NOT DISTINCT FROM a.ls AND b.d = a.d AND b.p > 1) AS lead
FROM r a WHERE p = 1
"""

_TRIMMED_SQL = SCORED_MATCHES_SQL.replace("match_history", "(SELECT * REPLACE (trim(idevent) AS idevent) FROM match_history) i")

MATCHES_UNDER_TWO_IDS_SQL = f"""
WITH m AS (SELECT *, trim(idhometeam) AS h, trim(idawayteam) AS a FROM ({_TRIMMED_SQL}) s
           WHERE trim(idhometeam) <> '' AND trim(idawayteam) <> '')
SELECT x.idevent, y.idevent AS other_idevent, CAST(abs(x.dateevent - y.dateevent) AS INTEGER) AS days_apart
FROM m x JOIN m y ON x.h = y.h AND x.a = y.a AND x.hs = y.hs AND x.intawayscore = y.intawayscore AND x.idevent < y.idevent
WHERE abs(x.dateevent - y.dateevent) <= 1
"""

ALERT_DELIVERY_SQL = """
SELECT a.run_id, a.idevent, count(r.receipt_id) AS receipts,
       coalesce(bool_or(lower(trim(r.status)) = 'delivered'), false) AS delivered,
       min(r.delivered_at) FILTER (WHERE lower(trim(r.status)) = 'delivered') AS delivered_at
FROM (SELECT *, row_number() OVER () AS n FROM alert_outbox) a
LEFT JOIN alert_receipts r ON trim(r.run_id) = trim(a.run_id) AND trim(r.idevent) = trim(a.idevent)
GROUP BY a.n, a.run_id, a.idevent
"""

# The warehouse after it held the staged matches and the history was copied over.
WAREHOUSE_ROWS_SQL = f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY idevent ORDER BY source, {_ORDER}) AS rn__ FROM (
    SELECT * REPLACE (trim(idevent) AS idevent), 1 AS source FROM match_stage
    UNION ALL BY NAME SELECT * REPLACE (trim(idevent) AS idevent), 2 AS source FROM match_history) b) t
WHERE rn__ = 1
"""
