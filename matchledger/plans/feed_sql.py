"""Reference SQL (DuckDB dialect) for the feed-side jobs, used to test the Spark jobs.

Tables are registered under their own names (``feed_requests``, ``feed_responses``,
``match_history``, ``alert_outbox``). The run is the latest run id.
"""

from __future__ import annotations

from matchledger.schema import FEED_FIELDS, HISTORY_NAMES, NON_KEY_NAMES

_COLS = ", ".join(HISTORY_NAMES)
_ORDER = ", ".join(f"{c} ASC NULLS LAST" for c in NON_KEY_NAMES)


def _field(f: str) -> str:
    # The value of the last member whose name equals ``f`` ignoring case, as text.
    return (f"json_extract_string(rec, '$.\"' || list_filter(json_keys(rec), lambda k: lower(k) = '{f}')[-1] || '\"')"
            f" AS {f}")


_FIELDS = ",\n       ".join(_field(f) for f in FEED_FIELDS)
_KNOWN = ", ".join(f"'{f}'" for f in FEED_FIELDS)

# Every record object of every 200 response whose body is an object with a results array.
PARSED_RECORDS_SQL = f"""
WITH ok AS (
  SELECT response_id, request_id, fetched_at, body FROM feed_responses
  WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.results') = 'ARRAY'),
el AS (
  SELECT response_id, request_id, fetched_at, CAST(p AS INTEGER) AS pos,
         json_extract(body, '$.results[' || p || ']') AS rec
  FROM ok, unnest(range(CAST(json_array_length(body, '$.results') AS BIGINT))) AS t(p))
SELECT response_id, request_id, fetched_at, pos, rec,
       {_FIELDS},
       list_sort(list_distinct(list_filter(list_transform(json_keys(rec), lambda k: lower(k)),
                                           lambda k: NOT list_contains([{_KNOWN}], k)))) AS extra_fields
FROM el WHERE json_type(rec) = 'OBJECT'
"""

PARSED_RESPONSES_SQL = f"""
SELECT response_id, pos, {", ".join(FEED_FIELDS)}, extra_fields FROM ({PARSED_RECORDS_SQL}) p
"""


def _int(c: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({c}), '[+-]?[0-9]+') THEN TRY_CAST(trim({c}) AS INTEGER) END)"


def _date(c: str) -> str:
    return f"(CASE WHEN regexp_full_match(trim({c}), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN TRY_CAST(trim({c}) AS DATE) END)"


def _blank(c: str) -> str:
    return f"({c} IS NULL OR trim({c}) = '')"


_TYPED = {f: _int(f) for f in ("intround", "intawayscore", "intspectators")}
_TYPED.update({f: _date(f) for f in ("dateevent", "dateeventlocal")})
_TYPED["idevent"] = "trim(idevent)"
_RESULT = (f"CASE WHEN {_int('inthomescore')} > {_int('intawayscore')} THEN 'W' "
           f"WHEN {_int('inthomescore')} < {_int('intawayscore')} THEN 'L' "
           f"WHEN {_int('inthomescore')} = {_int('intawayscore')} THEN 'T' END")
_BAD = " OR ".join(f"(NOT {_blank(f)} AND {_TYPED[f]} IS NULL)"
                   for f in ("intround", "intawayscore", "intspectators", "dateevent", "dateeventlocal"))
_TYPED_COLS = ", ".join(f"{_TYPED.get(f, f)} AS {f}" for f in FEED_FIELDS)

# Every record typed as a history row with the reason the load would refuse it.
CONFORMED_RECORDS_SQL = f"""
SELECT response_id, pos, request_id, fetched_at, rec, idevent_raw, {_COLS},
       CASE WHEN idevent IS NULL OR idevent = '' THEN 'null_key'
            WHEN bad THEN 'bad_value' WHEN result IS NULL THEN 'unscored' END AS reason
FROM (
  SELECT response_id, pos, request_id, fetched_at, rec, idevent AS idevent_raw, {_TYPED_COLS},
         {_RESULT} AS result, ({_BAD}) AS bad
  FROM ({PARSED_RECORDS_SQL}) p) t
"""

CONFORMED_FEED_RECORDS_SQL = f"SELECT response_id, pos, {_COLS}, reason FROM ({CONFORMED_RECORDS_SQL}) c"

REFUSED_RECORDS_SQL = f"""
SELECT response_id, pos, idevent_raw AS idevent, reason FROM ({CONFORMED_RECORDS_SQL}) c WHERE reason IS NOT NULL
"""

_LATEST_RUN = "(SELECT max(run_id) FROM feed_requests)"

# The accepted, typed records of the latest run, repeats kept.
LATEST_RUN_BATCH_SQL = f"""
SELECT * FROM ({CONFORMED_RECORDS_SQL}) c
WHERE reason IS NULL AND request_id IN (SELECT request_id FROM feed_requests WHERE run_id = {_LATEST_RUN})
"""

_NOT_STORED = "NOT EXISTS (SELECT 1 FROM match_history h WHERE trim(h.idevent) = b.idevent)"

NEW_SCORED_MATCHES_SQL = f"""
SELECT idevent, dateevent, idhometeam, inthomescore, intawayscore, result, strvideo
FROM ({LATEST_RUN_BATCH_SQL}) b WHERE {_NOT_STORED}
"""

NEW_BATCH_RECORDS_SQL = f"SELECT response_id, pos, {_COLS} FROM ({LATEST_RUN_BATCH_SQL}) b WHERE {_NOT_STORED}"

BATCH_STORED_MARKER_SQL = f"""
SELECT response_id, pos, idevent, result, CASE WHEN {_NOT_STORED} THEN 'left_only' ELSE 'both' END AS merge
FROM ({LATEST_RUN_BATCH_SQL}) b
"""

UNMATCHED_BATCH_RECORDS_SQL = f"SELECT response_id, pos, idevent, result FROM ({LATEST_RUN_BATCH_SQL}) b WHERE {_NOT_STORED}"

BATCH_LOSSES_SQL = f"SELECT response_id, pos, {_COLS} FROM ({LATEST_RUN_BATCH_SQL}) b WHERE result = 'L'"

BATCH_LOSS_COUNT_SQL = f"""
SELECT {_LATEST_RUN} AS run_id, count(*) FILTER (WHERE result = 'L') AS losses,
       count(*) FILTER (WHERE result = 'L') > 0 AS has_loss
FROM ({LATEST_RUN_BATCH_SQL}) b
"""

RECORD_OUTCOMES_SQL = f"""
SELECT response_id, pos, inthomescore, intawayscore,
       CASE WHEN {_int('inthomescore')} > {_int('intawayscore')} THEN 'W'
            WHEN {_int('inthomescore')} < {_int('intawayscore')} THEN 'L'
            WHEN {_int('inthomescore')} = {_int('intawayscore')} THEN 'T' END AS result
FROM ({PARSED_RECORDS_SQL}) p
"""

# Rows the weekly load appends: one per new key, the least by the other columns.
LOAD_APPENDED_ROWS_SQL = f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY idevent ORDER BY {_ORDER}) AS rn__
  FROM ({LATEST_RUN_BATCH_SQL}) b WHERE {_NOT_STORED}) x
WHERE rn__ = 1
"""

BACKFILL_ROWS_SQL = f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY idevent ORDER BY {_ORDER}) AS rn__
  FROM ({CONFORMED_RECORDS_SQL}) b WHERE reason IS NULL AND {_NOT_STORED}) x
WHERE rn__ = 1
"""

RESPONSE_ERRORS_SQL = """
SELECT response_id, request_id, status, reason,
       CASE reason WHEN 'status' THEN 'Error fetching data from the API. Status code: ' || status
                                      || ', Content: ' || coalesce(body, '')
                   WHEN 'transport' THEN error END AS message
FROM (
  SELECT *, CASE WHEN status IS NULL THEN 'transport' WHEN status <> 200 THEN 'status'
                 WHEN NOT coalesce(json_valid(body), false) OR json_type(body) <> 'OBJECT' THEN 'malformed'
                 WHEN NOT list_contains(json_keys(body), 'results') THEN 'no_results'
                 WHEN json_type(body, '$.results') NOT IN ('ARRAY', 'NULL') THEN 'malformed' END AS reason
  FROM feed_responses) r
WHERE reason IS NOT NULL
"""

RENDERED_ERRORS_SQL = """
SELECT response_id, status, 'Error fetching data from the API. Status code: ' || status || ', Content: '
       || coalesce(body, '') AS message
FROM feed_responses WHERE status IS NOT NULL AND status <> 200
"""

RESPONSE_ACCEPTANCE_SQL = """
SELECT response_id, request_id, status, coalesce(status = 200, false) AS accepted FROM feed_responses
"""

RETRY_STATS_SQL = """
WITH per AS (
  SELECT q.run_id, q.request_id, count(r.response_id) AS attempts,
         count(*) FILTER (WHERE r.status = 200) AS ok,
         count(*) FILTER (WHERE r.status = 429) AS s429,
         count(*) FILTER (WHERE r.status BETWEEN 500 AND 599) AS s5xx,
         count(*) FILTER (WHERE r.status BETWEEN 400 AND 499 AND r.status <> 429) AS s4xx,
         count(*) FILTER (WHERE r.response_id IS NOT NULL AND r.status IS NULL) AS tr
  FROM feed_requests q LEFT JOIN feed_responses r ON r.request_id = q.request_id GROUP BY ALL)
SELECT run_id, count(*) FILTER (WHERE attempts >= 2) AS retried, count(*) FILTER (WHERE ok = 0) AS never_ok,
       CAST(sum(s429) AS BIGINT) AS s429, CAST(sum(s5xx) AS BIGINT) AS s5xx,
       CAST(sum(s4xx) AS BIGINT) AS s4xx_other, CAST(sum(tr) AS BIGINT) AS transport
FROM per GROUP BY run_id
"""

LATE_LANDINGS_SQL = """
SELECT r.response_id, q.run_id, r.fetched_at,
       (epoch_us(r.fetched_at) - epoch_us(CAST(substr(q.run_id, 12) AS TIMESTAMPTZ))) / 3.6e9 AS delay_hours
FROM feed_responses r JOIN feed_requests q ON q.request_id = r.request_id
WHERE r.fetched_at > CAST(substr(q.run_id, 12) AS TIMESTAMPTZ) + INTERVAL 24 HOUR
"""

FEED_URLS_SQL = """
SELECT request_id, team_id,
       'https://feeds.example.org/api/v1/json/demo/eventslast.php?id=' || replace(url_encode(trim(team_id)), '%20', '+') AS url
FROM feed_requests
"""

UNKNOWN_FIELDS_SQL = f"""
SELECT field, count(*) AS records, count(DISTINCT response_id) AS responses,
       min(fetched_at) AS first_seen, max(fetched_at) AS last_seen
FROM (SELECT response_id, fetched_at, unnest(extra_fields) AS field FROM ({PARSED_RECORDS_SQL}) p) u
GROUP BY field
"""

_OBS = f"SELECT * FROM ({CONFORMED_RECORDS_SQL}) c WHERE reason IS NULL"

SCORE_CORRECTIONS_SQL = f"""
WITH o AS (SELECT idevent, fetched_at, response_id, pos, {_int('inthomescore')} AS h, intawayscore AS a FROM ({_OBS}) x),
v AS (SELECT idevent, count(*) AS versions FROM (SELECT DISTINCT idevent, h, a FROM o) d GROUP BY idevent HAVING count(*) >= 2),
f AS (SELECT idevent, arg_min({{'h': h, 'a': a, 't': fetched_at}}, (fetched_at, response_id, pos)) AS fst,
             arg_max({{'h': h, 'a': a, 't': fetched_at}}, (fetched_at, response_id, pos)) AS lst FROM o GROUP BY idevent)
SELECT f.idevent, fst.h AS first_home, fst.a AS first_away, lst.h AS last_home, lst.a AS last_away, versions,
       fst.t AS first_seen, lst.t AS last_seen
FROM f JOIN v USING (idevent)
"""

LATE_ARRIVALS_SQL = f"""
WITH f AS (SELECT idevent, arg_min({{'d': dateevent, 'h': idhometeam, 't': fetched_at}}, (fetched_at, response_id, pos)) AS e
           FROM ({_OBS}) x GROUP BY idevent)
SELECT idevent, e.d AS dateevent, e.h AS idhometeam, e.t AS first_seen,
       CAST(CAST(timezone('UTC', e.t) AS DATE) - e.d AS INTEGER) AS lag_days
FROM f WHERE NOT EXISTS (SELECT 1 FROM match_history h WHERE trim(h.idevent) = f.idevent)
"""

UPCOMING_FIXTURES_SQL = f"""
WITH l AS (
  SELECT trim(idevent) AS idevent,
         arg_max({{'h': inthomescore, 'a': intawayscore, 's': strstatus, 'd': dateevent, 'ht': idhometeam,
                  'at': idawayteam, 't': fetched_at}}, (fetched_at, response_id, pos)) AS x
  FROM ({PARSED_RECORDS_SQL}) p WHERE NOT {_blank('idevent')} GROUP BY 1)
SELECT idevent, {_date('x.d')} AS dateevent, x.ht AS idhometeam, x.at AS idawayteam, x.t AS seen_at
FROM l WHERE {_blank('x.h')} AND {_blank('x.a')} AND x.s IS DISTINCT FROM 'Match Finished'
"""

_ONE = f"""SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY idevent ORDER BY {_ORDER}) AS rn__ FROM match_history) t WHERE rn__ = 1"""

VIDEO_LINK_UPDATES_SQL = f"""
WITH n AS (SELECT idevent, arg_max({{'v': strvideo, 't': fetched_at}}, (fetched_at, response_id, pos)) AS x
           FROM ({_OBS}) o WHERE NOT {_blank('strvideo')} GROUP BY idevent)
SELECT h.idevent, h.strvideo AS stored_video, n.x.v AS new_video, n.x.t AS seen_at
FROM ({_ONE}) h JOIN n ON n.idevent = h.idevent WHERE {_blank('h.strvideo')}
"""

FEED_HISTORY_DRIFT_SQL = f"""
WITH n AS (SELECT idevent, arg_max({{'h': inthomescore, 'a': intawayscore, 'v': strvideo, 's': strstatus,
                                     't': fetched_at}}, (fetched_at, response_id, pos)) AS x
           FROM ({_OBS}) o GROUP BY idevent),
d AS (
  SELECT h.idevent, n.x.t AS seen_at,
         list_sort(list_filter([
           CASE WHEN trim(h.inthomescore) IS DISTINCT FROM trim(n.x.h) THEN 'inthomescore' END,
           CASE WHEN h.intawayscore IS DISTINCT FROM n.x.a THEN 'intawayscore' END,
           CASE WHEN h.strstatus IS DISTINCT FROM n.x.s THEN 'strstatus' END,
           CASE WHEN h.strvideo IS DISTINCT FROM n.x.v THEN 'strvideo' END], lambda c: c IS NOT NULL)) AS changed
  FROM ({_ONE}) h JOIN n ON n.idevent = h.idevent)
SELECT idevent, changed, seen_at FROM d WHERE len(changed) > 0
"""

RUN_SUMMARY_SQL = f"""
WITH err AS ({RESPONSE_ERRORS_SQL}),
rec AS (SELECT q.run_id, c.idevent FROM ({_OBS}) c JOIN feed_requests q ON q.request_id = c.request_id),
m AS (SELECT run_id, count(*) AS matches,
             count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM match_history h WHERE trim(h.idevent) = d.idevent)) AS unstored
      FROM (SELECT DISTINCT run_id, idevent FROM rec) d GROUP BY run_id)
SELECT q.run_id, count(DISTINCT q.request_id) AS requests,
       (SELECT count(*) FROM feed_responses r JOIN feed_requests q2 ON q2.request_id = r.request_id WHERE q2.run_id = q.run_id) AS responses,
       (SELECT count(*) FROM err JOIN feed_requests q2 ON q2.request_id = err.request_id WHERE q2.run_id = q.run_id) AS failed,
       (SELECT count(*) FROM rec WHERE rec.run_id = q.run_id) AS records,
       coalesce(any_value(m.matches), 0) AS matches, coalesce(any_value(m.unstored), 0) AS unstored
FROM feed_requests q LEFT JOIN m ON m.run_id = q.run_id GROUP BY q.run_id
"""

DISTINCT_MATCHES_PER_RUN_SQL = f"""
SELECT q.run_id, count(DISTINCT c.idevent) AS est_matches
FROM ({_OBS}) c JOIN feed_requests q ON q.request_id = c.request_id GROUP BY q.run_id
"""

SCHEMA_VARIANTS_SQL = f"""
SELECT q.run_id, count(*) AS records,
       count(*) FILTER (WHERE list_bool_and(list_transform(json_keys(rec), lambda k: k = lower(k)))) AS lower_names,
       count(*) FILTER (WHERE json_type(rec, '$."' || list_filter(json_keys(rec), lambda k: lower(k) = 'inthomescore')[-1] || '"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                           OR json_type(rec, '$."' || list_filter(json_keys(rec), lambda k: lower(k) = 'intawayscore')[-1] || '"') IN ('BIGINT', 'UBIGINT', 'DOUBLE')) AS numeric_scores,
       count(*) FILTER (WHERE len(extra_fields) > 0) AS with_unknown
FROM ({PARSED_RECORDS_SQL}) p JOIN feed_requests q ON q.request_id = p.request_id GROUP BY q.run_id
"""

MATCH_SIGHTINGS_SQL = f"""
SELECT idevent, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen, count(DISTINCT response_id) AS polls
FROM ({_OBS}) o GROUP BY idevent
"""

RUN_COUNTERS_SQL = f"""
WITH err AS ({RESPONSE_ERRORS_SQL}),
rec AS (SELECT response_id, count(*) AS n FROM ({_OBS}) o GROUP BY response_id)
SELECT q.run_id, count(*) AS responses, count(err.response_id) AS failed,
       CAST(coalesce(sum(rec.n), 0) AS BIGINT) AS records, max(r.fetched_at) AS last_fetched
FROM feed_responses r JOIN feed_requests q ON q.request_id = r.request_id
LEFT JOIN err ON err.response_id = r.response_id LEFT JOIN rec ON rec.response_id = r.response_id
GROUP BY q.run_id
"""

# Keys the history holds after loading every landed response once (first write wins).
HISTORY_KEYS_AFTER_INGEST_SQL = f"""
SELECT idevent FROM match_history
UNION ALL
SELECT DISTINCT idevent FROM ({_OBS}) o
WHERE NOT EXISTS (SELECT 1 FROM match_history h WHERE trim(h.idevent) = o.idevent)
"""

# Every record of a match, played or not, numbered in the order it was seen.
_SEEN = f"""
SELECT * REPLACE (trim(idevent) AS idevent),
       row_number() OVER (PARTITION BY trim(idevent) ORDER BY fetched_at, response_id, pos) AS k
FROM ({PARSED_RECORDS_SQL}) p WHERE NOT {_blank('idevent')}
"""

MATCH_VERSIONS_SQL = f"""
WITH s AS ({_SEEN}),
v AS (SELECT b.* FROM s b LEFT JOIN s a ON a.idevent = b.idevent AND a.k = b.k - 1
      WHERE a.k IS NULL OR (a.dateevent, a.inthomescore, a.intawayscore, a.strvideo, a.strstatus)
        IS DISTINCT FROM (b.dateevent, b.inthomescore, b.intawayscore, b.strvideo, b.strstatus))
SELECT idevent, CAST(row_number() OVER w AS INTEGER) AS version, dateevent, inthomescore, intawayscore, strvideo, strstatus,
       fetched_at AS valid_from, lead(fetched_at) OVER w AS valid_to
FROM v WINDOW w AS (PARTITION BY idevent ORDER BY k)
"""

# For every run, the latest record of each match fetched before it, without any notion of periods.
REQUEST_PLAN_SQL = f"""
WITH runs AS (SELECT DISTINCT run_id, CAST(substr(run_id, 12) AS TIMESTAMPTZ) AS t FROM feed_requests),
seen AS (SELECT idevent, k, fetched_at, {_date('dateevent')} AS d, trim(idhometeam) AS h, trim(idawayteam) AS a,
                {_blank('inthomescore')} AND {_blank('intawayscore')} AND strstatus IS DISTINCT FROM 'Match Finished' AS open
         FROM ({_SEEN}) s),
latest AS (SELECT run_id, t, arg_max({{'d': d, 'h': h, 'a': a, 'open': open}}, k) AS x
           FROM runs JOIN seen ON fetched_at < t GROUP BY run_id, t, idevent),
due AS (SELECT run_id, unnest(list_distinct([x.h, x.a])) AS team_id FROM latest
        WHERE x.open AND x.d - CAST(timezone('UTC', t) AS DATE) BETWEEN 0 AND 6),
club AS (SELECT trim(idhometeam) AS team_id FROM match_history WHERE NOT {_blank('idhometeam')}
         GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
every AS (SELECT run_id, team_id, 1 AS n FROM due UNION ALL SELECT run_id, team_id, 0 FROM runs, club)
SELECT run_id, team_id, team_id IN (SELECT team_id FROM club) AS followed, CAST(sum(n) AS BIGINT) AS fixtures
FROM every WHERE NOT {_blank('team_id')} GROUP BY run_id, team_id
"""

_OTHER = ", ".join(f for f in FEED_FIELDS if f != "idevent")

NEW_VERSIONS_BY_RESPONSE_SQL = f"""
WITH s AS ({_SEEN}),
n AS (SELECT b.response_id, count(*) AS records,
             count(*) FILTER (WHERE a.k IS NULL OR a.f IS DISTINCT FROM b.f) AS new_records
      FROM (SELECT *, row({_OTHER}) AS f FROM s) b LEFT JOIN (SELECT *, row({_OTHER}) AS f FROM s) a
        ON a.idevent = b.idevent AND a.k = b.k - 1 GROUP BY b.response_id)
SELECT response_id, coalesce(records, 0) AS records, coalesce(new_records, 0) AS new_records, coalesce(new_records, 0) > 0 AS kept
FROM feed_responses LEFT JOIN n USING (response_id)
"""

POLL_GAPS_SQL = f"""
WITH p AS (SELECT trim(r.team_id) AS team_id, r.response_id, r.fetched_at, list(o.idevent) AS ids,
                  min(o.dateevent) AS a, max(o.dateevent) AS z
           FROM ({_OBS}) o JOIN feed_responses r USING (response_id) GROUP BY ALL),
q AS (SELECT *, lag(response_id) OVER w AS previous_id, lag(ids) OVER w AS before, lag(z) OVER w AS last_before
      FROM p WINDOW w AS (PARTITION BY team_id ORDER BY fetched_at, response_id))
SELECT team_id, response_id, previous_id, last_before, a AS first_after
FROM q WHERE previous_id IS NOT NULL AND NOT list_has_any(ids, before)
"""

LATEST_HISTORY_SQL = f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY idevent ORDER BY fetched_at DESC, response_id DESC, pos DESC) AS rn__ FROM ({_OBS}) o) x
WHERE rn__ = 1
UNION ALL
SELECT {_COLS} FROM (
  SELECT * REPLACE (trim(idevent) AS idevent), row_number() OVER (PARTITION BY trim(idevent) ORDER BY {_ORDER}) AS rn__ FROM match_history) h
WHERE rn__ = 1 AND idevent NOT IN (SELECT idevent FROM ({_OBS}) o)
"""

FEED_FIELD_TYPES_SQL = f"""
WITH k AS (SELECT rec, unnest(list_distinct(json_keys(rec))) AS name FROM ({PARSED_RECORDS_SQL}) p),
m AS (SELECT lower(name) AS field, json_type(rec, '$."' || name || '"') AS t,
             trim(json_extract_string(rec, '$."' || name || '"')) AS v FROM k),
c AS (SELECT field, count(*) AS members,
             list_sort(list(DISTINCT CASE t WHEN 'VARCHAR' THEN 'string' WHEN 'NULL' THEN 'null' WHEN 'BOOLEAN' THEN 'boolean'
                                     WHEN 'ARRAY' THEN 'array' WHEN 'OBJECT' THEN 'object' ELSE 'number' END)) AS json_types,
             count(*) FILTER (WHERE v <> '') AS filled,
             count(*) FILTER (WHERE regexp_full_match(v, '-?[0-9]+') AND TRY_CAST(v AS INTEGER) IS NOT NULL) AS ints,
             count(*) FILTER (WHERE {_date('v')} IS NOT NULL) AS dates
      FROM m GROUP BY field)
SELECT *, CASE WHEN filled > 0 AND filled = ints THEN 'int' WHEN filled > 0 AND filled = dates THEN 'date' ELSE 'string' END AS column_type
FROM c
"""

# Rows that the original job's rules append: text scores, unscored matches as ties.
ORIGINAL_RULES_ROWS_SQL = f"""
SELECT {_COLS} FROM (
  SELECT *, row_number() OVER (PARTITION BY idevent ORDER BY {_ORDER}) AS rn__
  FROM (SELECT c.* REPLACE (CASE WHEN p.inthomescore > p.intawayscore THEN 'W' WHEN p.inthomescore < p.intawayscore THEN 'L'
                                 ELSE 'T' END AS result)
        FROM ({CONFORMED_RECORDS_SQL}) c JOIN ({PARSED_RECORDS_SQL}) p USING (response_id, pos)
        WHERE (reason IS NULL OR reason = 'unscored')
          AND c.request_id IN (SELECT request_id FROM feed_requests WHERE run_id = {_LATEST_RUN})) b
  WHERE {_NOT_STORED}) x
WHERE rn__ = 1
"""

REQUEST_ANSWERS_SQL = """
SELECT q.request_id, q.run_id, count(r.response_id) AS attempts,
       arg_max({'s': r.status}, (r.fetched_at, r.response_id)).s AS last_status,
       min(r.fetched_at) FILTER (WHERE r.status = 200) AS answered_at
FROM feed_requests q LEFT JOIN feed_responses r USING (request_id) GROUP BY ALL
"""

SETTLED_LOSSES_SQL = f"""
WITH club AS (SELECT trim(idhometeam) AS t FROM match_history WHERE NOT {_blank('idhometeam')}
              GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1),
o AS ({_OBS}),
l AS (SELECT * FROM o WHERE result = 'L' AND trim(idhometeam) IN (SELECT t FROM club)
      AND fetched_at + INTERVAL 8 DAY <= (SELECT max(fetched_at) FROM feed_responses)
      AND NOT EXISTS (SELECT 1 FROM o x WHERE x.idevent = o.idevent AND x.result <> 'L'
                      AND x.fetched_at BETWEEN o.fetched_at AND o.fetched_at + INTERVAL 8 DAY))
SELECT idevent, min(fetched_at) + INTERVAL 8 DAY AS settled_at FROM l
WHERE idevent NOT IN (SELECT trim(idevent) FROM alert_outbox) GROUP BY idevent
"""
