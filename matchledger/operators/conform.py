"""Conforming parsed feed records to typed history rows.

A record is typed once: the key is trimmed, integer and date fields are parsed from
trimmed text (blank gives null), other text is kept as sent, and the home side's outcome
is computed from the integer scores. Every record keeps its row; ``reason`` says why the
load would refuse it, in order of precedence:

* ``null_key``  - the event id is null or blank
* ``bad_value`` - a non-blank integer or date field does not parse
* ``unscored``  - a score is missing or not an integer, so there is no outcome
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchledger.operators.fence import fence
from matchledger.functions.scores import (
    date_from_text,
    date_from_text_sql,
    int_from_text,
    int_from_text_sql,
    is_blank,
    is_blank_sql,
    outcome_sql,
)
from matchledger.schema import DATE_FIELDS, HISTORY_NAMES, INT_FIELDS, KEY
from matchledger.sources.responses import field_value, field_values

#: Fields that decide whether a record is refused.
CHECKED_FIELDS = (KEY, "inthomescore", *INT_FIELDS, *DATE_FIELDS)


def conform_records(records: DataFrame, keep: tuple[str, ...] = (), columns: list[str] | None = None,
                    outcome_of=None) -> DataFrame:
    """Typed history columns plus ``reason`` for parsed records (see ``parse_responses``).

    Output columns: ``response_id``, ``pos``, ``keep``, the history ``columns`` (default: all
    46), ``reason``. Fewer columns cost less in every record; ``records`` then needs only
    these and ``CHECKED_FIELDS``. ``outcome_of(home, away)`` replaces the integer outcome rule
    by another one over the scores as received, as SQL. The typing is one list of SQL
    expressions (a single call into the JVM to build). Fences before and after it keep its
    generated code apart from that of other steps.
    """
    columns = columns or HISTORY_NAMES
    typed = {f: int_from_text_sql(f) for f in INT_FIELDS}
    typed.update({f: date_from_text_sql(f) for f in DATE_FIELDS})
    typed[KEY] = f"trim({KEY})"
    scored = outcome_sql(int_from_text_sql("inthomescore"), int_from_text_sql("intawayscore"))
    typed["result"] = outcome_of("inthomescore", "intawayscore") if outcome_of else scored
    bad = " OR ".join(f"(NOT {is_blank_sql(f)} AND {typed[f]} IS NULL)" for f in (*INT_FIELDS, *DATE_FIELDS))
    reason = (f"CASE WHEN {is_blank_sql(KEY)} THEN 'null_key' WHEN {bad} THEN 'bad_value' "
              f"WHEN {scored} IS NULL THEN 'unscored' END AS reason")
    kept = [f"`{k}`" for k in keep]
    return fence(fence(records).selectExpr("response_id", "pos", *kept, *[f"{typed.get(n, n)} AS {n}" for n in columns], reason))


def accepted(conformed: DataFrame) -> DataFrame:
    """Records the load accepts, without the ``reason`` column."""
    return conformed.where(F.col("reason").isNull()).drop("reason")


def rejected(conformed: DataFrame) -> DataFrame:
    """Records the load refuses, with their ``reason``."""
    return conformed.where(F.col("reason").isNotNull())


def accepted_record(rec: Column) -> Column:
    """True when a record map (as decoded from a body) would be accepted by the load.

    The same rules as ``conform_records``, evaluated on the map itself.
    """
    return _acceptable({f: field_value(rec, f) for f in CHECKED_FIELDS})


def accepted_values(records: Column) -> Column:
    """The ``CHECKED_FIELDS`` of every accepted record of a decoded array, as structs of text.

    The array isn't exploded. Each record's fields are looked up once, before any rule reads them.
    """
    return F.filter(field_values(records, CHECKED_FIELDS), lambda v: _acceptable({f: v[f] for f in CHECKED_FIELDS}))


def _acceptable(v: dict[str, Column]) -> Column:
    ok_key = ~is_blank(v[KEY])
    ok_values = F.lit(True)
    for f in INT_FIELDS:
        ok_values = ok_values & (is_blank(v[f]) | int_from_text(v[f]).isNotNull())
    for f in DATE_FIELDS:
        ok_values = ok_values & (is_blank(v[f]) | date_from_text(v[f]).isNotNull())
    has_scores = int_from_text(v["inthomescore"]).isNotNull() & int_from_text(v["intawayscore"]).isNotNull()
    return ok_key & ok_values & has_scores


def record_key(rec: Column) -> Column:
    """The trimmed event id of a record map."""
    return F.trim(field_value(rec, KEY))
