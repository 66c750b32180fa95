"""Column expressions that read feed text as typed values and label outcomes.

Everything here is a built-in Spark expression, so it runs inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_TEXT = r"^[+-]?[0-9]+$"
_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: Column | str) -> Column:
    """True when the text is null or only spaces."""
    c = _col(c)
    return c.isNull() | (F.trim(c) == "")


def int_from_text(c: Column | str) -> Column:
    """Trimmed base-10 integer text as INT; null when blank, malformed or out of range."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_INTEGER_TEXT), t.try_cast("int"))


def date_from_text(c: Column | str) -> Column:
    """Trimmed ``yyyy-MM-dd`` text as DATE; null when blank or not a real calendar date."""
    t = F.trim(_col(c))
    return F.when(t.rlike(_DATE_TEXT), F.try_to_date(t, "yyyy-MM-dd"))


def outcome(home: Column | str, away: Column | str) -> Column:
    """Home side's outcome from two integer scores: 'W', 'L' or 'T'; null if a score is null."""
    h, a = _col(home), _col(away)
    return F.when(h > a, "W").when(h < a, "L").when(h == a, "T")


def outcome_from_text(home_text: Column | str, away: Column | str) -> Column:
    """Outcome with the home score given as text and read as a trimmed integer."""
    return outcome(int_from_text(home_text), _col(away).try_cast("int"))


def outcome_literal(home_text: Column | str, away: Column | str) -> Column:
    """The original job's rule: compare the scores as text, anything undecided is a tie.

    The away score is compared as its decimal text, so '10' against 2 is a loss and an
    empty home score against 0 is a loss. Spark compares strings by code point.
    """
    h = _col(home_text)
    a = _col(away).cast("string")
    return (
        F.when(h.isNull() | a.isNull(), "T")
        .when(h > a, "W")
        .when(h < a, "L")
        .otherwise("T")
    )


# The same rules as SQL text, for building wide projections with one ``selectExpr`` call.


def is_blank_sql(c: str) -> str:
    """SQL: the text is null or only spaces."""
    return f"({c} IS NULL OR trim({c}) = '')"


def int_from_text_sql(c: str) -> str:
    """SQL: trimmed base-10 integer text as INT, else null."""
    return f"(CASE WHEN trim({c}) RLIKE '{_INTEGER_TEXT}' THEN try_cast(trim({c}) AS INT) END)"


def date_from_text_sql(c: str) -> str:
    """SQL: trimmed yyyy-MM-dd text as DATE, else null."""
    return f"(CASE WHEN trim({c}) RLIKE '{_DATE_TEXT}' THEN try_to_date(trim({c}), 'yyyy-MM-dd') END)"


def outcome_sql(home: str, away: str) -> str:
    """SQL: 'W', 'L' or 'T' from two integer expressions; null if either is null."""
    return (f"(CASE WHEN {home} > {away} THEN 'W' WHEN {home} < {away} THEN 'L' "
            f"WHEN {home} = {away} THEN 'T' END)")


def outcome_text_sql(home: str, away: str) -> str:
    """SQL: the original job's rule on two score texts, compared by code point; undecided is a tie."""
    return f"(CASE WHEN {home} > {away} THEN 'W' WHEN {home} < {away} THEN 'L' ELSE 'T' END)"
