"""Column expressions that build addresses and message text."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Defaults for the feed address and the messages, as the original job worded them.
DEFAULT_URL_PREFIX = "https://feeds.example.org/api/v1/json/demo/eventslast.php?id="
DEFAULT_ERROR_TEMPLATE = "Error fetching data from the API. Status code: {status}, Content: {body}"
DEFAULT_ALERT_SUBJECT = "New loss for the followed club"
DEFAULT_ALERT_LEAD = "A loss was recorded for the followed club."


def build_url(team_id: Column | str, prefix: str = DEFAULT_URL_PREFIX) -> Column:
    """Prefix followed by the trimmed team id, percent-encoded as a form value."""
    t = F.col(team_id) if isinstance(team_id, str) else team_id
    return F.concat(F.lit(prefix), F.url_encode(F.regexp_replace(t, r"^\s+|\s+$", "")))


def fill_template(template: str, values: dict[str, Column]) -> Column:
    """Replace ``{name}`` placeholders of a fixed template by column values.

    The template is split once on the driver, so each row only concatenates; a null value
    is written as the empty string.
    """
    pattern = re.compile(r"\{(" + "|".join(re.escape(k) for k in values) + r")\}")
    parts: list[Column] = []
    pos = 0
    for m in pattern.finditer(template):
        if m.start() > pos:
            parts.append(F.lit(template[pos : m.start()]))
        parts.append(F.coalesce(values[m.group(1)].cast("string"), F.lit("")))
        pos = m.end()
    if pos < len(template):
        parts.append(F.lit(template[pos:]))
    return F.concat(*parts) if parts else F.lit("")


def render_error(
    status: Column | str, body: Column | str, template: str = DEFAULT_ERROR_TEMPLATE
) -> Column:
    """Failure text for a response, from its status code and body."""
    s = F.col(status) if isinstance(status, str) else status
    b = F.col(body) if isinstance(body, str) else body
    return fill_template(template, {"status": s, "body": b})


def alert_body(columns: list[str], lead: str = DEFAULT_ALERT_LEAD) -> Column:
    """Alert body: the lead sentence, a newline, 'Details: ' and the row as a JSON object.

    Nulls are written as JSON null, dates as yyyy-MM-dd and integers as numbers.
    """
    row_json = F.to_json(
        F.struct(*[F.col(c) for c in columns]),
        {"ignoreNullFields": "false", "dateFormat": "yyyy-MM-dd"},
    )
    return F.concat(F.lit(lead + "\nDetails: "), row_json)
