"""Column-level building blocks (``Column -> Column``)."""

from matchledger.functions.scores import (
    date_from_text,
    int_from_text,
    is_blank,
    outcome,
    outcome_from_text,
    outcome_literal,
)
from matchledger.functions.text import alert_body, build_url, fill_template, render_error

__all__ = [
    "alert_body",
    "build_url",
    "date_from_text",
    "fill_template",
    "int_from_text",
    "is_blank",
    "outcome",
    "outcome_from_text",
    "outcome_literal",
    "render_error",
]
