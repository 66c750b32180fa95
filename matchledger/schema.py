"""Column names and types of the match history and of the feed records.

The history table has 46 columns in a fixed order; the first is the event key and
the last is the computed outcome. Feed records carry the first 45 of them, spelled in
camelCase, every value delivered as text.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The history table's columns in table order, lower case, with their Spark types.
HISTORY_COLUMNS: list[tuple[str, T.DataType]] = [
    ("idevent", T.StringType()),
    ("idsoccerxml", T.StringType()),
    ("idapifootball", T.StringType()),
    ("strevent", T.StringType()),
    ("streventalternate", T.StringType()),
    ("strfilename", T.StringType()),
    ("strsport", T.StringType()),
    ("idleague", T.StringType()),
    ("strleague", T.StringType()),
    ("strseason", T.StringType()),
    ("strdescriptionen", T.StringType()),
    ("strhometeam", T.StringType()),
    ("strawayteam", T.StringType()),
    ("inthomescore", T.StringType()),
    ("intround", T.IntegerType()),
    ("intawayscore", T.IntegerType()),
    ("intspectators", T.IntegerType()),
    ("strofficial", T.StringType()),
    ("strtimestamp", T.StringType()),
    ("dateevent", T.DateType()),
    ("dateeventlocal", T.DateType()),
    ("strtime", T.StringType()),
    ("strtimelocal", T.StringType()),
    ("strtvstation", T.StringType()),
    ("idhometeam", T.StringType()),
    ("idawayteam", T.StringType()),
    ("intscore", T.StringType()),
    ("intscorevotes", T.StringType()),
    ("strresult", T.StringType()),
    ("strvenue", T.StringType()),
    ("strcountry", T.StringType()),
    ("strcity", T.StringType()),
    ("strposter", T.StringType()),
    ("strsquare", T.StringType()),
    ("strfanart", T.StringType()),
    ("strthumb", T.StringType()),
    ("strbanner", T.StringType()),
    ("strmap", T.StringType()),
    ("strtweet1", T.StringType()),
    ("strtweet2", T.StringType()),
    ("strtweet3", T.StringType()),
    ("strvideo", T.StringType()),
    ("strstatus", T.StringType()),
    ("strpostponed", T.StringType()),
    ("strlocked", T.StringType()),
    ("result", T.StringType()),
]

HISTORY_NAMES: list[str] = [name for name, _ in HISTORY_COLUMNS]
KEY = "idevent"
# Columns after the key, in table order: the tie-break order for choosing one row per key.
NON_KEY_NAMES: list[str] = HISTORY_NAMES[1:]
# Fields a feed record may carry (every history column except the computed outcome).
FEED_FIELDS: list[str] = HISTORY_NAMES[:-1]
INT_FIELDS = ("intround", "intawayscore", "intspectators")
DATE_FIELDS = ("dateevent", "dateeventlocal")


def history_schema(key_nullable: bool = True) -> T.StructType:
    """The 46-column history schema; ``key_nullable=False`` declares the key NOT NULL."""
    return T.StructType(
        [T.StructField(n, t, key_nullable if n == KEY else True) for n, t in HISTORY_COLUMNS]
    )


# Raw landed tables.
REQUESTS_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("team_id", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

RESPONSES_SCHEMA = T.StructType(
    [
        T.StructField("response_id", T.LongType()),
        T.StructField("request_id", T.LongType()),
        T.StructField("team_id", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("error", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

OUTBOX_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("idevent", T.StringType()),
        T.StructField("subject", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)
