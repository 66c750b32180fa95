"""Decoding landed feed responses into match records.

A response body is expected to be a JSON object whose ``results`` member is an array of
match records, with nothing but white space after it. Each body is tokenised once, straight
into ``ARRAY<MAP<STRING,STRING>>``: string values arrive as their text, numbers as their
decimal text and nested values as compact JSON, so no record is lost to a type mismatch. The
slower checks that tell the kinds of bad bodies apart only run on the rows whose first parse
failed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchledger.functions.text import DEFAULT_ERROR_TEMPLATE, render_error
from matchledger.operators.fence import fence
from matchledger.schema import FEED_FIELDS

_END = "_end"
_STRICT = {"allowSingleQuotes": "false"}
#: Frames a number while a body is decoded, so that the parser leaves its spelling alone.
_MARK = "\ue000\ue001"
_STRING_OR_OTHER = r'(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"|[^"0-9-])*+'
_NUMBERS = rf"\G({_STRING_OR_OTHER})(-?[0-9][0-9.eE+-]*+)"
#: Numbers that the parser would write in another way than the body does.
_RESPELLED = r"[:\[,]\s*(-0|-?[0-9]+[.eE])"


def whole_body(body: Column, results: str) -> Column:
    """The body as a struct whose ``results`` has the given type; null unless it is one JSON object.

    The parser stops at the end of the first value. Listing the body in front of an end mark
    shows whether anything else followed: only then does the list hold just the two. A
    ``results`` of another type reads as null.
    """
    listed = F.from_json(F.concat(F.lit("["), body, F.lit(f',{{"{_END}":1}}]')),
                         f"ARRAY<STRUCT<results:{results},{_END}:INT>>", _STRICT)
    # The one-element array names the decoded list, so that it is computed once.
    return F.transform(F.array(listed), lambda a: F.when((F.size(a) == 2) & (a[1][_END] == 1), a[0]))[0]


def record_maps(body: Column | str = "body", values: str = "STRING") -> Column:
    """The ``results`` array of a body as maps; null when there is no such array.

    Elements that are not JSON objects become null entries, so positions stay the
    0-based index in ``results``. Values of type VARIANT keep their JSON types.
    """
    b = F.col(body) if isinstance(body, str) else body
    record = f"MAP<STRING,{values}>"
    # The second form is only reached when the first failed, e.g. on an array mixing objects and scalars.
    element_wise = F.transform(
        whole_body(b, "ARRAY<STRING>")["results"],
        lambda e: F.when(F.ltrim(e).startswith("{"), F.from_json(e, record)),
    )
    return F.coalesce(whole_body(b, f"ARRAY<{record}>")["results"], element_wise)


def response_error_reason(status: Column | str = "status", body: Column | str = "body",
                          records: Column | str = "_records") -> Column:
    """Why a response cannot deliver records, or null when it can.

    'transport' (no status), 'status' (not 200), 'malformed' (not a JSON object, or a
    ``results`` that is neither an array nor null) or 'no_results' (no ``results`` member).
    A null or empty ``results`` array is not an error: it delivers zero records.
    """
    s = F.col(status) if isinstance(status, str) else status
    b = F.col(body) if isinstance(body, str) else body
    r = F.col(records) if isinstance(records, str) else records
    bad_object = F.transform(
        F.array(whole_body(b, "STRING")),
        lambda o: F.when(o.isNull() | o["results"].isNotNull(), "malformed")
        .when(~F.array_contains(F.json_object_keys(b), "results"), "no_results"),
    )[0]
    return (
        F.when(s.isNull(), "transport")
        .when(s != 200, "status")
        .when(r.isNotNull(), F.lit(None).cast("string"))
        .otherwise(bad_object)
    )


def with_envelope(responses: DataFrame) -> DataFrame:
    """Add ``_records`` (the decoded array, only for status 200) and ``error_reason``.

    Select the columns you need first: the decoded columns are fenced, and columns carried
    through the fence are read even when unused later.
    """
    return fence(
        responses.withColumn("_records", F.when(F.col("status") == 200, record_maps("body"))).withColumn(
            "error_reason", response_error_reason()
        )
    )


def response_errors(responses: DataFrame, template: str = DEFAULT_ERROR_TEMPLATE) -> DataFrame:
    """Responses that cannot deliver records, with the reason and the failure text."""
    return (
        with_envelope(responses.select("response_id", "request_id", "status", "body", "error"))
        .where(F.col("error_reason").isNotNull())
        .select(
            "response_id",
            "request_id",
            "status",
            F.col("error_reason").alias("reason"),
            F.when(F.col("error_reason") == "status", render_error("status", "body", template))
            .when(F.col("error_reason") == "transport", F.col("error"))
            .alias("message"),
        )
    )


def exploded_records(responses: DataFrame, keep: tuple[str, ...] = (), body: Column | str = "body",
                     values: str = "STRING") -> DataFrame:
    """One row per record object: ``response_id``, ``pos``, ``_rec`` (the map) and ``keep``."""
    maps = F.when(F.col("status") == 200, record_maps(body, values))
    # The outer form keeps the optimizer from copying the decode into an inferred
    # "non-empty array" filter, which would parse every body again; the generator
    # computes each record once, whatever later filters refer to.
    return (
        responses.select("response_id", *keep, F.posexplode_outer(maps).alias("pos", "_rec"))
        .where(F.col("_rec").isNotNull())
        .withColumn("pos", F.col("pos").cast("int"))
    )


def field_value(rec: Column | str, name: str) -> Column:
    """A record's value for ``name`` matched ignoring case; a repeated name's last value wins."""
    m = F.col(rec) if isinstance(rec, str) else rec
    lowered_rev = F.reverse(lowered_names(m))
    p = F.array_position(lowered_rev, name)
    return F.when(p > 0, F.element_at(F.map_values(m), -p.cast("int")))


def field_values(records: Column, names: tuple[str, ...]) -> Column:
    """The values of ``names`` in every record of a decoded array, as structs; null entries go.

    A record's names are lower-cased once, whatever the number of fields.
    """
    looked = F.transform(F.filter(records, lambda m: m.isNotNull()), lambda m: F.struct(
        F.reverse(lowered_names(m)).alias("names"),
        F.concat(F.array(F.lit(None).cast("string")), F.reverse(F.map_values(m))).alias("values")))
    return F.transform(looked, lambda r: F.struct(*[
        F.element_at(r["values"], F.array_position(r["names"], n).cast("int") + 1).alias(n) for n in names]))


_SEP = "\u0001"


def lowered_names(rec: Column | str) -> Column:
    """A record's member names lower-cased, in order (string functions only, so it compiles)."""
    m = F.col(rec) if isinstance(rec, str) else rec
    keys = F.map_keys(m)
    return F.when(F.size(keys) > 0, F.split(F.lower(F.array_join(keys, _SEP)), _SEP)).otherwise(
        F.array().cast("array<string>")
    )


def with_lookup_columns(df: DataFrame, rec: str = "_rec") -> DataFrame:
    """Add ``_lk`` (the record's names lower-cased, last first) and ``_lv`` (values, aligned).

    Computed once per record, so each field lookup is one array scan; ``_lv`` starts with a
    null so that position 0 (name absent) reads as null.
    """
    m = F.col(rec)
    return df.withColumn("_lk", F.reverse(lowered_names(m))).withColumn(
        "_lv", F.concat(F.array(F.lit(None).cast("string")), F.reverse(F.map_values(m)))
    )


def looked_up_sql(name: str) -> str:
    """SQL for the value of field ``name`` from the lookup columns (see ``with_lookup_columns``)."""
    return f"element_at(_lv, CAST(array_position(_lk, '{name}') AS INT) + 1)"


def parse_responses(responses: DataFrame, keep: tuple[str, ...] = (), fields: list[str] | None = None) -> DataFrame:
    """Every record of every 200 response with a ``results`` array, fields as text.

    Columns: ``response_id``, ``pos``, any ``keep`` columns of the response, then the 45 feed
    fields in lower case (null when absent) and ``extra_fields``, or only ``fields`` where
    given: looking a field up costs time in every record. The projection is one list of SQL
    expressions, so building it is a single call into the JVM.
    """
    recs = with_lookup_columns(exploded_records(responses, keep))
    known = ", ".join(f"'{f}'" for f in FEED_FIELDS)
    extra = [f"array_sort(array_except(_lk, array({known}))) AS extra_fields"] if fields is None else []
    return recs.selectExpr(
        "response_id", "pos", *[f"`{k}`" for k in keep],
        *[f"{looked_up_sql(f)} AS {f}" for f in fields or FEED_FIELDS], *extra,
    )


def raw_record_text(body: Column | str = "body", pos: Column | str = "pos") -> Column:
    """The record at ``pos`` of a body's ``results`` as compact JSON text, values as sent."""
    b = F.col(body) if isinstance(body, str) else body
    p = F.col(pos) if isinstance(pos, str) else pos
    path = F.concat(F.lit("$.results["), p.cast("string"), F.lit("]"))
    return F.call_function("get_json_object", b, path)


def _marked_numbers(body: Column) -> Column:
    """The body with its numbers written as marked strings, if the parser would respell any."""
    marked = F.regexp_replace(body, F.lit(_NUMBERS), F.lit(f'$1"{_MARK}$2{_MARK}"'))
    return F.when(body.rlike(_RESPELLED), marked).otherwise(body)


def record_fields_long(responses: DataFrame) -> DataFrame:
    """One row per record and member name, the last occurrence of a repeated name winning.

    Values are text: strings as they are, numbers as the body spells them, objects and arrays
    as compact JSON, and null for a JSON null.
    """
    return record_members(exploded_records(responses, body=_marked_numbers(F.col("body")))).select(
        "response_id", "pos", "field",
        F.when(F.contains("value", F.lit(_MARK)), F.regexp_replace("value", f'"?{_MARK}"?', ""))
        .otherwise(F.col("value")).alias("value"),
    )


def json_type(value: Column) -> Column:
    """The JSON type of a variant value: array, boolean, null, number, object or string.

    Whole numbers are told apart as 'integer'; use ``is_number`` for both kinds.
    """
    t = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | (t == "VOID"), "null").when(t == "STRING", "string").when(t == "BOOLEAN", "boolean")
        .when(t.startswith("ARRAY"), "array").when(t.startswith("OBJECT"), "object")
        .when(t == "BIGINT", "integer").otherwise("number")
    )


def is_number(type_name: Column) -> Column:
    """True for the two numeric types of ``json_type``."""
    return type_name.isin("integer", "number")


def record_members(recs: DataFrame) -> DataFrame:
    """``response_id, pos, field, value`` of exploded records; a repeated name's last value counts."""
    entries = F.map_entries(F.col("_rec"))
    keys = F.map_keys(F.col("_rec"))
    n = F.size(keys)
    # Keep an entry only where its name does not occur again later in the same object.
    last_only = F.filter(
        entries, lambda e, i: (n - F.array_position(F.reverse(keys), e["key"])) == i
    )
    return recs.select("response_id", "pos", F.explode(last_only).alias("_e")).select(
        "response_id", "pos", F.col("_e.key").alias("field"), F.col("_e.value").alias("value"))
