"""Decode raw RSVP messages.

A message is parsed once into a VARIANT (``try_parse_json``); every field is then
read from the binary variant.  The decoded fields travel through a one-row
``inline`` generator: Catalyst does not push a filter on generated columns below
the generator, so a later ``interested`` filter cannot make Spark parse the JSON
text a second time.

Bad input never fails the job.  A message is malformed, with the first reason
that applies, when it is

* ``null``       - SQL null,
* ``empty``      - empty or only characters U+0000 to U+0020,
* ``syntax``     - not valid JSON text (truncated, single-quoted, trailing junk),
* ``not_object`` - valid JSON but not an object (an array, the text ``null``),
* ``bad_number`` - an object whose ``rsvp_id``, ``mtime`` or ``guests`` is present
  and not null but neither a JSON number nor a string holding one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendwell.functions.columns import LARGEST_BIGINT, strip_ws
from trendwell.sources.tables import spread

COORDINATES = ["feed_topic", "feed_partition", "msg_offset"]
NUMBER_FIELDS = ["rsvp_id", "mtime", "guests"]

_PARSED = "_variant"
NUMBER = r"^\s*[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?\s*$"


# The fields the RSVP operators read, extracted from the variant in one call.  The
# three numbers are read as text: a number, a numeric string, a boolean, an object
# all stringify, and a decimal cast then tells numbers from the rest.
MESSAGE_TYPE = (
    "struct<response:string, rsvp_id:string, mtime:string, guests:string, "
    "`group`:struct<group_topics:array<struct<topic_name:string>>>, "
    "event:struct<event_name:string>>"
)


def parse_message(value: Column) -> Column:
    """The message as a variant; null unless the text is exactly one JSON value.

    ``try_parse_json`` stops after the first complete value.  Inside brackets, a second
    value or junk after the first is an error or a second element.
    """
    wrapped = F.try_parse_json(F.concat(F.lit("["), value, F.lit("]")))
    element = lambda v, k: F.try_variant_get(v, f"$[{k}]", "variant")
    # A lambda names the parsed value, so that its two uses don't parse it twice.
    return F.get(F.transform(F.array(wrapped), lambda v: F.when(element(v, 1).isNull(), element(v, 0))), F.lit(0))


def _get(v: Column, path: str, type_name: str) -> Column:
    return F.try_variant_get(v, path, type_name)


def number_value(text: Column) -> Column:
    """A JSON number or numeric string, truncated toward zero to bigint; null otherwise.

    Numbers beyond the range of a bigint take its largest or smallest value.
    """
    # The cast to nine decimals rounds, so further digits are cut off before it.
    short = F.regexp_replace(text, r"^([^eE]*\.[0-9]{9})[0-9]+(\s*)$", "$1$2")
    limit = F.when(F.startswith(F.ltrim(text), F.lit("-")), F.lit(-LARGEST_BIGINT)).otherwise(F.lit(LARGEST_BIGINT))
    return F.coalesce(short.try_cast("decimal(38,9)").try_cast("bigint"), F.when(text.rlike(NUMBER), limit))


def is_object_text(value: Column) -> Column:
    """The trimmed text starts with "{" and ends with "}".

    ``parse_message`` reads up to a closing bracket, so text after one must be caught here.
    """
    stripped = strip_ws(value)
    return F.startswith(stripped, F.lit("{")) & F.endswith(stripped, F.lit("}"))


def malformed_reason(value: Column, v: Column, msg: Column) -> Column:
    """First reason that makes a message undecodable, or null for a good message."""
    stripped = strip_ws(value)
    bad_number = F.lit(False)
    for field in NUMBER_FIELDS:
        text = msg[field]
        bad_number = bad_number | (text.isNotNull() & number_value(text).isNull())
    return (
        F.when(value.isNull(), F.lit("null"))
        .when(stripped == F.lit(""), F.lit("empty"))
        .when(v.isNull() | (F.startswith(stripped, F.lit("{")) & ~F.endswith(stripped, F.lit("}"))),
              F.lit("syntax"))
        .when(~F.startswith(stripped, F.lit("{")), F.lit("not_object"))
        .when(bad_number, F.lit("bad_number"))
    )


def decoded_struct(msg: Column, reason: Column) -> Column:
    ok = reason.isNull()
    topic_names = msg["group"]["group_topics"]["topic_name"]

    def default(c: Column, d) -> Column:
        return F.when(ok, F.coalesce(c, d)).otherwise(d)

    return F.struct(
        (~ok).alias("malformed"),
        reason.alias("reason"),
        default(msg["response"], F.lit("no")).alias("response"),
        default(number_value(msg["rsvp_id"]), F.lit(0).cast("bigint")).alias("rsvp_id"),
        default(number_value(msg["mtime"]), F.lit(0).cast("bigint")).alias("mtime"),
        default(number_value(msg["guests"]), F.lit(0).cast("bigint")).alias("guests"),
        default(msg["event"]["event_name"], F.lit("")).alias("event_name"),
        default(topic_names, F.array().cast("array<string>")).alias("topic_names"),
    )


def with_decoded(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Append the decoded RSVP fields (and ``reason``) to every row of ``df``.

    Keeps all existing columns.  Added: malformed, reason, response, rsvp_id,
    mtime, guests, event_name, topic_names.

    The parse, the field extraction and the malformed reason each get their own
    projection.  Common-subexpression elimination does not reach into the branches
    of ``CASE WHEN``, so inlining them into the defaults would repeat the
    extraction once per field.
    """
    df = spread(df)
    keep = [F.col(c) for c in df.columns]
    value = F.col(value_col)
    parsed = df.select(*keep, parse_message(value).alias(_PARSED))
    extracted = parsed.select(*keep, F.col(_PARSED), _get(F.col(_PARSED), "$", MESSAGE_TYPE).alias("_msg"))
    judged = extracted.select(*keep, "_msg",
                              malformed_reason(value, F.col(_PARSED), F.col("_msg")).alias("_reason"))
    decoded = judged.select(*keep, decoded_struct(F.col("_msg"), F.col("_reason")).alias("_decoded"))
    return decoded.select(*keep, F.inline(F.array(F.col("_decoded"))))


DECODED_COLUMNS = ["feed_topic", "feed_partition", "msg_offset", "arrival_ts", "malformed", "response",
                   "rsvp_id", "mtime", "guests", "event_name", "topic_names"]


def decode_rsvps(feed: DataFrame) -> DataFrame:
    """One typed RSVP row per feed row, defaults filled in and a malformed flag.

    Every input row yields a row, exact repeats included; a malformed message takes
    every default (response "no", ids and times 0, no topics).
    """
    return with_decoded(feed.select(*COORDINATES, "arrival_ts", "value")).select(*DECODED_COLUMNS)


def decode_lines(lines: DataFrame) -> DataFrame:
    """One typed RSVP row per captured line (value); blank and broken lines are malformed."""
    return with_decoded(lines.select("value")).select(*DECODED_COLUMNS[4:])


def quarantine_malformed(feed: DataFrame) -> DataFrame:
    """The feed rows that cannot be decoded, with the value as sent and the reason."""
    decoded = with_decoded(feed.select(*COORDINATES, "arrival_ts", "value"))
    return decoded.filter(F.col("malformed")).select(*COORDINATES, "arrival_ts", "value", "reason")


def json_fields(feed: DataFrame) -> DataFrame:
    """Read five values from each message without a declared schema.

    Types are checked strictly and no defaults are applied: a value of another
    JSON type, an absent value and a message that is not an object give null.
    """
    v = parse_message(F.col("value"))
    parsed = spread(feed.select(*COORDINATES, "value")).select(*COORDINATES, "value", v.alias(_PARSED))
    v = F.col(_PARSED)
    is_object = v.isNotNull() & is_object_text(F.col("value"))

    def typed(path: str, variant_type: str, spark_type: str) -> Column:
        x = _get(v, path, "variant")
        return F.when(is_object & (F.schema_of_variant(x) == F.lit(variant_type)), _get(x, "$", spark_type))

    topics = _get(v, "$.group.group_topics", "array<variant>")
    return parsed.select(
        *COORDINATES,
        typed("$.response", "STRING", "string").alias("response"),
        typed("$.rsvp_id", "BIGINT", "bigint").alias("rsvp_id"),
        typed("$.group.group_id", "BIGINT", "bigint").alias("group_id"),
        typed("$.event.event_id", "STRING", "string").alias("event_id"),
        F.when(is_object, F.size(topics)).cast("int").alias("topic_count"),
    ).withColumn("topic_count", F.when(F.col("topic_count") >= 0, F.col("topic_count")))
