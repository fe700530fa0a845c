"""Land raw messages as typed, archive-shaped records, and serialise records back to JSON.

Landing is idempotent: a record is identified by its broker coordinates, exact
repeats collapse, and an append skips coordinates the target already holds.
Malformed messages go to a quarantine table with their reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendwell.operators.decode import (COORDINATES, MESSAGE_TYPE, NUMBER, malformed_reason, number_value,
                                        parse_message)
from trendwell.sources.tables import read_if_exists, spread

# Every archive column as the loader reads it from a message.  Integers come in as
# text and are converted like the RSVP numbers (numbers and numeric strings,
# truncated toward zero).
RECORD_TYPE = (
    "struct<rsvp_id:string, mtime:string, response:string, guests:string, visibility:string, "
    "event:struct<event_id:string, event_name:string, time:string, event_url:string>, "
    "`group`:struct<group_id:string, group_name:string, group_urlname:string, group_city:string, "
    "group_country:string, group_lat:string, group_lon:string, "
    "group_topics:array<struct<urlkey:string, topic_name:string>>>, "
    "member:struct<member_id:string, member_name:string, photo:string>, "
    "venue:struct<venue_id:string, venue_name:string, lat:string, lon:string>>"
)

ARCHIVE_COLUMNS = ["rsvp_id", "mtime", "response", "guests", "visibility", "event", "group", "member",
                   "venue"]


def _struct_or_null(parent: Column, fields: list[tuple[str, Column]]) -> Column:
    return F.when(parent.isNotNull(), F.struct(*[c.alias(n) for n, c in fields]))


def _text(v: Column, path: str, text: Column) -> Column:
    """A string as sent, a number or boolean as its text; null for an object or array.

    Objects and arrays come as JSON text.  Only a text that looks like one is looked up again.
    """
    kind = F.schema_of_variant(F.try_variant_get(v, path, "variant"))
    return F.when(text.rlike(r"^[\[{]"), F.when(kind == F.lit("STRING"), text)).otherwise(text)


def _fraction(text: Column) -> Column:
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def record_columns(rec: Column, v: Column) -> list[Column]:
    """Typed archive columns from the extracted record struct and the whole message."""
    ev, gr, mb, vn = rec["event"], rec["group"], rec["member"], rec["venue"]
    texts = lambda parent, name, *fields: [(f, _text(v, f"$.{name}.{f}", parent[f])) for f in fields]
    top = lambda field: _text(v, f"$.{field}", rec[field]).alias(field)
    topic = lambda e: F.struct(*[
        _text(e, f"$.{f}", F.try_variant_get(e, f"$.{f}", "string")).alias(f) for f in ("urlkey", "topic_name")])
    nested = F.exists(gr["group_topics"], lambda e: F.concat_ws("\n", e["urlkey"], e["topic_name"]).rlike(r"(?m)^[\[{]"))
    topics = F.when(nested, F.transform(F.try_variant_get(v, "$.group.group_topics", "array<variant>"), lambda e: F.when(
        F.startswith(F.schema_of_variant(e), F.lit("OBJECT")), topic(e)))).otherwise(gr["group_topics"])
    return [
        F.coalesce(number_value(rec["rsvp_id"]), F.lit(0).cast("long")).alias("rsvp_id"),
        number_value(rec["mtime"]).alias("mtime"),
        top("response"),
        number_value(rec["guests"]).alias("guests"),
        top("visibility"),
        _struct_or_null(ev, [*texts(ev, "event", "event_id", "event_name"), ("time", number_value(ev["time"])),
                             *texts(ev, "event", "event_url")]).alias("event"),
        _struct_or_null(gr, [("group_id", number_value(gr["group_id"])),
                             *texts(gr, "group", "group_name", "group_urlname", "group_city", "group_country"),
                             ("group_lat", _fraction(gr["group_lat"])), ("group_lon", _fraction(gr["group_lon"])),
                             ("group_topics", topics)]).alias("group"),
        _struct_or_null(mb, [("member_id", number_value(mb["member_id"])),
                             *texts(mb, "member", "member_name", "photo")]).alias("member"),
        _struct_or_null(vn, [("venue_id", number_value(vn["venue_id"])), *texts(vn, "venue", "venue_name"),
                             ("lat", _fraction(vn["lat"])), ("lon", _fraction(vn["lon"]))]).alias("venue"),
    ]


def decode_records(feed: DataFrame) -> DataFrame:
    """Distinct feed records with reason (null when good) and the archive columns.

    Messages are decoded where they were read; exact repeats (same coordinates)
    collapse afterwards, so the shuffle never sits between the scan and the parse.
    """
    records = spread(feed.select(*COORDINATES, "arrival_ts", "value"))
    parsed = records.select("*", parse_message(F.col("value")).alias("_variant"))
    extracted = parsed.select(
        "*", F.try_variant_get(F.col("_variant"), "$", MESSAGE_TYPE).alias("_msg"),
        F.try_variant_get(F.col("_variant"), "$", RECORD_TYPE).alias("_rec"))
    judged = extracted.select(
        *COORDINATES, "arrival_ts", "value", F.struct(*record_columns(F.col("_rec"), F.col("_variant"))).alias("_rec"),
        malformed_reason(F.col("value"), F.col("_variant"), F.col("_msg")).alias("reason"))
    return judged.dropDuplicates(COORDINATES)


def land_rsvp_feed(feed: DataFrame) -> DataFrame:
    """One archive-shaped record per distinct, well-formed feed record; landed_ts = arrival_ts."""
    judged = decode_records(feed)
    good = judged.filter(F.col("reason").isNull())
    return good.select(*COORDINATES, "_rec.*", F.col("arrival_ts").alias("landed_ts"))


def quarantined_records(feed: DataFrame) -> DataFrame:
    """Distinct malformed feed records with their reason."""
    judged = decode_records(feed)
    return judged.filter(F.col("reason").isNotNull()).select(*COORDINATES, "arrival_ts", "value", "reason")


def append_new(df: DataFrame, path: str, key: list[str]) -> int:
    """Append the rows of ``df`` whose ``key`` the Parquet table at ``path`` lacks.

    Re-running with the same input adds nothing.  Returns the number of rows
    appended.
    """
    spark = df.sparkSession
    existing = read_if_exists(spark, path)
    new = df if existing is None else df.join(existing.select(*key), key, "left_anti")
    new = new.cache()
    try:
        count = new.count()
        if count:
            new.write.mode("append").parquet(path)
        return count
    finally:
        new.unpersist()


def encode_rsvp_json(archive: DataFrame) -> DataFrame:
    """rsvp_id and the record as JSON text with every field; nulls written as null."""
    record = F.struct(*[F.col(c) for c in ARCHIVE_COLUMNS])
    return archive.select("rsvp_id", F.to_json(record, {"ignoreNullFields": "false"}).alias("value"))
