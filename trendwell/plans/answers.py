"""Every RSVP's successive answers, with the time each one held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendwell.functions.columns import is_yes, total, weight_of
from trendwell.session import reliable_checkpoint

MILLIS_PER_DAY = 86_400_000
ANSWER = ["member_id", "event_id", "interested", "guests"]


def _with_neighbour(rows: DataFrame, column: str, name: str, earlier: bool) -> DataFrame:
    """Add ``column`` of the same RSVP's previous (or next) row by time.

    Records without an id, member and event are all one RSVP, which may be much of the
    table.  So rows are ordered within each day, and only one value per day is carried over.
    """
    way = F.asc if earlier else F.desc
    edge = F.max_by(column, "valid_from") if earlier else F.min_by(column, "valid_from")
    days = rows.groupBy("rsvp", "day").agg(edge.alias("_edge"))
    days = days.select("rsvp", "day", F.lag("_edge").over(Window.partitionBy("rsvp").orderBy(way("day"))).alias("_beyond"))
    beside = F.lag(column).over(Window.partitionBy("rsvp", "day").orderBy(way("valid_from")))
    return rows.join(days, ["rsvp", "day"]).withColumn(name, F.coalesce(beside, "_beyond")).drop("_beyond")


def rsvp_history(records: DataFrame) -> DataFrame:
    """One row per RSVP and period of an unchanged answer: valid_from, valid_to (milliseconds).

    ``records`` are landed RSVPs, repeats included.  Records of one RSVP share its id; those
    without an id (0) are matched by member and event.  An answer is whether the person comes,
    with how many guests, and who answers for which event; it holds from its ``mtime`` until the
    next other answer.  The period that still holds has no ``valid_to``.  Of records that changed
    at the same time the one landed last counts, then a "no" before a "yes" and few guests before many.
    """
    rsvp_id, member, event = F.coalesce("rsvp_id", F.lit(0)), F.col("member.member_id"), F.col("event.event_id")
    rows = records.select(
        F.struct(rsvp_id.alias("rsvp_id"), F.when(rsvp_id == 0, member).alias("of_member"),
                 F.when(rsvp_id == 0, event).alias("of_event")).alias("rsvp"),
        F.coalesce("mtime", F.lit(0)).alias("valid_from"),
        F.struct((-F.unix_micros("landed_ts")).alias("landed"), is_yes(F.col("response")).alias("interested"),
                 F.coalesce("guests", F.lit(0)).alias("guests"), event.alias("event_id"),
                 member.alias("member_id")).alias("record"))
    latest = rows.groupBy("rsvp", "valid_from").agg(F.min("record").alias("record"))
    answers = reliable_checkpoint(latest.select(
        "rsvp", "valid_from", F.floor(F.col("valid_from") / MILLIS_PER_DAY).alias("day"),
        F.struct(*[F.col(f"record.{c}") for c in ANSWER]).alias("answer")))
    changes = _with_neighbour(answers, "answer", "before", earlier=True).filter(~F.col("answer").eqNullSafe(F.col("before")))
    periods = _with_neighbour(reliable_checkpoint(changes.drop("before")), "valid_from", "valid_to", earlier=False)
    return periods.select("rsvp.rsvp_id", *[f"answer.{c}" for c in ANSWER], "valid_from", "valid_to")


def attendance_at(history: DataFrame, millis: int | None = None) -> DataFrame:
    """Per event: going, not_going and headcount as answered at an instant; by default, as things stand."""
    holds = F.col("valid_to").isNull()
    if millis is not None:
        holds = (F.col("valid_from") <= millis) & (holds | (F.col("valid_to") > millis))
    return history.filter(holds).groupBy("event_id").agg(
        F.count_if("interested").alias("going"), F.count_if(~F.col("interested")).alias("not_going"),
        F.coalesce(total(F.when(F.col("interested"), weight_of(F.col("guests")))), F.lit(0)).alias("headcount"))
