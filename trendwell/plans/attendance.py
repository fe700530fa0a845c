"""How many people to expect at each event, from everyone's latest answer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendwell.functions.columns import is_yes, total, weight_of


def event_attendance(records: DataFrame) -> DataFrame:
    """One row per event: going, not_going and headcount (the RSVPs that say yes, with guests).

    ``records`` are landed RSVPs, repeats and changed answers included.  Records of one RSVP
    share its id; those without an id (0) are matched by member and event.  Only an RSVP's
    latest record counts: by last change, then by landing.  Of records that agree in both, a
    "no" counts before a "yes" and few guests before many, so that no number is too high.
    Records without an event come together as event null.

    Records are first reduced to one per RSVP and event, before the shuffle where possible,
    so neither a popular event nor the records without ids pile up in one task.
    """
    without_id = F.coalesce("rsvp_id", F.lit(0)) == 0
    event = F.col("event.event_id")
    rows = records.select(
        F.coalesce("rsvp_id", F.lit(0)).alias("rsvp_id"),
        F.when(without_id, F.col("member.member_id")).alias("member_id"),
        F.when(without_id, event).alias("of_event"),
        event.alias("event_id"), F.col("event.event_name").alias("event_name"),
        F.struct((-F.coalesce("mtime", F.lit(0))).alias("changed"), (-F.unix_micros("landed_ts")).alias("landed"),
                 is_yes(F.col("response")).alias("going"), F.coalesce("guests", F.lit(0)).alias("guests")).alias("answer"))
    rsvp = ["rsvp_id", "member_id", "of_event"]
    per_event = rows.groupBy(*rsvp, "event_id").agg(F.min("answer").alias("answer"), F.max("event_name").alias("event_name"))
    newest_first = Window.partitionBy(*rsvp).orderBy("answer", "event_id")
    judged = per_event.withColumn("latest", F.row_number().over(newest_first) == 1)
    going, weight = F.col("latest") & F.col("answer.going"), weight_of(F.col("answer.guests"))
    return judged.groupBy("event_id").agg(
        F.max("event_name").alias("event_name"),
        F.count_if(going).alias("going"),
        F.count_if(F.col("latest") & ~F.col("answer.going")).alias("not_going"),
        F.coalesce(total(F.when(going, weight)), F.lit(0)).alias("headcount"),
    ).filter(F.col("going") + F.col("not_going") > 0)
