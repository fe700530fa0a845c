"""Suggest groups to members, by where people of their own groups also go."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trendwell.functions.columns import is_yes
from trendwell.session import reliable_checkpoint


def memberships(records: DataFrame) -> DataFrame:
    """Who belongs to which group: distinct (member_id, group_id) of the RSVPs that ever said yes."""
    return records.filter(is_yes(F.col("response"))).select(
        F.col("member.member_id").alias("member_id"), F.col("group.group_id").alias("group_id")).dropna().distinct()


def group_likeness(members: DataFrame) -> DataFrame:
    """Pairs of groups with common members, both ways: group_id, other_id, likeness (Jaccard)."""
    sizes = members.groupBy("group_id").agg(F.count("*").alias("size"))
    other = members.select("member_id", F.col("group_id").alias("other_id"))
    shared = members.join(other, "member_id").filter("group_id < other_id").groupBy("group_id", "other_id").agg(
        F.count("*").alias("shared"))
    pairs = shared.join(sizes, "group_id").join(
        sizes.select(F.col("group_id").alias("other_id"), F.col("size").alias("other_size")), "other_id")
    likeness = F.col("shared") / (F.col("size") + F.col("other_size") - F.col("shared"))
    return pairs.select(F.inline(F.array(
        F.struct("group_id", "other_id", likeness.alias("likeness")),
        F.struct(F.col("other_id").alias("group_id"), F.col("group_id").alias("other_id"), likeness.alias("likeness")))))


def suggest_groups(records: DataFrame, n: int = 10) -> DataFrame:
    """Up to ``n`` groups for each member that they don't belong to: member_id, rank, group_id, score, because_group_id.

    A group's score is its greatest likeness to a group of the member's, which is named as
    the reason.  Ties go to the smaller id.  A later "no" takes nobody out of a group.

    Of a group's neighbours, a member of k groups can only be offered the first n + k: at most k
    of them are the member's own, and the others fill all places.  So a popular group hands each
    of its members a short list instead of all its neighbours.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    members = reliable_checkpoint(memberships(records))
    near = Window.partitionBy("group_id").orderBy(F.desc("likeness"), "other_id")
    neighbours = group_likeness(members).withColumn("place", F.row_number().over(near))
    counts = members.groupBy("member_id").agg(F.count("*").alias("groups"))
    own = members.join(counts, "member_id")
    offers = own.join(neighbours, "group_id").filter(F.col("place") <= F.col("groups") + n)
    best = offers.groupBy("member_id", "other_id").agg(
        F.min(F.struct((-F.col("likeness")).alias("score"), F.col("group_id").alias("because"))).alias("best"))
    new = best.join(members.withColumnRenamed("group_id", "other_id"), ["member_id", "other_id"], "left_anti")
    order = Window.partitionBy("member_id").orderBy("best.score", "other_id")
    return new.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= n).select(
        "member_id", "rank", F.col("other_id").alias("group_id"), (-F.col("best.score")).alias("score"),
        F.col("best.because").alias("because_group_id"))
