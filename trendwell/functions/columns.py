"""Column expressions shared by the operators.

Everything here builds a native Spark ``Column``: no Python runs per row, so the
expressions stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters U+0000 to U+0020: the set that a JVM ``String.trim`` strips from
# both ends of a topic name or a response.  Spark's plain ``trim`` removes only
# spaces, so tabs and line breaks would survive it.
TRIM_CHARS = "".join(chr(code) for code in range(0x21))

MILLIS_PER_HOUR = 3_600_000
MICROS_PER_MINUTE = 60_000_000
LARGEST_SCORE = 9.0e18
LARGEST_BIGINT = 2**63 - 1


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing characters U+0000 to U+0020."""
    return F.btrim(c, F.lit(TRIM_CHARS))


def is_yes(response: Column) -> Column:
    """True when the trimmed response equals "yes" in any case; null is false."""
    return F.coalesce(F.lower(strip_ws(response)) == F.lit("yes"), F.lit(False))


def weight_of(guests: Column) -> Column:
    """The RSVP and its guests, exactly (guests -1 weighs 0)."""
    return F.when(guests == F.lit(LARGEST_BIGINT), guests).otherwise(guests + F.lit(1))


def total(amount: Column | str) -> Column:
    """Aggregate: the exact sum of bigints, as a bigint.

    Numbers come as senders wrote them, so a few absurd ones may add up to more than a
    bigint holds.  Such a sum ends at the largest bigint instead of failing the job.
    """
    wide = F.sum((F.col(amount) if isinstance(amount, str) else amount).cast("decimal(19,0)"))
    limit = F.lit(LARGEST_BIGINT)
    return F.when(wide > limit, limit).when(wide < -limit, -limit).otherwise(wide.cast("long"))


def hour_of_millis(millis: Column) -> Column:
    """Epoch milliseconds to the hour number, truncating toward zero (like ``div``)."""
    return F.call_function("div", millis, F.lit(MILLIS_PER_HOUR))


def hour_of_ts(ts: Column) -> Column:
    """Hour number of a timestamp: epoch milliseconds div 3,600,000."""
    return hour_of_millis(F.unix_millis(ts))


def decay_coefficient(now_hour: Column, bucket: Column, decay: Column) -> Column:
    """Power-law weight ``1 / (|now_hour - bucket| + 1) ^ decay``; 1 where the power is 0.

    Future hours decay like past ones, since only the distance counts.
    """
    power = F.pow(F.abs(now_hour - bucket) + F.lit(1), decay)
    return F.when(power == F.lit(0.0), F.lit(1.0)).otherwise(F.lit(1.0) / power)


def truncated_trend(score: Column) -> Column:
    """Round the decayed sum to six decimals, then truncate toward zero.

    Rounding first hides floating-point noise, so that 49 * (1/49) is 1 and a sum
    does not depend on the order in which partitions were added up.  Scores beyond the
    range of a bigint (a negative decay can make them) end at ``LARGEST_SCORE``.
    """
    bounded = F.greatest(F.least(F.round(score, 6), F.lit(LARGEST_SCORE)), F.lit(-LARGEST_SCORE))
    return F.coalesce(bounded.cast("long"), F.lit(0).cast("long"))


def as_timestamp(value) -> Column:
    """A literal timestamp from a string, ``datetime`` or ``Column``."""
    if isinstance(value, Column):
        return value.cast("timestamp")
    return F.lit(value).cast("timestamp")
