"""Helpers shared by the corpus operators."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendwell.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\x0c\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def shared_folder(spark: SparkSession) -> str:
    """The folder for intermediate tables that every executor can reach.

    It is the one that ``spark.checkpoint.dir`` names.  Only a session that runs in a
    single process may do without; it gets a temporary folder.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        if not spark.sparkContext.master.startswith("local") or "cluster" in spark.sparkContext.master:
            raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="trendwell-")
        spark.conf.set("spark.checkpoint.dir", folder)
    return folder.rstrip("/")


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet into a new shared folder and read it back.

    This cuts the lineage, survives lost executors, fixes generated row numbers, and
    gives later joins the true size of a table.
    """
    folder = f"{shared_folder(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z and nothing else.

    ``lower`` does the same, and faster, where every character is a single byte.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, UPPER, LOWER))


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], how: str = "left") -> DataFrame:
    """Join rows with one row per group, so that a hot group's rows can be split over tasks.

    The groups come from an aggregate over ``keys`` and would be joined where they lie,
    which pins all rows of a group to one task.  A hash of the keys as a further join
    column makes both sides shuffle for the join, and such joins are split at run time.
    Null keys equal each other.
    """
    left, right = rows.alias("l"), groups.select(*[F.col(k).alias(f"_{k}") for k in keys],
                                                 *[c for c in groups.columns if c not in keys]).alias("r")
    match = F.xxhash64(*[F.col(f"l.{k}") for k in keys]) == F.xxhash64(*[F.col(f"r._{k}") for k in keys])
    for k in keys:
        match = match & F.col(f"l.{k}").eqNullSafe(F.col(f"r._{k}"))
    return left.join(right, match, how).drop(*[f"_{k}" for k in keys])
