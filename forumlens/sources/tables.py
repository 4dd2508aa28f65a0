"""Reading the forum tables.

A data folder holds one Parquet file (or folder of files) per table, named
``<table>.parquet``.  Reads use the declared schemas; Spark then prunes the
columns an analysis does not use and pushes its filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlens.session import ensure_utc
from forumlens.sources.schemas import SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from folder ``root`` with its declared schema."""
    ensure_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class ForumTables:
    """The five tables of one export folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def questions(self) -> DataFrame:
        return self.table("posts_questions")

    @property
    def answers(self) -> DataFrame:
        return self.table("posts_answers")

    @property
    def comments(self) -> DataFrame:
        return self.table("comments")

    @property
    def users(self) -> DataFrame:
        return self.table("users")

    @property
    def tags(self) -> DataFrame:
        return self.table("tags")
