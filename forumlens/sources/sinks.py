"""Writing results and reading them back.

Results are small reports or whole-table rewrites.  Reports are written as
CSV with a header (null as an empty field) or as JSON records, one per
line, and read back with the schema of the DataFrame that produced them, so
a round trip never depends on type inference.
"""

from __future__ import annotations

import os
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


# Stands for null where no value may: a control character that no report holds.
_NEVER = "\u0001"


def _normalise(path: str) -> str:
    parsed = urlparse(path)
    local = parsed.path if parsed.scheme in ("", "file") else path
    return os.path.normpath(local).rstrip("/")


def source_paths(df: DataFrame) -> list[str]:
    """The files and folders that ``df`` was told to read, without the files inside them."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    found = []
    for leaf in (leaves.apply(k) for k in range(leaves.size())):
        if leaf.getClass().getSimpleName() == "LogicalRelation" and leaf.relation().getClass().getSimpleName() == "HadoopFsRelation":
            roots = leaf.relation().location().rootPaths()
            found += [roots.apply(k).toString() for k in range(roots.size())]
    return found


def assert_not_source(df: DataFrame, target: str) -> None:
    """Refuse to write ``target`` when it is, contains or lies inside an input of ``df``."""
    tgt = _normalise(target)
    for path in source_paths(df):
        src = _normalise(path)
        if src == tgt or src.startswith(tgt + "/") or tgt.startswith(src + "/"):
            raise ValueError(f"refusing to overwrite {target}: it holds input {path}")


def write_csv(df: DataFrame, path: str) -> None:
    """CSV with a header line; replaces an existing folder.

    Null is an empty field and the empty string a quoted one; spaces at the ends
    of a value stay.  A single column is always quoted, since an empty line
    would not be read as a row.
    """
    (df.write.mode("overwrite").option("header", True).option("nullValue", "").option("escape", '"')
       .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
       .option("quoteAll", len(df.columns) == 1).csv(path))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read what :func:`write_csv` wrote; a quoted empty field is the empty string, an unquoted one null."""
    return (spark.read.schema(schema).option("header", True).option("nullValue", _NEVER).option("escape", '"')
                 .option("multiLine", True).option("mode", "FAILFAST").csv(path))


def write_json(df: DataFrame, path: str) -> None:
    """JSON records, one per line; nulls are kept as explicit fields."""
    df.write.mode("overwrite").option("ignoreNullFields", False).json(path)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).option("mode", "FAILFAST").json(path)


def csv_round_trip(df: DataFrame, path: str) -> DataFrame:
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def json_round_trip(df: DataFrame, path: str) -> DataFrame:
    write_json(df, path)
    return read_json(df.sparkSession, path, df.schema)
