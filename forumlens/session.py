"""Session settings and the shared working folder of a run."""

from __future__ import annotations

import hashlib
import json
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

UTC = "UTC"


def build_session(master: str = "local[*]", app_name: str = "forumlens",
                  shuffle_partitions: int = 8, **conf: str) -> SparkSession:
    """A session configured the way the analyses expect.

    Times are interpreted in UTC, adaptive execution re-plans joins and
    coalesces shuffle partitions at run time, and skewed join partitions are
    split.  On a cluster, pass ``shuffle_partitions`` sized so one shuffle
    partition holds roughly 128-256 MB, and set ``spark.checkpoint.dir`` to a
    shared folder.
    """
    builder = (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", UTC)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.parquet.outputTimestampType", "TIMESTAMP_MICROS")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("_", "."), value)
    return builder.getOrCreate()


def ensure_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    The export stores instants; calendar fields (year, month, hour, day of
    week, creation day) are defined in UTC, and Spark derives them in the
    session time zone.
    """
    if spark.conf.get("spark.sql.session.timeZone") != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` (or the context's checkpoint
    folder).  Only in local mode, where no shared folder is configured, a
    fresh scratch folder is created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if found:
        return found.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "spark.checkpoint.dir must name a folder shared by all executors")
    path = tempfile.mkdtemp(prefix="forumlens-")
    sc.setCheckpointDir(path)
    return (sc.getCheckpointDir() or path).rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder under the shared folder for one run of job ``name``."""
    return f"{shared_dir(spark)}/{name}/run-{uuid.uuid4().hex[:12]}"


def job_folder(spark: SparkSession, name: str, source: str) -> str:
    """The folder where job ``name`` keeps its tables for data folder ``source``.

    It is the same at every call, so a job replaces, extends or resumes what it
    wrote before, and no two data folders share one.  Sessions share it if
    ``spark.checkpoint.dir`` is set.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or shared_dir(spark)
    return f"{base.rstrip('/')}/{name}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"


def path_kind(spark: SparkSession, path: str) -> str | None:
    """``file`` or ``folder``, or null where nothing is; for any storage that Spark reads."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    storage = target.getFileSystem(spark._jsc.hadoopConfiguration())
    if not storage.exists(target):
        return None
    return "file" if storage.getFileStatus(target).isFile() else "folder"


def file_versions(spark: SparkSession, path: str) -> DataFrame:
    """Path, length and time of change of the file ``path``, or of every file under the folder ``path``.

    Spark lists them, and reads no content.
    """
    return (spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
            .select("path", "length", F.unix_millis("modificationTime").alias("changed")))


def files_digest(files: DataFrame) -> str:
    """One short text that any change of ``files``, as :func:`file_versions` gives them, alters."""
    mark = F.xxhash64("path", "length", "changed")
    return str(tuple(files.agg(F.count(F.lit(1)), F.bit_xor(mark), F.sum(F.shiftright(mark, 16))).first()))


def save_note(spark: SparkSession, path: str, note: dict) -> None:
    """Keep ``note`` as JSON in the file ``path``, replacing it."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    out = target.getFileSystem(spark._jsc.hadoopConfiguration()).create(target, True)
    try:
        out.write(bytearray(json.dumps(note).encode()))
    finally:
        out.close()


def read_note(spark: SparkSession, path: str) -> dict | None:
    """What :func:`save_note` kept at ``path``, or null where nothing is."""
    if not path_kind(spark, path):
        return None
    text = "".join(r.value for r in spark.read.text(path, wholetext=True).collect())
    return json.loads(text) if text else None
