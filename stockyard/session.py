"""Session settings and the shared folder that jobs write to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

UTC = "UTC"


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Text keys, calendar days and wall-clock values in this package are all
    defined in UTC, so every job sets the zone before it builds a plan.
    """
    if spark.conf.get("spark.sql.session.timeZone", None) != UTC:
        spark.conf.set("spark.sql.session.timeZone", UTC)
    return spark


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors, for tables, landing files and checkpoints.

    The cluster names it in ``spark.checkpoint.dir``. Only when the setting is
    absent (local runs and tests) a fresh folder is made and registered as the
    checkpoint folder, so later calls in the same session agree.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stockyard-"))
    return sc.getCheckpointDir().rstrip("/")


def new_token() -> str:
    """A unique name for one write, so a rerun never reuses a half-written folder."""
    return uuid.uuid4().hex


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the shared root for one run of one job."""
    return f"{shared_root(spark)}/{purpose}/{new_token()}"


# Target bytes per shuffle partition after a stage; large enough to keep task
# overhead low, small enough to sort and aggregate in executor memory.
TARGET_PARTITION_BYTES = 256 * 1024 * 1024
# Beyond this, partitions grow and spill instead: the blocks of a shuffle are the
# product of its two sides' partitions, and the scheduler tracks each of them.
MAX_SHUFFLE_PARTITIONS = 20_000


def scale_settings(input_bytes: int, *, cores: int | None = None) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes``.

    Shuffles start with one partition per 256 MB of input (never fewer than
    twice the cores, nor more than ``MAX_SHUFFLE_PARTITIONS``) and adaptive execution merges small ones and splits
    skewed ones at run time; scans read 256 MB splits. The settings are
    returned, not applied, so a cluster's own choices stay in charge.
    """
    floor = 2 * (cores or 8)
    partitions = max(floor, min(MAX_SHUFFLE_PARTITIONS, -(-int(input_bytes) // TARGET_PARTITION_BYTES)))
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(TARGET_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(TARGET_PARTITION_BYTES),
    }


def apply_scale_settings(spark: SparkSession, input_bytes: int) -> dict[str, str]:
    """Apply ``scale_settings`` to the session and return them."""
    cores = spark.sparkContext.defaultParallelism
    settings = scale_settings(input_bytes, cores=cores)
    for key, value in settings.items():
        spark.conf.set(key, value)
    return settings


def folder_bytes(spark: SparkSession, folder: str) -> int:
    """Total size of the files under ``folder``.

    Lists the files as a DataFrame and sums their lengths; file contents are
    not read, since only the length column is selected.
    """
    from pyspark.sql import functions as F

    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    return int(files.agg(F.sum("length")).first()[0] or 0)
