"""A micro-batch log: each batch written whole, read back once per batch.

``foreachBatch`` may run a batch again after a failure. Every call writes to a
new attempt folder under ``batch_id=<id>``, and the reader keeps one committed
attempt per batch, so a replayed batch is never counted twice and nothing is
ever deleted or overwritten. Spark hides the uncommitted ``_temporary`` output
of an attempt that died.

A long-running stream compacts its log: ``compact`` merges every batch up to
the newest into one snapshot under ``_compacted/upto=<id>``, and readers then
take the newest snapshot plus the batches after it, so reading cost follows
the data, not the number of batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType
from pyspark.errors import AnalysisException


def _one_attempt(rows: DataFrame, key: str) -> DataFrame:
    """Rows of one committed attempt per ``key`` value.

    The chosen attempts are one small row per batch and go to every task. Dealt by
    these keys instead, all rows of a batch would meet in a single task.
    """
    chosen = rows.groupBy(key).agg(F.min("attempt").alias("attempt"))
    return rows.join(F.broadcast(chosen), [key, "attempt"], "left_semi").drop("attempt")


class BatchLog:
    """A folder of micro-batch outputs. ``schema`` (the rows of one batch) lets
    a log that has no batch yet read as an empty table."""

    def __init__(self, path: str, schema: StructType | str | None = None):
        self.path = path.rstrip("/")
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    @property
    def snapshots(self) -> str:
        return f"{self.path}/_compacted"

    def writer(self, transform: Callable[[DataFrame], DataFrame] | None = None) -> Callable[[DataFrame, int], None]:
        """A ``foreachBatch`` function that writes ``transform(batch)``."""

        def write(batch: DataFrame, batch_id: int) -> None:
            out = transform(batch) if transform else batch
            out.write.mode("errorifexists").parquet(f"{self.path}/batch_id={batch_id}/attempt=a{uuid.uuid4().hex}")

        return write

    def _batches(self, spark: SparkSession) -> DataFrame:
        try:
            rows = spark.read.option("basePath", self.path).parquet(f"{self.path}/batch_id=*/attempt=*")
        except AnalysisException:
            if self.schema is None:
                raise
            empty = StructType([*self.schema.fields, StructField("batch_id", LongType(), True)])
            return spark.createDataFrame([], empty)
        return _one_attempt(rows, "batch_id")

    def _newest_snapshot(self, spark: SparkSession) -> tuple[int, DataFrame] | None:
        try:
            snaps = spark.read.option("basePath", self.snapshots).parquet(f"{self.snapshots}/upto=*/attempt=*")
        except AnalysisException:
            return None
        newest = snaps.select(F.max("upto")).first()[0]
        if newest is None:
            return None
        rows = _one_attempt(snaps.where(F.col("upto") == F.lit(newest)), "upto")
        return int(newest), rows.withColumnRenamed("upto", "batch_id")

    def read(self, spark: SparkSession) -> DataFrame:
        """All batch rows, one attempt each, with their ``batch_id``; compacted
        batches come from the newest snapshot, tagged with its last batch."""
        batches = self._batches(spark)
        snap = self._newest_snapshot(spark)
        if snap is None:
            return batches
        upto, rows = snap
        later = batches.where(F.col("batch_id") > F.lit(upto))
        return rows.select(*later.columns).unionByName(later)

    def latest(self, spark: SparkSession, keys: list[str]) -> DataFrame:
        """For an update-mode log: each key's row from the newest batch that emitted it."""
        return self.latest_of(self.read(spark), keys)

    @staticmethod
    def latest_of(rows: DataFrame, keys: list[str]) -> DataFrame:
        value_cols = [c for c in rows.columns if c not in keys and c != "batch_id"]
        packed = F.struct(*[F.col(c) for c in value_cols])
        return rows.groupBy(*keys).agg(F.max_by(packed, "batch_id").alias("_v")).select(*keys, "_v.*")

    def compact(self, spark: SparkSession, merge: Callable[[DataFrame], DataFrame]) -> int | None:
        """Write ``merge`` of everything read so far as a snapshot; return its last batch.

        ``merge`` receives the rows with their ``batch_id`` and must return rows
        shaped like a batch (without ``batch_id``), so that a snapshot merges
        again with later batches: partial bars merged into partial bars, or
        the latest row per key (``latest_of``).
        """
        rows = self.read(spark)
        upto = rows.select(F.max("batch_id")).first()[0]
        if upto is None:
            return None
        merged = merge(rows)
        merged.write.mode("errorifexists").parquet(f"{self.snapshots}/upto={upto}/attempt=a{uuid.uuid4().hex}")
        return int(upto)
