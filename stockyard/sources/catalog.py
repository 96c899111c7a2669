"""Named tables in a catalog namespace, replaced whole on every write.

Each write goes to a new folder under the warehouse root; only when it has
been committed completely is the catalog entry pointed at it, by one catalog
update when the layout is unchanged. A reader by name therefore never sees a
half-written table, and a run that dies mid-write leaves the previous version
in place. Old versions are left on storage for a
retention job to remove: this package never deletes data it did not make in
the same run.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from stockyard.session import new_token, shared_root

DEFAULT_NAMESPACE = "stock"


class Warehouse:
    """A catalog namespace whose tables are stored as Parquet under ``root``."""

    def __init__(
        self, spark: SparkSession, namespace: str = DEFAULT_NAMESPACE, root: str | None = None, concurrent_writes: int = 4
    ):
        self.spark = spark
        self.namespace = namespace
        self.root = (root or f"{shared_root(spark)}/warehouse").rstrip("/")
        self.concurrent_writes = concurrent_writes

    @property
    def location(self) -> str:
        return f"{self.root}/{self.namespace}.db"

    def ensure_namespace(self) -> None:
        """Create the namespace if it does not exist yet."""
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.namespace}` LOCATION '{self.location}'")

    def qualified(self, table: str) -> str:
        return f"`{self.namespace}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.namespace}.{table}")

    def write_version(self, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> str:
        """Write ``df`` to a fresh folder for ``table`` and return its path.

        ``partition_by`` lays the files out by those columns, so later filters
        on them read only the matching folders.
        """
        path = f"{self.location}/{table}/v_{new_token()}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def point(self, table: str, path: str, schema, partition_by: Sequence[str] = ()) -> None:
        """Make ``table`` read the committed folder ``path``.

        An existing table of the same layout is moved to the new folder by one
        catalog update, so readers never find it missing; a table whose schema
        or partitioning changed is dropped and created again.
        """
        name = f"{self.namespace}.{table}"
        if not partition_by and self.exists(table):
            current = self.spark.table(name)
            if current.schema.simpleString() == schema.simpleString():
                self.spark.sql(f"ALTER TABLE {self.qualified(table)} SET LOCATION '{path}'")
                self.spark.catalog.refreshTable(name)
                return
        self.spark.sql(f"DROP TABLE IF EXISTS {self.qualified(table)}")
        if partition_by:
            cols = ", ".join(f"`{c}`" for c in partition_by)
            self.spark.sql(
                f"CREATE TABLE {self.qualified(table)} ({schema.toDDL()}) USING parquet "
                f"PARTITIONED BY ({cols}) LOCATION '{path}'"
            )
            self.spark.sql(f"MSCK REPAIR TABLE {self.qualified(table)}")
        else:
            self.spark.catalog.createTable(name, path=path, source="parquet", schema=schema)

    def replace(self, table: str, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Replace ``table`` with the rows of ``df`` and return it read by name."""
        self.ensure_namespace()
        path = self.write_version(table, df, partition_by)
        self.point(table, path, df.schema, partition_by)
        return self.table(table)

    def replace_all(self, tables: dict[str, DataFrame], partition_by: dict[str, Sequence[str]] | None = None) -> dict[str, DataFrame]:
        """Write every table first, then point the catalog at all of them.

        The tables are written as concurrent Spark jobs (up to
        ``concurrent_writes``), so small tables do not leave the cluster idle.
        A failure while writing any of them leaves all the names unchanged.
        """
        self.ensure_namespace()
        parts = partition_by or {}
        with ThreadPoolExecutor(max_workers=max(1, min(len(tables), self.concurrent_writes))) as pool:
            futures = {name: pool.submit(self.write_version, name, df, parts.get(name, ())) for name, df in tables.items()}
            paths = {name: f.result() for name, f in futures.items()}
        for name, df in tables.items():
            self.point(name, paths[name], df.schema, parts.get(name, ()))
        return {name: self.table(name) for name in tables}

    def replace_all_observed(
        self,
        tables: dict[str, DataFrame],
        metrics: dict[str, list[Column]],
        partition_by: dict[str, Sequence[str]] | None = None,
    ) -> tuple[dict[str, DataFrame], dict[str, dict]]:
        """``replace_all`` that also computes ``metrics`` (aggregate columns per
        table) while the rows are written, in the same pass; returns the stored
        tables and the metric values by table."""
        token = new_token()
        observations = {}
        frames = {}
        for name, df in tables.items():
            cols = metrics.get(name)
            if cols:
                observations[name] = Observation(f"{name}_{token}")
                df = df.observe(observations[name], *cols)
            frames[name] = df
        stored = self.replace_all(frames, partition_by)
        return stored, {name: dict(obs.get) for name, obs in observations.items()}

    def table(self, table: str) -> DataFrame:
        return self.spark.table(f"{self.namespace}.{table}")
