"""Reading the landed Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder``, where it is stored as ``<name>.parquet``.

    Instants stored without a zone are read as UTC instants, so every table
    offers ``timestamp`` columns whatever wrote it. Column selection and
    filters applied later are pushed into the Parquet scan by Catalyst.
    """
    df = spark.read.parquet(table_path(folder, name))
    ntz = [f.name for f in df.schema.fields if isinstance(f.dataType, TimestampNTZType)]
    if not ntz:
        return df
    return df.select(
        *[
            F.to_utc_timestamp(F.col(c).cast("timestamp"), "UTC").alias(c) if c in ntz else F.col(c)
            for c in df.columns
        ]
    )
