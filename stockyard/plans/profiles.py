"""Company profiles over time: upserts of the latest usable payload and field histories."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockyard.schemas import PROFILE_FIELDS
from stockyard.sources.catalog import Warehouse
from stockyard.sources.market import parsed_payloads

PROFILE_COLUMNS = ("symbol", "fetch_id", "fetched_at", *PROFILE_FIELDS)


def usable_profiles(payloads: DataFrame) -> DataFrame:
    """Payload rows with a symbol whose JSON object holds at least one profile field."""
    parsed = parsed_payloads(payloads)
    any_field = F.lit(False)
    for f in PROFILE_FIELDS:
        any_field = any_field | F.col(f).isNotNull()
    return parsed.where(F.col("symbol").isNotNull() & F.col("is_object") & any_field).select(*PROFILE_COLUMNS)


def latest_per_symbol(rows: DataFrame) -> DataFrame:
    """The last row of each symbol by (fetched_at, fetch_id).

    An aggregate, not a window: each task keeps one candidate per symbol before
    the shuffle, so a symbol with many fetches costs one row per task.
    """
    order = F.struct("fetched_at", "fetch_id")
    packed = F.struct(*[F.col(c) for c in PROFILE_COLUMNS])
    return rows.groupBy("symbol").agg(F.max_by(packed, order).alias("_r")).select("_r.*")


def latest_payloads(payloads: DataFrame) -> DataFrame:
    """The response behind each symbol's latest usable profile, one row per symbol."""
    latest = latest_per_symbol(usable_profiles(payloads)).select("symbol", "fetch_id")
    return payloads.join(latest, ["symbol", "fetch_id"], "left_semi").dropDuplicates(["symbol"])


def merge_latest(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``current`` by symbol: a symbol takes the newest
    row by (fetched_at, fetch_id) over both; symbols are never deleted.

    Re-applying the same updates changes nothing, and a batch that arrives
    late cannot roll a symbol back to an older profile.
    """
    incoming = updates.select(*PROFILE_COLUMNS)
    both = incoming if current is None else current.select(*PROFILE_COLUMNS).unionByName(incoming)
    return latest_per_symbol(both)


def merge_profile_updates(wh: Warehouse, payloads: DataFrame, table: str = "company_profiles") -> DataFrame:
    """Merge the usable payloads into the stored company table and return it read by name."""
    current = wh.table(table) if wh.exists(table) else None
    merged = merge_latest(current, usable_profiles(payloads))
    return wh.replace(table, merged)


def profile_versions(payloads: DataFrame) -> DataFrame:
    """Every usable profile with the time it was in force, from ``valid_from`` until ``valid_to`` (NULL: still).

    Of profiles fetched at one instant only that with the largest ``fetch_id`` counts.
    """
    at_once = usable_profiles(payloads).where(F.col("fetched_at").isNotNull()).groupBy("symbol", "fetched_at")
    versions = at_once.agg(F.max_by(F.struct("fetch_id", *PROFILE_FIELDS), "fetch_id").alias("p"))
    following = F.lead("fetched_at").over(Window.partitionBy("symbol").orderBy("fetched_at"))
    return versions.select("symbol", F.col("fetched_at").alias("valid_from"), following.alias("valid_to"), "p.*")


def bars_as_of(bars: DataFrame, versions: DataFrame) -> DataFrame:
    """Each bar with a symbol and a date, next to the profile that was in force then (see ``profile_versions``).

    Bars from before the symbol's first profile stay, with its columns NULL. Spark
    joins on the symbol and splits a busy one's bars.
    """
    b = bars.where(F.col("symbol").isNotNull() & F.col("Date").isNotNull()).alias("b")
    v = versions.withColumnRenamed("symbol", "_symbol")
    in_force = (F.col("b.Date") >= v["valid_from"]) & (v["valid_to"].isNull() | (F.col("b.Date") < v["valid_to"]))
    return b.join(v, (F.col("b.symbol") == v["_symbol"]) & in_force, "left").drop("_symbol")


def profile_field_changes(payloads: DataFrame) -> DataFrame:
    """Changes of each profile field between consecutive payloads of a symbol.

    Distinct rows with a symbol and a JSON-object payload are ordered by
    (fetched_at, fetch_id) per symbol; a field differs when the values are not
    equal null-safely. Values are reported as text. Payloads are parsed before
    any shuffle, so only the fields travel, and one symbol's fetches over time
    fit into one task.
    """
    parsed = parsed_payloads(payloads)
    rows = (
        parsed.where(F.col("symbol").isNotNull() & F.col("is_object"))
        .select("symbol", "fetch_id", "fetched_at", *[F.col(f).cast("string").alias(f) for f in PROFILE_FIELDS])
        .distinct()
    )
    in_order = Window.partitionBy("symbol").orderBy("fetched_at", "fetch_id")
    with_old = rows.withColumn("old", F.lag(F.struct(*PROFILE_FIELDS)).over(in_order))
    changes = F.array(
        *[
            F.when(
                ~F.col(f"old.{f}").eqNullSafe(F.col(f)),
                F.struct(
                    F.lit(f).alias("field_name"),
                    F.col(f"old.{f}").alias("old_value"),
                    F.col(f).alias("new_value"),
                ),
            )
            for f in PROFILE_FIELDS
        ]
    )
    return (
        with_old.where(F.col("old").isNotNull())
        .select("symbol", "fetch_id", "fetched_at", F.explode(F.filter(changes, lambda x: x.isNotNull())).alias("c"))
        .select("symbol", "fetch_id", "fetched_at", "c.field_name", "c.old_value", "c.new_value")
    )
