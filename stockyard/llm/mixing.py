"""Mixing sources to target weights with weighted random sampling.

A budget of words is shared over the sources by weight. No source may be repeated
more than ``max_epochs`` times; what it cannot take goes to the others, again by
weight. A source whose target exceeds its size is taken whole as often as it
fits. For the remaining part each document draws an exponential key divided by
its quality weight (Efraimidis-Spirakis), the documents of a source are sorted by
key, and a running sum of sizes cuts the order at the budget.

Keys are cut into slices of known bounds, so the running sum of a large source is
spread over many tasks: sums per slice first, rows within their slice second.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.session import shared_root

WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
SLICES = 1024
EXCHANGES = 4
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for NULL."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, *, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from rows of (source, size).

    Sources in code point order, NULL last, have the ``weights`` in turn; the
    budget is the size of all rows. Targets are min(weight * level, max_epochs *
    size) with the one level that spends the budget: with the sources sorted by
    the level at which each is full, it is the largest of the levels reached when
    all before a source are full and the rest share what is left.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_name, everything = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    filling = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    budget, weight = F.sum("source_size").over(everything), F.sum("weight").over(everything)
    left = budget - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    return (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", cycle[(F.row_number().over(by_name) - 1) % len(weights)])
        .withColumn("cap", F.col("source_size") * F.lit(float(max_epochs)))
        .withColumn("level", left / (weight - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
        .withColumn("target", F.least("cap", F.col("weight") * F.max("level").over(everything)))
        .select("source", "source_size", "target")
    )


def _draw(rows: DataFrame) -> DataFrame:
    """Mark further rows as ``_drawn``, in key order, as long as their source's budget ``_part`` lasts.

    Rows larger than what is left of the budget are passed over.
    """
    size, drawn = F.col("size"), F.col("_drawn")
    left = rows.groupBy("_source").agg((F.max("_part") - F.sum(F.when(drawn, size).otherwise(0))).alias("_left"))
    rows = rows.join(left, "_source").withColumn("_fits", F.when(~drawn & (size <= F.col("_left")), size))
    in_order = Window.partitionBy("_source").orderBy("_slice")
    slices = rows.groupBy("_source", "_slice").agg(F.coalesce(F.sum("_fits"), F.lit(0)).alias("_sum"))
    slices = slices.withColumn("_before", F.sum("_sum").over(in_order) - F.col("_sum")).drop("_sum")
    within = Window.partitionBy("_source", "_slice").orderBy("_key", "doc_id", "size")
    running = F.sum("_fits").over(within.rowsBetween(Window.unboundedPreceding, 0))
    now = F.col("_fits").isNotNull() & (F.col("_before") + F.col("_running") <= F.col("_left"))
    return (
        rows.withColumns({"_running": running, "_row": F.row_number().over(within)})
        .join(slices, ["_source", "_slice"])
        .withColumn("_drawn", drawn | now)
        .drop("_left", "_fits", "_running", "_before")
        .checkpoint()
    )


def _exchange(rows: DataFrame) -> DataFrame:
    """Bring each source nearer to its budget ``_part`` by drawing a document more, putting one back or swapping two.

    Each of ``EXCHANGES`` steps makes the change whose sizes differ by closest to what
    the source still lacks. One drawn and one other document of each size stand for
    all of that size. A source of n words has at most sqrt(2 n) different sizes, so
    its candidates fit into one task whatever its number of documents.
    """
    source, drawn, size, lacks = Window.partitionBy("_source"), F.col("_drawn"), F.col("size"), F.col("_lacks")
    rising, falling = source.orderBy("_wanted", "_drawn", "at"), source.orderBy(F.desc("_wanted"), "_drawn", "at")
    held = F.sum(F.when(drawn, size * F.col("rows")).otherwise(0)).over(source)
    sizes = (
        rows.groupBy("_source", "_drawn", "size")
        .agg(F.min(F.struct("_slice", "_row")).alias("at"), F.count("*").alias("rows"), F.max("_part").alias("_part"))
        .withColumns({"_lacks": F.col("_part") - held, "_before": drawn})
    )

    def change(back: Column | None, more: Column | None) -> Column:
        place = [(F.lit(None) if c is None else c["at"]).cast("struct<_slice:bigint,_row:int>") for c in (back, more)]
        words = (F.lit(0) if more is None else more["size"]) - (F.lit(0) if back is None else back["size"])
        words = words.cast("long")
        return F.struct(F.abs(lacks - words).alias("off"), words.alias("words"), place[0].alias("back"), place[1].alias("more"))

    for _ in range(EXCHANGES):
        this = F.struct("size", "at")
        offered = F.when(~drawn, this)
        near = {
            name: F.last(offered, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
            for name, order in (("_smaller", rising), ("_larger", falling))
        }
        swaps = [F.when(F.col(c).isNotNull(), change(this, F.col(c))) for c in near]
        best = F.when(drawn, F.least(change(this, None), *swaps)).otherwise(change(None, this))
        helps = F.col("_best.off") < F.abs(lacks)
        moved = F.coalesce(helps & ((F.col("at") == F.col("_best.back")) | (F.col("at") == F.col("_best.more"))), F.lit(False))
        sizes = (
            sizes.withColumn("_wanted", F.when(drawn, size + lacks).otherwise(size))
            .withColumns(near)
            .withColumn("_best", best)
            .withColumn("_best", F.min("_best").over(source))
            .withColumns({"_drawn": drawn != moved, "_lacks": lacks - F.when(helps, F.col("_best.words")).otherwise(0)})
        )
    changed = sizes.where("_drawn != _before").select("_source", "at.*", F.lit(True).alias("_changes"))
    now = drawn != F.coalesce("_changes", F.lit(False))
    return rows.join(changed, ["_source", "_slice", "_row"], "left").withColumn("_drawn", now)


def mix(
    docs: DataFrame, *, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS, seed: int = 0
) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id``, ``source``, ``size`` and ``quality`` (a positive
    weight; NULL counts as 1, and zero or less comes after all others); further
    columns are returned as they are, so keep them narrow. The result adds
    ``source_size``, ``target`` and ``copies``, in place of input columns of these names.

    Only whole documents are taken. One too large for what is left of its source's
    budget is passed over and the draw goes on once more behind it; last, a source
    that is off its target draws a document more, puts one back or swaps two, up to
    ``EXCHANGES`` times, as long as that brings it nearer. NULL sources form a source. Draws depend on
    ``doc_id``, so reruns agree; repeated rows are drawn one by one.
    """
    shared_root(docs.sparkSession)
    docs = docs.drop("source_size", "target", "copies")
    draw = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + F.lit(0.5)) / float(1 << 52)
    quality = F.greatest(F.coalesce("quality", F.lit(1.0)), F.lit(1e-9))
    name = F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source")  # never NULL, so it can be joined on
    keyed = (
        docs.withColumns({"_source": name, "_key": -F.log(draw) / quality})
        .withColumn("_slice", F.floor((1 - F.exp(-F.col("_key"))) * SLICES))
        .checkpoint()
    )
    targets = source_targets(keyed.select("source", "size"), weights=weights, max_epochs=max_epochs)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    targets = (
        targets.withColumns({"_source": name, "_epochs": epochs})
        .withColumn("_part", F.col("target") - F.col("_epochs") * F.col("source_size"))
        .drop("source")
    )
    drawn = _draw(_draw(keyed.join(targets, "_source").withColumn("_drawn", F.col("size") == 0)))
    extra = F.when(F.col("_drawn"), 1).otherwise(0)
    return _exchange(drawn).select(*docs.columns, "source_size", "target", (F.col("_epochs") + extra).cast("int").alias("copies"))
