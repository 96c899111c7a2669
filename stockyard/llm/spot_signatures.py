"""SpotSigs fingerprints: word chains that follow common words.

Common words (articles, conjunctions, auxiliaries) are spread evenly over running
prose and rare in menus and tables. Each one that a content word follows anchors a
chain of content words, and the hashed chains are the document's signature set.

Two documents are alike by the Jaccard index of their sets. A pair whose set sizes
differ by more than the wanted likeness allows cannot reach it, so sets are
partitioned by size and only equal or neighbouring partitions are compared.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.llm.components import connected_components
from stockyard.session import shared_root

# Besides spaces, these set words apart.
BREAKS = "\t\n\r.,;:!?()[]\"“”«»"
REACH = 3
ROWS_PER_BUCKET = 5_000
BROADCAST_ROWS = 500_000
LIKENESS = 0.8
SLOTS = 1 << 18
# Common words of English, German, French and Spanish that anchor a chain.
ANCHORS = (
    "a an and are as at be by for from has have in is it of on or that the this to was were with "
    "als auf aus das dem den der des die ein eine er es ist mit nicht sich sie und von zu "
    "au aux avec ce dans du elle en est et il la le les ne par pas pour que qui sur un une "
    "con del el las lo los no para por se su y"
).split()


def signatures(docs: DataFrame, text: str, name: str, *, anchors: list[str] = ANCHORS) -> DataFrame:
    """``docs`` with column ``name``: the signature set of column ``text`` as a sorted array of 64-bit hashes.

    A signature hashes an anchor, the content word right after it, and the next
    content word among the ``REACH`` words that follow, if there is one. A text
    without signatures has one instead, the hash of all its words, so equal texts
    still match; NULL counts as an empty text.
    """
    spaced = F.translate(F.lower(F.coalesce(text, F.lit(""))), BREAKS, " " * len(BREAKS))

    def word(at: Column) -> Column:
        return F.get("_words", at)

    def chain(anchor: Column, i: Column) -> Column:
        following = [F.when(~word(i + n).isin(anchors), word(i + n)) for n in range(2, 2 + REACH)]
        starts = anchor.isin(anchors) & ~word(i + 1).isin(anchors)
        return F.when(starts, F.xxhash64(anchor, word(i + 1), F.coalesce(*following))).otherwise(F.lit(0).cast("long"))

    whole = F.array(F.xxhash64(F.array_join("_words", " ")))
    return (
        docs.withColumn("_words", F.array_remove(F.split(spaced, " "), ""))
        .withColumn(name, F.sort_array(F.array_remove(F.array_distinct(F.transform("_words", chain)), 0)))
        .withColumn(name, F.when(F.size(name) > 0, F.col(name)).otherwise(whole))
        .drop("_words")
    )


def fingerprint(signature_set: Column) -> Column:
    """A short name for a signature set: the MD5 digest of its sorted hashes."""
    return F.md5(F.array_join(signature_set.cast("array<string>"), ","))


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard index of two signature sets; 0 without a comparison if their sizes rule out ``at_least``."""
    small, large = F.least(F.size(a), F.size(b)), F.greatest(F.size(a), F.size(b))
    shared = F.size(F.array_intersect(a, b))
    return F.when(small < large * at_least, 0.0).otherwise(shared / (F.size(a) + F.size(b) - shared))


def _places(sets: DataFrame, at_least: float) -> DataFrame:
    """Where sets (``fp``, ``sigs``) meet: ``sig``, ``part``, ``fp`` and the ``low`` and ``high`` ends of all ``fp`` there.

    Sets are partitioned by the logarithm of their size; alike sets lie in one partition
    or in neighbouring ones, so a set also visits the partition after its own. With all
    signatures in one order, alike sets of size n share at least one of the first
    n - ceil(at_least * n) + 1 of each, so a set is filed under those only. Rare
    signatures come first: signatures are counted in a table of ``SLOTS`` hash slots, which
    never outgrows a broadcast, and signatures of one slot go by value.
    """
    slot = F.pmod("sig", F.lit(SLOTS)).cast("int").alias("slot")
    each = sets.select("fp", F.explode("sigs").alias("sig")).select("fp", "sig", slot)
    n = F.size("ranked")
    first = (n - F.ceil(n * at_least - 1e-9) + 1).cast("int")
    part = F.floor(F.log(n) / -math.log(at_least) + 1e-9).cast("int")
    rarest = (
        each.join(F.broadcast(each.groupBy("slot").count()), "slot")
        .groupBy("fp")
        .agg(F.array_sort(F.collect_list(F.struct("count", "sig"))).alias("ranked"))
        .select("fp", part.alias("part"), F.slice("ranked", F.lit(1), first)["sig"].alias("sigs"))
        .checkpoint()
    )
    filed = rarest.select("fp", "part", F.explode("sigs").alias("sig"))

    def shared(rows: DataFrame, *place: str) -> DataFrame:
        ends = rows.groupBy(*place).agg(F.min("fp").alias("low"), F.max("fp").alias("high"))
        return ends.where("low < high")

    met = filed.join(shared(filed, "sig").select("sig"), "sig", "left_semi")
    met = met.select("fp", "sig", F.explode(F.array(F.col("part"), F.col("part") + 1)).alias("part"))
    return met.join(shared(met, "sig", "part"), ["sig", "part"])


def _alike(pairs: DataFrame, sets: DataFrame, at_least: float) -> DataFrame:
    """Those ``pairs`` (x, y, ...) of sets whose likeness is ``at_least``."""
    both = pairs.join(sets.toDF("x", "x_sigs"), "x").join(sets.toDF("y", "y_sigs"), "y")
    return both.where(likeness(F.col("x_sigs"), F.col("y_sigs"), at_least) >= at_least).select(*pairs.columns)


def linked_sets(sets: DataFrame, at_least: float = LIKENESS) -> DataFrame:
    """``fp`` and ``component`` of the distinct sets (``fp``, ``sigs``) that are alike to another one.

    Where many sets meet, each is first compared with only two of them, the ones with the
    lowest and the highest ``fp``. After that only pairs whose ends are still in different
    components are compared, so no link between components is missed. A group whose
    members are alike costs little; among many copies of one text that are not alike to
    each other every pair is compared.
    """
    places = _places(sets, at_least).checkpoint()
    ends = places.select("fp", F.explode(F.array("low", "high")).alias("end")).where("fp != end")
    stars = ends.select(F.least("fp", "end").alias("x"), F.greatest("fp", "end").alias("y")).distinct()
    found = connected_components(_alike(stars, sets, at_least)).toDF("fp", "component")

    held = places.join(found, "fp", "left").select("sig", "part", "fp", F.coalesce("component", "fp").alias("component"))
    counted = held.groupBy("sig", "part", "component").count().groupBy("sig", "part")
    main = counted.agg(F.max_by("component", "count").alias("main"), F.count("*").alias("components")).where("components > 1")
    held = held.join(main, ["sig", "part"]).drop("components").checkpoint()
    others, a, b = held.where("component != main").alias("a"), F.col("a.fp"), F.col("b.fp")
    met = (F.col("a.sig") == F.col("b.sig")) & (F.col("a.part") == F.col("b.part"))
    apart = F.col("a.component") != F.col("b.component")
    pairs = others.join(held.alias("b"), met & apart).select(
        F.least(a, b).alias("x"),
        F.greatest(a, b).alias("y"),
        F.least("a.component", "b.component").alias("from"),
        F.greatest("a.component", "b.component").alias("to"),
    )
    merged = connected_components(_alike(pairs.distinct(), sets, at_least).select("from", "to")).toDF("component", "merged")
    lone = merged.join(found, "component", "left_anti").select(F.col("component").alias("fp"), "component")
    return found.unionByName(lone).join(merged, "component", "left").select("fp", F.coalesce("merged", "component").alias("component"))


def near_duplicates(docs: DataFrame, *, at_least: float = LIKENESS, carried: Sequence[str] = ()) -> DataFrame:
    """``doc_id``, ``group``, ``component_id`` and the ``carried`` columns of each row.

    ``group`` names the rows reachable over pairs alike by ``at_least`` and
    ``component_id`` is the smallest id among them. Equal signature sets are compared
    once. Repeated rows are returned as often as they occur, rows without an id are linked
    but name no component.
    """
    shared_root(docs.sparkSession)
    marked = signatures(docs.select("doc_id", "text", *carried), "text", "sigs")
    marked = marked.select("doc_id", *carried, F.xxhash64("sigs").alias("fp"), "sigs").checkpoint()
    sets = marked.groupBy("fp").agg(F.any_value("sigs").alias("sigs"))
    found = linked_sets(sets, at_least)
    firsts = marked.groupBy("fp").agg(F.min("doc_id").alias("first_id")).join(found, "fp", "left")
    firsts = firsts.withColumn("component", F.coalesce("component", "fp"))
    smallest = firsts.groupBy("component").agg(F.min("first_id").alias("component_id"))
    labels = firsts.join(smallest, "component").select("fp", F.col("component").alias("group"), "component_id")
    return marked.select("doc_id", *carried, "fp").join(labels, "fp").select("doc_id", "group", "component_id", *carried)


def bucket_bounds(df: DataFrame, key: Column, rows_per_bucket: int) -> list[float]:
    """Ascending values of the numeric ``key`` that cut ``df`` into buckets of about ``rows_per_bucket`` rows."""
    buckets = df.count() // rows_per_bucket
    if buckets < 2:
        return []
    shares = F.array(*[F.lit(i / buckets) for i in range(1, buckets)])
    bounds = df.select(key.cast("double").alias("key")).agg(F.percentile_approx("key", shares, max(10_000, 10 * buckets)))
    return sorted(set(bounds.first()[0] or []))


def bucket_of(key: Column, bounds: Sequence[float]) -> Column:
    """The number of ``bounds`` at or below ``key``, by binary search; 0 for NULL."""
    if not bounds:
        return F.lit(0)
    values, key = F.array(*[F.lit(b) for b in bounds]), key.cast("double")
    steps = F.array(*[F.lit(1 << i) for i in reversed(range(len(bounds).bit_length()))])

    def advance(at: Column, step: Column) -> Column:
        fits = (at + step <= len(bounds)) & (F.get(values, at + step - 1) <= key)
        return F.when(fits, at + step).otherwise(at)

    return F.aggregate(steps, F.lit(0), advance)


def with_next(docs: DataFrame, carried: list[str], *, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """``docs`` with ``next_<column>`` for each of ``carried``: its value in the next row by falling ``doc_id``.

    The last row continues with the first; a single row continues with itself. Rows
    without an id come last, ties go by the first carried column. Ids are cut into
    buckets of about ``rows_per_bucket`` rows, and the last row of each bucket also
    visits the bucket after it, so no window spans the table.
    """
    doc_id = F.col("doc_id")
    bucket = bucket_of(doc_id, bucket_bounds(docs, doc_id, rows_per_bucket))
    last_of = docs.select("doc_id", bucket.alias("bucket")).groupBy("bucket").agg(F.max("doc_id").alias("doc_id"))
    edges = last_of.orderBy("bucket").collect()  # one row per bucket
    visits = [(a.doc_id, b.bucket) for a, b in zip(edges[-1:] + edges[:-1], edges)]
    guests = docs.sparkSession.createDataFrame(visits, "doc_id long, visits int").where("doc_id IS NOT NULL")
    if len(visits) <= BROADCAST_ROWS:
        guests = F.broadcast(guests)
    rising = Window.partitionBy("bucket").orderBy(F.col("at.guest").desc(), F.col("doc_id").asc_nulls_first(), F.desc(carried[0]))
    home = F.struct(bucket.alias("bucket"), F.lit(False).alias("guest"))
    visit = F.struct(F.col("visits").alias("bucket"), F.lit(True).alias("guest"))
    places = F.when(F.col("visits").isNull(), F.array(home)).otherwise(F.array(home, visit))
    following = F.lag(F.struct(*carried)).over(rising)
    return (
        docs.join(guests, "doc_id", "left")
        .withColumn("at", F.explode(places))
        .withColumn("bucket", F.col("at.bucket"))
        .withColumn("following", following)
        .where("NOT at.guest")
        .select(*docs.columns, *[F.col(f"following.{c}").alias(f"next_{c}") for c in carried])
    )
