"""SimHash near-duplicates, found through tables of pivot distances.

Each text becomes a 64-bit fingerprint: the majority vote, bit by bit, over the
hashes of its word shingles. Two texts are linked when their fingerprints
differ in at most ``max_distance`` bits.

Every distinct fingerprint carries its Hamming distances to a fixed list of
reference fingerprints (pivots). By the triangle inequality two fingerprints
within ``max_distance`` have pivot distances that differ by no more than that,
so a pair is discarded as soon as one coordinate differs by more, and only the
survivors are compared bit by bit. Which pairs meet at all is decided by an
equality join: cut into ``max_distance + 2`` slices, two linked fingerprints
agree on at least two slices, so each fingerprint is filed under every pair of
slices and no link is missed.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockyard.llm.components import connected_components
from stockyard.session import shared_root

BITS = 64
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
PIVOTS = 16
HASH_SEED = 42
HASHES_AT_ONCE = 1 << 16
ROW_KEYS = ["text_key", "row_key"]


def simhash(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text, as a signed 64-bit integer.

    Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
    A text of fewer words than a shingle is hashed whole; one without words
    (NULL, empty, blank) has fingerprint zero.
    """
    tokens = text.encode().lower().split() if text else []
    if not tokens:
        return 0
    words = min(words, len(tokens))
    n = len(tokens) - words + 1
    shingles = map(b" ".join, zip(*(itertools.islice(tokens, i, None) for i in range(words))))
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=HASH_SEED), shingles), np.uint64, n)
    votes = np.zeros(BITS, np.int64)
    for start in range(0, n, HASHES_AT_ONCE):
        part = hashes[start : start + HASHES_AT_ONCE].astype("<u8").view(np.uint8).reshape(-1, 8)
        votes += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > n, bitorder="little").view("<i8")[0])


def simhash_column(text: str, words: int = SHINGLE_WORDS) -> Column:
    @F.pandas_udf("long")
    def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([simhash(t, words) for t in texts], dtype="int64")

    return fingerprint(F.col(text))


def row_keys(doc_id: Column, text: Column) -> list[Column]:
    """Two hashes that stand for a row's id and text where the text is too wide to carry."""
    return [F.xxhash64(text).alias("text_key"), F.xxhash64(doc_id, text).alias("row_key")]


def pivot_distances(fingerprint: Column, pivots: int = PIVOTS) -> list[Column]:
    """Hamming distances of a fingerprint to the reference fingerprints."""
    references = np.random.default_rng(HASH_SEED).integers(-(2**63), 2**63, pivots, dtype=np.int64)
    return [
        F.bit_count(fingerprint.bitwiseXOR(F.lit(int(r)))).cast("byte").alias(f"p{i}")
        for i, r in enumerate(references)
    ]


def _slice_masks(max_distance: int) -> list[int]:
    """A mask for each pair of slices, as signed 64-bit integers."""
    cuts = [round(i * BITS / (max_distance + 2)) for i in range(max_distance + 3)]
    slices = [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:])]
    masks = [x | y for x, y in itertools.combinations(slices, 2)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def linked_fingerprints(distinct: DataFrame, max_distance: int = MAX_DISTANCE, pivots: int = PIVOTS) -> DataFrame:
    """Pairs ``a`` < ``b`` of the distinct ``simhash`` values within ``max_distance`` bits."""
    names = [f"p{i}" for i in range(pivots)]
    masks = F.array(*[F.lit(m).cast("long") for m in _slice_masks(max_distance)])
    filed = (
        distinct.select("simhash", *pivot_distances(F.col("simhash"), pivots))
        .select("simhash", *names, F.posexplode(masks).alias("slices", "mask"))
        .withColumn("key", F.col("simhash").bitwiseAND(F.col("mask")))
        .drop("mask")
    )
    a, b = filed.alias("a"), filed.alias("b")
    near_pivots = [F.abs(F.col(f"a.{p}") - F.col(f"b.{p}")) <= max_distance for p in names]
    verified = F.bit_count(F.col("a.simhash").bitwiseXOR(F.col("b.simhash"))) <= max_distance
    met = [F.col("a.slices") == F.col("b.slices"), F.col("a.key") == F.col("b.key")]
    kept = [*met, F.col("a.simhash") < F.col("b.simhash"), *near_pivots, verified]
    return a.join(b, reduce(Column.__and__, kept)).select(
        F.col("a.simhash").alias("a"), F.col("b.simhash").alias("b")
    )


def near_duplicates(
    docs: DataFrame,
    *,
    id_column: str = "doc_id",
    text: str = "text",
    words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    carried: Sequence[str] = (),
) -> DataFrame:
    """One row per document: ``doc_id``, ``text_key``, ``row_key``, ``simhash``, ``group``, ``component_id``, ``carried``.

    ``group`` names the set of documents reachable over links and
    ``component_id`` is the smallest id in it. ``text_key`` and
    ``row_key`` hash the text alone and with its id; they tell apart rows that
    share an id. Equal texts always share a group, texts
    without words form one, repeated rows stay as they are, rows without an id
    are linked but never name a group (a group of such rows alone has a NULL
    ``component_id``). Other columns are ignored; an empty table gives no rows.
    """
    shared_root(docs.sparkSession)
    marked = docs.select(
        F.col(id_column).alias("doc_id"),
        *row_keys(F.col(id_column), F.col(text)),
        simhash_column(text, words).alias("simhash"),
        *carried,
    ).checkpoint()
    distinct = marked.groupBy("simhash").agg(F.min("doc_id").alias("first_id"))
    found = connected_components(linked_fingerprints(distinct.select("simhash"), max_distance))
    labels = distinct.join(found.withColumnRenamed("node", "simhash"), "simhash", "left").select(
        "simhash", "first_id", F.coalesce("component", "simhash").alias("group")
    )
    smallest = labels.groupBy("group").agg(F.min("first_id").alias("component_id"))
    labels = labels.drop("first_id").join(smallest, "group")
    return marked.join(labels, "simhash").select("doc_id", *ROW_KEYS, "simhash", "group", "component_id", *carried)


def keep_one_per_group(
    docs: DataFrame, *, words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """The documents with one left of each near-duplicate group, all columns unchanged.

    The one with the smallest ``doc_id`` stays (a NULL id only in a group without
    ids), ties going to the smaller text hash; of exact repeats one row stays.
    """
    found = near_duplicates(docs, words=words, max_distance=max_distance)
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", *ROW_KEYS)).alias("first")
    kept = found.groupBy("group").agg(first).select(*[F.col(f"first.{k}").alias(k) for k in ROW_KEYS])
    keyed = docs.select(F.struct("*").alias("row"), *row_keys(F.col("doc_id"), F.col("text")))
    repeat = F.row_number().over(Window.partitionBy(*ROW_KEYS).orderBy(*ROW_KEYS))
    return keyed.join(kept, ROW_KEYS, "left_semi").withColumn("repeat", repeat).where("repeat = 1").select("row.*")
