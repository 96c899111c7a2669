"""Best-fit packing of documents into sequences of fixed capacity, with conflicts.

A sequence (bin) holds at most one document of each source and at most one of
each cluster of duplicates. Bins are kept in order of the room they have left and
carry bitmaps of the sources and clusters inside. Documents come in falling
length; the search starts at the smallest sufficient room and moves on to the
next larger until it meets a compatible bin, or opens a new one.

Packing is sequential, so documents are dealt by a hash over shards of bounded
size that are packed side by side; each shard leaves only a few bins half empty.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CAPACITY = 2048
ROWS_PER_SHARD = 20_000


def best_fit(items: Iterable[tuple[int, int]], capacity: int) -> Iterator[int]:
    """The bin number of each (length, bitmap) item; items that share a bit never share a bin."""
    levels: list[dict[int, list[int]]] = [{} for _ in range(capacity + 1)]  # room left -> bitmap -> bins
    filled = 0  # bit r is set if a bin has room r left
    bins = 0
    for length, bitmap in items:
        larger, room, found = filled >> length, length, None
        while larger and found is None:
            step = (larger & -larger).bit_length() - 1
            larger, room = larger >> step, room + step
            found = next((inside for inside in levels[room] if not inside & bitmap), None)
            if found is None:
                larger, room = larger >> 1, room + 1
        if found is None:
            number, inside, room = bins, 0, capacity
            bins += 1
        else:
            number, inside = levels[room][found].pop(), found
            if not levels[room][found]:
                del levels[room][found]
                if not levels[room]:
                    filled ^= 1 << room
        levels[room - length].setdefault(inside | bitmap, []).append(number)
        filled |= 1 << (room - length)
        yield number


def _bits(values: pd.Series, first: int) -> tuple[list[int], int]:
    """A bit for each value that occurs more than once, from bit ``first`` on; no bit for the others."""
    codes, _ = pd.factorize(values, use_na_sentinel=False)
    repeated = pd.Series(codes).value_counts()
    position = {code: first + i for i, code in enumerate(sorted(repeated[repeated > 1].index))}
    return [1 << position[c] if c in position else 0 for c in codes], first + len(position)


def pack(docs: DataFrame, *, capacity: int = CAPACITY, rows_per_shard: int = ROWS_PER_SHARD) -> DataFrame:
    """The place of every piece of every document.

    ``docs`` has ``doc_id``, ``source``, ``cluster`` and ``length``; other columns
    are ignored. A document longer than ``capacity`` fills whole bins of its own
    and only its last piece shares one. Returns ``doc_id``, ``piece`` (from 0),
    ``start`` and ``length`` of the piece, and ``shard`` and ``bin`` that together
    name the sequence. A document of length 0 or NULL gets one row with a NULL
    bin. NULL sources count as one source, NULL clusters as no cluster. Repeated
    rows are packed one by one.
    """
    shards = max(1, -(-docs.count() // rows_per_shard))

    def pack_shard(shard: pd.DataFrame) -> pd.DataFrame:
        shard = shard.sort_values(["rest", "length", "doc_id", "cluster", "source"], ascending=False, ignore_index=True)
        by_source, used = _bits(shard.source, 0)
        alone = pd.Series([f"row {i}" for i in shard.index], dtype=object)
        by_cluster, _ = _bits(shard.cluster.astype(object).where(shard.cluster.notna(), alone), used)
        shared = shard.rest > 0
        bitmaps = [s | c for s, c, x in zip(by_source, by_cluster, shared) if x]
        packed = list(best_fit(zip(shard.rest[shared].tolist(), bitmaps), capacity))
        shard["last_bin"] = pd.Series(packed, index=shard.index[shared], dtype="Int64")
        whole = shard.length // capacity
        shard["first_bin"] = max(packed, default=-1) + 1 + whole.cumsum() - whole
        return shard[["doc_id", "shard", "length", "first_bin", "last_bin"]]

    length = F.greatest(F.coalesce("length", F.lit(0)), F.lit(0)).cast("long")
    placed = (
        docs.select("doc_id", "source", F.col("cluster").cast("string").alias("cluster"), length.alias("length"))
        .withColumn("shard", F.pmod(F.xxhash64("doc_id", "cluster", "source"), F.lit(shards)))
        .withColumn("rest", F.col("length") % capacity)
        .groupBy("shard")
        .applyInPandas(pack_shard, "doc_id long, shard long, length long, first_bin long, last_bin long")
    )
    pieces = F.greatest(F.ceil(F.col("length") / capacity), F.lit(1)).cast("int")
    start = F.col("piece").cast("long") * capacity
    taken = F.least(F.col("length") - start, F.lit(capacity))
    own = F.when(taken == capacity, F.col("first_bin") + F.col("piece")).otherwise(F.col("last_bin"))
    return placed.withColumn("piece", F.explode(F.sequence(F.lit(0), pieces - 1))).select(
        "doc_id", "piece", start.alias("start"), taken.alias("length"), "shard", own.alias("bin")
    )
