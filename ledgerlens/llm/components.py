"""Distributed union-find, and links between similar items that share buckets."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.workspace import Workspace

SKETCH_WORDS = 8  # of 64 bits, in which two items' features are compared before the items are

SHARE = 1 << 18  # bucket entries that are sorted together
HELD = 1 << 21  # bucket entries that a task collects before it hands them on

RECALL = 0.9999  # of pairs that just reach the similarity


def bands_needed(percent: int, rows: int) -> int:
    """Bands of ``rows`` MinHash values of which sets this similar share one with probability ``RECALL``."""
    return 1 if percent >= 100 else math.ceil(math.log1p(-RECALL) / math.log1p(-(max(percent, 1) / 100) ** rows))


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Edges (u, v) with the smallest v of each u beside them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    return edges.join(smallest, "u")


def _parities() -> Column:
    """A bitmap of an item's features: each bit tells whether an odd number of them fall on it.

    Every feature that only one of two items has changes one bit, so the bitmaps differ in no more
    places than the items have features of their own.
    """
    place = F.pmod("feature", F.lit(SKETCH_WORDS * 64))
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))
    return F.array(*[F.bit_xor(F.when(F.floor(place / 64) == i, bit).otherwise(F.lit(0).cast("long"))) for i in range(SKETCH_WORDS)])


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def components(ws: Workspace, links: DataFrame) -> DataFrame:
    """Connected components of ``links`` (a long, b long): (id, component).

    ``component`` is the smallest id reachable. Only ids above their component's
    smallest are listed. Each round hangs every node's larger neighbours, then its
    smaller ones, under its smallest neighbour, so depth shrinks geometrically; hubs
    are summed before the shuffle and never gathered in one task. Rows with a null
    end or equal ends link nothing; an empty table gives an empty table.
    """
    edges = ws.save(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                    .distinct())
    before = _state(edges)
    while before[0]:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_to_smallest(both).where("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        near = _to_smallest(large)
        small = near.select("u", F.col("m").alias("v")).union(
            near.where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v")))
        edges = ws.save(small.distinct())
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component"))


def _packed(x: np.ndarray) -> bytes:
    """The numbers' first bytes, then their second ones and so on: equal high bytes lie together and compress."""
    return x.view(np.uint8).reshape(len(x), x.itemsize).T.tobytes()


def _unpacked(blocks: pa.ChunkedArray) -> np.ndarray:
    parts = [np.frombuffer(b.as_buffer(), np.uint8).reshape(8, -1).T for b in blocks]
    return np.concatenate(parts).reshape(-1).view(np.int64)


def shared_buckets(ws: Workspace, items: DataFrame) -> DataFrame:
    """The entries of all buckets that hold more than one item.

    ``items`` holds (id long, size long, bands array<long>): an item, its number of
    features and the keys of the buckets it falls in. Returns (key, id, size, n, first,
    first_size): an entry with its bucket's number of entries, smallest id and that item's size.

    Most buckets hold one item. Entries are therefore shuffled in blocks of plain numbers,
    by ranges of hashed keys, and only those of shared buckets become rows.
    """
    shares = max(1, (items.agg(F.sum(F.size("bands"))).first()[0] or 0) // SHARE)

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, ...]] = []

        def flushed() -> pa.RecordBatch:
            key, item, size = (np.concatenate(x) for x in zip(*held))
            held.clear()
            hashed = key.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)
            share = (hashed * np.uint64(shares) >> np.uint64(32)).astype(np.int32)
            order = np.argsort(share, kind="stable")
            found, starts = np.unique(share[order], return_index=True)
            cuts = [order[a:b] for a, b in zip(starts, [*starts[1:], len(order)])]
            return pa.RecordBatch.from_arrays([pa.array(found), *(pa.array([_packed(x[c]) for c in cuts], pa.binary()) for x in (key, item, size))],
                                              ["share", "key", "id", "size"])

        n = 0
        for batch in batches:
            counts = batch["bands"].value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            item, size = (np.repeat(batch[c].to_numpy(zero_copy_only=False), counts) for c in ("id", "size"))
            held.append((batch["bands"].flatten().to_numpy(zero_copy_only=False), item, size))
            n += len(item)
            if n >= HELD:
                yield flushed()
                n = 0
        if n:
            yield flushed()

    def shared(blocks: pa.Table) -> pa.Table:
        key, item, size = (_unpacked(blocks[c]) for c in ("key", "id", "size"))
        order = np.argsort(key)
        same = key[order][1:] == key[order][:-1]
        order = order[np.concatenate([[False], same]) | np.concatenate([same, [False]])]
        order = order[np.lexsort((item[order], key[order]))]
        key, item, size = key[order], item[order], size[order]
        _, starts, counts = np.unique(key, return_index=True, return_counts=True)
        columns = [key, item, size, np.repeat(counts, counts), np.repeat(item[starts], counts), np.repeat(size[starts], counts)]
        return pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], ["key", "id", "size", "n", "first", "first_size"])

    blocks = items.select("id", "size", "bands").mapInArrow(dealt, "share int, key binary, id binary, size binary")
    return ws.save(blocks.groupBy("share").applyInArrow(shared, "key long, id long, size long, n long, first long, first_size long"))


def link_buckets(ws: Workspace, shared: DataFrame, percent: int, confirm: Callable, features: Callable) -> DataFrame:
    """Components of the items whose links ``confirm`` accepts: (id, component).

    ``shared`` comes from ``shared_buckets``. Links have a Jaccard similarity of
    ``percent`` or more. No link between two components is missed among the items of a
    bucket, yet large groups of copies are not compared pair by pair:

    1. Each item is compared with one fixed member of its bucket.
    2. Items of buckets that stay divided are compared with the bucket's most typical
       member, the one with the fewest features that no other such item has.
    3. Items still outside a bucket's largest component are compared with those that
       share one of their rarest features. Two links' rarest features must overlap, so
       copies whose many edits set them apart from their group meet none of it. Bitmaps of
       all features rule out most of the pairs that differ too much elsewhere.

    ``confirm(pairs)`` returns the rows of (a, b) that are links; ``features(ids)``
    returns (id long, feature long) rows, distinct per item.
    """
    def compared(pairs: DataFrame, done: DataFrame | None) -> DataFrame:
        pairs = pairs.select(F.least("id", "other").alias("a"), F.greatest("id", "other").alias("b")).distinct()
        return ws.save(pairs if done is None else pairs.join(done, ["a", "b"], "left_anti"))

    def placed(df: DataFrame) -> DataFrame:
        """Items with their component so far as ``here``."""
        found = components(ws, links).withColumnRenamed("component", "here")
        return df.join(found, "id", "left").withColumn("here", F.coalesce("here", "id"))

    def similar_size(other: str) -> Column:
        return F.least("size", other) * 100 >= F.greatest("size", other) * percent

    tried = compared(shared.where(F.col("id") != F.col("first")).where(similar_size("first_size"))
                     .select("id", F.col("first").alias("other")), None)
    links = ws.save(confirm(tried))

    # A bucket of two is settled by now.
    here = ws.save(placed(shared.where("n > 2").select("key", "id", "size")))
    divided = here.groupBy("key").agg(F.min("here").alias("low"), F.max("here").alias("high")).where("low < high").select("key")
    open_ = ws.save(here.join(divided, "key"))
    held = ws.save(features(open_.select("id").distinct()))
    spread = held.groupBy("feature").agg(F.count(F.lit(1)).alias("n"))
    rarest = F.array_sort(F.collect_list(F.struct("n", "feature")))
    profile = (held.join(spread, "feature").groupBy("id").agg(rarest.alias("all"), _parities().alias("sketch"))
               .select("id", "sketch", F.size("all").alias("size"), F.size(F.filter("all", lambda x: x["n"] == 1)).alias("own"),
                       F.slice("all", 1, F.size("all") - F.ceil(F.size("all") * percent / 100).cast("int") + 1)["feature"].alias("rarest")))
    profile = ws.save(profile)
    known = open_.join(profile.select("id", "own"), "id")
    typical = known.groupBy("key").agg(F.min(F.struct("own", "id", "size", "here")).alias("typical"))
    second = compared(known.join(typical, "key").where(F.col("here") != F.col("typical.here")).where(similar_size("typical.size"))
                      .select("id", F.col("typical.id").alias("other")), tried)
    links = ws.save(links.union(confirm(second)))

    here = ws.save(placed(open_.select("key", "id")))
    main = (here.groupBy("key", "here").agg(F.count(F.lit(1)).alias("n"))
            .groupBy("key").agg(F.max(F.struct("n", "here"))["here"].alias("main")))
    state = here.join(main, "key").groupBy("id", "here").agg(F.max(F.col("here") != F.col("main")).alias("outside"))
    rare = ws.save(profile.join(state, "id").select("id", "size", "here", "outside", "sketch", F.posexplode("rarest").alias("place", "feature")))
    others = rare.select(F.col("feature").alias("same"), F.col("id").alias("other"), F.col("size").alias("other_size"),
                         F.col("here").alias("there"), F.col("place").alias("other_place"), F.col("sketch").alias("other_sketch"))
    # What is left of both lists from a shared feature on must hold all that links have in common.
    needed = (F.col("size") + F.col("other_size")) * percent
    enough = F.least(F.col("size") - F.col("place"), F.col("other_size") - F.col("other_place")) * (100 + percent) >= needed
    apart = sum((F.bit_count(F.col("sketch")[i].bitwiseXOR(F.col("other_sketch")[i])) for i in range(SKETCH_WORDS)), F.lit(0))
    close = apart * (100 + percent) <= (F.col("size") + F.col("other_size")) * (100 - percent)
    rest = rare.where("outside").join(others, (F.col("feature") == F.col("same")) & (F.col("here") != F.col("there")) & enough & close)
    return components(ws, links.union(confirm(compared(rest, tried.union(second)))))
