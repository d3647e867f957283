"""Exact top-k inner products over a bit-sliced index.

The index keeps, for a block of vectors, one bitmap per component and binary digit:
bit r of a slice belongs to the block's r-th vector. A query's inner products with
the whole block come from adding the slices its own digits select, 64 vectors per
machine word, which gives the scores as slices too. The best rows are then found
from the most significant score slice downward, and ties at the boundary go to the
smallest ids.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.workspace import Workspace

BLOCK_ROWS = 65_536
QUERY_ROWS = 256
SCALE = 256

_U = np.uint64


def quantised(vector: str) -> F.Column:
    """floor(256 x) of each component; null where the vector or a component is null or not finite."""
    v = F.transform(F.col(vector), lambda x: x.cast("double"))
    usable = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(usable, F.transform(v, lambda x: F.floor(x * SCALE)))


def _slices(values: np.ndarray) -> tuple[list[list[np.ndarray]], np.ndarray]:
    """Per component, the bitmaps of its digits above the component's minimum."""
    low = values.min(axis=0)
    out = []
    for column in (values - low).T:
        digits = int(column.max()).bit_length()
        packed = [np.packbits((column >> d & 1).astype(np.uint8), bitorder="little") for d in range(digits)]
        out.append([np.pad(p, (0, -len(p) % 8)).view(_U) for p in packed])
    return out, low


def _added(columns: dict[int, list[np.ndarray]]) -> list[np.ndarray | None]:
    """Add bitmaps held by digit: full adders turn three of a digit into a sum and a carry."""
    out, digit = [], 0
    while columns:
        todo = columns.pop(digit, [])
        carries = columns.setdefault(digit + 1, [])
        while len(todo) > 2:
            a, b, c = todo.pop(), todo.pop(), todo.pop()
            half = a ^ b
            carries.append(a & b | half & c)
            todo.append(half ^ c)
        if len(todo) == 2:
            a, b = todo
            carries.append(a & b)
            todo = [a ^ b]
        out.append(todo[0] if todo else None)
        if not carries:
            del columns[digit + 1]
        digit += 1
    return out


def _positions(bitmap: np.ndarray) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))


def _best(score: list[np.ndarray | None], alive: np.ndarray, k: int) -> np.ndarray:
    """Rows of the k highest scores: certain rows first, then ties by position."""
    sure, tied = np.zeros_like(alive), alive
    for s in reversed(score):
        if s is None:
            continue
        more = sure | tied & s
        n = int(np.bitwise_count(more).sum())
        if n > k:
            tied = tied & s
        else:
            sure, tied = more, tied & ~s
            if n == k:
                return _positions(sure)
    rows = _positions(sure)
    return np.concatenate([rows, _positions(tied)[:k - len(rows)]])


def _search(ids: np.ndarray, values: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> list[tuple]:
    """(query, vector, score) of each query's best rows in one block, ids ascending."""
    slices, low = _slices(values)
    inverse = [[~s for s in column] for column in slices]
    alive = np.packbits(np.ones(len(ids), np.uint8), bitorder="little")
    alive = np.pad(alive, (0, -len(alive) % 8)).view(_U)
    out = []
    for qid, q in zip(query_ids.tolist(), queries.tolist()):
        digits: dict[int, list[np.ndarray]] = {0: []}
        for weight, up, down in zip(q, slices, inverse):
            size = abs(weight)  # -w x = w (max - x) - w max, and max - x has the inverted digits
            for shift in range(size.bit_length()):
                if size >> shift & 1:
                    for d, s in enumerate(up if weight > 0 else down):
                        digits.setdefault(shift + d, []).append(s)
        mine = alive
        own = np.searchsorted(ids, [qid, qid + 1])
        if own[0] < own[1]:
            mine = alive.copy()
            for r in range(*own):
                mine[r >> 6] &= ~(_U(1) << _U(r & 63))
        rows = _best(_added(digits), mine, k)
        exact = values[rows] @ np.array(q, np.int64)
        out += zip([qid] * len(rows), ids[rows].tolist(), exact.tolist())
    return out


def top_k(vectors: DataFrame, queries: DataFrame, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding",
          block_rows: int = BLOCK_ROWS, query_rows: int = QUERY_ROWS) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest integer inner product, for each query.

    Components count as floor(256 x). Returns ``query_id``, ``rank`` from 1, ``vec_id``
    and ``score``; ties go to the smaller id, a query's own id is left out, and fewer
    rows come back where there are fewer candidates. Vectors that are null, or hold null
    or non-finite components, take no part, nor do rows without id. Vectors are compared
    with queries of the same length only. A repeated id counts as one vector: the
    smallest of its values. Other columns are not read; empty tables give an empty result.
    """
    ws = Workspace(vectors.sparkSession, "top-k")

    def read(df: DataFrame) -> DataFrame:
        chosen = df.select(F.col(id_col).cast("long").alias("id"), quantised(vector_col).alias("v"))
        return chosen.where("id IS NOT NULL AND v IS NOT NULL AND size(v) > 0").groupBy("id").agg(F.min("v").alias("v"))

    base, asked = ws.save(read(vectors)), ws.save(read(queries))
    n, m = base.count(), asked.count()
    blocks, chunks = -(-n // block_rows) or 1, -(-m // query_rows) or 1
    dims = F.size("v").alias("dims")

    def packed(df: DataFrame, parts: int) -> DataFrame:
        """Bounded groups of rows, each as one row with its ids in order and their vectors."""
        part = F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part")
        rows = F.sort_array(F.collect_list(F.struct("id", "v")))
        return df.groupBy(dims, part).agg(rows.alias("rows"))

    index = packed(base, blocks).select("dims", F.col("part").alias("block"), F.col("rows").alias("vectors"))
    work = (packed(asked, chunks).select("dims", F.col("part").alias("chunk"), F.col("rows").alias("queries"))
            .withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
            .join(index, ["dims", "block"]))

    def searched(table: pa.Table) -> pa.Table:
        found = []
        for side in range(table.num_rows):
            got = []
            for name in ("vectors", "queries"):
                ids, lists = table[name].combine_chunks().slice(side, 1).flatten().flatten()
                got += [np.asarray(ids), np.asarray(lists.flatten()).reshape(len(ids), -1)]
            found += _search(*got, k)
        cols = list(zip(*found)) or [[], [], []]
        return pa.table([pa.array(c, pa.int64()) for c in cols], ["query_id", "vec_id", "score"])

    best = work.groupBy("dims", "block", "chunk").applyInArrow(searched, "query_id long, vec_id long, score long")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
