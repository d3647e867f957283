"""Hard negatives for contrastive training, found through rotated one-bit codes.

After a random rotation, the signs of a vector's entries are a code: a direction that
points roughly its way. The code's alignment with the vector is stored, and what the code
leaves of the vector is coded again, a few times over. A query's product with a code is a
weighted popcount. The aligned sum of these products estimates the score, and by the
Cauchy-Schwarz inequality the rest can't change it by more than the product of two known
lengths. Only vectors whose interval reaches the wanted range are scored, in integers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.topk import quantised
from ledgerlens.llm.workspace import Workspace, arrow_function

POSITIVES = 5
NEGATIVES = 5
LOWEST, HIGHEST = 80, 100  # a negative's score in percent of the positive's

CODES = 5  # codes per vector, each of what the earlier ones leave
PLANES = 8  # binary digits of a rotated query
TILE_ENTRIES = 1 << 22  # vector entries on either side of a task's comparison, 32 MB as integers
BLOCKS = 12  # smaller tables are still dealt to this many tasks

_U = np.uint64
INDEX = "codes binary, alignment array<double>, rest double"


def rotated(x: np.ndarray) -> np.ndarray:
    """Rows turned by three rounds of fixed random signs and a Hadamard transform, padded to a power of two."""
    size = max(64, 1 << (x.shape[1] - 1).bit_length())
    out = np.zeros((len(x), size))
    out[:, :x.shape[1]] = x
    flips = np.random.default_rng(size).choice([-1.0, 1.0], (3, size))
    for flip in flips:
        out *= flip
        half = 1
        while half < size:
            pairs = out.reshape(len(x), -1, 2, half)
            a, b = pairs[:, :, 0].copy(), pairs[:, :, 1].copy()
            pairs[:, :, 0], pairs[:, :, 1] = a + b, a - b
            half *= 2
        out /= np.sqrt(size)
    return out


def encoded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per vector: its codes as packed bits, their alignments, and the length of what they leave."""
    rest = rotated(vectors)
    codes, alignments = [], []
    for _ in range(CODES):
        up = rest >= 0
        alignment = np.abs(rest).sum(axis=1) / np.sqrt(rest.shape[1])
        rest = rest - np.where(up, 1.0, -1.0) * (alignment / np.sqrt(rest.shape[1]))[:, None]
        codes.append(np.packbits(up, axis=1, bitorder="little"))
        alignments.append(alignment)
    return np.stack(codes, axis=1), np.stack(alignments, axis=1), np.linalg.norm(rest, axis=1)


def bounds(turned: np.ndarray, codes: np.ndarray, alignments: np.ndarray, rest: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest possible inner product of a rotated query with each coded vector.

    ``codes`` has one 64-bit word per 64 rotated entries: (vector, code, word).
    """
    low, top = turned.min(), 2**PLANES - 1
    step = max(turned.max() - low, 1e-300) / top
    digits = np.rint((turned - low) / step).astype(np.int64)
    rounded = low + step * digits
    inside = low * np.bitwise_count(codes).sum(axis=2, dtype=np.int64)
    for d in range(PLANES):
        plane = np.packbits((digits >> d & 1).astype(np.uint8), bitorder="little").view(_U)
        inside = inside + step * 2.0**d * np.bitwise_count(codes & plane).sum(axis=2, dtype=np.int64)
    products = (2 * inside - rounded.sum()) / np.sqrt(len(turned))
    estimate = (alignments * products).sum(axis=1)
    length = np.linalg.norm(turned)
    reach = rest * length + alignments.sum(axis=1) * np.linalg.norm(turned - rounded)
    reach += 1e-9 * (length * (alignments.sum(axis=1) + rest) + 1)  # rounding errors
    return estimate - reach, estimate + reach


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def _kth(values: np.ndarray, k: int) -> float:
    """The k-th largest value, which k results are sure to reach; none if there are fewer."""
    return np.partition(values, -k)[-k] if len(values) >= k else -np.inf


class _Tile:
    """A block of coded vectors, as one task holds it."""

    def __init__(self, table: pa.Table):
        self.ids = table["id"].to_numpy()
        self.labels = table["label"].to_numpy()
        self.vectors = _rows(table, "v")
        n = len(self.ids)
        self.codes = np.frombuffer(b"".join(table["codes"].to_pylist()), _U).reshape(n, CODES, -1)
        self.alignments, self.rest = _rows(table, "alignment"), table["rest"].to_numpy()

    def bounds(self, turned: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return bounds(turned, self.codes, self.alignments, self.rest)


def _rows(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, -1)


def _longs(rows: list[tuple], names: list[str]) -> pa.Table:
    return pa.table([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * len(names), names)


def _encoded_column(vector: str) -> Column:
    def run(vectors: pa.Array) -> pa.Array:
        rows = vectors.to_pylist()
        out: list[dict] = [{}] * len(rows)
        for dims in set(map(len, rows)):
            places = [i for i, v in enumerate(rows) if len(v) == dims]
            for i, codes, alignment, rest in zip(places, *encoded(np.array([rows[i] for i in places], float))):
                out[i] = {"codes": codes.tobytes(), "alignment": alignment, "rest": rest}
        return pa.array(out, pa.struct([("codes", pa.binary()), ("alignment", pa.list_(pa.float64())), ("rest", pa.float64())]))

    return arrow_function(run, INDEX)(F.col(vector))


def mine(vectors: DataFrame, anchors: DataFrame, id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding",
         positives: int = POSITIVES, negatives: int = NEGATIVES, lowest: int = LOWEST, highest: int = HIGHEST,
         tile_entries: int = TILE_ENTRIES) -> DataFrame:
    """Hard negatives for each anchor and each of its best positives.

    An anchor is a row of ``vectors`` whose id is in ``anchors``. Its positives are the rows of
    its label with the highest scores, itself left out. A positive's hard negatives are the
    best rows of other labels whose score lies between ``lowest`` and ``highest`` percent
    of the positive's. Scores are inner products of floor(256 x), as 64-bit integers; ties
    go to the smaller id.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``. Rows without id or label take no part, nor
    do vectors that are null or empty or hold null or non-finite entries. Only vectors of one
    length are compared. A repeated id counts as one row, the smallest of its labels
    and vectors. Other columns are not read; an empty table gives an empty result.
    """
    ws = Workspace(vectors.sparkSession, "hard-negatives")
    read = (vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), quantised(vector_col).alias("v"))
            .where("id IS NOT NULL AND label IS NOT NULL AND size(v) > 0").groupBy("id").agg(F.min(F.struct("label", "v")).alias("r")))
    base = ws.save(read.select("id", "r.*").withColumn("code", _encoded_column("v")).select("id", "label", "v", F.size("v").alias("dims"), "code.*"))
    asked = ws.save(base.select("id", "label", "v", "dims").join(anchors.select(F.col(id_col).cast("long").alias("id")).distinct(), "id", "left_semi"))
    entries, wanted = (df.agg(F.sum("dims")).first()[0] or 0 for df in (base, asked))
    blocks, chunks = max(BLOCKS, -(-entries // tile_entries)), -(-wanted // tile_entries) or 1

    def spread(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        """Rows dealt to one part of their own table and sent to every part of the other."""
        return (df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(int(copies) - 1)))))

    keys = ["dims", "block", "chunk"]
    tiles = spread(base, "block", blocks, "chunk", chunks).groupBy(*keys)

    def nearest(rows: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if rows.num_rows and queries.num_rows:
            tile = _Tile(rows)
            wanted = _rows(queries, "v")
            for anchor, label, q, turned in zip(queries["id"].to_pylist(), queries["label"].to_pylist(), wanted, rotated(wanted)):
                low, high = tile.bounds(turned)
                same = (tile.labels == label) & (tile.ids != anchor)
                found = np.flatnonzero(same & (high >= _kth(low[same], positives)))
                scores = tile.vectors[found] @ q
                best = _best(scores, tile.ids[found], positives)
                out += zip([anchor] * len(best), tile.ids[found][best].tolist(), scores[best].tolist())
        return _longs(out, ["anchor_id", "positive_id", "positive_score"])

    near = (tiles.cogroup(spread(asked, "chunk", chunks, "block", blocks).groupBy(*keys))
            .applyInArrow(nearest, "anchor_id long, positive_id long, positive_score long"))
    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    pairs = ws.save(near.withColumn("place", F.row_number().over(order)).where(F.col("place") <= positives).drop("place"))

    def between(rows: pa.Table, queries: pa.Table) -> pa.Table:
        out: list[tuple] = []
        if rows.num_rows and queries.num_rows:
            tile = _Tile(rows)
            wanted = _rows(queries, "v")
            for anchor, label, tops, q, turned in zip(*[queries[c].to_pylist() for c in ("id", "label", "tops")], wanted, rotated(wanted)):
                low, high = tile.bounds(turned)
                other = tile.labels != label
                for top in tops:  # 100 low <= 100 score <= 100 high, in whole numbers
                    least, most = -(-lowest * top // 100), highest * top // 100
                    sure = low[other & (low >= least) & (high <= most)]
                    found = np.flatnonzero(other & (low <= most) & (high >= max(least, _kth(sure, negatives))))
                    scores = tile.vectors[found] @ q
                    kept = (scores >= least) & (scores <= most)
                    found, scores = found[kept], scores[kept]
                    best = _best(scores, tile.ids[found], negatives)
                    out += zip([anchor] * len(best), [top] * len(best), tile.ids[found][best].tolist(), scores[best].tolist())
        return _longs(out, ["anchor_id", "positive_score", "negative_id", "negative_score"])

    tops = pairs.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_set("positive_score").alias("tops"))
    ranged = spread(asked.join(tops, "id"), "chunk", chunks, "block", blocks)
    hard = (tiles.cogroup(ranged.groupBy(*keys))
            .applyInArrow(between, "anchor_id long, positive_score long, negative_id long, negative_score long"))
    order = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    ranked = hard.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    return (pairs.join(ranked, ["anchor_id", "positive_score"])
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"))
