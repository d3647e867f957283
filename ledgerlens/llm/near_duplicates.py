"""Near-duplicate documents by SuperMinHash signatures.

A document is the set of its distinct word shingles. Each shingle deals the ranks
of one random permutation to the signature's components, so no two components
take the same rank from it; that correlation makes the similarity estimate less
variable than independent hash functions, and a document stops drawing once no
rank still to come can lower its signature. Documents with equal signature bands
meet in a bucket, links are confirmed on the full shingle sets, and union-find
turns them into groups.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.components import bands_needed, link_buckets, shared_buckets
from ledgerlens.llm.workspace import Workspace, arrow_function, small_side, sorted_distinct

ROWS = 6  # components per band, fewer for low similarities
COMPONENTS = 255  # the longest signature

LOWER = bytes(i + 32 if 65 <= i <= 90 else i for i in range(256))
SKETCH = "n_shingles long, fingerprint binary, bands array<long>"
_CHUNK = 40_000  # shingles whose permutations are held at once
_U = np.uint64


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijective 64-bit mixer (multiply and xor-shift)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def words(text: bytes) -> list[bytes]:
    """Words between ASCII blanks, A-Z in lower case."""
    return text.translate(LOWER).split()


def _word_hashes(found: list[bytes]) -> np.ndarray:
    digest = xxhash.xxh3_64_intdigest
    return np.fromiter(map(digest, found), _U, len(found))


def shingle_hashes(text: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's word shingles.

    A text of fewer words than ``width`` is one shingle; null or blank text is the
    empty set.
    """
    h = _word_hashes(words(text or b""))
    if not len(h):
        return h
    n = max(1, len(h) - width + 1)
    out = np.full(n, min(len(h), width), _U)
    for i in range(min(width, len(h))):
        out = _mix(out) + h[i:i + n]
    return sorted_distinct(_mix(out))


def superminhash(sets: list[np.ndarray], components: int) -> np.ndarray:
    """Signatures (one row per set) as integers: rank in the high byte, tie-break below.

    Rows of empty sets hold the largest value. ``components`` may be up to 255.
    """
    sig = np.full((len(sets), components), np.iinfo(_U).max, _U)
    flat = sig.reshape(-1)
    start = 0
    blocks = []
    for d, s in enumerate(sets):  # blocks of whole sets; a longer set is cut in pieces
        for at in range(0, len(s), _CHUNK):
            blocks.append((d, s[at:at + _CHUNK]))
    while start < len(blocks):
        end, total = start, 0
        while end < len(blocks) and (end == start or total + len(blocks[end][1]) <= _CHUNK):
            total += len(blocks[end][1])
            end += 1
        element = np.concatenate([b for _, b in blocks[start:end]])
        owner = np.repeat([d for d, _ in blocks[start:end]], [len(b) for _, b in blocks[start:end]])
        first, last = blocks[start][0], blocks[end - 1][0] + 1
        order = np.tile(np.arange(components, dtype=np.uint8), (len(element), 1))
        start = end
        for step in range(components):
            row = np.arange(len(element))
            draw = _mix(element + _U((step + 1) * 0x9E3779B97F4A7C15 % 2**64))
            pick = step + ((draw >> _U(40)) % _U(components - step)).astype(np.int64)
            slot = order[row, pick]
            order[row, pick] = order[:, step]
            value = (_U(step) << _U(56)) | (_mix(draw) >> _U(8))
            np.minimum.at(flat, owner * components + slot, value)
            keep = (sig[first:last].max(axis=1) >> _U(56) > _U(step))[owner - first]
            if not keep.any():
                break
            if not keep.all():
                element, owner, order = element[keep], owner[keep], order[keep]
    return sig


def band_keys(sig: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key per band of ``rows`` components; bands never share keys by design."""
    bands = sig.shape[1] // rows
    out = np.tile(np.arange(1, bands + 1, dtype=_U), (len(sig), 1))
    for i in range(rows):
        out = _mix(out) + sig[:, i:bands * rows:rows]
    return _mix(out).view(np.int64)


def banding(percent: int) -> tuple[int, int]:
    """Bands and components per band that find pairs of this similarity."""
    return next(((b, r) for r in range(ROWS, 0, -1) if (b := bands_needed(percent, r)) * r <= COMPONENTS), (COMPONENTS, 1))


def sketch(text: Column, width: int, bands: int, rows: int) -> Column:
    """A struct with a text's shingle count, the fingerprint of its shingle set and its band keys."""

    def sketched(texts: pa.Array) -> pa.Array:
        sets = [shingle_hashes(t, width) for t in texts.cast(pa.binary()).to_pylist()]
        keys = band_keys(superminhash(sets, bands * rows), rows)
        sizes = [len(s) for s in sets]
        prints = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
        lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1, dtype=np.int32) * bands), pa.array(keys.reshape(-1)))
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), pa.array(prints, pa.binary()), lists],
                                          ["n_shingles", "fingerprint", "bands"])

    return arrow_function(sketched, SKETCH)(text)


def shingles(width: int):
    """An Arrow function: the hashes of a text's distinct shingles."""

    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([shingle_hashes(t, width).view(np.int64) for t in texts.cast(pa.binary()).to_pylist()], pa.list_(pa.int64()))

    return arrow_function(hashed, "array<long>")


def linked(width: int, percent: int):
    """An Arrow function: do two texts' full shingle sets reach the similarity?"""

    def full(text: bytes) -> set:
        w = words(text)
        return set(zip(*[w[i:] for i in range(width)])) if len(w) >= width else {tuple(w)}

    def decided(left: pa.Array, right: pa.Array) -> pa.Array:
        out, last, held = [], None, set()
        for a, b in zip(left.cast(pa.binary()).to_pylist(), right.cast(pa.binary()).to_pylist()):
            if b != last:
                last, held = b, full(b)
            mine = full(a)
            both = len(mine & held)
            out.append(100 * both >= percent * (len(mine) + len(held) - both))
        return pa.array(out, pa.bool_())

    return arrow_function(decided, "boolean")


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id reachable over links, its own included) and ``kept`` (whether it is
    that smallest id). Null, empty and blank texts link with nothing. A text with
    fewer words than ``width`` is one shingle. Repeated ids are repeated in the
    result. Rows whose id is null keep themselves: their component is null and
    ``kept`` is true. Other columns are not read. An empty table gives an empty one.
    """
    kept, ws = (Workspace(docs.sparkSession, "near-duplicates") for _ in range(2))  # for the result, and until it is written
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    sketched = ws.save(texts.select("doc_id", sketch(F.col("text"), width, *banding(percent)).alias("s")).select("doc_id", "s.*"))
    usable = sketched.where("fingerprint IS NOT NULL AND doc_id IS NOT NULL")
    copies = ws.save(usable.groupBy("fingerprint").agg(F.min("doc_id").alias("first"), F.count(F.lit(1)).alias("n"))
                     .where("n > 1").drop("n"))
    known = sketched.join(copies, "fingerprint", "left").withColumn("first", F.coalesce("first", "doc_id"))
    items = (known.where("doc_id = first AND fingerprint IS NOT NULL")
             .select(F.col("doc_id").alias("id"), F.col("n_shingles").alias("size"), "bands"))

    def confirm(pairs: DataFrame) -> DataFrame:
        named = small_side(ws.save(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()), 16)
        wanted = ws.save(texts.join(named, "doc_id").dropDuplicates(["doc_id"]))
        left, right = (wanted.select(F.col("doc_id").alias(c), F.col("text").alias(f"{c}_text")) for c in ("a", "b"))
        return (pairs.join(left, "a").join(right, "b")
                .where(linked(width, percent)("a_text", "b_text")).select("a", "b"))

    def features(ids: DataFrame) -> DataFrame:
        wanted = texts.join(small_side(ws.save(ids), 8), F.col("doc_id") == F.col("id")).dropDuplicates(["id"])
        return wanted.select("id", F.explode(shingles(width)("text")).alias("feature"))

    groups = link_buckets(ws, shared_buckets(ws, items), percent, confirm, features)
    merged = groups.select(F.col("id").alias("first"), "component")
    found = kept.save(known.join(merged, "first", "left").select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")))
    ws.close()
    return found.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
