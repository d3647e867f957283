"""Best-fit packing of documents into training sequences of fixed length.

Each task turns its documents into tokens and packs them as it goes: a piece goes into the
open sequence that it fills best, and a sequence without useful room left is written out. What a task
leaves open at its end is small. These underfull sequences become items themselves, and
groups of them are packed again, round by round, until one group holds what is left.
Tokens are never moved for that: a sequence that joins another only gets a new number and place.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm.workspace import Workspace, fresh_name, small_side

LENGTH = 2048
FULL = 8  # a sequence with room for fewer tokens than this is done
OPEN = 4_096  # sequences a task keeps open at most
SORTED = 1 << 21  # tokens a task puts in order of piece length before packing them
GROUP = 50_000  # underfull sequences packed together in a round
HANDED_ON = 64  # of them, how many go on to the next round: those with the most room
KNOWN_WORDS = 1 << 20

PIECES = "doc_id {id_type}, piece int, start long, ids array<int>, bin long, at int, room int"
_words: dict[str, _Words] = {}


class _Words(dict):
    """The token ids of each word met so far, as bytes of 32-bit numbers."""

    def __init__(self, vocabulary: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_str(vocabulary)

    def __missing__(self, word: bytes) -> bytes:
        ids = np.array(self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids, "<u4").tobytes()
        if len(word) <= 64:
            if len(self) >= KNOWN_WORDS:
                self.clear()
            self[word] = ids
        return ids


def drops_blanks(vocabulary: str) -> bool:
    """Does this tokenizer cut at blanks and drop them, so that texts can be encoded word by word?"""
    steps = json.loads(vocabulary).get("pre_tokenizer") or {}
    first = (steps.get("pretokenizers") or [steps])[0]
    if first.get("type") in ("Whitespace", "WhitespaceSplit", "BertPreTokenizer"):
        return True
    pattern = first.get("pattern", {}).get("Regex", " ")
    return first.get("behavior") == "Removed" and bool(first.get("invert")) and " " not in pattern and r"\s+" not in pattern


def token_ids(texts: Iterable[bytes | None], vocabulary: str, end: int = 0) -> Iterator[np.ndarray]:
    """Each text's token ids without special tokens, then the id ``end``. Words met before are looked up."""
    name = sha256(vocabulary.encode()).hexdigest()
    if name not in _words:
        _words[name] = _Words(vocabulary)
    words, last, by_word = _words[name], np.array([end], "<u4").tobytes(), drops_blanks(vocabulary)
    for text in texts:
        parts = (text or b"").split() if by_word else [text or b""]
        yield np.frombuffer(b"".join([*map(words.__getitem__, parts), last]), "<u4").view("<i4")


class Bins:
    """Open bins by the room they have left; finds the one that an item fills best."""

    def __init__(self, capacity: int):
        self.capacity = capacity
        self.by_room: dict[int, list] = defaultdict(list)
        self.rooms = 0  # bit r is set if a bin has room r
        self.n = 0

    def take(self, size: int):
        """The bin with the least sufficient room, removed, and that room; None if no bin has it."""
        fitting = self.rooms >> size
        if not fitting:
            return None, self.capacity
        room = size + (fitting & -fitting).bit_length() - 1
        return self._removed(room), room

    def fullest(self):
        room = (self.rooms & -self.rooms).bit_length() - 1
        return self._removed(room), room

    def put(self, held, room: int) -> None:
        self.by_room[room].append(held)
        self.rooms |= 1 << room
        self.n += 1

    def _removed(self, room: int):
        held = self.by_room[room].pop()
        if not self.by_room[room]:
            self.rooms &= ~(1 << room)
        self.n -= 1
        return held


def _packed(items: Iterable[tuple], length: int) -> Iterator[tuple[list, int, bool]]:
    """Best fit over (size, item) pairs in bounded runs, each run from large to small.

    Yields every bin as its items in order, its room, and whether it is done.
    """
    bins = Bins(length)

    def settle(run: list[tuple]) -> Iterator[tuple[list, int, bool]]:
        for size, item in sorted(run, key=lambda x: -x[0]):
            held, room = bins.take(size)
            held = [*(held or []), item]
            room -= size
            if room < FULL:
                yield held, room, True
            else:
                bins.put(held, room)
                if bins.n > OPEN:
                    yield *bins.fullest(), True

    run, tokens = [], 0
    for size, item in items:
        run.append((size, item))
        tokens += size
        if tokens >= SORTED:
            yield from settle(run)
            run, tokens = [], 0
    yield from settle(run)
    while bins.n:
        yield *bins.fullest(), False


def _merged(underfull: DataFrame, ws: Workspace, length: int, group: int) -> DataFrame | None:
    """Where underfull bins (bin, room) go: (bin, target, shift). Bins that stay are not listed."""

    def packed(table: pa.Table) -> pa.Table:
        rows = sorted(zip(table["room"].to_pylist(), table["bin"].to_pylist()))  # full ones first
        bins, into = Bins(length), []
        for room, name in rows:
            held, free = bins.take(length - room)
            if held is None:
                bins.put(name, room)
                into.append((name, name, 0))
            else:
                into.append((name, held, length - free))
                bins.put(held, free - (length - room))
        left = {name: room for room, names in bins.by_room.items() for name in names}
        most = set(sorted(left, key=lambda name: (-left[name], name))[:HANDED_ON])
        rows = [(*row, left.get(row[0]), row[0] in most) for row in into]
        return pa.Table.from_pylist([dict(zip(("bin", "target", "shift", "room", "on"), row)) for row in rows], schema)

    schema = pa.schema([("bin", pa.int64()), ("target", pa.int64()), ("shift", pa.int32()), ("room", pa.int32()), ("on", pa.bool_())])
    moves, groups = None, math.inf
    while n := underfull.count():
        groups = min(-(-n // group), groups - 1)  # always fewer, so that bins left alone meet others in the next round
        found = ws.save(underfull.groupBy(F.pmod(F.xxhash64("bin"), F.lit(groups)))
                        .applyInArrow(packed, "bin long, target long, shift int, room int, on boolean"))
        new = found.where("bin <> target").select("bin", "target", "shift")
        if moves is None:
            moves = new
        else:  # what moved before moves on with its bin
            later = new.select(F.col("bin").alias("target"), F.col("target").alias("_target"), F.col("shift").alias("_shift"))
            moves = ws.save(moves.join(later, "target", "left")
                            .select("bin", F.coalesce("_target", "target").alias("target"), (F.col("shift") + F.coalesce("_shift", F.lit(0))).alias("shift"))
                            .union(new))
        if groups == 1:
            break
        underfull = found.where("on").select("bin", "room")
    return moves


def pack(docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, end: int = 0,
         group: int = GROUP) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    ``vocabulary`` is the JSON text of a tokenizer. A document's tokens, with the id ``end``
    after them, stay together unless there are more than ``length``; then they are cut into
    pieces of that length, and the last may be shorter. Returns one row per piece:
    ``doc_id``, ``piece`` (from 0), ``start`` (how many of the document's tokens come before),
    ``ids``, ``sequence_id`` and ``offset`` (its place in the sequence, without gaps).

    Null and empty texts consist of ``end`` alone. Each row is a document of its own, also
    when its id is null or repeated. Other columns are not read; an empty table gives an empty result.
    """
    ws = Workspace(docs.sparkSession, "packing")
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    id_type = docs.schema[id_col].dataType
    names = ["doc_id", "piece", "start", "ids", "bin", "at", "room"]

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                for doc, ids in zip(part["doc_id"].to_pylist(), token_ids(part["text"].cast(pa.binary()).to_pylist(), shared.value, end)):
                    for piece, start in enumerate(range(0, len(ids), length)):
                        cut = ids[start:start + length]
                        yield len(cut), (doc, piece, start, cut)

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, rows = None, []

        def flushed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

        first = TaskContext.get().partitionId() << 36
        batches = iter(batches)
        head = next(batches, None)
        if head is None:
            return
        kinds = [head.schema.field("doc_id").type, pa.int32(), pa.int64(), pa.list_(pa.int32()), pa.int64(), pa.int32(), pa.int32()]

        def everything() -> Iterator[pa.RecordBatch]:
            yield head
            yield from batches

        for n, (held, room, done) in enumerate(_packed(pieces(everything()), length)):
            at = 0
            for doc, piece, start, ids in held:
                rows.append((doc, piece, start, ids, first + n, at, None if done else room))
                at += len(ids)
            if len(rows) >= 1000:
                yield flushed()
                rows.clear()
        if rows:
            yield flushed()

    chosen = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    placed = ws.save(chosen.mapInArrow(packed, PIECES.format(id_type=id_type.simpleString())))
    moves = _merged(placed.where("room IS NOT NULL AND at = 0").select("bin", "room"), ws, length, group)
    if moves is not None:
        moved = placed.where("room IS NOT NULL").join(small_side(ws.save(moves), 24), "bin", "left")
        placed = (placed.where("room IS NULL").select(*names[:4], "bin", "at")
                  .union(moved.select(*names[:4], F.coalesce("target", "bin"), F.col("at") + F.coalesce("shift", F.lit(0)))))
    return placed.select(*names[:4], F.col("bin").alias("sequence_id"), F.col("at").alias("offset"))
