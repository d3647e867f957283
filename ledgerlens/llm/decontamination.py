"""Benchmark decontamination with one Aho-Corasick automaton per block of patterns.

Benchmark texts are cut into windows of consecutive normalised words. An automaton
over all windows of a block finds every occurrence in a document in one scan, however
many windows there are, and the hits are mapped back to positions in the document's
own text. An ordinary benchmark is one block; a larger one becomes several, each
small enough to send to every executor. Blocks are handled one after the other, and
their written hits are merged per document.
"""

from __future__ import annotations

import re
import uuid
from bisect import bisect_left
from collections import defaultdict
from collections.abc import Callable
from functools import reduce
from itertools import accumulate

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.workspace import Workspace, arrow_function, fresh_name

WINDOW = 10
BLOCK_BYTES = 800_000  # benchmark text per automaton, which takes about 500 times as much memory
PIECE_WORDS = 5_000  # longer benchmark texts are cut into overlapping pieces

# Words are runs of digits, letters and non-ASCII characters, A-Z in lower case.
NORMAL = bytes(i + 32 if 65 <= i <= 90 else i if 48 <= i <= 57 or 97 <= i <= 122 or i > 127 else 32 for i in range(256))
WORD = re.compile("[0-9A-Za-z\x80-\U0010ffff]+")
BREAK = re.compile(r"[.!?]\S*\s|[\r\n]")  # between two words: the end of a sentence or line

SPAN = "first:long,last:long,start:long,end:long"
_RANGE = pa.struct([(name, pa.int64()) for name in ("first", "last", "start", "end")])

_automata: dict[str, tuple] = {}


def words(text: bytes) -> list[bytes]:
    return text.translate(NORMAL).split()


def _joined(found: list[bytes]) -> str:
    """Words between single blanks, one character per byte, as the automaton reads them."""
    return (b" " + b" ".join(found) + b" ").decode("latin-1")


def _automaton(name: str, block) -> tuple:
    """The block's automaton and, per pattern, its length in words and its items; built once per process."""
    if name not in _automata:
        _automata.clear()
        owners = defaultdict(set)
        for item, text, width in block.value:
            w = words(text)
            for i in range(max(1, len(w) - width + 1) if w else 0):
                part = w[i:i + width]
                owners[_joined(part), len(part)].add(item)
        found = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, (pattern, _) in enumerate(owners):
            found.add_word(pattern, i)
        found.make_automaton()
        _automata[name] = (found if owners else None, [(n, ids) for (_, n), ids in owners.items()])
    return _automata[name]


def _merged(ranges: list[tuple]) -> list[tuple]:
    """Word ranges joined where they overlap or touch, each with its text positions."""
    out: list[list] = []
    for first, last, start, end in sorted(ranges):
        if out and first <= out[-1][1] + 1:
            if last > out[-1][1]:
                out[-1][1], out[-1][3] = last, end
        else:
            out.append([first, last, start, end])
    return [tuple(x) for x in out]


def _scan(text: bytes, automaton, patterns: list, passage_words: int = 1) -> tuple[int, list, set]:
    """Word count, hit ranges (first and last word, start and end character) and items of one text."""
    w = words(text)
    hits = list(automaton.iter(_joined(w))) if automaton is not None else []
    if not hits:
        return len(w), [], set()
    blanks = [0, *accumulate(len(x) + 1 for x in w)]
    plain = text.decode("utf-8", "replace")
    places = [m.span() for m in WORD.finditer(plain)]

    def breaks(at: int) -> bool:
        """Does a line or sentence start at this word?"""
        return at in (0, len(w)) or BREAK.search(plain[places[at - 1][1]:places[at][0]]) is not None

    ranges, found = set(), set()
    for end, pattern in hits:
        last = bisect_left(blanks, end) - 1
        first = last - patterns[pattern][0] + 1
        if patterns[pattern][0] >= passage_words or breaks(first) and breaks(last + 1):
            ranges.add((first, last))
            found.add(pattern)
    items = set().union(*[patterns[p][1] for p in found])
    return len(w), _merged([(a, b, places[a][0], places[b][1]) for a, b in ranges]), items


def _structs(rows: list[list[tuple]]) -> pa.Array:
    return pa.array([[dict(zip(("first", "last", "start", "end"), x)) for x in r] for r in rows], pa.list_(_RANGE))


def _scanner(block, passage_words: int):
    name = uuid.uuid4().hex

    def scanned(texts: pa.Array) -> pa.Array:
        automaton, patterns = _automaton(name, block)
        counts, items, spans = [], [], []
        for t in texts.cast(pa.binary()).to_pylist():
            n, ranges, found = _scan(t or b"", automaton, patterns, passage_words)
            counts.append(n)
            spans.append(ranges)
            items.append(sorted(i for i in found if i is not None))
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(items, pa.list_(pa.int64())), _structs(spans)],
                                          ["n_words", "items", "spans"])

    return arrow_function(scanned, f"n_words long, items array<long>, spans array<struct<{SPAN}>>")


def _united(spans: pa.Array) -> pa.Array:
    """Per row, the spans found by all blocks, joined where they overlap."""
    return _structs([_merged([tuple(s.values()) for s in row or []]) for row in spans.to_pylist()])


def _blocks(ws: Workspace, benchmark: DataFrame, item_col: str, text_col: str, window: int) -> tuple[int, Callable[[int], list[tuple]]]:
    """The number of blocks, and a function that fetches one: a bounded list of (item, text piece, window)."""

    def pieces(batches):
        for batch in batches:
            out = []
            for item, text in zip(batch["item"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
                w = words(text or b"")
                if not w:
                    continue
                for at in range(0, max(1, len(w) - window + 1), PIECE_WORDS):
                    out.append({"item": item, "part": b" ".join(w[at:at + PIECE_WORDS + window - 1])})
            yield pa.RecordBatch.from_pylist(out, pa.schema([("item", pa.int64()), ("part", pa.binary())]))

    cut = ws.save(benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(text_col).alias("text"))
           .mapInArrow(pieces, "item long, part binary").distinct())
    size = cut.agg(F.sum(F.length("part"))).first()[0] or 0
    n = -(-size // BLOCK_BYTES) or 1
    slot = F.pmod(F.xxhash64("part"), F.lit(n))
    return n, lambda i: [(r.item, bytes(r.part), window) for r in cut.where(slot == i).collect()]


def find_contamination(docs: DataFrame, benchmark: DataFrame, output: str = "contamination", text_col: str = "text",
                       item_col: str = "item_id", item_text_col: str = "text", window: int = WINDOW,
                       passage_words: int = 1) -> DataFrame:
    """Add a struct that says where benchmark texts occur in each document.

    Its fields: ``n_words``; ``n_hit``, the words inside any occurrence of a window;
    ``items``, the ids of the items whose windows occur; ``spans``, the hit passages
    by first and last word and by start and end character of the original text.
    A window is ``window`` consecutive words of an item; an item with fewer words is
    one window. Items under ``passage_words`` words also occur in ordinary prose and
    count only where they fill whole lines or sentences. Null and empty texts have no words
    and no hits; an item without id marks words but is not listed; repeated items
    count once. All columns of ``docs`` are kept; ``output`` must be a new name.
    """
    sc, ws, columns = docs.sparkSession.sparkContext, Workspace(docs.sparkSession, "decontamination"), docs.columns
    n, fetch = _blocks(ws, benchmark, item_col, item_text_col, window)
    hits, merged = fresh_name(docs, f"{output}_hits"), fresh_name(docs, f"{output}_spans")
    if n == 1:
        found = docs.withColumn(hits, _scanner(sc.broadcast(fetch(0)), passage_words)(F.col(text_col)))
        found = found.withColumn(merged, F.col(hits)["spans"])
    else:
        row = fresh_name(docs, "_row")
        docs = ws.save(docs.withColumn(row, F.monotonically_increasing_id()))
        written = []
        for i in range(n):
            block = sc.broadcast(fetch(i))
            scanned = docs.select(F.col(row).alias("_at"), _scanner(block, passage_words)(F.col(text_col)).alias("h"))
            written.append(ws.save(scanned.select("_at", "h.*").where(F.lit(i == 0) | (F.size("spans") > 0))))  # the first has all word counts
            block.destroy()
        each = reduce(DataFrame.union, written).groupBy("_at").agg(
            F.struct(F.max("n_words").alias("n_words"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")).alias(hits),
            F.flatten(F.collect_list("spans")).alias(merged))
        each = each.withColumn(merged, arrow_function(_united, f"array<struct<{SPAN}>>")(F.col(merged)))
        found = docs.join(each, docs[row] == F.col("_at"))
    n_hit = F.aggregate(merged, F.lit(0).cast("long"), lambda acc, s: acc + s["last"] - s["first"] + 1)
    result = F.struct(F.col(hits)["n_words"].alias("n_words"), n_hit.alias("n_hit"), F.col(hits)["items"].alias("items"), F.col(merged).alias("spans"))
    return found.select(*columns, result.alias(output))
