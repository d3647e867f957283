"""Whitening, hard negatives and packing against brute force. All vectors and texts are made up."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerlens.llm import hard_negatives, packing, whitening

VECTORS = "vec_id long, label int, embedding array<double>, n string, v string"  # n, v: names the operators use themselves
ODD = [(9001, 1, None, "", ""), (9002, 1, [], "", ""), (9003, None, [1.0] * 6, "", ""), (9004, 1, [float("nan")] * 6, "", ""),
       (9005, 1, [1.0, None, 0.0, 0.0, 0.0, 0.0], "", ""), (9006, 1, [1.0, 2.0], "", ""), (None, 2, [0.5] * 6, "", "")]


def vectors_of(spark, rows):
    return spark.createDataFrame([(i, label, v, "x", "x") for i, label, v in rows] + ODD, VECTORS).repartition(5)


def test_whitening_matches_the_covariance(spark):
    rng = np.random.default_rng(1)
    scale = np.array([3.0, 2.0, 2.0, 1.0, 0.5, 0.0])  # one direction without variance
    rows = [(i, i % 3, (rng.normal(size=6) * scale).tolist()) for i in range(400)]
    rows += [(i + 400, 0, rows[0][2]) for i in range(50)]  # copies count once
    df = vectors_of(spark, rows)
    model = whitening.fit(df, components=6)
    x = {i: np.floor(64 * np.array(v)).astype(int) + 1_000_000 for i, _, v in [*rows, (9003, 0, [1.0] * 6), (None, 0, [0.5] * 6)]}
    distinct = np.unique(np.stack(list(x.values())), axis=0)
    n, sums = len(distinct), distinct.sum(axis=0)
    variance = np.cov(distinct.T - distinct.mean(axis=0)[:, None], bias=True)
    values, axes = np.linalg.eigh(variance)
    assert (model.n, model.sums.tolist()) == (n, sums.tolist())
    assert np.allclose(model.eigenvalues, values[::-1][:len(model.eigenvalues)], rtol=1e-11) and model.identity_error < 1e-10
    assert np.allclose(np.abs(np.sum(model.components * axes[:, ::-1][:, :len(model.eigenvalues)], axis=0)), 1, atol=1e-11)
    got = {r.vec_id: r.w for r in whitening.whiten(df, model, "w").collect()}
    for i, row in x.items():
        assert got[i].deviation == sum(int(d) ** 2 for d in row * n - sums)
        assert np.allclose(got[i].whitened, (row - sums / n) @ model.components / np.sqrt(model.eigenvalues), atol=1e-9)
    assert all(got[i] is None for i in (9001, 9002, 9004, 9005, 9006))


def test_equal_variances_keep_all_their_components(spark):
    corners = [[float(s) if j == i else 0.0 for j in range(5)] for i in range(5) for s in (-1, 1)]  # the same variance in all directions
    model = whitening.fit(spark.createDataFrame([(c,) for c in corners], "embedding array<double>"))
    assert len(model.eigenvalues) == 5 and np.allclose(model.eigenvalues, model.eigenvalues[0]) and model.identity_error < 1e-12


def test_intervals_hold_every_score():
    rng = np.random.default_rng(2)
    for dims in (3, 64, 100):
        vectors, queries = (rng.integers(-200, 200, (n, dims)) for n in (300, 20))
        vectors[0] = 0
        codes, alignments, rest = hard_negatives.encoded(vectors.astype(float))
        words = codes.view(np.uint64)
        width = []
        for q, turned in zip(queries, hard_negatives.rotated(queries.astype(float))):
            low, high = hard_negatives.bounds(turned, words, alignments, rest)
            assert np.all(low <= vectors @ q) and np.all(vectors @ q <= high)
            width.append(np.mean(high - low) / np.linalg.norm(q) / np.mean(np.linalg.norm(vectors, axis=1)))
        assert np.mean(width) < 0.4  # a single code leaves about 1.2


def test_hard_negatives_match_brute_force(spark):
    rng = random.Random(3)
    rows = [(i, i % 4, [rng.choice([-0.5, -0.1, 0.0, 0.2, 0.9]) for _ in range(6)]) for i in range(400)]
    rows += [(i + 400, i % 4, rows[8][2]) for i in range(60)]  # one frequent vector, with many ties
    df = vectors_of(spark, rows)
    got = [tuple(r) for r in hard_negatives.mine(df, df.where("vec_id % 20 = 0"), tile_entries=300).collect()]
    ints = {i: (label, [int(256 * x // 1) for x in v]) for i, label, v in rows}
    want = []
    for a in range(0, 460, 20):
        score = {i: sum(x * y for x, y in zip(ints[a][1], v)) for i, (_, v) in ints.items()}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if ints[i][0] == ints[a][0] and i != a][:5]:
            hard = [i for i in order if ints[i][0] != ints[a][0] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]][:5]
            want += [(a, p, k + 1, i, score[p], score[i]) for k, i in enumerate(hard)]
    assert sorted(got) == sorted(want) and len(want) > 100


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def test_words_encode_like_whole_texts(vocabulary):
    texts = ["It's 12,5 °C in Σίσυφος' house…", "a\u001cb ́c ﬁ  İstanbul\r\n\tend", "<|endoftext|>!", "x" * 300, "", "日本語 テキスト ⅷ"]
    whole = Tokenizer.from_str(vocabulary)
    got = packing.token_ids([t.encode() for t in texts] + [None], vocabulary)
    assert [g.tolist() for g in got] == [[*whole.encode(t, add_special_tokens=False).ids, 0] for t in [*texts, ""]]
    assert packing.drops_blanks(vocabulary)


@pytest.mark.parametrize("group", [50_000, 5])
def test_packing_is_gapless_and_tight(spark, vocabulary, monkeypatch, group):
    monkeypatch.setattr(packing, "HANDED_ON", 3)
    rng = random.Random(4)
    texts = [None, "", "word " * 700] + ["word " * rng.randint(1, 30) for _ in range(900)]
    docs = spark.createDataFrame([(None if i == 1 else i // 2, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, bin string").repartition(40)
    rows = packing.pack(docs, vocabulary, length=64, group=group).collect()
    sequences: dict[int, list] = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append(r)
    for held in sequences.values():
        at = 0
        for r in sorted(held, key=lambda r: r.offset):
            assert r.offset == at
            at += len(r.ids)
        assert at <= 64
    tokens = sum(len((t or "").split()) + 1 for t in texts)
    assert sum(len(r.ids) for r in rows) == tokens and len(sequences) <= 1.05 * tokens / 64  # 40 tasks of 22 documents
    long = sorted((r.piece, r.start, len(r.ids)) for r in rows if r.doc_id == 1 and (r.piece or len(r.ids) == 64))
    assert long == [(i, i * 64, min(64, 701 - i * 64)) for i in range(11)]


def test_empty_tables(spark, vocabulary):
    none = spark.createDataFrame([], VECTORS)
    assert whitening.fit(none) is None and whitening.whiten(none, None, "w").count() == 0
    assert hard_negatives.mine(none, none).count() == 0
    assert packing.pack(none.select(F.col("vec_id").alias("doc_id"), F.col("n").alias("text")), vocabulary).count() == 0
