"""Corpus operators against brute force, exact round trips or held-out labels.

All texts are made up for these tests.
"""

from __future__ import annotations

import itertools
import random
import re
import time

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.llm import archive_audit, chat, decontamination, quality, toxicity
from ledgerlens.llm.components import components, shared_buckets
from ledgerlens.llm.decontamination import find_contamination
from ledgerlens.llm.mixing import fair_queue, mix
from ledgerlens.llm.near_duplicates import near_duplicate_groups
from ledgerlens.llm.surrogates import assign, replace_personal_data
from ledgerlens.llm.topk import top_k
from ledgerlens.llm.workspace import Workspace

DOCS = "doc_id long, text string, source string, size string"  # size: a column whose name operators use themselves


def prose(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choice("abdeiklmnorstu") for _ in range(rng.randint(2, 9))) for _ in range(n)]


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, f"s{i % 3}" if i % 7 else None, "x") for i, t in enumerate(texts)], DOCS).repartition(5)


def groups(n, links):
    parent = list(range(n))

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in links:
        x, y = sorted((root(a), root(b)))
        parent[y] = x
    return [root(i) for i in range(n)]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99), (7, 7), (None, 3)], "a long, b long")
    found = {r.id: r.component for r in components(Workspace(spark, "test"), links).collect()}
    assert found == {**{i: 0 for i in range(1, 61)}, 100: 99}


def test_only_shared_buckets_become_rows(spark, monkeypatch):
    monkeypatch.setattr("ledgerlens.llm.components.SHARE", 50)
    rng = random.Random(8)
    rows = [(i << 33, i % 9, [rng.choice([-7, 2**40 + 1, rng.getrandbits(62), -rng.getrandbits(62)]) + 3 * b for b in range(4)]) for i in range(150)]
    buckets = {}
    for i, size, keys in rows:
        for k in keys:
            buckets.setdefault(k, []).append((i, size))
    want = [(k, i, size, len(b), *min(b)) for k, b in buckets.items() if len(b) > 1 for i, size in b]
    items = spark.createDataFrame([*rows, (5, 1, None), (6, 1, [])], "id long, size long, bands array<long>").repartition(6)
    got = shared_buckets(Workspace(spark, "test"), items)
    assert sorted(map(tuple, got.collect())) == sorted(want)
    assert shared_buckets(Workspace(spark, "test"), items.limit(0)).count() == 0


def test_near_duplicates_match_brute_force(spark):
    rng = random.Random(1)
    base = prose(rng, 200)
    texts = [None, "", " \n", "one two", "one two", "One  two"]
    for edits in [0, 0, 1, 1, 2, 2, 3, 3, 4, 5, 6, 8, 12, 20] * 3:  # copies at all distances from one text
        w = list(base)
        for place in rng.sample(range(200), edits):
            w[place] = prose(rng, 1)[0]
        texts.append(" ".join(w))
    texts += [" ".join(prose(rng, 80)) for _ in range(10)]

    def shingles(t):
        w = (t or "").lower().split()
        return set(zip(w, w[1:], w[2:])) if len(w) > 2 else {tuple(w)} if w else set()
    sets = [shingles(t) for t in texts]
    links = [(a, b) for a, b in itertools.combinations(range(len(sets)), 2)
             if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    got = near_duplicate_groups(docs_of(spark, texts), width=3, percent=85).collect()
    want = groups(len(texts), links)
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == {
        i: (len(s), want[i], want[i] == i) for i, s in enumerate(sets)}


def test_contamination_counts_words_and_maps_spans(spark):
    items = spark.createDataFrame([(1, "Alpha beta, gamma!"), (2, " ".join(f"w{i}" for i in range(14))), (3, None), (None, "zeta eta"), (2, "w1")],
                                  "item_id long, text string")
    texts = ["Well: ALPHA -- beta gamma, yes", " ".join(f"W{i};" for i in range(2, 13)), "alpha beta", None, "", "a zeta-eta b"]
    rows = {r.doc_id: r.c for r in find_contamination(docs_of(spark, texts), items, "c").collect()}
    assert [(rows[i].n_words, rows[i].n_hit, sorted(rows[i]["items"])) for i in range(6)] == [
        (5, 3, [1]), (11, 11, [2]), (2, 0, []), (0, 0, []), (0, 0, []), (4, 2, [])]
    span = rows[0].spans[0]
    assert texts[0][span.start:span.end] == "ALPHA -- beta gamma"


def test_large_benchmarks_pass_block_by_block(spark, monkeypatch):
    rng = random.Random(5)
    texts = [" ".join(prose(rng, 30)) for _ in range(12)] + [None, ""]
    docs = docs_of(spark, [*texts, f"{texts[0]} so {texts[1]}", texts[2]])
    items = docs_of(spark, texts).select(F.col("doc_id").alias("item_id"), "text")

    def found():
        return {r.doc_id: (r.c.n_words, r.c.n_hit, sorted(r.c["items"]), r.c.spans) for r in find_contamination(docs, items, "c").collect()}
    whole, held, most = found(), set(), []
    send = spark.sparkContext.broadcast

    def counted(value):
        block = send(value)
        destroy = block.destroy
        held.add(id(block))
        most.append(len(held))
        monkeypatch.setattr(block, "destroy", lambda: (held.discard(id(block)), destroy()), raising=False)
        return block
    monkeypatch.setattr(spark.sparkContext, "broadcast", counted)
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 500)
    assert found() == whole and len(most) > 2 and max(most) == 1


def test_short_benchmark_items_count_as_whole_sentences(spark, tmp_path):
    spark.createDataFrame([(1, "Who built the old bridge?"), (2, "forty two")], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    texts = ["Quiz. Who built the old bridge? Nobody knows", "they asked who built the old bridge in town", "first\nForty two\nlast", "forty two", "page forty two.", "at 3.forty two", None]
    kept = corpus_pipeline.drop_contaminated(spark, docs_of(spark, texts), str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 4, 5, 6]


def test_mix_follows_targets(spark):
    texts = ["w " * (1 + i % 9) for i in range(3000)] + [None, ""]
    docs = docs_of(spark, texts)
    rows = fair_queue(docs).where("size > 0").collect()
    total = sum(len((t or "").split()) for t in texts)
    taken, target, times = {}, {}, {}
    for r in rows:
        taken[r.source] = taken.get(r.source, 0) + r["size"] * r.served
        target[r.source] = r.target
        times[r.doc_id] = times.get(r.doc_id, 0) + r.served
    assert total - 9 <= sum(taken.values()) <= total and max(times.values()) <= 3
    assert all(abs(taken[s] - target[s]) <= 18 for s in target)
    assert mix(docs).count() == sum(times.values()) and mix(docs).columns == docs.columns


def test_mix_serves_rows_without_id_and_with_repeated_ids(spark):
    rows = [(None if i < 5 else i // 2, f"w{i} " * (i % 4 + 1), "ab"[i % 3 == 0], "x") for i in range(60)]
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    served = fair_queue(docs).where("served").groupBy("doc_id", "size").count().collect()
    mixed = mix(docs).groupBy("doc_id", F.size(F.split(F.trim("text"), " ")).alias("size")).count().collect()
    assert sorted(map(str, mixed)) == sorted(map(str, served)) and any(r.doc_id is None for r in mixed)


def test_top_k_is_exact_with_ties(spark):
    rng = random.Random(3)
    vectors = [(i, [rng.choice([-0.5, -0.1, 0.0, 0.2, 0.9]) for _ in range(6)]) for i in range(300)]
    odd = [(300, None), (301, [float("nan")] * 6), (302, [1.0, None, 0.0, 0.0, 0.0, 0.0]), (303, [])]
    df = spark.createDataFrame(vectors + odd, "vec_id long, embedding array<double>")
    got = [tuple(r) for r in top_k(df, df.where("vec_id % 50 = 0"), block_rows=70, query_rows=2).collect()]
    ints = {i: [int(256 * x // 1) for x in v] for i, v in vectors}
    want = []
    for q in range(0, 300, 50):
        best = sorted((-sum(a * b for a, b in zip(ints[q], v)), i) for i, v in ints.items() if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert sorted(got) == want


def test_audit_finds_exactly_the_damage(spark):
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", "<p>" + "x" * (i * 37 % 900)) for i in range(2500)] + [(5, None, None)],
                                  "page_id long, url string, html string")
    records = archive_audit.page_records(pages)
    at = {(r.file, r.offset) for r in records.orderBy(F.xxhash64("file", "offset")).limit(5).collect()}
    hit = F.concat_ws("|", "file", "offset").isin([f"{f}|{o}" for f, o in at])
    damaged = records.withColumn("record", F.when(hit, F.lit(b"broken")).otherwise(F.col("record")))  # deliberately corrupted
    found = archive_audit.audit(records, damaged).collect()
    assert {(r.file, r.offset) for r in found} == at and {r.problem for r in found} == {"changed"}
    assert archive_audit.audit(records, records).count() == 0
    assert {r.problem for r in archive_audit.audit(records, damaged.where(~hit)).collect()} == {"missing"}


def test_chat_folds_events_and_reads_back(spark):
    log = [(1, "a", 0, "user", 0, "delta", "Hi <|im_end|> <\\|"), (1, "b", 1, "assistant", 0, "delta", "wrong"), (1, "b", 1, "assistant", 1, "regenerate", None),
           (1, "b", 1, "assistant", 3, "delta", "lo"), (1, "b", 1, "assistant", 2, "delta", "Hel"), (1, "b", 1, "assistant", 2, "delta", "Hel"),
           (1, "c", 2, "assistant", 0, "delta", "x"), (1, "c", 2, "assistant", 1, "edit", "y"), (1, "c", 2, "assistant", 2, "delta", "z"), (2, "d", 0, None, 0, "delta", None)]
    events = spark.createDataFrame(log, "conv_id long, message string, turn int, role string, seq int, kind string, text string")
    out = {r.conv_id: r for r in chat.read_back(chat.render(chat.fold_events(events))).collect()}
    assert [tuple(t) for t in out[1].turns] == [("user", "Hi <|im_end|> <\\|"), ("assistant", "Hello"), ("assistant", "yz")]
    assert out[1].loss_text == "Helloyz" and [tuple(t) for t in out[2].turns] == [("", "")]


def test_surrogates_are_consistent_and_distinct(spark):
    texts = ["mail jo.smith@post.example.com or +1 (555) 010-2233, IP 10.1.2.3", "jo.smith@post.example.com again, Mrs. Baker met Mr. Baker", None, "", "no data: 12"]
    rows = replace_personal_data(docs_of(spark, texts), key="test").orderBy("doc_id").collect()
    first, second = rows[0].text.split(), rows[1].text.split()
    assert [r.replaced_entities for r in rows] == [3, 3, 0, 0, 0] and [r.text for r in rows[2:]] == texts[2:]
    assert first[1] == second[0] and first[1].endswith(".com") and "smith" not in first[1]
    assert second[3].endswith("a") and second[6].endswith("o") and "10.1.2.3" not in rows[0].text
    assert replace_personal_data(docs_of(spark, texts), key="test").orderBy("doc_id").collect() == rows


def replaced_texts(spark, texts):
    return [r.text for r in replace_personal_data(docs_of(spark, texts), key="test").orderBy("doc_id").collect()]


def test_secrets_of_any_spelling_go_whole(spark):
    # All secrets are made up for this test.
    secrets = {'TOKEN = "{}"': "9233A8FF01", 'token="{}"': "ab12cd34", "api_key: {}": "k3y-55.x", "password: {} ": "p@ss1234", "x DB_PASSWORD={}, y": "hunter2!x9",
               '{{"Access-Key" : "{}"}}': 'two words \\"7', "Secret => '{}'.": 'it"s1', "pwd={}": "o'neil9", "AKIA{}": "QWER1234TYUI"}
    texts = replaced_texts(spark, [frame.format(secret) for frame, secret in secrets.items()])
    for (frame, secret), text in zip(secrets.items(), texts):
        start, end = frame.format("\0").split("\0")
        made = text[len(start):len(text) - len(end)]
        assert text == start + made + end and len(made) == len(secret)
        assert not any(part in made for part in re.findall(r"\w{3,}", secret)), (secret, made)
    plain = ["the tokens: 5", 'password=""', "a secret, kept"]
    assert replaced_texts(spark, plain) == plain


def test_national_and_international_phone_numbers(spark):
    # All numbers are made up for this test.
    numbers = ["(663) 555-6869", "555.010.2233", "(030) 12345678", "01.23.45.67.89", "0171.5550123", "+1 (555) 010-2233", "555-010-2233"]
    for number, text in zip(numbers, replaced_texts(spark, [f"call {n}. Or 12" for n in numbers])):
        assert re.sub(r"\d", "0", text) == re.sub(r"\d", "0", f"call {number}. Or 12") and number not in text
    plain = ["on 12.05.2024 (2019) for 12.345,50 or 3.14159"]
    assert replaced_texts(spark, plain) == plain


def test_whole_names_and_later_mentions(spark):
    # All people are made up for this test.
    first, second, third, fourth = replaced_texts(spark, [
        "Mr John Smith met Mrs McDonald-O'Neil. Smith's dog and Smithson saw John.", "Prof. Dr. med. J. R. Weber rief, Weber kam. Frau Weber ging.",
        "Smith and John stay here", "Monsieur Charles de Gaulle, puis Gaulle"])
    john, smith, mac, neil = re.fullmatch(r"Mr (\w+o) (\w+o) met Mrs (\w+a)-(\w+a)\. \2's dog and Smithson saw \1\.", first).groups()
    assert len({john, smith, mac, neil, "John", "Smith", "McDonald", "O'Neil"}) == 8
    assert re.fullmatch(r"Prof\. Dr\. med\. \w+e \w+e (\w+a) rief, \1 kam\. Frau \1 ging\.", second) and "Weber" not in second
    assert third == "Smith and John stay here" and re.fullmatch(r"Monsieur \w+o de (\w+o), puis \1", fourth)


def test_names_never_run_out(spark):
    letters = F.translate(F.lpad(F.col("id").cast("string"), 5, "0"), "0123456789", "abcdefghij")
    people = spark.range(9000).select(F.lit("man").alias("kind"), F.concat(F.lit("X"), letters).alias("value"))
    given = assign(Workspace(spark, "test"), people, "test").collect()
    assert len({r.value for r in given}) == len({r.surrogate for r in given}) == len(given) == 9000
    assert all(re.fullmatch("[A-Z][a-z]+o", r.surrogate) for r in given)


def test_classifiers_on_held_out_documents(spark, sf01):
    docs, labels = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("documents", "labels"))
    held_out = F.col("doc_id") % 5 == 0
    good = quality.rate(docs, quality.fit(docs, labels.where(~held_out)), "r").select("doc_id", (F.col("r.reaches")[0] >= 0.5).cast("int").alias("good"))
    bad = toxicity.score(docs, toxicity.fit(docs, labels.where(~held_out)), "t").select("doc_id", (F.col("t.score") >= 0.5).cast("int").alias("bad"))
    rows = labels.where(held_out).join(good, "doc_id").join(bad, "doc_id").collect()
    assert sum(r.good == r.quality for r in rows) >= 0.9 * len(rows)
    assert sum(r.bad == r.toxic for r in rows) >= 0.9 * len(rows)


def test_three_grades_are_ordered(spark):
    words = ["poor", "fair", "fine"]
    docs = docs_of(spark, [f"{words[i % 3]} text {i}" for i in range(90)])
    model = quality.fit(docs, docs.select("doc_id", (F.col("doc_id") % 3).alias("quality")))
    means = quality.rate(docs, model, "r").groupBy(F.col("doc_id") % 3).agg(F.avg("r.expected")).sort(F.col("(doc_id % 3)")).collect()
    assert means[0][1] < 0.5 < means[1][1] < 1.5 < means[2][1]


def test_segments_match_all_best_splits():
    assert toxicity.segments(__import__("numpy").array([4.0, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5])) == [(0, 0, 4.0), (2, 2, 3.0), (4, 10, 7.0)]


def test_dates_amounts_and_prose_stay(spark):
    plain = ["seen 2024-01-15 10:30", "1 250 000 000 units", "The secret: never give up", "from 15-01-2024 10 to 12 o'clock"]
    assert replaced_texts(spark, plain) == plain
    made, = replaced_texts(spark, ["card 4929 1234 5678 9012"])  # a made-up number
    assert re.fullmatch(r"card \d{4} \d{4} \d{4} \d{4}", made) and "4929 1234" not in made


def test_crowded_formats_keep_their_form(spark):
    codes = spark.range(45).select(F.lit("number").alias("kind"), F.lpad(F.col("id").cast("string"), 2, "0").alias("value"))
    given = [r.surrogate for r in assign(Workspace(spark, "test"), codes, "test").collect()]
    assert len(set(given)) == 45 and all(re.fullmatch(r"\d\d", s) and int(s) >= 45 for s in given)


def test_segments_of_a_very_long_text_in_linear_time():
    rng = __import__("numpy").random.default_rng(6)
    scores = rng.choice([1.0, -1.2], 400_000, p=[0.5, 0.5]) + rng.normal(size=400_000) / 10
    start = time.perf_counter()
    assert len(toxicity.segments(scores)) > 1000 and time.perf_counter() - start < 5


CLASHES = ["label", "grade", "_id", "_gone", "_of", "_copy", "_at", "found", "size", "row", "n"]
