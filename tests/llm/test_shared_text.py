"""Benchmark passages, conversation trees and hard negatives against brute force in plain Python."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventide.llm import decontamination, hard_negatives, prefix_tree, toxicity
from eventide.llm.tables import labelled

WORDS = "alpha Beta gamma DELTA epsilon zeta eta theta iota kappa".split()


def made_up(draw: random.Random, count: int) -> str:
    return " ".join(draw.choice(WORDS) + draw.choice(["", ",", " -", "\n"]) for _ in range(count))


def words_of(text: str | None) -> list[str]:
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(str.maketrans(upper, upper.lower())))


def test_benchmark_passages_equal_brute_force(spark):
    draw = random.Random(4)
    items = [made_up(draw, n) for n in (40, 25, 12, 10, 9, 4, 1)] + ["", None, "Größe é9 _x_"]
    items += [f"{items[0]} more words at the end"]
    docs = [made_up(draw, draw.randint(0, 60)) for _ in range(40)] + [None, "", "?!", "größe É9", items[0].upper()]
    for _ in range(40):  # made up: texts that quote a part of an item
        item = draw.choice(items[:3]).split()
        start = draw.randrange(len(item) - 8)
        docs.append(" ".join([made_up(draw, 6), *item[start:start + draw.randint(5, 30)], made_up(draw, 6)]))
    benchmark = [(f"i{n % 10}", text, 1) for n, text in enumerate(items)] + [("i0", items[0], 1), (None, "kappa kappa", 1)]
    windows = defaultdict(set)
    for item_id, text, _ in benchmark:
        words = words_of(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            windows[tuple(words[start:start + 10])].add(item_id)
    expected = []
    for doc_id, text in enumerate(docs):
        words, hit, found = words_of(text), set(), set()
        for size, start in itertools.product({len(w) for w in windows}, range(len(words))):
            if tuple(words[start:start + size]) in windows and start + size <= len(words):
                hit |= set(range(start, start + size))
                found |= windows[tuple(words[start:start + size])]
        expected.append((doc_id, len(words), hit, sorted(found - {None})))
    rows = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(docs)], "doc_id long, text string, windows string")
    tests = spark.createDataFrame(benchmark, "item_id string, text string, row int")
    got = decontamination.benchmark_passages(rows, tests).orderBy("doc_id").collect()
    assert [(r.doc_id, r.n_words, {i for s in r.spans for i in range(s.start, s.end)}, r["items"]) for r in got] == expected
    assert all(a.end < b.start for r in got for a, b in itertools.pairwise(r.spans))
    assert decontamination.benchmark_passages(rows, tests.limit(0)).where(F.size("spans") > 0).count() == 0


def test_conversation_tree_equals_brute_force(spark):
    draw = random.Random(7)
    talks = {i: [(draw.choice(["user", None]), draw.choice(["hi", "ho", "", None])) for _ in range(draw.choice([0, 1, 4, 5, 9, 13]))]
             for i in range(150)}
    for i in range(150, 300):  # made up: copies and branches of earlier conversations
        talks[i] = talks[i - 150][:draw.randint(0, 14)] + [("user", "own")] * draw.randint(0, 2)
    turns = [(i, None if n == 0 else n, role, text) for i, talk in talks.items() for n, (role, text) in enumerate(talk)]
    draw.shuffle(turns)
    nodes = defaultdict(list)
    plain = {i: tuple((role or "", text or "") for role, text in talk) for i, talk in talks.items()}
    for i, talk in plain.items():
        for depth in range(len(talk) + 1):
            nodes[talk[:depth]].append(i)
    children = Counter(path[:-1] for path in nodes if path)
    expected = []
    for path, members in nodes.items():
        below = [p for p in nodes if p[:len(path)] == path]
        saved = sum((len(nodes[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(i) for i in members if plain[i] == path)
        expected.append((members[0], len(path), nodes[path[:-1]][0] if path else None, len(members), children[path],
                         sum(not children[p] for p in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    found = prefix_tree.tree_report(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"),
                                    spark.createDataFrame([(i,) for i in talks], "conv_id long"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted(expected, key=str)


def test_no_conversations_give_no_nodes(spark):
    none = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_tree.tree_report(none, none).count() == 0


def brute_negatives(rows: list[tuple], positives: int, negatives: int) -> list[tuple]:
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    rows, out = [r for r in rows if None not in r], []
    for anchor in (r for r in rows if r[0] % 10 == 0):
        ranked = sorted((-score(anchor[2], r[2]), r[0], r[1]) for r in rows if r[0] != anchor[0])
        for best, positive, _ in [r for r in ranked if r[2] == anchor[1]][:positives]:
            fitting = [r for r in ranked if r[2] != anchor[1] and 50 * -best <= 100 * -r[0] <= 95 * -best][:negatives]
            out += [(anchor[0], positive, n + 1, r[1], -best, -r[0]) for n, r in enumerate(fitting)]
    return sorted(out)


@pytest.mark.parametrize("largest", [3, 40, 2_000_000_000])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, largest):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 16)
    monkeypatch.setattr(hard_negatives, "ANCHOR_ROWS", 8)
    draw = random.Random(largest)
    rows = [(i, f"l{draw.randrange(3)}", [draw.randint(-largest, largest) for _ in range(3)]) for i in range(300)]
    rows += [(i, "l0", rows[0][2]) for i in range(300, 360)] + [(400, None, [1, 2, 3]), (410, "l1", None)]
    found = hard_negatives.hard_negatives(spark.createDataFrame(rows, "vec_id long, label string, vector array<long>"),
                                          F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == brute_negatives(rows, 5, 3)


def test_blocks_out_of_reach_are_not_read():
    boxes = hard_negatives.Boxes(np.array([[0, 0], [90, 90], [-9, 50]]), np.array([[9, 9], [99, 99], [0, 60]]))
    one = lambda value: np.array([value])
    windows = hard_negatives.Windows(np.array([[1, 0]]), one(1), one(1), one(0), one(20), one(95), False)
    assert windows.meeting(boxes).tolist() == [[False, True, False]]


def test_neighbours_on_the_curve_are_neighbours_in_space():
    points = np.array(list(itertools.product(range(4), repeat=3)))
    order = sorted(range(64), key=[k.tobytes() for k in hard_negatives.curve_keys(points, 2)].__getitem__)
    assert (np.abs(np.diff(points[order], axis=0)).sum(1) == 1).all()


def test_no_vectors_give_no_negatives(spark):
    none = spark.createDataFrame([], "vec_id long, label int, vector array<long>")
    assert hard_negatives.hard_negatives(none, F.col("vec_id") == 0).count() == 0


def test_every_labelled_document_is_learned_from(spark):
    docs = spark.range(25_000).select(F.col("id").alias("doc_id"), F.lit("word").alias("text"))
    labels = docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic"))
    assert labelled(docs, labels, "toxic").count() == 25_000


def test_openings_are_sent_once_a_word_not_with_each_pair():
    texts = pd.DataFrame({"label": [1, 1], "text": ["wonderful day", "day wonderful day"]})
    [table] = toxicity.word_pairs(iter([texts]))
    assert table.shape[1] == 3
    assert table.groupby("kind").size().to_dict() == {1: 4, 2: 1, 3: 1}


def test_word_pairs_are_shuffled_as_one_number_and_counted_exactly(spark):
    draw = random.Random(7)
    rows = [(n % 2, made_up(draw, draw.randint(0, 12))) for n in range(60)]
    known = spark.createDataFrame(rows, "label int, text string")
    before = defaultdict(lambda: (set(), set()))
    for label, text in rows:
        found = toxicity.words(text)
        for previous, word in zip([b"", *found], found):
            before[word][label].add(previous)
    expected = sorted((*np.array(toxicity.hashes(word), np.uint64).view(np.int64).tolist(), len(toxic), len(ordinary))
                      for word, (ordinary, toxic) in before.items())
    names = spark.sparkContext.broadcast(toxicity.names_of(known))
    assert toxicity.numbered_pairs(known, names).dtypes == [("pair", "bigint")]
    counted = toxicity.counted_words(known)[["level_0", "level_1", "level_2", "toxic", "ordinary"]]
    assert sorted(counted.itertuples(index=False, name=None)) == expected


def test_finding_word_pairs_takes_little_memory():
    draw = random.Random(8)
    texts = [" ".join(f"w{draw.randrange(20_000)}" for _ in range(500)) for _ in range(400)]
    batch = pd.DataFrame({"label": 1, "text": texts})
    tracemalloc.start()
    pairs = sum(len(table) for table in toxicity.word_pairs(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 130 * pairs
