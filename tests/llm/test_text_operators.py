"""Text operators against brute force and round trips, on small rows that include odd ones."""

from __future__ import annotations

import hashlib
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from eventide.llm import byte_cnn, chat, fingerprint, mixing, near_dup, packing, quality, tokens, topk, toxicity, url_filter
from eventide.llm.words import shingles

DOCS = "doc_id long, text string, source string, size string"  # `size` clashes with a column of the mix


def made_up(count: int, seed: int = 1) -> list[str]:
    draw = random.Random(seed)
    return [" ".join(draw.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split())
                     for _ in range(draw.randint(30, 80))) for _ in range(count)]


@pytest.fixture(scope="module")
def docs(spark):
    texts = made_up(12)
    edited = [t.rsplit(" ", 1)[0] + " changed" for t in texts[:4]]
    rows = texts + edited + texts[:2] + [None, "", " \t\n", "two words", "Two WORDS", "x" * 20_000, "é　ü <|end|> \\"]
    return spark.createDataFrame([(i, t, [None, "a", "b"][i % 3], "clash") for i, t in enumerate(rows)], DOCS).cache()


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_near_duplicates_equal_brute_force(docs):
    rows = docs.collect()
    sets = {r.doc_id: set(shingles(r.text, 5).tolist()) for r in rows}
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    found = near_dup.near_duplicates(docs).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {
        i: (len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert len(found) == len(rows)


def test_edited_copies_near_the_threshold_equal_brute_force(spark):
    draw = random.Random(5)
    text = made_up(1)[0].split() * 2
    rows = []
    for i in range(60):  # made up: copies with few to many words replaced
        words = list(text)
        for at in draw.sample(range(len(words)), draw.randint(1, 8)):
            words[at] = f"w{draw.randint(0, 40)}"
        rows.append((i, " ".join(words), None, ""))
    test_near_duplicates_equal_brute_force(spark.createDataFrame(rows, DOCS))


def test_packed_pieces_are_the_documents_and_leave_no_gaps(docs):
    from tokenizers import Tokenizer
    path = tokenizer("word_bpe_49k.json")
    rows = packing.pack(docs, path, capacity=64, with_ids=True).collect()
    texts, sequences = {}, {}
    for r in sorted(rows, key=lambda r: r.piece):
        texts[r.doc_id] = texts.get(r.doc_id, b"") + r.ids
    for r in sorted(rows, key=lambda r: r.offset):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    encode = Tokenizer.from_file(path).encode
    assert {i: np.frombuffer(t, "<u4").tolist() for i, t in texts.items()} == {
        r.doc_id: encode(r.text or "", add_special_tokens=False).ids + [1] for r in docs.collect()}
    assert max(sequences.values()) <= 64


def test_packed_ids_stay_exact_beside_missing_ones(spark):
    ids = [None, 9007199254740993, None, 5]
    docs = spark.createDataFrame([(i, "", None, "") for i in ids], DOCS)
    rows = packing.pack(docs, tokenizer("word_bpe_49k.json")).collect()
    assert sorted(str(r.doc_id) for r in rows) == sorted(map(str, ids))


def test_words_learned_together_have_the_ids_of_the_library():
    from tokenizers import Tokenizer
    path, draw = tokenizer("word_bpe_49k.json"), random.Random(8)
    encoder, encode = packing.WordEncoder(open(path, encoding="utf-8").read()), Tokenizer.from_file(path).encode
    letters = ["a", "B", "z", "é", "É", "ß", "İ", "σ", "Σ", "'s", "'", ".", ",", "!", "-", " ", "\n", "\t", "9", "٣", "你", "e\u0301"]
    for _ in range(3000):  # made up: marks, capitals and accents in any order
        text = "".join(draw.choice(letters) for _ in range(draw.randint(0, 10)))
        assert np.frombuffer(encoder.of_text(text), "<u4").tolist() == encode(text, add_special_tokens=False).ids


def test_best_fit_takes_the_tightest_sequence():
    sequence, offset = packing.best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert sequence.tolist() == [0, 1, 0, 1, 1] and offset.tolist() == [0, 0, 6, 5, 8]


def test_token_counts_equal_the_library(docs):
    from sentencepiece import SentencePieceProcessor
    path = tokenizer("piece_bpe_32k.model")
    model = SentencePieceProcessor(model_file=path)
    counted = {r.doc_id: r.n_tokens for r in tokens.token_counts(docs, path).collect()}
    assert counted == {r.doc_id: len(model.encode(r.text or "")) for r in docs.collect()}
    counter = tokens.TokenCounter(open(path, "rb").read())
    for text in (" a", "a  b ", "   ", "a▁b", "a\n b", "<s> x</s>"):
        assert counter.of_text(text) == len(model.encode(text))


@pytest.mark.parametrize("large", [[], [2 ** 27 + 1, -(2 ** 28), 5], [3_000_000_000, -1_500_000_001]])
def test_top_k_equals_brute_force_with_ties(spark, large):
    draw = np.random.default_rng(3)
    rows = [(i, draw.integers(-3, 4, 4).tolist()) for i in range(200)] + [(900, None)]
    for i, component in enumerate(large):  # their products need up to 63 bits
        rows[20 * i + i] = (20 * i + i, [component, 1, -2, i])
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = topk.top_k(vectors, F.col("vec_id") % 20 == 0, 7).collect()
    expected = []
    for q, left in rows[:200:20]:
        best = sorted((-sum(a * b for a, b in zip(left, right)), i) for i, right in rows[:200] if i != q)[:7]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == expected


def test_top_k_refuses_scores_beyond_64_bits(spark):
    vectors = spark.createDataFrame([(i, [2 ** 40, i]) for i in range(3)], "vec_id long, vector array<long>")
    with pytest.raises(Exception, match="exceeds 64 bits"):
        topk.top_k(vectors, F.lit(True), 1)


def test_fingerprints_ignore_order_and_can_be_edited(spark):
    texts = spark.createDataFrame([("a b\nc, d\ne", "e\na b\nc, d", "a b\nc, d", "e", None)], "t string, u string, v string, w string, n string")
    t, u, v, w, n = (fingerprint.fingerprint(F.col(c)) for c in "tuvwn")
    row = texts.select((t == u).alias("same"), (fingerprint.added(v, w) == t).alias("grown"),
                       (fingerprint.removed(t, w) == v).alias("shrunk"), fingerprint.likeness(t, u).alias("like"),
                       (fingerprint.as_text(t) == fingerprint.as_text(v)).alias("cut"), n.isNull().alias("none")).first()
    assert (row.same, row.grown, row.shrunk, row.like, row.cut, row.none) == (True, True, True, 1.0, False, False)


def test_fingerprints_add_up_where_paragraphs_end_in_white_space(spark):
    rows = [("x.\r\ny", "y\nx.\r", "x.\r", "y"), ("a, b. \n c", " c\na, b. ", "a, b. ", " c")]
    t, u, v, w = (fingerprint.fingerprint(F.col(c)) for c in "tuvw")
    found = spark.createDataFrame(rows, "t string, u string, v string, w string").select(
        t == u, fingerprint.added(v, w) == t, fingerprint.removed(t, w) == v).collect()
    assert all(all(row) for row in found)


def test_conversation_reads_back_with_attachments(spark):
    # Made-up turns that hold the template's own control strings.
    parts = [("text", "see <|end|> \\<|text|>", None, None), ("image", None, "cat.png", 256), ("text", "ok\\", None, None)]
    rows = [(1, 1, "assistant", parts), (1, 0, "user", None), (2, None, None, [])]
    messages = spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts array<{chat.PART}>")
    formatted = chat.format_conversations(messages)
    read = formatted.select("*", chat.read_turns(F.col("formatted")).alias("turns"),
                            chat.read_learned(F.col("formatted"), F.col("mask")).alias("learned"))
    one, two = read.orderBy("conv_id").collect()
    assert [t.role for t in one.turns] == ["user", "assistant"]
    assert one.learned == one.turns[1].text == "see <|end|> \\<|text|><|image|>ok\\"
    assert (one.attachments[0].ref, one.attachment_tokens, two.learned) == ("cat.png", 256, "")


def test_no_control_string_is_put_together_from_parts(spark):
    draw, rows = random.Random(6), []
    for conv_id in range(200):  # made up: control strings torn over neighbouring parts
        text = "".join(draw.choice(["<|end|>", "<|role|>", "<|text|>", "<", "|", "\\", ">", "ok"]) for _ in range(6))
        cuts = sorted(draw.sample(range(len(text) + 1), 2))
        parts = [("text", part, None, None) for part in (text[:cuts[0]], text[cuts[0]:cuts[1]], text[cuts[1]:])]
        rows += [(conv_id, 0, "assistant", parts), (conv_id, 1, "user", parts[:1])]
    formatted = chat.format_conversations(spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts array<{chat.PART}>"))
    digests = {r.conv_id: r for r in chat.conversation_digests(formatted).collect()}
    for (conv_id, _, _, parts), (_, _, _, first) in zip(rows[::2], rows[1::2]):
        text = "".join(p[1] for p in parts)
        told = f"assistant\n{text}\nuser\n{first[0][1]}\n"
        found = digests[conv_id]
        assert (found.n_turns, found.turns_sha256) == (2, hashlib.sha256(told.encode()).hexdigest())
        assert (found.loss_chars, found.loss_sha256) == (len(text), hashlib.sha256(text.encode()).hexdigest())


def test_mix_reaches_targets_and_reruns_agree(spark):
    rows = [(i, "w " * (i % 9), ["a", "b", None][i % 3], "clash") for i in range(3000)]
    docs = spark.createDataFrame(rows, DOCS)
    drawn = mixing.copies(docs).collect()
    assert sorted(map(str, drawn)) == sorted(map(str, mixing.copies(docs).collect()))
    for source in ("a", "b", None):
        own = [r for r in drawn if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 16
        assert max(r.copies for r in own) <= 2
    assert mixing.mix(docs).columns == docs.columns


def test_longer_documents_are_taken_more_often_as_intended(spark):
    rows = [(i, "w " * [2, 8, 32][i % 3], ["a", "b", "c"][i % 7 % 3], "") for i in range(9000)]
    drawn = mixing.copies(spark.createDataFrame(rows, DOCS), weights=(3, 2, 1), share=0.9).collect()
    for source in "abc":
        own = [r for r in drawn if r.source == source]
        assert abs(sum(r.size * r.copies for r in own) - own[0].target) <= 32
        assert abs(sum(r.size * r.expected for r in own) - own[0].target) <= 1
        chances = []
        for size in (2, 8, 32):
            copies, expected = zip(*[(r.copies, r.expected) for r in own if r.size == size])
            assert len(set(expected)) == 1 and abs(sum(copies) / len(copies) - expected[0]) < 0.06
            chances.append(expected[0] % 1)
        odds = [c / (1 - c) for c in chances]
        assert not any(odds) or [odds[1] / odds[0], odds[2] / odds[1]] == pytest.approx([2, 2])


def test_mix_keeps_documents_without_id(spark):
    rows = [(None if i % 4 else i, f"w{i} " * (1 + i % 9), ["a", "b", None][i % 3], "clash") for i in range(3000)]
    docs = spark.createDataFrame(rows + [(None, " ", "wordless", "clash")], DOCS)
    mixed, target = mixing.mix(docs).collect(), {r.source: r.target for r in mixing.copies(docs).collect()}
    for source in ("a", "b", None):
        assert abs(sum(len(r.text.split()) for r in mixed if r.source == source) - target[source]) <= 16
    assert any(r.doc_id is None for r in mixed) and {r.text for r in mixed} <= {r[1] for r in rows}


def test_one_row_stays_of_repeated_rows_and_rows_without_id(spark):
    one, other, third = made_up(3)
    rows = [(1, one, "a", "")] * 5 + [(None, other, "a", "")] * 5 + [(2, third, "a", ""), (None, third, "b", "")]
    kept = corpus_pipeline.keep_one_of_each(spark, spark.createDataFrame(rows, DOCS), "")
    assert sorted(r.text for r in kept.collect()) == sorted([one, other, third])


def test_harmless_words_do_not_take_the_counts_of_toxic_ones(spark):
    # Made up: "vile" stands for toxic words. The hashes of "vile" and of "bpkp" agree in their low 18 bits.
    rows = [(i, f"the {'vile' if i % 2 else 'calm'} w{i} day", "a", "") for i in range(200)]
    docs = spark.createDataFrame(rows, DOCS)
    model = toxicity.train(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("toxic")))
    toxic, harmless, unseen = model.gains_of([b"vile", b"bpkp", b"zzzz"])
    assert toxic > harmless == unseen


def test_longest_rule_wins_and_bad_hosts_are_blocked(spark):
    urls = ["http://a.bad.com/x", "HTTP://A.B.net/en/?q#f", "http://good.com", "no host", None, "http://sub.bad.com/y"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    outcomes = spark.createDataFrame([("a.bad.com", True)] * 30 + [("good.com", False)] * 60 + [(None, True)],
                                     "host string, bad boolean")
    rules = [("block", "net", "/"), ("allow", "b.net", "/en/")]
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_pages(pages, outcomes, rules).collect()}
    assert found[0] == ("a.bad.com", "/x", None, "block")
    assert found[1] == ("a.b.net", "/en/", "b.net/en/", "allow")
    assert found[2] == ("good.com", "", None, "allow")
    assert found[3] == found[4] == ("", "", None, "allow")


@pytest.mark.parametrize("name, module", [("quality", quality), ("toxic", toxicity)])
def test_classifiers_hold_on_unseen_documents(spark, data_root, name, module):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = module.train(docs, labels.where(~held))
    score = (module.scorer(model) if module is quality else module.scorer(docs, model))("text")
    rows = docs.join(labels.where(held), "doc_id").select(score.alias("score"), F.col(name).alias("label")).toPandas()
    right = ((rows["score"] >= 0.3) == (rows["label"] == 1)).mean()
    assert right > 0.93 and rows["score"].between(0, 1).all()


def test_quality_is_learned_from_whole_texts(spark, monkeypatch):
    texts = ["good " * 10_000, "bad " * 3]
    docs = spark.createDataFrame([(i, t, "a", "") for i, t in enumerate(texts)], DOCS)
    monkeypatch.setattr(quality, "fit", lambda shown, labels: shown)
    assert quality.train(docs, docs.select("doc_id", (F.col("doc_id") % 2).alias("quality"))) == texts


def test_gradient_is_the_same_in_blocks():
    draw = np.random.default_rng(2)
    net, data = byte_cnn.ByteCnn.fresh(draw), draw.integers(32, 127, 3001).astype(np.uint8)
    whole, parts = ({n: np.zeros_like(v) for n, v in vars(net).items()} for _ in range(2))
    byte_cnn.add_gradient(net, data, 1, whole)
    byte_cnn.add_gradient(net, data, 1, parts, byte_cnn.HALF_CHUNK)
    assert all(np.allclose(whole[n], parts[n], atol=1e-5) for n in whole)


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], DOCS)
    assert near_dup.near_duplicates(none).count() == 0
    assert packing.pack(none, tokenizer("word_bpe_49k.json")).count() == 0
    assert tokens.token_counts(none, tokenizer("piece_bpe_32k.model")).count() == 0
    assert mixing.mix(none).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, vector array<long>")
    assert topk.top_k(vectors, F.col("vec_id") % 20 == 0, 3).count() == 0
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.keep_good(none, quality.train(none, labels)).count() == 0
    assert toxicity.drop_toxic(none, toxicity.train(none, labels)).count() == 0
