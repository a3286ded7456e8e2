"""Operations over documents against brute force, on made-up odd rows and on an empty table."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F

from repopulse.llm import textscan as ts
from repopulse.llm import (decontamination, language, mixing, near_duplicates, quality, repeats, sharding, toxicity)
from tests.llm.rows import SCHEMA, odd_rows

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def rows():
    return odd_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def same(got, expected):
    assert sorted(map(str, map(tuple, got))) == sorted(map(str, expected))


def test_shards_are_balanced_and_whole(docs, rows):
    got = sharding.shard_list(docs, 4).collect()
    same([(r.doc_id, r["size"], r.text_crc32) for r in got],
         [(r[0], len((r[1] or "").encode()) + 16, zlib.crc32((r[1] or "").encode())) for r in rows])
    sizes, slots = Counter(), defaultdict(list)
    for r in got:
        sizes[r.shard] += r["size"]
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(sizes.values()) - min(sizes.values()) <= 2 * max(r["size"] for r in got)


def test_quality_measurements(docs, rows):
    expected = []
    for i, text, *_ in rows:
        text = text or ""
        words = WORD.findall(text)
        lines = [x for x in text.split("\n") if WORD.search(x)]
        runs = Counter(tuple(words[k:k + 5]) for k in range(len(words) - 4))
        twice = {k + j for k in range(len(words) - 4) if runs[tuple(words[k:k + 5])] > 1 for j in range(5)}
        expected.append((i, len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                         len(lines) - len(set(lines)), len(twice)))
    ledger = quality.ledger(docs, ["doc_id"])
    same(ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect(), expected)
    by_rule = {r.rule: (r.fails, r.only) for r in quality.ablation(ledger, "base").collect()}
    few = sum(n < 10 for _, n, *_ in expected)
    assert by_rule["too_few_words"][0] == few


def test_near_duplicate_components(docs, rows):
    sets = []
    for i, text, *_ in rows:
        words = WORD.findall(lower(text))
        sets.append({tuple(words[k:k + 5]) for k in range(len(words) - 4)} or ({tuple(words)} if words else set()))
    label = list(range(len(rows)))
    for _ in rows:
        before = list(label)
        for a, x in enumerate(sets):
            for b in range(a):
                if x and sets[b] and 100 * len(x & sets[b]) >= 80 * len(x | sets[b]):
                    label[a] = label[b] = min(label[a], label[b])
        if label == before:
            break
    least = {}
    for (i, *_), own in zip(rows, label):
        if i is not None:
            least[own] = min(i, least.get(own, i))
    same(near_duplicates.near_duplicates(docs).collect(),
         [(r[0], len(s), least.get(own)) for r, s, own in zip(rows, sets, label)])


def test_one_row_of_similar_ones_stays(spark):
    text = lambda word: " ".join(f"{word}{k}" for k in range(60))
    made = [(4, text("a"), "x"), (4, text("a"), "x"), (4, text("a"), "y"), (None, text("a"), "x"), (7, text("a") + " more", "x"),
            (None, text("b"), "x"), (None, text("b"), "x"), (None, text("b") + " more", "x"), (9, text("c"), "x"),
            (10, "", "x"), (None, None, "x")]
    docs = spark.createDataFrame(made, "doc_id long, text string, source string").repartition(3)
    got = near_duplicates.without_near_duplicates(docs)
    assert got.columns == docs.columns
    assert sorted((str(r.doc_id), (r.text or "")[:2]) for r in got.collect()) == [
        ("10", ""), ("4", "a0"), ("9", "c0"), ("None", ""), ("None", "b0")]


@pytest.mark.parametrize("crowd", [repeats.CROWD, 2])
def test_repeated_strings_are_removed(docs, rows, crowd):
    texts = [(r[1] or "").encode() for r in rows]
    found = Counter(t[k:k + 200] for t in texts for k in range(len(t) - 199))
    expected = []
    for row, text in zip(rows, texts):
        gone = bytearray(len(text))
        for k in range(len(text) - 199):
            if found[text[k:k + 200]] > 1:
                gone[k:k + 200] = b"\1" * 200
        expected.append((row[0], len(text), sum(gone), len([x for x in bytes(gone).split(b"\0") if x]),
                         hashlib.sha256(bytes(x for x, g in zip(text, gone) if not g)).hexdigest()))
    same(repeats.find_repeats(docs, crowd=crowd).drop("spans").collect(), expected)


def test_indexed_passages_of_an_anchor_are_bounded(spark):
    # Anchor 1 has many copies of two passages, anchor 2 has many different ones.
    made = [(1, i, 0, b"ab"[i % 2:][:1] * 200) for i in range(50)] + [(2, i, 300, b"%0200d" % i) for i in range(50)]
    passages = spark.createDataFrame([(*r, repeats.digest(r[3])) for r in made],
                                     "anchor long, row_key long, start long, body binary, name binary")
    few, many = repeats.different_passages(passages, 10)
    assert [(r.anchor, r.n) for r in few.collect()] == [(1, 25)] * 2
    assert [(r.anchor, r.n) for r in many.collect()] == [(2, 1)] * 50


@pytest.mark.parametrize("block", [1 << 20, 300])
def test_benchmark_words(spark, docs, rows, block):
    items = [(1, rows[14][1]), (2, "ONE"), (3, None), (4, " ..."), (None, "中文"), (2, rows[60][1][:200]), (7, "One, two three four")]
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))
    held = defaultdict(set)
    for i, text in items:
        words = split(text)
        for k in range(max(1, len(words) - 9) if words else 0):
            held[tuple(words[k:k + 10])].add(i)
    expected = []
    for i, text, *_ in rows:
        words, hit, seen = split(text), set(), set()
        for n in {len(x) for x in held}:
            for k in range(len(words) - n + 1):
                if tuple(words[k:k + n]) in held:
                    hit |= set(range(k, k + n))
                    seen |= held[tuple(words[k:k + n])]
        expected.append((i, len(words), len(hit), sorted(str(x) for x in seen if x is not None)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    same(decontamination.find_benchmark(docs, benchmark, ["doc_id"], block_bytes=block).drop("spans").collect(), expected)


def test_mix_comes_near_its_targets(docs, rows):
    narrow = mixing.mix_rows(docs, 7)
    plan = {r.pattern: r for r in mixing.plan_mix(narrow).collect()}
    taken = narrow.join(mixing.plan_mix(narrow), "pattern").select("pattern", (mixing.copies_taken() * F.col("size")).alias("n"))
    for r in taken.groupBy("pattern").agg(F.sum("n").alias("n")).collect():
        assert abs(r.n - plan[r.pattern].target) <= 0.1 * plan[r.pattern].target
    assert mixing.repeat_documents(docs).columns == docs.columns


def test_mix_leaves_documents_out(spark):
    # Of three sources of one size, the second has the least weight and a target below its size.
    docs = spark.createDataFrame([(i, "a word or two", "abc"[i % 3]) for i in range(300)], "doc_id long, text string, source string")
    narrow = mixing.mix_rows(docs, 7)
    copies = {r.doc_id: r.n for r in narrow.join(mixing.plan_mix(narrow), "pattern").select("doc_id", mixing.copies_taken().alias("n")).collect()}
    got = Counter(r.doc_id for r in mixing.repeat_documents(docs).collect())
    assert {copies[i] for i in range(1, 300, 3)} == {0, 1}
    assert {i: got[i] for i in copies} == copies


def test_flow_prefers_first_copies_of_overlapping_sources():
    words = mixing.route({("a",): 10, ("a", "b"): 10, ("b",): 2}, {"a": 12.0, "b": 10.0}, 2)
    assert sum(words.values()) == pytest.approx(22)
    assert words == pytest.approx({("a",): 10, ("a", "b"): 10, ("b",): 2})
    assert mixing.targets({"a": 10, "b": 100}, {"a": 3, "b": 1}, 60, 2) == {"a": 20.0, "b": 40.0}


def test_language_is_learned_from_spelling(spark):
    # Made-up sentences of a few real words each.
    english, french = "the of and this that with from water house", "le la les des avec dans pour maison eau"
    made = [(i, " ".join((english if i % 2 else french).split()[k % 9] for k in range(i, i + 3 + i % 7)), "en" if i % 2 else "fr")
            for i in range(80)] + [(90, None, "en"), (91, "", None), (92, "12 .. 3", "fr"), (93, "中文", None)]
    docs = spark.createDataFrame(made, "doc_id long, text string, lang string")
    got = {r.doc_id: r for r in language.identify(docs, language.train_on(docs), ["doc_id"]).collect()}
    assert [got[i].lang_pred for i in (90, 91, 92)] == ["und"] * 3 and got[93].lang_pred != "und"
    assert all(got[i].lang_pred == lang for i, _, lang in made[:80])


def test_toxic_words_are_learned(spark):
    # Made-up texts: "blorg" stands for an insult.
    plain = ["green fields and quiet rivers", "a long walk home", "the market opens early", "bread and salt"]
    made = [(i, f"{plain[i % 4]} {'you blorg blorg' if i % 5 == 0 else 'my friend'} {plain[i % 3]}", int(i % 5 == 0)) for i in range(400)]
    docs = spark.createDataFrame([*[r[:2] for r in made], (900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in made[:200]] + [(None, 1), (3, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_documents(docs, toxicity.train(docs, labels), ["doc_id"]).collect()}
    assert min(scores[i] for i, _, t in made if t) > max(scores[i] for i, _, t in made if not t)
    assert 0 <= scores[900] == scores[901] < 0.5


def test_all_segmentations_of_long_words_count():
    pieces = sorted([b" a", b"a", b"ab", b"ba", b"bab", b"abababababab"])
    vocabulary = language.Vocabulary.of(pieces)
    number = {p: int(vocabulary.find(ts.range_hashes(ts.rolling_prefix(np.frombuffer(p, np.uint8)), np.array([0]),
                                                     np.array([len(p)])))[1][0]) for p in pieces}
    pick = random.Random(8)
    odds = np.array([[pick.uniform(0.01, 1) for _ in range(2)] for _ in range(len(pieces) + 1)])
    words = [b"a", b"abab", b"ab" * 19 + b"a", b"ab" * 20, b"abz" * 40, b"ab" * 700]
    ends = np.cumsum([len(w) for w in words])
    found = language.Model(vocabulary, ["x", "y"], odds).word_scores(np.frombuffer(b"".join(words), np.uint8), ends - [len(w) for w in words], ends)
    for word, scores in zip(words, found):
        for k in range(2):
            word_, ways = b" " + word, [Fraction(1)]
            for end in range(1, len(word_) + 1):
                ways.append(ways[end - 1] * Fraction(float(odds[-1, k])) + sum(
                    ways[end - len(p)] * Fraction(float(odds[number[p], k])) for p in pieces if word_[:end].endswith(p)))
                if end > 60:  # Only the last ones are needed; keep the fractions short.
                    ways[-1] = ways[-1].limit_denominator(10 ** 400)
            assert scores[k] == pytest.approx(math.log(ways[-1].numerator) - math.log(ways[-1].denominator), rel=1e-6)


def maximal(scores, first=0):
    """Maximal segments from their definition: the best one (the shortest of equals), then those on either side."""
    best = max(((sum(scores[a:b]), a - b, -a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 0:
        return []
    total, _, a, b = best[0], best[1], -best[2], best[3]
    return maximal(scores[:a], first) + [(first + a, first + b - 1, total)] + maximal(scores[b:], first + b)


def test_maximal_segments_by_definition():
    pick = random.Random(6)
    for _ in range(400):
        # Distinct powers leave no ties between sums.
        scores = [pick.choice([-1, 1]) * (pick.randint(1, 9) + 2.0 ** -(k + 3)) for k in range(pick.randint(1, 14))]
        gains = [k for k, x in enumerate(scores) if x > 0]
        gaps = [sum(scores[a + 1:b]) for a, b in zip([-1, *gains], gains)]
        found = [(gains[a], gains[b], total) for a, b, total in toxicity.segments(gaps, [scores[k] for k in gains])]
        assert found == maximal(scores)


def test_many_segments_take_linear_time():
    n = 200_000
    assert len(toxicity.segments([-2.0] * n, [1.0] * n)) == n


def test_maximal_segments():
    assert toxicity.segments([-1.0, -1.0, -9.0], [3.0, 2.0, 4.0]) == [(0, 1, 4.0), (2, 2, 4.0)]


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    benchmark = spark.createDataFrame([], "item_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    for result in (sharding.shard_list(none), quality.ledger(none, ["doc_id"]), near_duplicates.near_duplicates(none),
                   repeats.find_repeats(none), decontamination.find_benchmark(none, benchmark), mixing.repeat_documents(none),
                   language.identify(none, language.train_on(none), ["doc_id"]),
                   toxicity.score_documents(none, toxicity.train(none, labels), ["doc_id"])):
        assert result.count() == 0
