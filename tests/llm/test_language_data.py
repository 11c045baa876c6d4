"""Text scores, spelling variants and prefix tries against brute force. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from fleetlake.llm.language_model import text_scores
from fleetlake.llm.prefix_trie import trie_report
from fleetlake.llm.spelling import letter_runs, spelling_variants


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(["Tion", "er", "ing", "the", "re"]) + rng.choice(["al", "on", "", "st"]) for _ in range(words))


def test_text_scores(spark):
    texts = [prose(i, 5 + i % 60) for i in range(200)] + [None, "", "q" * 300_000, "é\x0bÉ \x00 x"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(0, texts[0], 1)], "doc_id bigint, text string, unit int")
    learn = F.col("doc_id") % 5 != 0
    found = {r.doc_id: r for r in text_scores(docs, learn).collect()}
    assert sorted(found) == list(range(len(texts)))
    words = lambda t: [*(t or "").encode().lower().split(), None]
    counts = Counter(w for i, t in enumerate(texts) if i % 5 for w in words(t))
    total, distinct = counts.total(), len(counts)
    for i, t in enumerate(texts):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words(t))
        row = found[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(words(t)), sum(w in counts for w in words(t)), total)
        assert row.held_out == (i % 5 == 0) and row.base_score == pytest.approx(base) and row.score < 0
    held = [found[i] for i in range(0, 200, 5)]
    # Words are drawn evenly from twenty, so no model beats log10(20) a word.
    per_word = sum(r.score for r in held) / sum(r.n_tokens for r in held)
    assert -1.1 * math.log10(20) - 0.1 < per_word < -math.log10(16)
    junk = text_scores(docs.withColumn("text", F.when(learn, F.col("text")).otherwise("zzq xkw vvj")), learn).where("doc_id = 5").first()
    assert junk.bits_per_byte > 2 * found[5].bits_per_byte


def test_probabilities_of_all_bytes_sum_to_one(spark):
    # "a" plus any byte, each as a word of its own, in a text that nothing was learned from.
    learnt = [(i, "ab ac ad abc", True) for i in range(9)]
    letters = [chr(c) for c in range(33, 127) if not "A" <= chr(c) <= "Z"]
    docs = spark.createDataFrame(learnt + [(100 + i, c, False) for i, c in enumerate(letters)], "doc_id bigint, text string, learn boolean")
    scores = [r.score for r in text_scores(docs, F.col("learn")).where("held_out").collect()]
    assert len(scores) == len(letters) and sum(10**s for s in scores) < 1


def test_spelling_variants(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice("abé") for _ in range(rng.randint(6, 9))) for _ in range(900)]
    uses = [w for w in words for _ in range(rng.choice([1, 2, 3, 30, 400]))] + [None, "", "short", "Étalons", "étalons", "x" * 50_000] * 2
    counts = Counter(w.replace("X", "x") for w in uses if w and len(w) >= 7)
    counts = {w: n for w, n in counts.items() if n >= 2}

    def near(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        a, b = sorted((a, b), key=len)
        return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))

    links = {w: [v for v in counts if abs(len(v) - len(w)) < 2 and near(v, w)] for w in counts}
    forms = {w: min((v for v in near if counts[v] >= 10 * counts[w]), key=lambda v: (-counts[v], v), default=None) for w, near in links.items()}
    found = {r.word: r for r in spelling_variants(spark.createDataFrame([(u, 1) for u in uses], "word string, n int")).collect()}
    assert set(found) == set(counts) and any(forms.values())
    for word, row in found.items():
        root = word
        while forms[root]:
            root = forms[root]
        assert (row.n, row.n_near, row.form, row.root) == (counts[word], len(links[word]), forms[word], root)
        assert row.form_n == counts.get(row.form)


def test_letter_runs(spark):
    row = spark.createDataFrame([("Über-große don't x2 naïve",)], "t string").select(letter_runs(F.col("t"), 3).alias("r")).first()
    assert row.r == ["Über", "große", "don", "naïve"]


def test_prefix_trie(spark):
    rng = random.Random(9)
    talks = {c: [(rng.choice("ua"), rng.choice(["hi", "yes", ""])) for _ in range(rng.randint(0, 5))] for c in range(120)}
    talks |= {200 + c: [("u", "same")] * 40 for c in range(5)} | {300: []}
    rows = [(c, None if n == 0 else n, role or None, text or None, 1) for c, turns in talks.items() for n, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string, depth int")
    ids = spark.createDataFrame([(c,) for c in talks], "conv_id bigint")
    members = defaultdict(list)
    for c in sorted(talks):
        for depth in range(len(talks[c]) + 1):
            members[tuple(talks[c][:depth])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved, expected = {}, {}, set()
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * len(node[-1][1] if node else "") + sum(saved[c] for c in children[node])
        ends = ",".join(str(c) for c in members[node] if len(talks[c]) == len(node))
        expected.add((
            members[node][0], len(node), members[node[:-1]][0] if node else None, len(members[node]), len(children[node]),
            leaves[node], saved[node], hashlib.sha256(ends.encode()).hexdigest(),
        ))
    got = [tuple(r) for r in trie_report(turns, ids).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    turns = spark.createDataFrame([], "conv_id bigint, turn int, role string, text string")
    assert text_scores(docs, F.lit(True)).isEmpty()
    assert spelling_variants(docs.select(F.col("text").alias("word"))).isEmpty()
    assert trie_report(turns, turns.select("conv_id")).isEmpty()
