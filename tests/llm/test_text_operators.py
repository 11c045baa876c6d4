"""Text operators against brute force on small rows, odd ones included. All texts and numbers are made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import pytest

from fleetlake.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from fleetlake.llm.mixing import mix_sources, mixed_documents
from fleetlake.llm.packing import bucket_bounds, pack_documents
from fleetlake.llm.private_data import private_data
from fleetlake.llm.quality import keep_good, quality_scores
from fleetlake.llm.sharding import shard_documents
from fleetlake.llm.simhash import drop_near_duplicates, fingerprint, near_prints, simhash_duplicates
from fleetlake.llm.suffix_dedup import repeated_passages
from fleetlake.llm.unit_dedup import remove_spans, repeated_units

# Extra columns whose names operators use inside must do no harm.
SCHEMA = "doc_id bigint, text string, source string, id string, size string, `row` int"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randint(2, 8))) + "." * (i % 9 == 8) for i in range(words))


LONG = prose(0, 9000)
TEXTS = [None, "", " \n", "one", "one ", "a  b\tc", "a b c", "a b c", prose(1, 80), prose(1, 80), prose(2, 300), LONG]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, ("web", "books", None)[i % 3], "x", "y", 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_exact_duplicates(docs):
    plain = [re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for t in TEXTS]
    for i, row in by_id(exact_duplicates(docs)).items():
        same = [j for j, t in enumerate(plain) if t == plain[i]]
        assert (row.keep_id, row.group_size, row.kept) == (same[0], len(same), i == same[0])
        assert row.text_sha256 == hashlib.sha256(plain[i].encode()).hexdigest()
    assert sorted(by_id(drop_exact_duplicates(docs))) == sorted({plain.index(t) for t in plain})


def test_rows_that_repeat_a_key_keep_one(spark):
    rows = exact_duplicates(spark.createDataFrame([(1, "a"), (1, "a"), (None, "a")], "doc_id bigint, text string")).collect()
    assert sum(r.kept for r in rows) == 1 and {r.keep_id for r in rows} == {1}


def test_simhash_links_all_prints_within_two_bits(spark):
    rng = random.Random(3)
    seeds = [rng.getrandbits(63) for _ in range(20)]
    prints = sorted({s ^ sum(1 << b for b in rng.sample(range(63), rng.randint(0, 4))) for s in seeds for _ in range(12)})
    found = near_prints(spark.createDataFrame([(p,) for p in prints], "print bigint")).collect()
    assert all((r.src ^ r.dst).bit_count() <= 2 for r in found)

    def components(links):
        label = {p: p for p in prints}
        changed = True
        while changed:
            changed = False
            for a, b in links:
                low = min(label[a], label[b])
                changed |= label[a] != low or label[b] != low
                label[a] = label[b] = low
        return label

    near = [(a, b) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2]
    assert components([(r.src, r.dst) for r in found]) == components(near)


def test_simhash_groups(docs):
    rows = by_id(simhash_duplicates(docs))
    assert rows[0].fingerprint == "0" * 16 and {rows[i].component_id for i in (0, 1, 2)} == {0}
    assert rows[9].component_id == 8 and rows[10].component_id == 10
    assert all(int(rows[i].fingerprint, 16) == fingerprint(t) for i, t in enumerate(TEXTS))
    assert 9 not in by_id(drop_near_duplicates(docs))


def test_shards(docs):
    rows = shard_documents(docs, shards=3).collect()
    slots, texts = defaultdict(list), defaultdict(set)
    for r in rows:
        assert r["size"] == len((TEXTS[r.doc_id] or "").encode()) + 8
        slots[r.shard].append(r.slot)
        texts[TEXTS[r.doc_id] or ""].add(r.shard)
    assert len(rows) == len(TEXTS) and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in texts.values())


def test_shards_are_nearly_equal_and_no_fuller_than_asked(spark):
    many = spark.createDataFrame([(i, prose(i, 5 + i % 90)) for i in range(600)], "doc_id bigint, text string")
    sizes = shard_documents(many, shards=7).groupBy("shard").sum("size").toPandas()["sum(size)"]
    assert len(sizes) == 7 and sizes.max() < 1.02 * sizes.min()
    filled = shard_documents(many, capacity=20_000).groupBy("shard").sum("size").toPandas()["sum(size)"]
    assert filled.max() <= 20_000 and len(filled) <= sizes.sum() // 20_000 + 1


def test_mix_meets_targets(spark):
    rows = [(i, prose(i, 1 + i % 40), ("a", "b", "c", None)[min(i % 7, 3)]) for i in range(900)] + [(900, LONG, "a")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = by_id(mix_sources(docs))
    assert {i: r["size"] for i, r in found.items()} == {i: len(t.split()) for i, t, _ in rows}
    taken, target = defaultdict(int), {}
    for i, _, source in rows:
        taken[source] += found[i].taken
        target[source] = found[i].target
        assert found[i].taken <= 3 * found[i]["size"]
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in found.values()))
    assert all(abs(taken[s] - target[s]) <= 40 for s in target)
    assert {i: r.taken for i, r in by_id(mix_sources(docs)).items()} == {i: r.taken for i, r in found.items()}
    copies = mixed_documents(docs).groupBy("doc_id").count().collect()
    assert {r.doc_id: r["count"] for r in copies} == {i: r.copies for i, r in found.items() if r.copies}


def test_bucket_bounds_are_optimal():
    counts = [0, 5, 0, 3, 9, 1, 0, 2, 7]
    padded = lambda bounds: sum(n * min(b for b in bounds if b >= size) for size, n in enumerate(counts) if n)
    import itertools

    import numpy as np

    for k in (1, 2, 3, 4):
        best = min(padded((*b, 8)) for r in range(k) for b in itertools.combinations(range(1, 8), r))
        bounds = bucket_bounds(np.array(counts), k)
        assert len(bounds) <= k and padded(bounds) == best


def test_packing_is_whole_and_within_budget(docs):
    texts, batches = defaultdict(dict), defaultdict(set)
    for r in pack_documents(docs, max_tokens=64, buckets=4, batch_tokens=256).collect():
        texts[r.doc_id][r.sequence] = r.text
        assert r.n_tokens == len(r.text.split()) <= r.bucket_tokens
        assert r.batch_row not in batches[r.batch_id, r.bucket_tokens]
        batches[r.batch_id, r.bucket_tokens].add(r.batch_row)
    assert {i: "".join(p[n] for n in sorted(p)) for i, p in texts.items()} == {i: t for i, t in enumerate(TEXTS) if (t or "").split()}
    assert all(len(rows) * size <= 256 for (_, size), rows in batches.items())


def test_quality_on_held_out_documents(spark):
    junk = lambda i: " | ".join(prose(i, 40).split()) if i % 2 else ("spam " * 50)
    rows = [(i, prose(i, 60) if i % 3 else junk(i)) for i in range(600)]
    docs = spark.createDataFrame([*rows, (600, None), (601, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(601, None)], "doc_id bigint, quality int")
    found = by_id(quality_scores(docs, labels))
    held = [i for i in range(600) if found[i].held_out]
    assert len(found) == 602 and all(0 <= r.score <= 1 for r in found.values())
    assert sum(found[i].predicted == (i % 3 > 0) for i in held) > 0.95 * len(held) > 50
    assert {r.score for r in quality_scores(docs, labels.limit(0)).collect()} == {0.5}


def test_private_data(spark):
    text = "mail ann@site.example or ring +1 (017) 555-7713 now , or 017-555-7713 x 10.0.0.256 10.0.0.1 card 4111 1111 1111 1111"
    key = 'token = "0a1b2c3d4e5f60718293a4b5c6d7e8f901234567" end'
    rows = by_id(private_data(spark.createDataFrame([(1, text), (2, key), (3, None), (4, prose(4, 50))], "doc_id bigint, text string")))
    spans = [s.split(":") for s in rows[1].spans.split(",")]
    assert [(k, text[int(a) : int(b)]) for k, a, b in spans] == [
        ("email", "ann@site.example"), ("phone", "+1 (017) 555-7713"), ("national_phone", "017-555-7713"), ("ip", "10.0.0.1"),
        ("card", "4111 1111 1111 1111"),
    ]
    assert rows[2].spans == f"access_key:{key.index('0a')}:{key.index(' end') - 1}"
    assert rows[3].spans == rows[4].spans == "" and rows[3].base_sha256 == hashlib.sha256(b"").hexdigest()


def test_repeats(spark):
    passage = prose(7, 70)
    texts = [prose(10, 40) + " " + passage + " " + prose(11, 30), prose(12, 90), "x y " + passage + " " + prose(13, 60), None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    (row,) = repeated_passages(docs).collect()
    assert (row.doc_id, row.first_id, row.start_word, row.end_word) == (2, 0, 2, 72)
    units = repeated_units(docs)
    (unit,) = units.collect()
    assert (unit.doc_id, unit.first_id) == (2, 0) and texts[2][unit.start : unit.end] in passage and unit.n_words >= 50
    cleaned = by_id(remove_spans(docs, units))
    assert cleaned[2].text == texts[2][: unit.start] + texts[2][unit.end :] and cleaned[0].text == texts[0]


def test_short_lines_that_repeat(spark):
    footer = "We use cookies here."
    texts = [f"{prose(20 + i, 8)}\n{footer}\n{prose(30 + i, 8)}" for i in range(4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    units = repeated_units(docs)
    found = {(r.doc_id, texts[r.doc_id][r.start : r.end], r.n_words, r.first_id) for r in units.collect()}
    assert found == {(i, footer, 4, 0) for i in (1, 2, 3)}
    assert [footer in r.text for r in remove_spans(docs, units).orderBy("doc_id").collect()] == [True, False, False, False]
    assert remove_spans(docs, units.where("n_words >= 5")).where(f"text like '%{footer}%'").count() == 4


def test_empty_tables(none):
    labels = none.selectExpr("doc_id", "1 as quality")
    results = [
        exact_duplicates(none), simhash_duplicates(none), shard_documents(none, shards=4), mix_sources(none), pack_documents(none),
        quality_scores(none, labels), private_data(none), repeated_units(none), repeated_passages(none), keep_good(none, labels),
    ]
    assert all(r.isEmpty() for r in results)
