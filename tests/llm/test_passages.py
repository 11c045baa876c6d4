"""Repeated passages against brute force. All texts are made up for the tests."""

from __future__ import annotations

import random

from fleetlake.llm.suffix_dedup import repeated_passages


def words(seed: int, size: int) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(size)]


def marked(texts: list[list[str]], size: int = 50) -> set[tuple[int, int]]:
    """(document, word) of all windows that appear earlier."""
    seen, found = set(), set()
    for i, text in enumerate(texts):
        for start in range(len(text) - size + 1):
            window = tuple(text[start : start + size])
            if window in seen:
                found |= {(i, n) for n in range(start, start + size)}
            seen.add(window)
    return found


def test_every_text_keeps_a_copy(spark):
    texts = []
    for seed in range(0, 400, 10):  # the first two share words 0 to 58 of a text, the last two words 38 to 98
        text = words(seed, 98)
        texts += [words(seed + 1, 20) + text[:58] + words(seed + 2, 30), words(seed + 3, 9) + text, text[38:] + words(seed + 4, 40)]
    again = words(1000, 60)
    texts += [again + words(1001, 5) + again, ["la"] * 90, [f"p{i % 7}" for i in range(58)], words(1002, 49), again[:49]]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    rows = repeated_passages(docs).collect()
    assert {(r.doc_id, n) for r in rows for n in range(r.start_word, r.end_word)} == marked(texts)
    assert all(r.n_words == r.end_word - r.start_word and r.first_id <= r.doc_id for r in rows)


def test_odd_rows(spark):
    text = " ".join(words(7, 60))
    rows = [(1, None), (2, ""), (3, text), (3, text), (None, text), (4, text)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert [tuple(r) for r in repeated_passages(docs).collect()] == [(4, 0, 60, 60, 3)]
    assert repeated_passages(docs.where("doc_id < 3")).isEmpty() and repeated_passages(docs.limit(0)).isEmpty()
