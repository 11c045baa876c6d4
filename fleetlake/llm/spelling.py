"""Spelling variants: words one edit apart, grouped under the most usual form.

Asymmetric chunks and grams: of two words, the shorter one is cut into two chunks,
front and back, and one edit leaves one of them whole. The longer one offers its
grams of the same size at the places that chunk can have moved to, which is one place
on at most. So near words meet in a join on (length, place, letters), and only words
that meet are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.session import checkpointed

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; other letters stay as they are."""
    return F.when(text == F.lower(text), text).otherwise(F.translate(text, _UPPER, _LOWER))


def letter_runs(text: Column, min_length: int = 1) -> Column:
    """All whole runs of Latin letters (A-Z, a-z, U+00C0 to U+00FF) of at least ``min_length``."""
    return F.regexp_extract_all(text, F.lit(f"[A-Za-zÀ-ÿ]{{{min_length},}}"), F.lit(0))


def spelling_variants(words: DataFrame, word: str = "word", min_length: int = 7, min_uses: int = 2, ratio: int = 10) -> DataFrame:
    """One row per distinct word of ``words`` (one row per use) with its near words and usual form.

    A-Z count as lower case. Words are near when they differ by exactly one
    inserted, deleted or replaced code point. A word's form is its near word with
    the most uses (of equals the first by code points), if it has ``ratio`` times as
    many; its root is where following forms ends. Null, short and rare words are
    left out. Columns: word, form, root, n, n_near, form_n.
    """
    uses = words.select(lower_ascii(F.col(word)).alias("word")).where(F.char_length("word") >= min_length)
    counts = checkpointed(uses.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_uses))
    near = near_words(counts)
    both = F.explode(F.array(F.struct("word", "n", F.struct("other", "other_n").alias("near")), F.struct(
        F.col("other").alias("word"), F.col("other_n").alias("n"), F.struct(F.col("word").alias("other"), F.col("n").alias("other_n")).alias("near")
    )))
    usual = F.col("near.other_n") >= F.col("n") * ratio
    forms = near.select(both.alias("pair")).select("pair.*").groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"),
        F.min(F.when(usual, F.struct((-F.col("near.other_n")).alias("less"), F.col("near.other").alias("form")))).alias("best"),
    )
    forms = checkpointed(forms.select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.less")).alias("form_n")))
    roots = follow(forms.where("form is not null").select("word", F.col("form").alias("root")))
    return (
        counts.join(forms, "word", "left")
        .join(roots, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), "form_n")
    )


def near_words(counts: DataFrame) -> DataFrame:
    """Each pair of near words of ``counts`` (word, n) once: word, n, other, other_n, where other is not the shorter."""
    size = F.char_length("word")
    chunk = lambda length, back, start, count: F.struct(
        length.alias("length"), F.lit(back).alias("back"), F.substring("word", start, count).alias("letters")
    )
    front = lambda length: F.ceil(length / 2).cast("int")
    chunks = F.array(chunk(size, False, F.lit(1), front(size)), chunk(size, True, front(size) + 1, size))
    grams = []
    for longer in 0, 1:  # than the word that the chunk comes from
        length = size - longer
        grams += [chunk(length, False, F.lit(1), front(length)), chunk(length, True, front(length) + 1 + longer, size)]
    shorter = counts.select("word", "n", F.explode(chunks).alias("chunk")).select("word", "n", "chunk.*")
    longer = counts.select("word", "n", F.explode(F.array(*grams)).alias("gram"))
    longer = longer.select(F.col("word").alias("other"), F.col("n").alias("other_n"), "gram.*")
    same_front = F.substring("word", F.lit(1), front(F.col("length"))) == F.substring("other", F.lit(1), front(F.col("length")))
    once = F.when(F.char_length("other") == F.col("length"), F.col("word") < F.col("other")).otherwise(~F.col("back") | ~same_front)
    return (
        shorter.join(longer, ["length", "back", "letters"])
        .where(once & (F.levenshtein("word", "other", 1) == 1))
        .select("word", "n", "other", "other_n")
    )


def follow(links: DataFrame) -> DataFrame:
    """``links`` (word, root) with each root replaced by where its own links lead in the end; there are no circles."""
    links, moved = checkpointed(links), True
    while moved:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = checkpointed(links.join(onward, "root", "left"))
        moved = not steps.where("next is not null").isEmpty()
        links = steps.select("word", F.coalesce("next", "root").alias("root"))
    return links
