"""Repeated passages by hashing lines and the sentences in them.

Every unit is normalised and hashed, digests are grouped over all documents, and
a unit stays where it ranks first: in the smallest document, at its first place.
Elsewhere it is a repeat, however short, and neighbouring repeats form one
passage. Passages are removed by their offsets in the original text; who wants
to keep short ones, such as a greeting or a heading, leaves them out by their
number of words.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlake.session import checkpointed


#: Up to a line's end, or a stop that white space follows.
_UNIT = re.compile(r"[^\n.!?]+(?:[.!?]+(?!\s|\Z)[^\n.!?]*)*[.!?]*|[.!?]+")
_FLUSH = 50_000


def text_units(text: str | None) -> Iterator[tuple[int, int, int, bytes]]:
    """(start, end, words, digest) of each line or sentence that has a word.

    Units that differ only in case or white space have the same digest.
    """
    for match in _UNIT.finditer(text or ""):
        words = match[0].lower().split()
        if words:
            start = match.end() - len(match[0].lstrip())
            digest = xxhash.xxh3_128_digest(" ".join(words).encode("utf-8", "surrogatepass"))
            yield start, match.end(), len(words), digest


def _units(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    names, held = ["id", "unit", "start", "end", "words", "digest"], []
    for rows in batches:
        for key, text in zip(rows["id"], rows["text"], strict=True):
            held += [(key, n, *unit) for n, unit in enumerate(text_units(text))]
            if len(held) > _FLUSH:
                yield pd.DataFrame(held, columns=names)
                held = []
    if held:
        yield pd.DataFrame(held, columns=names)


def repeated_units(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per passage of ``docs`` whose lines and sentences all appear earlier.

    Earlier means in a document of smaller ``key``, or before in the same one. A
    passage is one such unit or several neighbouring ones, of any length. Null
    and empty texts have none, nor do rows with a null ``key``; rows that repeat
    a key and text count once. Columns: ``key``, start, end (code points, end
    exclusive), n_words, first_id (the smallest document that has part of it).
    """
    kind = docs.schema[key].dataType.simpleString()
    schema = f"id {kind}, unit int, start int, end int, words int, digest binary"
    plain = docs.where(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.col(text).alias("text"))
    units = plain.mapInPandas(_units, schema)
    place = F.struct("id", "unit")
    firsts = (
        units.groupBy("digest")
        .agg(F.min(place).alias("first"), F.max(place).alias("last"))
        .where(F.col("first") != F.col("last"))
        .select("digest", "first")
    )
    # Stored apart from its grouping, so that adaptive execution can split a line that many documents have.
    again = units.join(checkpointed(firsts), "digest").where(place != F.col("first"))
    again = again.select("id", "unit", "start", "end", "words", F.col("first.id").alias("first_id")).distinct()
    run = F.col("unit") - F.row_number().over(Window.partitionBy("id").orderBy("unit"))
    return (
        again.withColumn("run", run)
        .groupBy("id", "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("words").alias("n_words"),
            F.min("first_id").alias("first_id"),
        )
        .select(F.col("id").alias(key), "start", "end", "n_words", "first_id")
    )


def remove_spans(docs: DataFrame, spans: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the ``spans`` (start, end) of their texts; the columns stay."""
    cuts = spans.groupBy(key).agg(F.sort_array(F.collect_set(F.struct("start", "end"))).alias("_cuts"))

    def cut(texts: pd.Series, cuts: pd.Series) -> pd.Series:
        return pd.Series([_without(t, c) for t, c in zip(texts, cuts, strict=True)], dtype=object)

    joined = docs.join(cuts, key, "left")
    changed = F.when(F.col("_cuts").isNull(), F.col(text)).otherwise(F.pandas_udf(cut, "string")(F.col(text), F.col("_cuts")))
    return joined.withColumn(text, changed).select(*docs.columns)


def _without(text: str | None, cuts) -> str | None:
    if text is None or cuts is None:
        return text
    kept, at = [], 0
    for cut in cuts:
        kept.append(text[at : max(at, cut["start"])])
        at = max(at, cut["end"])
    return "".join(kept) + text[at:]
