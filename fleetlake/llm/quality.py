"""A text quality classifier: kernel ridge regression on document statistics.

Statistics of the whole text (lengths, repetition, character classes) pass
through random Fourier features, whose inner products approximate a Gaussian
kernel. Ridge regression on them needs only the sums Z'Z and Z'y: every
partition adds up its own rows, and Spark adds up the partitions row by row of
the matrix. Isotonic regression on labelled documents kept out of that fit
turns the values into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import without
from fleetlake.session import checkpointed

STATISTICS = (
    "log_words", "word_length", "distinct_words", "top_word", "same_as_previous", "distinct_pieces", "log_sentence",
    "capitals", "digits", "stops", "pipes", "shouts", "symbols", "lines",
)
#: Characters counted together, by the statistic that reports their share.
CLASSES = {
    "capitals": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", "digits": b"0123456789", "stops": b".,;:?", "pipes": b"|",
    "shouts": b"!", "symbols": b"#$%&*+/<=>@[\\]^_`{}~", "lines": b"\n",
}
FOURIER = 384
RIDGE = 1e-2
FOLDS = 5
CALIBRATION_FOLD = 1
BINS = 400


def statistics(text: str | None) -> list[float]:
    """The values of ``STATISTICS`` for one text; all zero for one without words."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    if not words:
        return [0.0] * len(STATISTICS)
    n, size = len(words), len(raw)
    counts = Counter(words)
    pieces = [p for p in raw.replace(b"\n", b".").split(b".") if p.strip()] or [raw]
    chars = np.bincount(np.frombuffer(raw, np.uint8), minlength=256)
    shares = [float(chars[np.frombuffer(c, np.uint8)].sum()) / size for c in CLASSES.values()]
    return [
        np.log1p(n), sum(map(len, words)) / n, len(counts) / n, max(counts.values()) / n,
        sum(map(eq, words, words[1:])) / n, len(set(pieces)) / len(pieces), np.log1p(n / len(pieces)), *shares,
    ]


def _measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for rows in batches:
        values = pd.DataFrame([statistics(t) for t in rows.pop("text")], columns=STATISTICS, index=rows.index)
        yield pd.concat([rows, values], axis=1)


class _Features:
    """Random Fourier features of standardised statistics; the last one is constant."""

    def __init__(self, mean: np.ndarray, spread: np.ndarray, seed: int = 11):
        rng = np.random.default_rng(seed)
        self.mean, self.spread = mean, np.where(spread > 1e-9, spread, 1.0)
        self.weights = rng.normal(0, 1 / np.sqrt(len(mean)), (len(mean), FOURIER))
        self.phase = rng.uniform(0, 2 * np.pi, FOURIER)

    def __call__(self, rows: pd.DataFrame) -> np.ndarray:
        x = np.clip((rows[list(STATISTICS)].to_numpy(float) - self.mean) / self.spread, -8, 8)
        waves = np.sqrt(2 / FOURIER) * np.cos(x @ self.weights + self.phase)
        return np.hstack([waves, np.ones((len(x), 1))])


def _normal_equations(features: _Features):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((FOURIER + 1, FOURIER + 2))
        for rows in batches:
            z = features(rows)
            total += z.T @ np.hstack([z, rows[["target"]].to_numpy(float)])
        yield pd.DataFrame({"row": range(len(total)), "sums": list(total)})

    return run


def _add_rows(parts: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"row": parts["row"].iloc[:1], "sums": [np.sum(parts["sums"].to_list(), axis=0)]})


def _score(features: _Features, weights: np.ndarray):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            yield rows.drop(columns=list(STATISTICS)).assign(value=np.clip(features(rows) @ weights, -0.5, 1.5))

    return run


def isotonic(values: np.ndarray, counts: np.ndarray, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step function closest to the mean label at each value (pool adjacent violators)."""
    blocks: list[list[float]] = []
    for value, n, total in zip(values, counts, sums, strict=True):
        blocks.append([n, total, value * n])
        while len(blocks) > 1 and blocks[-2][1] / blocks[-2][0] >= blocks[-1][1] / blocks[-1][0]:
            last = blocks.pop()
            blocks[-1] = [a + b for a, b in zip(blocks[-1], last, strict=True)]
    return np.array([b[2] / b[0] for b in blocks]), np.array([b[1] / b[0] for b in blocks])


def fold(key: str) -> Column:
    """0 to 4 by the key's checksum; fold 0 (and a null key) is never learned from."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % FOLDS, F.lit(0))


def quality_scores(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", threshold=0.3
) -> DataFrame:
    """One row per row of ``docs``: the probability that its ``label`` is 1.

    Scores depend on the text alone. Labels that are null count as missing;
    without any label to learn from, every score is 0.5. Null and empty texts
    are scored as texts without words. Columns: ``key``, held_out, score,
    predicted (1 from ``threshold`` on).
    """
    kind = docs.schema[key].dataType.simpleString()
    schema = f"id {kind}, fold bigint, " + ", ".join(f"{s} double" for s in STATISTICS)
    plain = docs.select(F.col(key).alias("id"), fold(key).alias("fold"), F.col(text).alias("text"))
    rows = checkpointed(plain.mapInPandas(_measure, schema))
    known = labels.where(F.col(label).isNotNull()).select(F.col(key).alias("id"), F.col(label).alias("target"))
    train = rows.where("fold > 0").join(known, "id")
    moments = train.agg(*[F.avg(s) for s in STATISTICS], *[F.stddev_pop(s) for s in STATISTICS]).first()
    scored = F.lit(0.5)
    values = rows.withColumn("value", F.lit(0.5))
    if moments[0] is not None:
        features = _Features(*np.array(moments, float).reshape(2, -1))
        values, scored = _fitted(rows, train, features)
    return values.select(
        F.col("id").alias(key),
        (F.col("fold") == 0).alias("held_out"),
        scored.alias("score"),
        (scored >= threshold).cast("int").alias("predicted"),
    )


def _fitted(rows: DataFrame, train: DataFrame, features: _Features) -> tuple[DataFrame, Column]:
    sums = (
        train.where(F.col("fold") != CALIBRATION_FOLD)
        .mapInPandas(_normal_equations(features), "row int, sums array<double>")
        .groupBy("row")
        .applyInPandas(_add_rows, "row int, sums array<double>")
    )
    total = np.zeros((FOURIER + 1, FOURIER + 2))
    for row in sums.collect():
        total[row.row] = row.sums
    penalty = RIDGE * max(1.0, total[-1, -2]) / FOURIER * np.eye(FOURIER + 1)
    weights = np.linalg.solve(total[:, :-1] + penalty, total[:, -1])
    score = _score(features, weights)
    kind = rows.schema["id"].dataType.simpleString()
    columns = f"id {kind}, fold bigint, "
    checked = train.where(F.col("fold") == CALIBRATION_FOLD).mapInPandas(score, columns + "target int, value double")
    bins = checked.groupBy(F.floor(F.col("value") * BINS).alias("bin")).agg(
        F.avg("value").alias("value"), F.count(F.lit(1)).alias("n"), F.sum("target").alias("ones")
    )
    seen = bins.orderBy("bin").toPandas()
    values = rows.mapInPandas(score, columns + "value double")
    if seen.empty:
        return values, F.least(F.lit(1.0), F.greatest(F.lit(0.0), F.col("value")))
    at, probability = isotonic(seen["value"].to_numpy(), seen["n"].to_numpy(), seen["ones"].to_numpy())
    interpolate = F.pandas_udf(lambda v: pd.Series(np.interp(v, at, probability)), "double")
    return values, interpolate("value")


def keep_good(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without those predicted to be of low quality."""
    return without(docs, quality_scores(docs, labels, key, text).where("predicted = 0"), key)
