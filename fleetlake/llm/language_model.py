"""How likely is a text? A byte model that weighs contexts of every depth.

Context-tree weighting: each byte is eight binary choices. Every context, from
none to the last ``DEPTH`` bytes, has a Krichevsky-Trofimov estimate of each
choice, and a context's estimate is mixed with those of its longer contexts by how
well either described the training text. A context that training never met has no
say.

Only a word's first ``OPENING`` bytes see the word before it, of which contexts hold
at most two bytes. So a text is a sum over openings (those two bytes, a space and the
first bytes of a word) and over whole words (for the bytes that follow). Each has
one code length wherever it stands, worked out once for each distinct one; both are
called units here.

The work is spread by what it needs. Contexts that end in the same two bytes form
one subtree, worked on in one group; only the two levels above them, at most 256 * 255 choices, pass
through the driver. Groups of units fetch the code lengths of the contexts they
hold. Of the units, each that makes up at least one part in ``COMMON`` of the
corpus is known to all tasks (there can't be more than ``COMMON``); texts meet the
others in a join, in which no unit is frequent.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import shuffle_width
from fleetlake.session import checkpointed

DEPTH = 6
OPENING = DEPTH - 1
COMMON = 1 << 22
GROUP_UNITS = 200_000
GROVE_EVENTS = 200_000
END = "\n"
_SLICE_BYTES = 16 << 20
_BITS = np.arange(8)
_lgamma = np.vectorize(math.lgamma, otypes=[float])
_GAMMAS = {plus: _lgamma(np.arange(10_000) + plus) for plus in (0.5, 1)}


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about 16 MB of text; longer texts come alone."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
        cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // _SLICE_BYTES)) + 1
        for start, end in zip([0, *cuts], [*cuts, len(batch)]):
            if end > start:
                yield batch.slice(start, end - start)


class Words(NamedTuple):
    """The words of some texts with A-Z in lower case, each text's followed by an end."""

    distinct: pa.Array
    word: np.ndarray
    text: np.ndarray
    openings: np.ndarray
    opening: np.ndarray


def split(texts: pa.Array) -> Words:
    """Distinct words and openings, and for each place in the texts the numbers of its text, word and opening."""
    lists = pc.ascii_split_whitespace(pc.ascii_lower(pc.fill_null(texts, "")))
    words, text = lists.flatten(), pc.list_parent_indices(lists)
    real = pc.not_equal(words, "")
    words = pa.concat_arrays([words.filter(real), pa.array([END] * len(texts), words.type)])
    text = np.append(text.filter(real).to_numpy(), np.arange(len(texts)))
    order = np.argsort(text, kind="stable")
    coded = words.dictionary_encode()
    distinct, word, text = coded.dictionary.cast(pa.binary()), coded.indices.to_numpy()[order], text[order]
    line, start = with_spaces(distinct)
    end = np.append(start[1:], len(line)) - 2
    head, closed = np.zeros(len(start), np.int64), np.zeros(len(start), bool)
    for n in range(1, OPENING + 1):
        byte = np.where(closed, 0, line[np.minimum(start + n, end + 1)])
        head, closed = head << 8 | byte, closed | (start + n > end)
    tail = np.where(end - start > 1, line[end - 1], 0) << 8 | line[end]
    before = np.roll(word, 1)
    before[np.diff(text, prepend=-1) > 0] = word[-1]
    coded = pa.array(((tail[before] << 8) | 32) << (8 * OPENING) | head[word]).dictionary_encode()
    return Words(distinct, word, text, coded.dictionary.to_numpy(), coded.indices.to_numpy())


def with_spaces(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all words, each between a space before and one after of its own, and where each starts."""
    sizes = pc.binary_length(words).to_numpy().astype(np.int64)
    start = np.cumsum(sizes + 2) - sizes - 2
    line = np.full(int(sizes.sum()) + 2 * len(sizes), 32, np.int64)
    letters = np.ones(len(line), bool)
    letters[start] = letters[start + sizes + 1] = False
    line[letters] = np.frombuffer(b"".join(words.to_pylist()), np.uint8)
    return line, start


def names(openings: np.ndarray) -> pa.Array:
    """Openings as eight bytes, of which the third is a space; no word has one."""
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(8), len(openings), [None, pa.py_buffer(openings.astype(">i8").tobytes())]).cast(
        pa.binary()
    )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each unit with its uses in all texts and in those to learn from."""
    for batch in slices(batches):
        words, learn = split(batch["text"]), batch["learn"].to_numpy(zero_copy_only=False)
        learn = learn[words.text]
        for units, at in (words.distinct, words.word), (names(words.openings), words.opening):
            counts = [np.bincount(x, minlength=len(units)) for x in (at, at[learn])]
            yield pa.RecordBatch.from_arrays([units, *map(pa.array, counts)], ["unit", "uses", "trained"])


def unit_events(units: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For every byte that units stand for: its unit's number and its event.

    An event is the byte with its context: the byte in the lowest eight bits, the
    nearest byte before it in the highest; zeros stand where there is none.
    """
    is_opening = pc.greater_equal(pc.find_substring(units, b" "), 0).to_numpy(zero_copy_only=False)
    line, start = with_spaces(units)
    sizes = np.diff(start, append=len(line))
    owner = np.repeat(np.arange(len(units)), sizes)
    first = start + is_opening  # an opening has a space of its own
    place = np.arange(len(line)) - first[owner]
    events = line.copy()
    for back in range(1, DEPTH + 1):
        before = np.zeros(len(line), np.int64)
        before[back:] = line[:-back]
        events |= np.where(place >= back, before, 0) << (8 * (DEPTH + 1 - back))
    spaces = np.cumsum(line == 32)
    closed = (spaces - (line == 32) - spaces[first][owner]) > 1  # the word's end came earlier
    counts = np.where(is_opening[owner], (place > 2) & (place < 8) & ~closed, place > OPENING)
    return owner[counts], events[counts]


def _events_of_group(rows: pd.DataFrame) -> pd.DataFrame:
    """The distinct events of a group of units, with their uses in training."""
    owner, events = unit_events(pa.array(rows["unit"], pa.binary()))
    found, at = np.unique(events, return_inverse=True)
    trained = np.bincount(at, rows["trained"].to_numpy(float)[owner], len(found))
    return pd.DataFrame({"part": rows["part"].iloc[0], "event": found, "trained": trained.astype(np.int64)})


class Level:
    """All choices under contexts of one depth: how often each went which way, and their weights."""

    def __init__(self, pairs: np.ndarray, counts: np.ndarray, deeper: Level | None = None, up: np.ndarray | None = None):
        """``pairs`` of context and byte are sorted, each once; ``up`` gives the pair here of each pair one level deeper."""
        taken = pairs[:, None] & 255
        self.ones_taken = (taken >> (7 - _BITS)) & 1
        keys = (pairs[:, None] >> 8 << 8) | (1 << _BITS) | (taken >> (8 - _BITS))
        new = np.ones(keys.shape, bool)
        new[1:] = keys[1:] != keys[:-1]
        # Sorted pairs keep equal choices together, so that choices are numbered bit by bit without another sort.
        self.at = (np.cumsum(new.T) - 1).reshape(keys.T.shape).T
        self.keys, self.first = keys.T[new.T], np.nonzero(new.T)[::-1]
        self.total, self.ones = (
            np.bincount(self.at.ravel(), values.ravel(), len(self.keys))
            for values in (np.broadcast_to(counts[:, None], keys.shape), counts[:, None] * self.ones_taken)
        )
        inner = None
        if deeper is not None:
            row, bit = deeper.first
            inner = np.bincount(self.at[up[row], bit], deeper.log_weighted, len(self.keys))
        self.own, self.log_weighted = weigh(self.total, self.ones, inner)


def log_gamma(counts: np.ndarray, plus: float) -> np.ndarray:
    """log of the gamma function at whole ``counts`` plus 0.5 or 1, mostly read from a table."""
    table, small = _GAMMAS[plus], counts < len(_GAMMAS[plus])
    found = table[np.where(small, counts, 0).astype(np.int64)]
    found[~small] = _lgamma(counts[~small] + plus)
    return found


def weigh(total: np.ndarray, ones: np.ndarray, inner: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """The weight of a context's own estimate, and the log probability of its history under the mixture."""
    own = log_gamma(ones, 0.5) + log_gamma(total - ones, 0.5) - log_gamma(total, 1) - math.log(math.pi)
    if inner is None:
        return np.ones(len(own)), own
    both = np.logaddexp(own, inner) - math.log(2)
    return np.exp(own - math.log(2) - both), both


def mixed(total, ones, own, ones_taken, deeper) -> np.ndarray:
    """The estimates of one depth mixed with the prediction from longer contexts; NaN where training never met the context."""
    estimate = (np.where(ones_taken == 1, ones, total - ones) + 0.5) / (total + 1)
    estimate = np.where(total > 0, estimate, np.nan)
    return estimate if deeper is None else np.where(np.isnan(deeper), estimate, own * estimate + (1 - own) * deeper)


def levels(events: np.ndarray, counts: np.ndarray) -> Iterator[tuple[Level, np.ndarray]]:
    """From the longest contexts to those of two bytes: each level, and each event's pair in it. Events are sorted."""
    level, pairs, at = None, events, np.arange(len(events))
    for depth in range(DEPTH, 1, -1):
        up = None
        if level is not None:
            pairs, up = np.unique(pairs >> 16 << 8 | pairs & 255, return_inverse=True)
            counts, at = np.bincount(up, counts, len(pairs)), up[at]
        level = Level(pairs, counts, level, up)
        yield level, at


def _roots_of_subtree(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("event")
    *_, (level, _) = levels(rows["event"].to_numpy(), rows["trained"].to_numpy(float))
    last, choice = level.keys >> 16, level.keys & 255
    return pd.DataFrame({"last": last, "choice": choice, "total": level.total, "ones": level.ones, "inner": level.log_weighted})


def top_levels(roots: pd.DataFrame) -> np.ndarray:
    """(total, ones, weight) of each choice with no context and after each last byte, which stands at its number plus one."""
    top = np.zeros((3, 257, 256))
    top[2] = 1
    if not len(roots):
        return top
    last, choice = roots["last"].to_numpy(), roots["choice"].to_numpy()
    total, ones = roots["total"].to_numpy(float), roots["ones"].to_numpy(float)
    weight, inner = weigh(total, ones, roots["inner"].to_numpy(float))
    top[:, last + 1, choice] = total, ones, weight
    total, ones, inner = (np.bincount(choice, values, 256) for values in (total, ones, inner))
    top[:, 0] = total, ones, weigh(total, ones, inner)[0]
    return top


def _event_lengths(top: np.ndarray):
    """log10 of each event's probability."""

    def measure(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("event")
        events, predicted = rows["event"].to_numpy(), None
        for level, at in levels(events, rows["trained"].to_numpy(float)):
            choice = level.at[at]
            predicted = mixed(level.total[choice], level.ones[choice], level.own[choice], level.ones_taken[at], predicted)
        choices = level.keys[choice] & 255
        for context in ((events >> (8 * DEPTH)) + 1)[:, None], 0:
            predicted = mixed(*top[:, context, choices], level.ones_taken[at], predicted)
        predicted = np.where(np.isnan(predicted), 0.5, predicted)
        return pd.DataFrame({"event": events, "log10": np.log10(predicted).sum(axis=1)})

    return measure


def _unit_scores(rows: pd.DataFrame, lengths: pd.DataFrame) -> pd.DataFrame:
    """log10 of the probability of each unit of a group."""
    lengths = lengths.sort_values("event")
    units = pa.array(rows["unit"], pa.binary())
    owner, events = unit_events(units)
    scores = lengths["log10"].to_numpy()[np.searchsorted(lengths["event"].to_numpy(), events)]
    is_word = pc.less(pc.find_substring(units, b" "), 0).to_numpy(zero_copy_only=False)
    found = {"unit": digests(units), "is_word": is_word, "uses": rows["uses"], "trained": rows["trained"]}
    return pd.DataFrame(found | {"score": np.bincount(owner, scores, len(units))})


def digests(units: pa.Array) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh3_64_intdigest, units.to_pylist()), np.uint64, len(units)).view(np.int64)


def learn_units(docs: DataFrame) -> DataFrame:
    """(unit's digest, is_word, uses, trained, score) of every distinct unit of ``docs`` (text, learn)."""
    counts = docs.mapInArrow(_count, "unit binary, uses bigint, trained bigint")
    units = checkpointed(counts.groupBy("unit").agg(F.sum("uses").alias("uses"), F.sum("trained").alias("trained")))
    groups = max(shuffle_width(docs), units.count() // GROUP_UNITS + 1)
    units = units.withColumn("part", F.pmod(F.xxhash64("unit"), F.lit(groups)))
    held = checkpointed(units.groupBy("part").applyInPandas(_events_of_group, "part bigint, event bigint, trained bigint"))
    events = held.groupBy("event").agg(F.sum("trained").alias("trained"))
    events = checkpointed(events)
    groves = max(shuffle_width(docs), events.count() // GROVE_EVENTS + 1)
    events = events.withColumn("grove", F.pmod(F.xxhash64(F.shiftright("event", 8 * (DEPTH - 1))), F.lit(groves)))
    roots = events.groupBy("grove").applyInPandas(
        _roots_of_subtree, "last bigint, choice bigint, total double, ones double, inner double"
    )
    sums = [F.sum(name).alias(name) for name in ("total", "ones", "inner")]
    top = top_levels(roots.groupBy("last", "choice").agg(*sums).toPandas())
    lengths = events.groupBy("grove").applyInPandas(_event_lengths(top), "event bigint, log10 double")
    fetched = held.join(lengths, "event").select("part", "event", "log10")
    schema = "unit bigint, is_word boolean, uses bigint, trained bigint, score double"
    return checkpointed(units.groupBy("part").cogroup(fetched.groupBy("part")).applyInPandas(_unit_scores, schema))


SUMS = ["n_tokens", "n_bytes", "n_known", "base", "score"]


def _score(common):
    """One row with a text's sums over common units, and one for each other unit in it."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = common.value
        for batch in slices(batches):
            words, plain = split(batch["text"]), batch.select(["id", "digest", "learn"])
            total = lambda values, text=words.text: np.bincount(text, values, len(batch))
            lengths = pc.binary_length(words.distinct).to_numpy() + 1
            sums = [total(None).astype(float), total(lengths[words.word]), *np.zeros((3, len(batch)))]
            for units, at in (words.distinct, words.word), (names(words.openings), words.opening):
                unit = digests(units)
                place = np.searchsorted(known["unit"][:-1], unit)
                found = known["unit"][place] == unit
                for n, name in enumerate(SUMS[2:], 2):
                    sums[n] = sums[n] + total(np.where(found, known[name][place], 0)[at])
                rare = ~found[at]
                pairs, uses = np.unique(words.text[rare] * len(units) + at[rare], return_counts=True)
                yield _rows(plain.take(pa.array(pairs // len(units))), unit[pairs % len(units)], uses, np.zeros((5, len(pairs))))
            yield _rows(plain, None, np.zeros(len(batch), np.int64), sums)

    return score


def _rows(plain: pa.RecordBatch, unit: np.ndarray | None, uses: np.ndarray, sums) -> pa.RecordBatch:
    unit = pa.nulls(len(plain), pa.int64()) if unit is None else pa.array(unit)
    return pa.RecordBatch.from_arrays(
        [*plain.columns, unit, pa.array(uses), *map(pa.array, sums)], [*plain.schema.names, "unit", "uses", *SUMS]
    )


def text_scores(docs: DataFrame, learn: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """How likely each text of ``docs`` is, as learned from the rows where ``learn`` is true.

    Null counts as an empty text, which has an end only; a null ``learn`` as false.
    Rows that repeat a key and text give one row. Columns: ``key``, held_out,
    n_tokens, n_known (tokens that training has), train_tokens, base_score (log10
    of the text's probability by word frequencies alone), score (the same by the
    byte model), bits_per_byte.
    """
    kind = docs.schema[key].dataType.simpleString()
    plain = docs.select(F.col(key).alias("id"), F.col(text).alias("text"), F.coalesce(learn, F.lit(False)).alias("learn"))
    units = learn_units(plain.select("text", "learn"))
    known = F.col("is_word") & (F.col("trained") > 0)
    uses, train_tokens, train_words = units.agg(
        F.sum("uses"), F.sum(F.when(F.col("is_word"), F.col("trained"))), F.count_if(known)
    ).first()
    uses, train_tokens = uses or 0, train_tokens or 0
    base = F.log10((F.col("trained") + 0.1) / F.lit(train_tokens + 0.1 * (train_words + 1)))
    is_common = F.col("uses") * COMMON >= F.lit(uses)
    units = units.select(
        "unit", is_common.alias("common"), known.cast("double").alias("n_known"),
        F.when(F.col("is_word"), base).otherwise(0.0).alias("base"), "score",
    )
    common = units.where("common").toPandas().sort_values("unit")
    # One row more than is looked up, so that every search ends at a row.
    common = {name: np.append(common[name].to_numpy(), 0) for name in ("unit", *SUMS[2:])}
    common = docs.sparkSession.sparkContext.broadcast(common)

    plain = plain.withColumn("digest", F.xxhash64(F.coalesce("text", F.lit(""))))
    schema = f"id {kind}, digest bigint, learn boolean, unit bigint, uses bigint, " + ", ".join(f"{name} double" for name in SUMS)
    parts = plain.select("id", "digest", "learn", "text").mapInArrow(_score(common), schema)
    rare = units.where("not common").select(F.col("unit").alias("rare"), *(F.col(c).alias(f"rare_{c}") for c in SUMS[2:]))
    # Rows of sums have no unit: their texts' digests spread them over the join.
    meets = (F.coalesce("unit", "digest") == F.col("rare")) & F.col("unit").isNotNull()
    copies = F.count_if(F.col("unit").isNull())
    total = lambda name: F.sum(F.col(name) + F.col("uses") * F.coalesce(f"rare_{name}", F.lit(0.0))) / copies
    return (
        parts.join(rare, meets, "left")
        .groupBy("id", "digest")
        .agg(
            F.first("learn").alias("learn"),
            *((F.sum(name) / copies).alias(name) for name in SUMS[:2]),
            *(total(name).alias(name) for name in SUMS[2:]),
        )
        .select(
            F.col("id").alias(key),
            (~F.col("learn")).alias("held_out"),
            F.col("n_tokens").cast("bigint").alias("n_tokens"),
            F.col("n_known").cast("bigint").alias("n_known"),
            F.lit(train_tokens).cast("bigint").alias("train_tokens"),
            F.col("base").alias("base_score"),
            "score",
            (-F.col("score") * math.log2(10) / F.col("n_bytes")).alias("bits_per_byte"),
        )
    )
