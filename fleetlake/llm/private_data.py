"""Find personal data and credentials in texts.

Four patterns find what has a fixed form: e-mail addresses, IP addresses,
payment cards and international phone numbers. A linear-chain conditional random
field adds what only shape and context give away: national phone numbers and
access keys. It sees words as shapes (which classes of characters, how long, how
many digits) with those of their neighbours, and learns from a small labelled
table on Spark's driver.

Decoding is exact but touches few words. A word whose score for "nothing" leads
all others by more than any transitions could make up is certainly nothing, and
cuts the text. What lies between such words is decoded by the Viterbi algorithm,
for all texts of a batch together.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone", "national_phone", "access_key")
LABELS = ("", "national_phone", "access_key")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")

Span = tuple[int, int, str]


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _digits(found: str) -> str:
    return re.sub("[^0-9]", "", found)


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of what the four patterns find, in code points."""
    spans, free = [], 0
    for m in _DOMAIN.finditer(text):
        start = m.start()
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < m.start():
            spans.append((start, m.end(), "email"))
            free = m.end()
    spans += [(*m.span(), "ip") for m in _IP.finditer(text) if all(int(p[-4:]) < 256 and len(p.lstrip("0")) < 4 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() > 13 and 14 <= len(d := _digits(m[0])) <= 19 and _luhn(d):
            spans.append((*m.span(), "card"))
    if "+" in text:
        spans += [(*m.span(), "phone") for m in _PHONE.finditer(text) if 10 <= len(_digits(m[0])) <= 15]
    return _ordered(spans)


def _ordered(spans: list[Span]) -> list[Span]:
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def _joined(spans: list[Span]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


# Shapes. A word's classes of characters are one bit each; all others, such as stray marks, count for nothing.
_CLASSES = np.zeros(256, np.uint8)
for _bit, _chars in enumerate((b"", b"0123456789", b"-().+/", b"\"'`", b"=:", b"@_")):
    _CLASSES[list(_chars)] = 1 << _bit
_CLASSES[[*range(65, 91), *range(97, 123), *range(128, 256)]] = 1
_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
_DIGIT = (_CLASSES == 2).astype(np.uint8)
_LENGTHS, _COUNTS = np.array([2, 3, 5, 9, 17, 32]), np.array([1, 3, 4, 5, 9])
_OWN = 64 + 64 * 7 + 64 * 6
FEATURES = _OWN + 2 * 64


def word_shapes(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of each word, and the numbers of its five features."""
    data = np.frombuffer(raw, np.uint8)
    edges = np.flatnonzero(np.diff(np.concatenate(([True], _SPACE[data], [True]))))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return starts, ends, np.zeros((0, 5), np.int64)
    classes = np.bitwise_or.reduceat(_CLASSES[data], starts).astype(np.int64)
    digits = np.searchsorted(_COUNTS, np.add.reduceat(_DIGIT[data], starts, dtype=np.int64), "right")
    length = np.searchsorted(_LENGTHS, ends - starts, "right")
    around = np.concatenate(([0], classes, [0]))
    own = [classes, 64 + classes * 7 + length, 512 + classes * 6 + digits]
    return starts, ends, np.stack([*own, _OWN + around[:-2], _OWN + 64 + around[2:]], axis=1)


class ShapeField:
    """A linear-chain conditional random field; texts begin and end as if next to an unlabelled word."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray):
        self.weights, self.moves = weights, moves
        # The most that taking label k between i and j can gain over taking none.
        gains = moves[:, :, None] + moves[None, :, :] - (moves[:, :1, None] + moves[None, :1, :])
        self.lead = gains.max()

    @staticmethod
    def fit(texts: list[tuple[str, list[Span]]], rounds: int = 300, rate: float = 0.1) -> ShapeField:
        """Maximum likelihood with a quadratic penalty, by gradient steps (Adam) over all texts at once.

        Moves are held back more than words, which keeps ``lead`` small and so most words out of Viterbi decoding.
        """
        cases = [_case(text, spans) for text, spans in texts]
        n, t, k = len(cases), max(len(y) for _, y in cases), len(LABELS)
        shapes, truth, real = np.zeros((n, t, 5), np.int64), np.zeros((n, t), np.int64), np.zeros((n, t), bool)
        for i, (x, y) in enumerate(cases):
            shapes[i, : len(y)], truth[i, : len(y)], real[i, : len(y)] = x, y, True
        hot = np.eye(k)
        path = np.concatenate((np.zeros((n, 1), int), truth, np.zeros((n, 1), int)), axis=1)
        params = np.zeros((FEATURES + k, k))
        penalty = np.where(np.arange(len(params)) < FEATURES, 0.001, 0.1)[:, None] * n
        first, second = np.zeros_like(params), np.zeros_like(params)
        for step in range(1, rounds + 1):
            weights, moves = params[:FEATURES], params[FEATURES:]
            scores = np.where(real[:, :, None], weights[shapes].sum(2), np.where(hot[0] > 0, 0, -1e9))
            single, pairs = _marginals(scores, moves)
            slope = penalty * params
            np.add.at(slope, shapes[real], (single - hot[truth])[real][:, None, :])
            seen = np.zeros((k, k))
            np.add.at(seen, (path[:, :-1].ravel(), path[:, 1:].ravel()), 1)
            slope[FEATURES:] += pairs - seen
            first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
            params = params - rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        return ShapeField(params[:FEATURES], params[FEATURES:])

    def decode(self, texts: list[bytes]) -> list[list[tuple[int, int, int]]]:
        """Per text, (start byte, end byte, label) of each stretch of equally labelled words."""
        parts, found = [], [[] for _ in texts]
        for number, raw in enumerate(texts):
            starts, ends, shapes = word_shapes(raw)
            scores = self.weights[shapes].sum(1)
            open_words = np.flatnonzero(scores[:, 0] - scores[:, 1:].max(axis=1) <= self.lead)
            for part in np.split(open_words, np.flatnonzero(np.diff(open_words) > 1) + 1) if len(open_words) else []:
                parts.append((number, starts[part], ends[part], scores[part]))
        parts.sort(key=lambda p: len(p[1]))
        for at in range(0, len(parts), 256):
            group = parts[at : at + 256]
            for (number, starts, ends, _), labels in zip(group, self._viterbi([p[3] for p in group]), strict=True):
                cuts = np.flatnonzero(np.diff(labels)) + 1
                for a, b in zip([0, *cuts], [*cuts, len(labels)], strict=True):
                    if labels[a]:
                        found[number].append((int(starts[a]), int(ends[b - 1]), int(labels[a])))
        return found

    def _viterbi(self, parts: list[np.ndarray]) -> list[np.ndarray]:
        sizes = np.array([len(p) for p in parts])
        scores = np.zeros((len(parts), sizes.max(), len(LABELS)))
        scores[:, :, 1:] = -1e9  # after its end, a part stays at no label
        for i, part in enumerate(parts):
            scores[i, : len(part)] = part
        best, back = self.moves[0] + scores[:, 0], []
        for t in range(1, scores.shape[1]):
            ways = best[:, :, None] + self.moves
            back.append(ways.argmax(1))
            best = ways.max(1) + scores[:, t]
        labels = [(best + self.moves[:, 0]).argmax(1)]
        for step in reversed(back):
            labels.append(step[np.arange(len(parts)), labels[-1]])
        paths = np.stack(labels[::-1], axis=1)
        return [path[:size] for path, size in zip(paths, sizes, strict=True)]


def _marginals(scores: np.ndarray, moves: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label at each word, and the expected number of each move, by forward-backward."""
    n, t, k = scores.shape
    ahead, behind = np.zeros((n, t, k)), np.zeros((n, t, k))
    add = lambda x, axis: np.log(np.exp(x - (top := x.max(axis=axis, keepdims=True))).sum(axis=axis)) + top.squeeze(axis)
    ahead[:, 0] = moves[0] + scores[:, 0]
    for i in range(1, t):
        ahead[:, i] = add(ahead[:, i - 1, :, None] + moves, 1) + scores[:, i]
    behind[:, -1] = moves[:, 0]
    for i in range(t - 2, -1, -1):
        behind[:, i] = add(moves + (scores[:, i + 1] + behind[:, i + 1])[:, None, :], 2)
    total = add(ahead[:, -1] + moves[:, 0], 1)
    single = np.exp(ahead + behind - total[:, None, None])
    pairs = ahead[:, :-1, :, None] + moves + (scores[:, 1:] + behind[:, 1:])[:, :, None, :] - total[:, None, None, None]
    expected = np.exp(pairs).sum((0, 1))
    expected[0] += single[:, 0].sum(0)
    expected[:, 0] += single[:, -1].sum(0)
    return single, expected


def _case(text: str, spans: list[Span]) -> tuple[np.ndarray, np.ndarray]:
    raw = text.encode()
    starts, ends, shapes = word_shapes(raw)
    labels = np.zeros(len(starts), np.int64)
    for start, end, kind in spans:
        a, b = len(text[:start].encode()), len(text[:end].encode())
        labels[(starts < b) & (ends > a)] = LABELS.index(kind)
    return shapes, labels


#: Invented lines for training. Marks stand for made-up values: P a national phone number, K an access key, and,
#: without a label, N a number, D a date, V a version, C a code, I an address and W a word.
LINES = (
    "W call P W", "W W P", "phone P or W W", "tel. P", "W P , W W W", "Tel: P W W", "W W W P W W W", "fax P and P",
    "W token = K W W", "key = K", "W api_key: K W", "secret = K W W W", "W W K W", "password = K", "token = K",
    "W N W W", "W W D W", "version V W", "W V W N W", "W C W W", "N W W N", "W I W W", "licence V .", "W = W W", "W W W W W W",
    "total N - N W", "W ( W W ) W", "W ( N ) W", "D W N", "pages N - N", "W \" W W \" W", "W: W W", "N N N N", "W +N W", "C C W",
)


def labelled_lines(copies: int = 12, seed: int = 5) -> list[tuple[str, list[Span]]]:
    """The training table: each of ``LINES`` filled ``copies`` times with made-up values, and the spans to find."""
    rng = random.Random(seed)
    number = lambda n: "".join(rng.choice("0123456789") for _ in range(n))
    values = {
        "P": lambda: rng.choice(("({}) {}-{}", "{}-{}-{}", "({}) {} {}")).format(number(3), number(3), number(4)),
        "K": lambda: rng.choice(('"{}"', "{}", "'{}'")).format("".join(rng.choice("0123456789abcdef") for _ in range(rng.randint(32, 48)))),
        "N": lambda: number(rng.randint(1, 16)),
        "D": lambda: f"20{number(2)}-0{number(1)}-1{number(1)}",
        "V": lambda: f"{number(1)}.{number(1)}",
        "C": lambda: rng.choice("ABCD") + number(rng.randint(1, 6)),
        "I": lambda: ".".join(number(2) for _ in range(4)),
        "W": lambda: "".join(rng.choice("etaoinshrdlu") for _ in range(rng.randint(1, 12))),
    }
    table = []
    for line in LINES * copies:
        text, spans = "", []
        for mark in line.split():
            value = values.get(mark, lambda m=mark: m)()
            if mark in ("P", "K"):
                spans.append((len(text), len(text) + len(value), LABELS["PK".index(mark) + 1]))
            text += value + " "
        table.append((text, spans))
    return table


def _shape_spans(text: str, raw: bytes, found: list[tuple[int, int, int]], taken: list[Span]) -> list[Span]:
    """The field's findings in code points, without marks around them, where no pattern found anything."""
    spans = []
    for a, b, label in found:
        start = len(raw[:a].decode("utf-8", "surrogatepass"))
        words = text[start : start + len(raw[a:b].decode("utf-8", "surrogatepass"))]
        core = re.search(r"[(]?[A-Za-z0-9](?:.*[A-Za-z0-9])?", words, re.DOTALL)
        if core:
            span = (start + core.start(), start + core.end(), LABELS[label])
            if not any(span[0] < end and begin < span[1] for begin, end, _ in taken):
                spans.append(span)
    return spans


def _find(field: ShapeField):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            texts = [t or "" for t in rows["text"]]
            raws = [t.encode("utf-8", "surrogatepass") for t in texts]
            out = []
            for text, raw, shapes in zip(texts, raws, field.decode(raws), strict=True):
                base = pattern_spans(text)
                every = _ordered(base + _shape_spans(text, raw, shapes, base))
                counts = [sum(s[2] == kind for s in base) for kind in KINDS[:4]]
                out.append([*counts, hashlib.sha256(_joined(base).encode()).hexdigest(), _joined(every)])
            names = ["n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"]
            yield pd.concat([rows[["id"]], pd.DataFrame(out, columns=names, index=rows.index)], axis=1)

    return run


def private_data(docs: DataFrame, key: str = "doc_id", text: str = "text", examples=None) -> DataFrame:
    """One row per row of ``docs``: the personal data and credentials in its text.

    ``examples`` are (text, [(start, end, kind)]) to train on, by default
    ``labelled_lines()``. Null and empty texts hold nothing. Columns: ``key``,
    counts of what each pattern finds (n_email, n_ip, n_card, n_phone),
    base_sha256 (of those spans) and spans (those and the field's, as
    kind:start:end in code points, by start).
    """
    field = ShapeField.fit(examples or labelled_lines())
    kind = docs.schema[key].dataType.simpleString()
    schema = f"id {kind}, n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string"
    return docs.select(F.col(key).alias("id"), F.col(text).alias("text")).mapInPandas(_find(field), schema).withColumnRenamed("id", key)
