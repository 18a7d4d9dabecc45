"""Personal data and secrets in whole texts: by fixed patterns, and by a tagger for what has no fixed form.

Mail and network addresses, card numbers and international phone numbers follow
patterns with checks. Secrets and other ways to write phone numbers are found by
a linear-chain conditional random field: each token has a shape (its kinds of
characters, its length, how often these kinds alternate), the shapes
around a token speak for or against each label, and so does the label before.
Viterbi decoding finds the best labels of all lines of a batch side by side.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.private_examples import labelled_examples
from blotter.llm.words import text_bytes
from blotter.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone", "secret")

# ---------------------------------------------------------------------------
# Fixed patterns. Each is tried only where a match can begin, so that a long run
# of letters or digits is read once and not once per character.

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str):
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of each match that passes its kind's check, by kind and start."""
    found = [("email", *span) for span in _emails(text)]
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) < 4 and int(p or 0) < 256 for p in parts):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            number = _digits(m[0])
            if 13 <= len(number) <= 19 and luhn(number):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return found


# ---------------------------------------------------------------------------
# Tokens and their shapes.

LABELS = ("", "phone", "secret")
_LOWER, _UPPER, _DIGIT, _OTHER = 1, 2, 4, 8
#: Groups of punctuation that are told apart; everything else is one more group.
_PUNCTUATION = ["\"'`", "=:", "-", "_", ".", "/\\", "([{<", ")]}>", "+#", ",;!?"]
_LENGTHS = np.array([2, 3, 4, 5, 8, 13, 20, 32])
_SWITCHES = np.array([1, 2, 5])
_PER_MASK = (len(_LENGTHS) + 1) * (len(_SWITCHES) + 1)
#: Shapes of words, then those of punctuation, then one for "outside the text".
SHAPES = 15 * _PER_MASK + len(_PUNCTUATION) + 2
OUTSIDE = SHAPES - 1
#: Shapes without the length, which few examples suffice to learn.
COARSE = np.concatenate([np.arange(15 * _PER_MASK) // _PER_MASK * (len(_SWITCHES) + 1) + np.arange(15 * _PER_MASK) % (len(_SWITCHES) + 1),
                         60 + np.arange(len(_PUNCTUATION) + 2)])
#: How far around a token shapes count.
REACH = 2
#: Longer lines are decoded in parts; shapes are still seen across the cut.
LINE_TOKENS = 256
#: Bytes of the texts whose tokens are held at a time, cut between texts or after white space.
_SLICE = 1 << 20


def _byte_classes() -> np.ndarray:
    """Per byte: 0 for white space and control characters, a bit for letters and digits, 16 or more for punctuation."""
    classes = np.full(256, 16 + len(_PUNCTUATION), np.uint8)
    classes[:33], classes[128:] = 0, _OTHER
    classes[65:91], classes[97:123], classes[48:58] = _UPPER, _LOWER, _DIGIT
    for i, group in enumerate(_PUNCTUATION):
        classes[[ord(c) for c in group]] = 16 + i
    return classes


_CLASSES = _byte_classes()


@dataclass(frozen=True)
class Tokens:
    """Start and end in the bytes, shape, and whether a space is before; ``text`` and ``line`` number what they are in."""

    start: np.ndarray
    end: np.ndarray
    shape: np.ndarray
    spaced: np.ndarray
    text: np.ndarray
    line: np.ndarray

    def around(self):
        """The shapes at each distance from -REACH to REACH; ``OUTSIDE`` beyond the text."""
        for by in range(-REACH, REACH + 1):
            place = np.arange(len(self.shape)) + by
            inside = (place >= 0) & (place < len(self.shape))
            place = np.where(inside, place, 0)
            yield np.where(inside & (self.text[place] == self.text), self.shape[place], OUTSIDE)


def tokens(data: np.ndarray, rows: np.ndarray) -> Tokens:
    """Runs of letters and digits, and single punctuation characters, of the texts between consecutive ``rows``."""
    classes = _CLASSES[data]
    word = (classes > 0) & (classes < 16)
    starts = classes > 0
    starts[1:] &= ~(word[1:] & word[:-1])
    text_starts = rows[:-1][(rows[:-1] < len(data))]
    starts[text_starts] = classes[text_starts] > 0
    start = np.flatnonzero(starts)
    if not len(start):
        return Tokens(*(np.empty(0, np.int64) for _ in range(6)))
    # Up to the next token there is only the rest of the word, then white space.
    lengths = np.add.reduceat(classes > 0, start, dtype=np.int64)
    mask = np.bitwise_or.reduceat(np.where(word, classes, 0), start)
    switched = np.zeros(len(data), bool)
    plain = word & (classes != _OTHER)
    switched[1:] = plain[1:] & plain[:-1] & (classes[1:] != classes[:-1])
    switched[start] = False
    switches = np.add.reduceat(switched, start, dtype=np.int64)
    of_word = ((mask.astype(np.int64) - 1) * _PER_MASK + np.searchsorted(_LENGTHS, lengths, "right") * (len(_SWITCHES) + 1)
               + np.searchsorted(_SWITCHES, switches, "right"))
    shape = np.where(word[start], of_word, 15 * _PER_MASK + classes[start].astype(np.int64) - 16)
    text = np.searchsorted(rows, start, "right") - 1
    line = np.searchsorted(np.flatnonzero(data == 10), start) + text
    spaced = np.where(start > 0, classes[start - 1] == 0, True)
    return Tokens(start, start + lengths, shape, spaced.astype(np.int64), text, line)


# ---------------------------------------------------------------------------
# The conditional random field.


def _sequences(line: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First token and length of each line, or part of a long one, longest first."""
    first = np.flatnonzero(np.diff(line, prepend=-1))
    sizes = np.diff(first, append=len(line))
    parts = -(-sizes // LINE_TOKENS)
    number = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    first, rest = np.repeat(first, parts) + number * LINE_TOKENS, np.repeat(sizes, parts) - number * LINE_TOKENS
    sizes = np.minimum(rest, LINE_TOKENS)
    order = np.argsort(-sizes, kind="stable")
    return first[order], sizes[order]


def _steps(sizes: np.ndarray) -> np.ndarray:
    """How many sequences are longer than 0, 1, 2, ... tokens."""
    return len(sizes) - np.searchsorted(sizes[::-1], np.arange(sizes[0] if len(sizes) else 0), "right")


@dataclass(frozen=True)
class Tagger:
    """Scores of labels by the shapes around a token, by the spaces before it and after it, and by the label before."""

    shapes: np.ndarray
    spaces: np.ndarray
    follows: np.ndarray

    def label_scores(self, t: Tokens) -> np.ndarray:
        scores = self.spaces[2 * t.spaced + np.append(t.spaced[1:], 1)[: len(t.spaced)]]
        for table, shape in zip(self.shapes, t.around()):
            scores = scores + table[shape]
        return scores

    def labels(self, t: Tokens) -> np.ndarray:
        """The best labels of each sequence, by Viterbi decoding of all sequences step by step."""
        out = np.zeros(len(t.shape), np.int8)
        if not len(out):
            return out
        scores = self.label_scores(t)
        first, sizes = _sequences(t.line)
        running, n_labels = _steps(sizes), len(LABELS)
        came_from = np.zeros((len(out), n_labels), np.int8)
        best = scores[first]
        for step, n in enumerate(running[1:], 1):
            ways = best[:n, :, None] + self.follows
            came_from[first[:n] + step] = ways.argmax(axis=1)
            best[:n] = ways.max(axis=1) + scores[first[:n] + step]
        label = best.argmax(axis=1)
        for step in range(len(running) - 1, -1, -1):
            n = running[step]
            at = first[:n] + step
            out[at] = label[:n]
            label[:n] = came_from[at, label[:n]]
        return out

    def spans(self, data: np.ndarray, rows: np.ndarray) -> list[tuple[int, str, int, int]]:
        """Number of the text, kind, start and end byte of each run of tokens with one label, within a line."""
        t = tokens(data, rows)
        label = self.labels(t)
        at = np.flatnonzero(label)
        if not len(at):
            return []
        new = (np.diff(at, prepend=-2) != 1) | (np.diff(label[at], prepend=0) != 0) | (np.diff(t.line[at], prepend=-1) != 0)
        head = np.flatnonzero(new)
        tail = np.append(head[1:], len(at)) - 1
        return [(int(t.text[a]), LABELS[label[a]], int(t.start[a]), int(t.end[b])) for a, b in zip(at[head], at[tail])]


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis=axis)) + top.squeeze(axis)


def _expected(scores: np.ndarray, follows: np.ndarray, first: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each label of each token, and the expected number of each pair of neighbouring labels."""
    running = _steps(sizes)
    forward, backward = np.empty_like(scores), np.zeros_like(scores)
    forward[first] = scores[first]
    for step, n in enumerate(running[1:], 1):
        at = first[:n] + step
        forward[at] = _log_sum(forward[at - 1][:, :, None] + follows, 1) + scores[at]
    for step in range(len(running) - 1, 0, -1):
        at = first[: running[step]] + step
        backward[at - 1] = _log_sum(follows + (scores[at] + backward[at])[:, None, :], 2)
    total = np.empty(len(scores))
    for step, n in enumerate(running):
        total[first[:n] + step] = _log_sum(forward[first[:n] + sizes[:n] - 1], 1)
    later = np.concatenate([np.empty(0, np.int64), *(first[:n] + step for step, n in enumerate(running[1:], 1))])
    pairs = np.exp(forward[later - 1][:, :, None] + follows + (scores[later] + backward[later])[:, None, :] - total[later][:, None, None])
    return np.exp(forward + backward - total[:, None]), pairs.sum(axis=0)


def fit_tagger(examples: DataFrame, most_examples: int = 20_000, steps: int = 200, penalty: float = 0.3) -> Tagger:
    """Fit the tagger on labelled texts (``text``, ``labels``) by gradient steps on the penalised likelihood.

    It is meant for a small table; of a large one, ``most_examples`` are taken by a hash of the text.
    """
    rows = examples.orderBy(F.xxhash64("text"), "text").limit(most_examples).collect()
    data, ends = text_bytes(pa.array([r["text"] for r in rows], pa.string()))
    t = tokens(data, ends)
    truth = np.zeros(len(t.shape), np.int64)
    for i, r in enumerate(rows):
        for kind, start, end in r["labels"] or []:
            a, b = (ends[i] + len(r["text"][:x].encode()) for x in (start, end))
            truth[np.searchsorted(t.start, a): np.searchsorted(t.start, b)] = LABELS.index(kind)
    first, sizes = _sequences(t.line)
    n_labels, around = len(LABELS), list(t.around())
    is_truth = np.eye(n_labels)[truth]
    inner = np.setdiff1d(np.arange(len(truth)), first)
    true_pairs = np.zeros((n_labels, n_labels))
    np.add.at(true_pairs, (truth[inner - 1], truth[inner]), 1)
    space = 2 * t.spaced + np.append(t.spaced[1:], 1)

    fine, coarse = np.zeros((2 * REACH + 1, SHAPES, n_labels)), np.zeros((2 * REACH + 1, COARSE.max() + 1, n_labels))
    values = [fine, coarse, np.zeros((4, n_labels)), np.zeros((n_labels, n_labels))]
    means, squares = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, steps + 1):
        tagger = Tagger(values[0] + values[1][:, COARSE], values[2], values[3])
        chance, pairs = _expected(tagger.label_scores(t), values[3], first, sizes)
        missing = is_truth - chance
        slopes = [np.zeros_like(v) for v in values]
        for i, shape in enumerate(around):
            np.add.at(slopes[0][i], shape, missing)
            np.add.at(slopes[1][i], COARSE, slopes[0][i])
        np.add.at(slopes[2], space, missing)
        slopes[3] += true_pairs - pairs
        rate = 0.1 * (1 - step / (steps + 1))
        for value, slope, mean, square in zip(values, slopes, means, squares):
            slope -= penalty * value
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope ** 2 - square)
            value += rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-6)
    return Tagger(values[0] + values[1][:, COARSE], values[2], values[3])


# ---------------------------------------------------------------------------
# Both together.


def _slices(data: np.ndarray, rows: np.ndarray):
    """Ranges of about a megabyte, cut between texts or, inside a long one, after a line break or white space."""
    at, stop = int(rows[0]), int(rows[-1])
    while at < stop:
        to = min(at + _SLICE, stop)
        if to < stop:
            row = int(rows[np.searchsorted(rows, to, "right") - 1])
            if row > at:
                to = row
            else:
                breaks = np.flatnonzero(data[at:to] == 10)
                blanks = breaks if len(breaks) else np.flatnonzero(data[at:to] == 32)
                if len(blanks):
                    to = at + int(blanks[-1]) + 1
                while to < stop and data[to] & 0xC0 == 0x80:
                    to += 1
        yield at, to
        at = to


def _in_characters(text: np.ndarray, places: list[int]) -> dict[int, int]:
    """Byte offsets in a text as code points."""
    unique = np.unique([0, *places])
    begins = (text & 0xC0) != 0x80
    counts = [int(np.count_nonzero(begins[a:b])) for a, b in zip(unique, unique[1:])]
    return dict(zip(unique.tolist(), accumulate(counts, initial=0)))


def tagged_spans(tagger: Tagger, texts: pa.Array) -> dict[int, list[tuple[str, int, int]]]:
    """Kind, start and end in code points of what the tagger finds, by the text's number."""
    data, rows = text_bytes(texts)
    found: dict[int, list[tuple[str, int, int]]] = {}
    for at, to in _slices(data, rows):
        low = int(np.searchsorted(rows, at, "right")) - 1
        high = int(np.searchsorted(rows, to, "left"))
        for text, kind, start, end in tagger.spans(data[at:to], np.clip(rows[low: high + 1] - at, 0, to - at)):
            found.setdefault(low + text, []).append((kind, start + at - int(rows[low + text]), end + at - int(rows[low + text])))
    for i, spans in found.items():
        chars = _in_characters(data[rows[i]: rows[i + 1]], [x for _, *ends in spans for x in ends])
        found[i] = [(kind, chars[start], chars[end]) for kind, start, end in spans]
    return found


def _apart(added: list[tuple[str, int, int]], base: list[tuple[str, int, int]]) -> list[tuple[str, int, int]]:
    """Spans of ``added`` that touch none in ``base``."""
    base = sorted((start, end) for _, start, end in base)
    furthest = list(accumulate((end for _, end in base), max, initial=0))
    return [x for x in added if furthest[bisect_left(base, (x[2],))] <= x[1]]


def private_spans(text: Column, tagger: Tagger) -> Column:
    """A struct of two arrays of kind, start and end (code points, end exclusive): ``base`` by pattern, ``added`` by tagger.

    Both are ordered by kind and start. The tagger's spans never overlap those
    by pattern. Null and empty texts have none. Texts are read whole, a long
    one in parts cut between lines or words, and equal texts give equal spans.
    """
    span = "array<struct<kind: string, start: long, end: long>>"
    order = {kind: i for i, kind in enumerate(KINDS)}

    @F.arrow_udf(f"base {span}, added {span}")
    def find(texts: pa.Array) -> pa.Array:
        tagged, out = tagged_spans(tagger, texts), []
        for i, value in enumerate(texts):
            base = pattern_spans(value.as_py() or "")
            added = sorted(_apart(tagged.get(i, []), base), key=lambda x: (order[x[0]], x[1]))
            out.append({name: [dict(zip(("kind", "start", "end"), x)) for x in spans] for name, spans in (("base", base), ("added", added))})
        item = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.array(out, pa.struct([("base", item), ("added", item)]))

    return find(text)


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))), ",")


def _number(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda x: x["kind"] == kind)).cast("long")


def private_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data and secrets of every document: numbers by kind, a digest of the pattern matches, and all spans."""
    tagger = fit_tagger(labelled_examples(spark))
    found = read_table(spark, data_dir, "documents").select("doc_id", private_spans(F.col("text"), tagger).alias("_found"))
    base, rank = F.col("_found.base"), F.array(*(F.lit(k) for k in KINDS))
    every = F.array_sort(F.transform(F.concat(base, F.col("_found.added")), lambda x: F.struct(
        F.array_position(rank, x["kind"]).alias("rank"), x["start"].alias("start"), x["end"].alias("end"), x["kind"].alias("kind"))))
    return found.select("doc_id", *(_number(base, kind).alias(f"n_{kind}") for kind in KINDS[:4]),
                        F.sha2(_joined(base), 256).alias("base_sha256"), _joined(every).alias("spans"))
