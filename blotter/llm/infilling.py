"""Fill-in-middle examples: a text cut in three, with the middle moved to the end.

A model that reads texts in this order learns to fill a gap from both sides.
Texts are cut between lines. Special marks tell the parts apart, so the text can
be restored from the example alone.

All texts of an Arrow batch are rearranged at once, as bytes. Every part of a
text moves by one distance, so the differences of the distances at the cuts,
summed up along the batch, say for each byte where it goes. The inverse reads
each byte from there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from blotter.llm.words import text_bytes
from blotter.sources.tables import read_table

#: Marks before the prefix, the suffix and the middle.
MARKS = ("<P>", "<S>", "<M>")
#: Bytes for which positions are worked out at a time, however long a text is.
_BLOCK = 1 << 20


def _distances(starts: np.ndarray, distances: np.ndarray, stop: int):
    """Slices of ``range(starts[0], stop)`` and each position's distance, which changes only at ``starts``."""
    changes = np.diff(distances, prepend=0)
    at, carried = int(starts[0]) if len(starts) else stop, 0
    while at < stop:
        to = min(at + _BLOCK, stop)
        low, high = np.searchsorted(starts, [at, to])
        steps = np.zeros(to - at, np.int64)
        np.add.at(steps, starts[low:high] - at, changes[low:high])
        steps[0] += carried
        summed = np.cumsum(steps)
        carried = int(summed[-1])
        yield slice(at, to), summed
        at = to


def scatter(data: np.ndarray, starts: np.ndarray, targets: np.ndarray, stop: int, out: np.ndarray) -> None:
    """Copy the parts of ``data`` that begin at ``starts`` (ascending, to ``stop``) to ``targets`` in ``out``."""
    for part, by in _distances(starts, targets - starts, stop):
        out[np.arange(part.start, part.stop) + by] = data[part]


def gather(data: np.ndarray, starts: np.ndarray, sources: np.ndarray, out: np.ndarray) -> None:
    """Fill the parts of ``out`` that begin at ``starts`` (ascending) from ``sources`` in ``data``."""
    for part, by in _distances(starts, sources - starts, len(out)):
        out[part] = data[np.arange(part.start, part.stop) + by]


def _strings(data: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The strings in ``data`` between consecutive ``ends``."""
    return pa.LargeStringArray.from_buffers(len(ends) - 1, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(data))


def _rearranged(texts: pa.Array, draws: list[np.ndarray], marks: tuple[str, str, str], percent: int,
                suffix_first_percent: int) -> pa.StructArray:
    data, rows = text_bytes(texts)
    first, last = rows[:-1], rows[1:]
    breaks = np.flatnonzero(data[: rows[-1]] == 10) + 1
    breaks = breaks[breaks > rows[0]]
    # The lines of a text end at its breaks, and at its own end if that is not one.
    low, high = np.searchsorted(breaks, first, "right"), np.searchsorted(breaks, last, "right")
    open_end = (last > first) & ~np.isin(last, breaks)
    lines = high - low + open_end

    def cut_after(count: np.ndarray) -> np.ndarray:
        inside = np.minimum(low + count - 1, len(breaks) - 1).clip(0)
        found = breaks[inside] if len(breaks) else np.zeros(len(count), np.int64)
        return np.where(count == 0, first, np.where(count > high - low, last, found))

    a, b = draws[0] % (lines + 1), draws[1] % (lines + 1)
    prefix_end, middle_end = cut_after(np.minimum(a, b)), cut_after(np.maximum(a, b))

    plain = (last == first) | (draws[2] % 100 >= percent)
    filled = texts.fill_null("")
    for mark in marks:
        plain |= pc.match_substring(filled, mark).to_numpy(zero_copy_only=False)
    suffix_first = ~plain & (draws[3] % 100 < suffix_first_percent)

    p, s, m = (np.where(plain, 0, len(mark.encode())) for mark in marks)
    ends = np.concatenate([[0], np.cumsum(last - first + p + s + m)])
    start, of_prefix, of_middle, of_suffix = ends[:-1], prefix_end - first, middle_end - prefix_end, last - middle_end
    # Where the mark of each part stands; the part follows it.
    prefix_at = np.where(suffix_first, start + s + of_suffix, start)
    suffix_at = np.where(suffix_first, start, start + p + of_prefix)
    middle_at = start + p + s + of_prefix + of_suffix
    moved = np.stack([prefix_at + p, np.where(plain, start + of_prefix, middle_at + m),
                      np.where(plain, start + of_prefix + of_middle, suffix_at + s)], axis=1)
    out = np.empty(int(ends[-1]), np.uint8)
    scatter(data, np.stack([first, prefix_end, middle_end], axis=1).ravel(), moved.ravel(), int(rows[-1]), out)
    for mark, at in zip(marks, (prefix_at, suffix_at, middle_at)):
        for i, byte in enumerate(mark.encode()):
            out[at[~plain] + i] = byte

    parts = _strings(data, np.append(np.stack([first, prefix_end, middle_end], axis=1).ravel(), rows[-1]))
    chars = pc.utf8_length(parts).to_numpy().reshape(-1, 3)
    return pa.StructArray.from_arrays([
        pa.array(lines, pa.int64()), pa.array(np.where(plain, "plain", np.where(suffix_first, "spm", "psm"))),
        pa.array(chars[:, 0], pa.int64(), mask=plain), pa.array(chars[:, 1], pa.int64(), mask=plain),
        _strings(out, ends).cast(pa.string())], names=["n", "form", "prefix_chars", "middle_chars", "output"])


def _restored(outputs: pa.Array, forms: pa.Array, marks: tuple[str, str, str]) -> pa.Array:
    data, rows = text_bytes(outputs)
    first, last = rows[:-1], rows[1:]
    plain = pc.equal(forms, "plain").fill_null(True).to_numpy(zero_copy_only=False)
    suffix_first = pc.equal(forms, "spm").fill_null(False).to_numpy(zero_copy_only=False)
    filled = outputs.fill_null("")
    prefix_at, suffix_at, middle_at = (first + pc.find_substring(filled, mark).to_numpy() for mark in marks)
    p, s, m = (len(mark.encode()) for mark in marks)
    prefix = np.where(plain, first, prefix_at + p)
    of_prefix = np.where(plain, last - first, np.where(suffix_first, middle_at, suffix_at) - prefix)
    middle = np.where(plain, last, middle_at + m)
    suffix = np.where(plain, last, suffix_at + s)
    of_suffix = np.where(plain, 0, np.where(suffix_first, prefix_at, middle_at) - suffix)
    sizes = np.stack([of_prefix, last - middle, of_suffix], axis=1)
    ends = np.concatenate([[0], np.cumsum(sizes.ravel())])
    out = np.empty(int(ends[-1]), np.uint8)
    gather(data, ends[:-1], np.stack([prefix, middle, suffix], axis=1).ravel(), out)
    return _strings(out, ends[::3]).cast(pa.string())


def infilling_example(text: Column, doc_id: Column, seed: int = 7, percent: int = 100, suffix_first_percent: int = 50,
                      marks: tuple[str, str, str] = MARKS) -> Column:
    """A struct of ``n`` lines, ``form``, ``prefix_chars``, ``middle_chars`` and ``output`` for each text.

    The cuts are drawn from a hash of seed and id, so they are the same in
    every run; rows that repeat an id are cut by the same draw. ``percent`` of
    the texts are rearranged, ``suffix_first_percent`` of those with the suffix
    before the prefix (``spm`` instead of ``psm``). An empty text, and one that
    holds a mark, stays as it is (``plain``). A null text counts as empty and a
    null id as empty text. A text of one line has its gap before, around or
    after it; parts may be empty.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(doc_id.cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]

    @F.arrow_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def rearrange(texts: pa.Array, a: pa.Array, b: pa.Array, c: pa.Array, d: pa.Array) -> pa.Array:
        return _rearranged(texts, [x.to_numpy() for x in (a, b, c, d)], marks, percent, suffix_first_percent)

    return rearrange(text, *draws)


def restored_text(output: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The text that an example was made from; null outputs give an empty text."""

    @F.arrow_udf("string")
    def restore(outputs: pa.Array, forms: pa.Array) -> pa.Array:
        return _restored(outputs, forms, marks)

    return restore(output, form)


def infilled_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, part sizes and digest of every document's example, and the digest of the text restored from it."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    made = docs.select("doc_id", infilling_example(F.col("text"), F.col("doc_id")).alias("_made")).select("doc_id", "_made.*")
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored_text(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
