"""Remove passages that occur more than once in a corpus, by recompression of its words.

Each text is parsed into symbols in rounds. A round gives runs of one symbol and pairs of
neighbours a name that depends on nothing but their parts, so a passage gets the same
symbols inside wherever it stands; only symbols at its two ends may differ. As names are
hashes, all tasks agree on them without an exchange.

Limits on what a round may merge bound how far from an end symbols can differ. So for
every window of ``size`` words, the symbol over its middle word is the same in all copies.
The name of that symbol with the words around it is the window's sign. Signs found once in
the corpus rule out most windows; the rest is verified by comparing the windows themselves, by
two hashes that have nothing in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faretrack.llm.tables import text_or_empty
from faretrack.llm.textarrays import Words, find_words, mix, range_hashes, text_slices, window_checks, word_windows

WINDOW_WORDS = 35


# Rounds of the parse: what is named, and the longest part or run, in words, that may take
# part. A round changes at most one symbol or run at either end of a passage, so the limits
# add up to how far from an end symbols can differ: less than half a window.
ROUNDS = (("runs", 2), ("pairs", 1), ("pairs", 1), ("pairs", 2), ("pairs", 3), ("pairs", 4), ("pairs", 4))


class Symbols(NamedTuple):
    """Symbols of the texts of a slice: name, length in words, and whether a text starts there."""

    names: np.ndarray
    lengths: np.ndarray
    new_text: np.ndarray


def name_runs(symbols: Symbols, limit: int) -> Symbols:
    """Make one symbol of each run of equal symbols that is no longer than the limit as a whole."""
    names, lengths, new_text = symbols
    change = new_text.copy()
    change[1:] |= names[1:] != names[:-1]
    runs = np.flatnonzero(change)
    counts = np.diff(np.append(runs, len(names)))
    merged = (counts > 1) & (counts * lengths[runs] <= limit)
    keep = np.repeat(~merged, counts)
    keep[runs] = True
    names, lengths = names.copy(), lengths.copy()
    names[runs[merged]] = mix(names[runs[merged]] + counts[merged].astype(np.uint64))
    lengths[runs[merged]] *= counts[merged]
    return Symbols(names[keep], lengths[keep], new_text[keep])


def name_pairs(symbols: Symbols, limit: int, turn: int) -> Symbols:
    """Make one symbol of each pair whose left part is in one half of all names and right part in the other."""
    names, lengths, new_text = symbols
    left_half = (mix(names + np.uint64(turn)) & np.uint64(1)).astype(bool)
    small = lengths <= limit
    second = np.zeros(len(names) + 1, dtype=bool)
    second[1:-1] = (left_half & small)[:-1] & (~left_half & small & ~new_text)[1:]
    firsts = np.flatnonzero(~second[:-1])
    paired = second[firsts + 1]
    left = firsts[paired]
    new_names, new_lengths = names[firsts], lengths[firsts]
    new_names[paired] = mix(names[left] * np.uint64(0x9E3779B97F4A7C15) + names[left + 1])
    new_lengths[paired] += lengths[left + 1]
    return Symbols(new_names, new_lengths, new_text[firsts])


def parse(words: Words) -> Symbols:
    """The symbols that the texts of a slice are made of after all rounds."""
    new_text = np.zeros(len(words.hashes) + 1, dtype=bool)
    new_text[words.bounds] = True
    symbols = Symbols(words.hashes, np.ones(len(words.hashes), dtype=np.int64), new_text[:-1])
    for turn, (kind, limit) in enumerate(ROUNDS):
        symbols = name_runs(symbols, limit) if kind == "runs" else name_pairs(symbols, limit, turn)
    return symbols


def signs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The sign of each symbol with enough words around it, and the symbol over each word.

    A sign spans what every window has whose middle word is in the symbol. Symbols too near
    to an end of their text are the middle of no window, and have the sign 0.
    """
    symbols = parse(words)
    first = np.cumsum(symbols.lengths) - symbols.lengths
    owners = words.owners()[first] if len(first) else first
    longest = 1
    for kind, limit in ROUNDS:
        longest = max(longest, limit if kind == "runs" else 2 * min(limit, longest))
    middle = size // 2
    start, end = first - (middle + 1 - longest), first + size - middle
    inside = (start >= words.bounds[:-1][owners]) & (end <= words.bounds[1:][owners])
    found = np.zeros(len(first), dtype=np.uint64)
    found[inside] = mix(range_hashes(words.hashes, start[inside], end[inside]) + symbols.names[inside])
    return found, np.repeat(np.arange(len(first)), symbols.lengths)


def _repeated(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Rows whose key another row has too. Rows pass one by one, so a frequent key needs no memory."""
    same = Window.partitionBy(*keys).orderBy("owner")
    return (rows.withColumn("before", F.lag(F.lit(True)).over(same)).withColumn("after", F.lead(F.lit(True)).over(same))
            .where("before or after").drop("before", "after"))


def _by_text(rows: DataFrame, key: Column) -> DataFrame:
    """The keys of each text as one array; it is no longer than the text."""
    return rows.groupBy("owner").agg(F.collect_set(key).alias("keys"))


def _known(values: np.ndarray, part: pa.Array) -> np.ndarray:
    keys = part.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
    return np.isin(values, keys)


def remove_repeated_passages(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                             size: int = WINDOW_WORDS) -> DataFrame:
    """Each text without the words of passages that stand anywhere else too.

    A word goes if it is in a window of ``size`` words that also starts elsewhere in the
    corpus, in the same text or another; windows are judged on the texts as given. Words
    are runs of anything but ASCII white space. Returned per row: the id, n_words,
    n_removed and kept_text, the remaining words joined by blanks. A null or empty text
    has no words, and a text shorter than a window loses none. A row that is repeated is
    a copy: both lose what fills a window. Rows without an id take part like all others.
    """
    if sum(limit for _, limit in ROUNDS) > (size - 1) // 2:
        raise ValueError("the rounds of the parse need windows of at least 35 words")
    text = text_or_empty(text_col)
    # Texts may share a name, as ids may be missing or repeated. Each then gets what was found
    # for the other too, which does no harm: all of it stands more than once in the corpus.
    name = F.coalesce(F.col(id_col).try_cast("long"), F.xxhash64(id_col, text))
    texts = docs.select(name.alias("owner"), text.alias("text"), F.col(id_col).alias("id"))

    def emit_signs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners = batch.column(0)
            for row, _, data, offsets in text_slices(batch.column(1)):
                words = find_words(data, offsets)
                found, over = signs(words, size)
                starts = np.searchsorted(over, np.arange(len(found)))
                used = np.flatnonzero(found)
                texts_of = words.owners()[starts[used]] + row
                yield pa.RecordBatch.from_arrays(
                    [owners.take(pa.array(texts_of)), pa.array(found[used].view(np.int64))], names=["owner", "sign"])

    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            owners, keys = batch.column(0), batch.column(3)
            for row, end, data, offsets in text_slices(batch.column(1)):
                words = find_words(data, offsets)
                found, over = signs(words, size)
                shared = _known(found, keys.slice(row, end - row))
                windows = word_windows(words, size, short=False)
                likely = shared[over[windows.first + size // 2]]
                checks = window_checks(data, words, windows.first[likely], size)
                yield pa.RecordBatch.from_arrays(
                    [owners.take(pa.array(windows.owner[likely] + row)),
                     pa.array(windows.hashes[likely].view(np.int64)), pa.array(checks.view(np.int64))],
                    names=["owner", "window", "check"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, keys = batch.column(2), batch.column(3)
            for row, end, data, offsets in text_slices(batch.column(1)):
                words = find_words(data, offsets)
                windows = word_windows(words, size, short=False)
                both = windows.hashes ^ window_checks(data, words, windows.first, size)
                first = windows.first[_known(both, keys.slice(row, end - row))]
                change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
                change[first] += 1
                change[first + size] -= 1
                kept = np.cumsum(change)[:-1] == 0
                counts = np.diff(words.bounds)
                removed = np.diff(np.concatenate([[0], np.cumsum(~kept)])[words.bounds])
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(row, end - row), pa.array(counts.astype(np.int64)), pa.array(removed.astype(np.int64)),
                     _joined(data, words, kept)], schema=to_arrow_schema(result))

    id_type = docs.schema[id_col].dataType.simpleString()
    result = StructType.fromDDL(f"id {id_type}, n_words long, n_removed long, kept_text string")
    found = texts.select("owner", "text").mapInArrow(emit_signs, "owner long, sign long")
    shared_signs = _by_text(_repeated(found, ["sign"]), F.col("sign"))
    windows = texts.join(shared_signs, "owner", "left").mapInArrow(emit_windows, "owner long, window long, check long")
    shared_windows = _by_text(_repeated(windows, ["window", "check"]), F.col("window").bitwiseXOR(F.col("check")))
    return texts.join(shared_windows, "owner", "left").mapInArrow(cut, result).withColumnRenamed("id", id_col)


def _joined(data: np.ndarray, words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by single blanks, as an Arrow column."""
    starts, ends = words.starts[kept], words.ends[kept]
    sizes = ends - starts + 1  # with the blank after the word
    ends_out = np.cumsum(sizes)
    total = int(ends_out[-1]) if len(sizes) else 0
    source = np.arange(total) + np.repeat(starts - (ends_out - sizes), sizes)
    padded = np.append(data, np.uint8(32))
    out = padded[np.minimum(source, len(data))]
    out[ends_out - 1] = 32
    before = np.concatenate([[0], np.cumsum(kept)])[words.bounds]  # kept words before each text
    edges = np.concatenate([[0], ends_out])[before]
    # Each text but those without words ends in a blank too many.
    filled = np.diff(edges) > 0
    drop = edges[1:][filled] - 1
    out = np.delete(out, drop)
    edges = edges - np.concatenate([[0], np.cumsum(filled)])
    return pa.LargeStringArray.from_buffers(
        len(edges) - 1, pa.py_buffer(edges.astype(np.int64).tobytes()), pa.py_buffer(out.tobytes())).cast(pa.string())
