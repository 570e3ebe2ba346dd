"""Find benchmark passages in training documents with a suffix automaton of the benchmark.

The automaton holds every run of words that occurs in any test item. A document streams
through it word by word; at each word the automaton knows the longest run ending there
that some item has too. Runs of at least a window's length are marked, and a document
counts as contaminated once marked words make up a set share of it.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrack.llm.tables import with_text_columns, written
from faretrack.llm.textarrays import Words, find_words, range_hashes, text_slices

WINDOW_WORDS = 13
# A document is contaminated if at least one word in this many is marked.
COVERAGE_PARTS = 20
# Items are put into automatons of about this many characters, each small enough for one task.
# Documents go through the automatons of a larger benchmark one after the other.
AUTOMATON_CHARACTERS = 1_000_000

# Words are runs of ASCII letters and digits and of all characters outside ASCII.
IN_WORD = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], dtype=np.uint8)


def _item_words(text: str | None) -> list[bytes]:
    for _, _, data, offsets in text_slices(pa.array([text], pa.string()), 1):
        data = LOWER[data]
        words = find_words(data, offsets, IN_WORD)
        return [data[a:b].tobytes() for a, b in zip(words.starts, words.ends)]
    return []


class BenchmarkAutomaton:
    """Generalised suffix automaton of the items' words, with the items behind each window."""

    def __init__(self, items: Iterable[tuple[str, list[bytes]]], window: int = WINDOW_WORDS):
        self.window = window
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.word_ids: dict[bytes, int] = {}
        runs = [(item, [self.word_ids.setdefault(w, len(self.word_ids)) for w in words]) for item, words in items]
        for _, run in runs:
            state = 0
            for word in run:
                state = self._extend(state, word)
        self.shortest = min((min(len(run), window) for _, run in runs if run), default=window)
        self._name_windows(runs)
        spelled = b"".join(self.word_ids)
        ends = np.cumsum([len(w) for w in self.word_ids], dtype=np.int64)
        starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        data = np.frombuffer(spelled, dtype=np.uint8).astype(np.uint64) + np.uint64(1)
        self.known = np.sort(range_hashes(data, starts[:len(ends)], ends))

    @classmethod
    def restored(cls, parts: dict) -> BenchmarkAutomaton:
        """An automaton from the attributes of one built before."""
        automaton = cls.__new__(cls)
        vars(automaton).update(parts)
        return automaton

    def _extend(self, last: int, word: int) -> int:
        following = self.next[last].get(word)
        if following is not None:
            if self.length[following] == self.length[last] + 1:
                return following
            return self._split(last, word, following)
        state = self._state(self.length[last] + 1, {})
        while last >= 0 and word not in self.next[last]:
            self.next[last][word] = state
            last = self.link[last]
        if last >= 0:
            following = self.next[last][word]
            if self.length[following] != self.length[last] + 1:
                following = self._split(last, word, following)
            self.link[state] = following
        return state

    def _state(self, length: int, following: dict[int, int], link: int = 0) -> int:
        self.next.append(following)
        self.length.append(length)
        self.link.append(link)
        return len(self.length) - 1

    def _split(self, last: int, word: int, old: int) -> int:
        """Give the shorter runs of a state one of their own."""
        state = self._state(self.length[last] + 1, dict(self.next[old]), self.link[old])
        self.link[old] = state
        while last >= 0 and self.next[last].get(word) == old:
            self.next[last][word] = state
            last = self.link[last]
        return state

    def _holding(self, state: int, size: int) -> int:
        """The state of the last ``size`` words of a longer match."""
        while self.length[self.link[state]] >= size:
            state = self.link[state]
        return state

    def _name_windows(self, runs: list[tuple[str, list[int]]]) -> None:
        self.window_items: dict[int, set[str]] = defaultdict(set)
        self.whole_items: dict[int, dict[int, set[str]]] = defaultdict(lambda: defaultdict(set))
        for item, run in runs:
            for position, (state, size) in enumerate(self.matches(run), 1):
                if size >= self.window:
                    self.window_items[self._holding(state, self.window)].add(item)
                elif position == len(run):
                    self.whole_items[self._holding(state, size)][size].add(item)
        self.window_items = dict(self.window_items)
        self.whole_items = {state: dict(sizes) for state, sizes in self.whole_items.items()}

    def matches(self, run: Iterable[int]) -> Iterator[tuple[int, int]]:
        """For each word, the state and length of the longest run of an item that ends there."""
        state = size = 0
        for word in run:
            while state and word not in self.next[state]:
                state = self.link[state]
                size = self.length[state]
            if word in self.next[state]:
                state, size = self.next[state][word], size + 1
            yield state, size

    def marked(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Spans of words inside occurring windows, and the items of these windows."""
        spans, items = [], set()
        for end, (state, size) in enumerate(self.matches(self.word_ids.get(w, -1) for w in words), 1):
            found = 0
            if size >= self.window:
                found = self.window
                items |= self.window_items[self._holding(state, found)]
            if self.whole_items:
                while state > 0:
                    for whole, named in self.whole_items.get(state, {}).items():
                        if whole <= size:
                            found = max(found, whole)
                            items |= named
                    state = self.link[state]
            if found:
                start = end - found
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))
        return spans, items


def _known_runs(words: Words, known: np.ndarray, shortest: int) -> np.ndarray:
    """Runs (first word, end word) of words that the benchmark has, long enough to hold a window."""
    at = np.searchsorted(known, words.hashes)
    at[at == len(known)] = 0
    inside = known[at] == words.hashes if len(known) else np.zeros(len(at), dtype=bool)
    step = np.zeros(len(inside) + 1, dtype=bool)
    step[1:-1] = inside[1:] != inside[:-1]
    step[0] = step[-1] = True
    step[words.bounds] = True
    edges = np.flatnonzero(step)
    runs = np.stack([edges[:-1], edges[1:]], axis=1)
    return runs[inside[runs[:, 0]] & (runs[:, 1] - runs[:, 0] >= shortest)]


def _mark(texts: pa.Array, files: list[str]) -> list[list]:
    """Per text: number of words, marked spans of words, their bytes, and the items found.

    One automaton after the other is taken from ``files``.
    """
    counts, spans, places, items = [], [], [], []
    for _, _, data, offsets in text_slices(texts):
        data = LOWER[data]
        words = find_words(data, offsets, IN_WORD)
        found_spans: dict[int, list] = defaultdict(list)
        found_items: dict[int, set] = defaultdict(set)
        for automaton in (automaton for file in files for automaton in _automatons_in(file)):
            runs = _known_runs(words, automaton.known, automaton.shortest) if len(words.hashes) else []
            for first, end in runs:
                spelled = [data[a:b].tobytes() for a, b in zip(words.starts[first:end], words.ends[first:end])]
                marked, named = automaton.marked(spelled)
                if marked:
                    text = int(np.searchsorted(words.bounds, first, side="right")) - 1
                    found_spans[text] += [(int(first) + a, int(first) + b) for a, b in marked]
                    found_items[text] |= named
        for i in range(len(offsets) - 1):
            merged: list[list[int]] = []
            for a, b in sorted(found_spans.get(i, [])):
                if merged and a <= merged[-1][1]:
                    merged[-1][1] = max(b, merged[-1][1])
                else:
                    merged.append([a, b])
            origin = int(words.bounds[i])
            counts.append(int(words.bounds[i + 1]) - origin)
            spans.append([{"first": a - origin, "end": b - origin} for a, b in merged])
            places.append([(int(words.starts[a] - offsets[i]), int(words.ends[b - 1] - offsets[i])) for a, b in merged])
            items.append(sorted(found_items.get(i, ())))
    return [counts, spans, places, items]


def _without(text: str | None, places: list[tuple[int, int]]) -> str | None:
    if not places:
        return text
    data, kept, at = text.encode("utf-8"), [], 0
    for start, end in places:
        kept.append(data[at:start])
        at = end
    return b"".join([*kept, data[at:]]).decode("utf-8")


def build_automatons(benchmark: DataFrame, window: int = WINDOW_WORDS,
                     characters: int = AUTOMATON_CHARACTERS) -> list[str]:
    """Build automatons of all items in tasks, and give every executor their files; returns the files' names.

    The automatons go from the tasks to the shared checkpoint folder and from there to the
    executors' disks. The driver sees only the names.
    """
    items = benchmark.where("item_id is not null and text is not null").select(
        F.col("item_id").cast("string").alias("item"), "text")
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    grouped = items.withColumn("part", F.pmod(F.xxhash64("item", "text"), F.lit(size // characters + 1)))

    def build(rows: pa.Table) -> pa.Table:
        pairs = sorted(set(zip(rows["item"].to_pylist(), rows["text"].to_pylist())))
        automaton = BenchmarkAutomaton([(item, _item_words(text)) for item, text in pairs], window)
        return pa.table({"automaton": pa.array([pickle.dumps(vars(automaton))], pa.binary())})

    built = written(grouped.groupBy("part").applyInArrow(build, "automaton binary"), "automatons", maxRecordsPerFile=1)
    paths = sorted(built.inputFiles())
    for path in paths:
        benchmark.sparkSession.sparkContext.addFile(path)
    return [path.rsplit("/", 1)[1] for path in paths]


# A worker keeps the automatons it used last, so that a usual benchmark is read once.
@lru_cache(maxsize=2)
def _automatons_in(file: str) -> list[BenchmarkAutomaton]:
    column = pq.ParquetFile(SparkFiles.get(file)).read(["automaton"])["automaton"]
    return [BenchmarkAutomaton.restored(pickle.loads(value.as_buffer())) for chunk in column.chunks for value in chunk]


def mark_benchmark_text(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", window: int = WINDOW_WORDS,
                        coverage_parts: int = COVERAGE_PARTS, with_clean_text: bool = False,
                        automaton_characters: int = AUTOMATON_CHARACTERS) -> DataFrame:
    """``docs`` plus what of each text the benchmark has too.

    Added: n_words; marked_spans (first and end word of passages found); n_hit, the words in
    them; found_items (ids as text, sorted); contaminated; and with ``with_clean_text`` clean_text,
    the text without the passages. A window is ``window`` consecutive words of an item, or a shorter item as a
    whole. Null or wordless texts have no words and are clean. Items without an id or text
    take no part; repeated items count once. A document row gets its own result each time.
    """
    files = build_automatons(benchmark, window, automaton_characters)

    def compute(texts: pa.Array) -> list:
        counts, spans, places, items = _mark(texts, files)
        hits = [sum(s["end"] - s["first"] for s in found) for found in spans]
        judged = [0 < hit and hit * coverage_parts >= count for hit, count in zip(hits, counts)]
        marked = [counts, hits, spans, items, judged]
        if with_clean_text:
            marked.append([_without(text, cut) for text, cut in zip(texts.to_pylist(), places)])
        return marked

    return with_text_columns(
        docs, text_col, "n_words long, n_hit long, marked_spans array<struct<first:long,end:long>>, "
        "found_items array<string>, contaminated boolean" + ", clean_text string" * with_clean_text, compute)
