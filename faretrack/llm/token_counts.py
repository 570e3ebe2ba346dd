"""Token counts of whole texts under a word-level byte-pair vocabulary.

Only the number of tokens is wanted, so no token identifiers are built: a word starts as
one symbol per byte, and each merge takes one symbol away. The merges of a word come from
a heap of adjacent pairs by rank, over a linked list of its symbols, so a word of a
million characters costs n log n steps, not n squared.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from faretrack.llm.tables import with_text_columns

# A task remembers the counts of words up to this length, and starts anew at this many.
REMEMBERED_LENGTH = 40
REMEMBERED_WORDS = 1_000_000


def byte_letters() -> list[str]:
    """The printable letter that byte-level vocabularies write for each byte value."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {byte: chr(byte) for byte in shown}
    hidden = [byte for byte in range(256) if byte not in letters]
    letters.update({byte: chr(256 + i) for i, byte in enumerate(hidden)})
    return [letters[byte] for byte in range(256)]


class TokenCounter(dict):
    """Counts tokens; as a dictionary, it maps each word seen so far to its count."""

    def __init__(self, tokenizer_path: str):
        super().__init__()
        with open(tokenizer_path, encoding="utf-8") as file:
            spec = json.load(file)
        self.word_end = spec["model"]["end_of_word_suffix"] or ""
        self.symbols: dict[str, int] = {}
        self.merges = {(self._symbol(left), self._symbol(right)): (rank, self._symbol(left + right))
                       for rank, (left, right) in enumerate(spec["model"]["merges"])}
        self.inner = [self._symbol(letter) for letter in byte_letters()]
        self.last = [self._symbol(letter + self.word_end) for letter in byte_letters()]
        split = next(step for step in spec["pre_tokenizer"]["pretokenizers"] if step["type"] == "Split")
        self.words = regex.compile(split["pattern"]["Regex"]).findall
        specials = [regex.escape(token["content"]) for token in spec["added_tokens"]]
        self.specials = regex.compile("|".join(specials)) if specials else None
        self.special_marks = [token["content"] for token in spec["added_tokens"]]

    def _symbol(self, name: str) -> int:
        return self.symbols.setdefault(name, len(self.symbols))

    def __missing__(self, word: str) -> int:
        count = self.count_word(word.encode("utf-8"))
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
            self[word] = count
        return count

    def count_word(self, word: bytes) -> int:
        """Symbols left after merging, always the leftmost pair of the lowest rank first."""
        symbols = [self.inner[byte] for byte in word]
        symbols[-1] = self.last[word[-1]]
        size = left = len(symbols)
        after = list(range(1, size + 1))
        before = list(range(-1, size - 1))
        merges = self.merges
        heap = [(*merges[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in merges]
        heapq.heapify(heap)
        while heap:
            _, merged, i, pair = heapq.heappop(heap)
            j = after[i]
            if j >= size or (symbols[i], symbols[j]) != pair:
                continue  # one of the two has been merged with another neighbour
            symbols[i], symbols[j] = merged, -1
            after[i] = k = after[j]
            after[j] = size
            left -= 1
            if k < size:
                before[k] = i
                pair = (merged, symbols[k])
                if pair in merges:
                    heapq.heappush(heap, (*merges[pair], i, pair))
            h = before[i]
            if h >= 0:
                pair = (symbols[h], merged)
                if pair in merges:
                    heapq.heappush(heap, (*merges[pair], h, pair))
        return left

    def count(self, text: str) -> int:
        """Tokens of a text; a special token written in it counts as one token."""
        if any(mark in text for mark in self.special_marks):
            parts = self.specials.split(text)
            return len(parts) - 1 + sum(map(self._count_plain, parts))
        return self._count_plain(text)

    def _count_plain(self, text: str) -> int:
        if not text.isascii():
            # The vocabulary lower-cases letter by letter, without a form for a final sigma.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        return sum(map(self.__getitem__, self.words(text.lower())))


@lru_cache(maxsize=2)
def _counter(path: str) -> TokenCounter:
    return TokenCounter(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, or else in the folder TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def count_tokens(docs: DataFrame, text_col: str = "text", limit: int = 2048,
                 vocabulary: str = "word_bpe_49k.json", folder: str | None = None) -> DataFrame:
    """``docs`` plus n_bytes, n_tokens and over_limit of each whole text.

    A null text counts as empty: no bytes, no tokens. Every row gets its own result, repeated
    rows too. The vocabulary file must lie at the same path on every executor.
    """
    def compute(texts: pa.Array) -> list:
        counter = _counter(tokenizer_file(vocabulary, folder))
        texts = texts.fill_null("")
        counts = [counter.count(text) for text in texts.to_pylist()]
        return [pc.binary_length(texts).cast(pa.int64()), counts, [count > limit for count in counts]]

    return with_text_columns(docs, text_col, "n_bytes long, n_tokens long, over_limit boolean", compute)
