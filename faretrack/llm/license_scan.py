"""Find licence statements in texts: MinHash over overlapping windows, then exact containment.

Templates and texts are shingles of five words; shorter wording has an index of its own, with
shingles of its length. Windows of a text come in sizes that
double, each half over the next, so every statement lies whole within a window at most
four times its length. With bands of a single row, a statement and its window then share
one of the 64 bands with a chance of at least 1 - (3/4)^64, or 0.99999999. A template
that a band retrieves counts if the window has four fifths of its shingles.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from faretrack.llm.decontamination import IN_WORD, LOWER
from faretrack.llm.license_notices import ADDS_A_CLAUSE_TO, NOTICES
from faretrack.llm.tables import with_text_columns
from faretrack.llm.textarrays import Words, find_words, mix, text_slices, word_windows

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BANDS = 64

# Bands compare 32-bit hashes: a chance match costs one more exact comparison, no more.
_FACTORS = mix(np.arange(1, BANDS + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)


def band_hashes(shingles: np.ndarray) -> np.ndarray:
    """The hash of each shingle in each band, a row per band."""
    return shingles.astype(np.uint32)[None] * _FACTORS[:, None]


class LicenseIndex:
    """Templates by the size of their windows, with the least hash of each band."""

    def __init__(self, notices: list[tuple[str, str]], shingle_words: int = SHINGLE_WORDS):
        self.shingle_words = shingle_words
        self.names = [name for name, _ in notices]
        self.shingles = []
        self.by_size: dict[int, dict[tuple[int, int], list[int]]] = defaultdict(lambda: defaultdict(list))
        for template, (_, text) in enumerate(notices):
            _, _, data, offsets = next(text_slices(pa.array([text])))
            shingles = np.unique(word_windows(find_words(LOWER[data], offsets, IN_WORD), shingle_words).hashes)
            self.shingles.append(shingles)
            size = 1 << int(len(shingles) - 1).bit_length()
            for band, least in enumerate(band_hashes(shingles).min(axis=1).tolist()):
                self.by_size[size][band, least].append(template)
        self.by_size = {size: dict(found) for size, found in self.by_size.items()}
        # The leading bits of the templates' hashes rule out nearly all windows at once.
        self.likely = {size: np.zeros(BANDS << 12, dtype=bool) for size in self.by_size}
        for size, found in self.by_size.items():
            for band, least in found:
                self.likely[size][(band << 12) + (least >> 20)] = True

    def candidates(self, hashes: np.ndarray) -> set[tuple[int, int, int]]:
        """Templates that share a band with a window: (template, first and end shingle)."""
        found = set()
        least = band_hashes(hashes)
        rows = (np.arange(BANDS, dtype=np.int64) << 12)[:, None]
        size = 1
        while size <= max(self.by_size):
            if size in self.by_size:
                windows = least.copy()
                np.minimum(least[:, :-1], least[:, 1:], out=windows[:, :-1])
                likely = self.likely[size][(windows >> np.uint32(20)) + rows]
                for band, place in zip(*np.nonzero(likely)):
                    for template in self.by_size[size].get((int(band), int(windows[band, place])), ()):
                        found.add((template, int(place) * size, min((int(place) + 2) * size, len(hashes))))
            if least.shape[1] % 2:
                least = np.concatenate([least, least[:, -1:]], axis=1)
            least = np.minimum(least[:, ::2], least[:, 1::2])
            size *= 2
        return found


def license_indexes(notices: tuple[tuple[str, str], ...] = NOTICES) -> list[LicenseIndex]:
    """An index for each length of shingles that the notices need."""
    by_words = defaultdict(list)
    for name, text in notices:
        _, _, data, offsets = next(text_slices(pa.array([text])))
        by_words[min(SHINGLE_WORDS, len(find_words(LOWER[data], offsets, IN_WORD).starts))].append((name, text))
    return [LicenseIndex(found, words) for words, found in sorted(by_words.items())]


def _scan(texts: pa.Array, indexes: list[LicenseIndex]) -> list[list[dict]]:
    rows = []
    for _, _, data, offsets in text_slices(texts):
        words = find_words(LOWER[data], offsets, IN_WORD)
        found: dict[tuple[int, int], dict] = {}
        for index in indexes if len(words.hashes) else ():
            for owner, match in _matches(words, index):
                best = found.get((owner, match["first"]))
                if best is None or _weight(match) > _weight(best):
                    found[owner, match["first"]] = match
        by_text = defaultdict(list)
        for (owner, _), match in sorted(found.items()):
            match.pop("shingles")
            earlier = by_text[owner]
            if earlier and earlier[-1]["end"] >= match["end"]:
                continue  # a shorter statement within a longer one
            if earlier and ADDS_A_CLAUSE_TO.get(match["license"]) == earlier[-1]["license"]:
                earlier[-1].update(license=match["license"], end=match["end"],
                                   containment=min(match["containment"], earlier[-1]["containment"]))
                continue
            earlier.append(match)
        rows += [by_text.get(i, []) for i in range(len(offsets) - 1)]
    return rows


def _weight(match: dict) -> tuple[float, float]:
    return match["containment"] * match["shingles"], match["containment"]


def _matches(words: Words, index: LicenseIndex) -> Iterator[tuple[int, dict]]:
    """Statements of the index's templates: the text, and the words and share of the template found there."""
    shingles = word_windows(words, index.shingle_words)
    for template, first, end in sorted(index.candidates(shingles.hashes)):
        wanted = index.shingles[template]
        inside = first + np.flatnonzero(np.isin(shingles.hashes[first:end], wanted))
        for owner in np.unique(shingles.owner[inside]):
            own = inside[shingles.owner[inside] == owner]
            share = len(np.unique(shingles.hashes[own])) / len(wanted)
            if share >= CONTAINMENT:
                start, last = int(shingles.first[own[0]]), int(shingles.first[own[-1]])
                stop = min(last + index.shingle_words, int(words.bounds[owner + 1]))
                origin = int(words.bounds[owner])
                yield int(owner), {"license": index.names[template], "first": start - origin, "end": stop - origin,
                                   "containment": share, "shingles": len(wanted)}


def scan_licenses(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` plus license_matches: licence, first and end word, and share of the template found.

    Words are runs of letters and digits in lower case. Of statements at one place, the
    longest wording counts. A statement that all rights are reserved counts as one too. A null or empty text has no match; repeated rows each get theirs.
    """
    indexes = license_indexes()

    def compute(texts: pa.Array) -> list:
        return [_scan(texts, indexes)]

    return with_text_columns(
        docs, text_col, "license_matches array<struct<license:string,first:long,end:long,containment:double>>", compute)
