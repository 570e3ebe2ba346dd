"""Predict the language of texts from averaged embeddings of hashed subwords.

Every run of two to four bytes of a text, word ends included, hashes to a learned vector.
Their mean goes through a linear softmax. As that is linear, the vectors are multiplied out
after training, and a text costs one look-up per subword.

One class stands for "none of the learned languages". It is learned from texts whose letters
are dealt out anew among their words: the letters are the usual ones, their order is that of no
learned language. Scores are calibrated on texts held back from training. A text is rejected if
it is more likely than not to be in none of the languages.
"""

from __future__ import annotations

import pickle
import random
import zlib
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faretrack.llm.tables import text_or_empty, with_text_columns
from faretrack.llm.textarrays import text_slices

BUCKETS = 1 << 13
SUBWORDS = (2, 3, 4)
DIMENSIONS = 16
UNKNOWN = "und"
# The model learns from about this many texts of each language, chosen by a hash of their ids.
SAMPLE_TEXTS = 1500
# Every other sample text is cut to so many words, as short texts have to be told apart too.
SHORT_WORDS = 12
# Letters are dealt out anew within at most so many characters of a sample text.
SCRAMBLED_CHARACTERS = 2000

# Capital ASCII letters as small ones, and all that is no letter as a blank.
_FOLDED = np.array([b if b >= 128 or chr(b).islower() else b + 32 if chr(b).isupper() else 32 for b in range(256)],
                   dtype=np.uint32)


class LanguageModel(NamedTuple):
    languages: list[str]
    weights: np.ndarray  # a row per bucket: what a subword adds to each language, and to none
    bias: np.ndarray
    sharpness: float

    def scores(self, means: np.ndarray) -> np.ndarray:
        """The chance of each language; the last column is that of none."""
        return softmax((means + self.bias) * self.sharpness)


NOTHING_LEARNED = LanguageModel([], np.zeros((BUCKETS, 1)), np.zeros(1), 1.0)


def softmax(values: np.ndarray) -> np.ndarray:
    powers = np.exp(values - values.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def subword_buckets(data: np.ndarray, size: int) -> np.ndarray:
    """The bucket of each run of ``size`` bytes."""
    folded = _FOLDED[data]
    packed = folded[:len(folded) - size + 1].copy()
    for i in range(1, size):
        packed |= folded[i:len(folded) - size + 1 + i] << np.uint32(8 * i)
    return (packed * np.uint32(2654435761 + 2 * size)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def _per_text(data: np.ndarray, offsets: np.ndarray, add: Callable[[np.ndarray, np.ndarray, np.ndarray], None]) -> None:
    """Call ``add`` with the buckets of each subword size, and the texts' first and end positions in them."""
    for size in SUBWORDS:
        if len(data) >= size:
            ends = np.maximum(offsets[1:] - size + 1, offsets[:-1])
            add(subword_buckets(data, size), offsets[:-1], ends)


def mean_weights(data: np.ndarray, offsets: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The mean row of ``weights`` over the subwords of each text; zero without subwords."""
    sums = np.zeros((len(offsets) - 1, weights.shape[1]))
    counts = np.zeros(len(offsets) - 1)

    def add(buckets: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> None:
        for language in range(weights.shape[1]):
            running = np.zeros(len(buckets) + 1)
            np.cumsum(weights[:, language][buckets], out=running[1:])
            sums[:, language] += np.where(ends > starts, running[np.minimum(ends, len(buckets))]
                                          - running[np.minimum(starts, len(buckets))], 0)
        counts[:] += ends - starts

    _per_text(data, offsets, add)
    return sums / np.maximum(counts, 1)[:, None]


def _bags(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Buckets and their shares in each text."""
    for _, _, data, offsets in text_slices(texts, 1):
        found = [subword_buckets(data, size) for size in SUBWORDS if len(data) >= size]
        counts = np.bincount(np.concatenate(found), minlength=BUCKETS) if found else np.zeros(BUCKETS)
        used = np.flatnonzero(counts)
        yield used.astype(np.int32), (counts[used] / max(counts.sum(), 1)).astype(np.float32)


def training_texts(text: str, key: int) -> tuple[str, str]:
    """What a model learns from a text: the text or some words of it, and the same with mixed letters."""
    draw = random.Random(key)
    if key % 2:
        words = text.split()
        first = draw.randrange(max(1, len(words) - SHORT_WORDS))
        text = " ".join(words[first:first + SHORT_WORDS])
    first = draw.randrange(max(1, len(text) - SCRAMBLED_CHARACTERS))
    part = text[first:first + SCRAMBLED_CHARACTERS].lower()
    letters = [sign for sign in part if sign.isalpha()]
    draw.shuffle(letters)
    return text, "".join(letters.pop() if sign.isalpha() else sign for sign in part)


def train_language_model(bags: list[tuple], labels: list[str | None], epochs: int = 10, rate: float = 20.0,
                         seed: int = 3) -> LanguageModel:
    """Stochastic gradient descent on the embeddings and the softmax; every tenth text calibrates.

    A label of None stands for none of the languages.
    """
    languages = sorted({label for label in labels if label is not None})
    wanted = np.array([len(languages) if label is None else languages.index(label) for label in labels], dtype=np.int64)
    draw = np.random.default_rng(seed)
    order = draw.permutation(len(bags))
    held_back, learned = order[::10], order[np.arange(len(order)) % 10 > 0]
    if not len(learned):
        learned = order
    vectors = draw.normal(0, 0.1, (BUCKETS, DIMENSIONS)).astype(np.float32)
    output = draw.normal(0, 0.1, (DIMENSIONS, len(languages) + 1)).astype(np.float32)
    bias = np.zeros(len(languages) + 1, dtype=np.float32)
    shares = np.zeros((32, BUCKETS), dtype=np.float32)  # of the texts of one step
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        draw.shuffle(learned)
        for at in range(0, len(learned), len(shares)):
            rows = learned[at:at + len(shares)]
            shares[:] = 0
            for place, row in enumerate(rows):
                shares[place, bags[row][0]] = bags[row][1]
            batch = shares[:len(rows)]
            hidden = batch @ vectors
            error = softmax(hidden @ output + bias)
            error[np.arange(len(rows)), wanted[rows]] -= 1
            error /= len(rows)
            change = batch.T @ (error @ output.T)
            output -= 0.05 * step * (hidden.T @ error)
            vectors -= step * change
            bias -= 0.01 * step * error.sum(axis=0)
    model = LanguageModel(languages, vectors @ output, bias, 1.0)
    means = np.array([bags[row][1] @ model.weights[bags[row][0]] for row in held_back])
    return calibrated(model, means, wanted[held_back])


def calibrated(model: LanguageModel, means: np.ndarray, wanted: np.ndarray) -> LanguageModel:
    """Choose the sharpness that makes the scores of texts held back likely."""
    rows = np.arange(len(wanted))
    loss = {sharpness: -np.log(model._replace(sharpness=sharpness).scores(means)[rows, wanted] + 1e-9).mean()
            for sharpness in (0.25, 0.5, 1.0, 2.0, 4.0)}
    return model._replace(sharpness=min(loss, key=loss.get))


def learn_languages(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    id_col: str = "doc_id") -> LanguageModel:
    """Train on a sample of about SAMPLE_TEXTS texts for each language among the labels.

    One task fits the model to the sample, so only the model comes to the driver. Without any
    labelled text that has a letter, the model knows no language.
    """
    usable = labelled.where(F.col(lang_col).isNotNull() & has_letter(text_col)).select(
        F.col(lang_col).alias("lang"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    totals = labelled.where(F.col(lang_col).isNotNull()).groupBy(F.col(lang_col).alias("lang")).count()
    wanted = totals.select("lang", F.least(F.lit(1.0), SAMPLE_TEXTS / F.col("count")).alias("share"))
    sample = usable.join(F.broadcast(wanted), "lang").where(
        F.pmod(F.xxhash64("id"), F.lit(1_000_003)) <= F.col("share") * 1_000_003)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                key = zlib.crc32(text.encode("utf-8"))
                buckets, shares = zip(*_bags(pa.array(training_texts(text, key))))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang, None], pa.string()), pa.array([key, key]), pa.array(buckets, pa.list_(pa.int32())),
                     pa.array(shares, pa.list_(pa.float32()))], names=["lang", "key", "buckets", "shares"])

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            for lang, key, buckets, shares in zip(*batch.columns):
                found.append((lang.as_py(), key.as_py(), buckets.values.to_numpy().astype(np.int16),
                              shares.values.to_numpy().copy()))
        if found:
            found.sort(key=lambda row: (row[0] or "", row[1]))  # the same fit whatever the order of rows
            model = train_language_model([row[2:] for row in found], [row[0] for row in found])
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(tuple(model))])], names=["model"])

    rows = sample.select("lang", "text").mapInArrow(read, "lang string, key long, buckets array<int>, shares array<float>")
    fitted = rows.repartition(1).mapInArrow(fit, "model binary").first()
    return LanguageModel(*pickle.loads(bytes(fitted.model))) if fitted else NOTHING_LEARNED


def has_letter(text_col: str = "text") -> Column:
    return text_or_empty(text_col).rlike(r"\p{L}")


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """``docs`` plus lang_pred, score (0 to 1) and lang_accepted, from the whole text alone.

    A text that is null or has no letter gets the language ``und`` and the score 0, and is
    not accepted; nor is one that is more likely in none of the learned languages. With a
    model that knows no language, all texts are ``und``, and those with a letter are accepted.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list:
        known = shared.value
        if not known.languages:
            return [[UNKNOWN] * len(texts), [0.0] * len(texts), [True] * len(texts)]
        best, scores, accepted = [], [], []
        for _, _, data, offsets in text_slices(texts):
            chances = known.scores(mean_weights(data, offsets, known.weights))
            best += [known.languages[i] for i in chances[:, :-1].argmax(axis=1)]
            scores += chances[:, :-1].max(axis=1).tolist()
            accepted += (chances[:, -1] <= 0.5).tolist()
        return [best, scores, accepted]

    found = with_text_columns(docs, text_col, "lang_pred string, score double, lang_accepted boolean", compute)
    known = has_letter(text_col)
    return found.withColumns({
        "lang_pred": F.when(known, F.col("lang_pred")).otherwise(UNKNOWN),
        "score": F.when(known, F.col("score")).otherwise(0.0),
        "lang_accepted": F.col("lang_accepted") & known})


def held_out(id_col: str = "doc_id") -> Column:
    """A fifth of all ids, which no model learns from; so are rows without an id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 5 == 0, F.lit(True))


def predicted_languages(docs: DataFrame) -> DataFrame:
    """Learn from the labelled documents that are not held out, and predict all documents."""
    model = learn_languages(docs.where(~held_out()))
    found = identify_languages(docs.select("doc_id", "text"), model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "lang_accepted")
