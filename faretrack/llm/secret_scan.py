"""Find credentials in texts: by three fixed patterns, and by how random a string looks.

Two character models are trained from labelled strings, one on random strings and one on
ordinary words and identifiers. The difference of their log-likelihoods says which of the
two a long string is more like, so a key without a telling name beside it is found too.
"""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faretrack.llm.tables import text_or_empty, with_text_columns

# Patterns of known kinds of secrets: kind, pattern, the group that must be long enough, its least length.
PATTERNS = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                          re.IGNORECASE | re.ASCII), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
MASK = "[secret]"
KINDS = (*(kind for kind, *_ in PATTERNS), "random")

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-="
LONG_STRING = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# The models learn from at most this many documents, chosen by a hash of their ids, and from
# as many strings of either label.
SAMPLE_DOCUMENTS = 4000
SAMPLE_STRINGS = 20000
# So many random strings may go unnoticed.
MISSED_SHARE = 0.005

_CODES = np.full(128, 0, dtype=np.int64)
_CODES[[ord(c) for c in ALPHABET]] = np.arange(1, len(ALPHABET) + 1)
_SIZE = len(ALPHABET) + 1


class StringModel(NamedTuple):
    """Log-likelihood ratio of each character after the two before it, and the least mean that counts."""

    ratios: np.ndarray
    threshold: float

    def score(self, string: str) -> float:
        """Mean log-likelihood ratio per character: above zero, the string looks random."""
        return float(self.ratios[_trigrams(string)].mean())


def _trigrams(string: str) -> np.ndarray:
    codes = _CODES[np.frombuffer(b"  " + string.encode("ascii"), dtype=np.uint8)]
    return (codes[:-2] * _SIZE + codes[1:-1]) * _SIZE + codes[2:]


def random_strings(count: int, seed: int = 7) -> list[str]:
    """Strings labelled random: even draws from the alphabets that keys are written in."""
    draw = np.random.default_rng(seed)
    alphabets = [ALPHABET[:64], ALPHABET[:62], ALPHABET[26:62], ALPHABET[:26] + ALPHABET[52:62], "0123456789abcdef"]
    letters = [np.array(list(alphabet)) for alphabet in alphabets]
    return ["".join(draw.choice(letters[i % len(letters)], size=draw.integers(20, 65))) for i in range(count)]


def identifiers(words: list[str], count: int, seed: int = 11) -> list[str]:
    """Strings labelled ordinary: names such as people make of words and numbers, for files, versions or functions."""
    draw = np.random.default_rng(seed)
    words = [word.lower() for word in words if word.isalpha()] or ["name"]

    def number() -> str:
        kind = draw.integers(4)
        if kind == 0:
            return f"{draw.integers(1990, 2040)}-{draw.integers(1, 13):02}-{draw.integers(1, 29):02}"
        if kind == 1:
            return str(draw.integers(1990, 2040))
        return f"{'v' if kind == 2 else ''}{draw.integers(0, 10 ** int(draw.integers(1, 5)))}"

    made = []
    for _ in range(count):
        parts = [words[i] for i in draw.integers(len(words), size=draw.integers(2, 6))]
        style = draw.integers(4)
        if style == 3:  # words run together, each with a capital letter
            parts = [part.capitalize() for part in parts]
        for _ in range(draw.integers(1, 3)):
            at = draw.integers(len(parts))
            # A number is a part of its own, or hangs on a word.
            parts[at:at + 1] = [parts[at] + number()] if draw.integers(2) else [parts[at], number()]
        made.append(("-", "_", "/", "")[style].join(parts))
    return made


def train_string_model(secrets: list[str], ordinary: list[str]) -> StringModel:
    """Fit both models on four fifths of the strings, and set the threshold by the rest.

    It is as high as MISSED_SHARE allows, since ordinary strings may come in words that the
    model has never seen, and never below the score of an ordinary string.
    """
    logs = []
    for strings in ([s for i, s in enumerate(secrets) if i % 5], [s for i, s in enumerate(ordinary) if i % 5]):
        counts = np.zeros(_SIZE ** 3)
        for string in strings:
            np.add.at(counts, _trigrams(string), 1)
        counts = counts.reshape(_SIZE, _SIZE, _SIZE)
        singles = counts.sum(axis=(0, 1)) + 1
        pairs = counts.sum(axis=0) + 5 * singles / singles.sum()
        triples = counts + 5 * (pairs / pairs.sum(axis=1, keepdims=True))[None]
        logs.append(np.log(triples / triples.sum(axis=2, keepdims=True)))
    model = StringModel((logs[0] - logs[1]).reshape(-1), 0.0)
    highest = max((model.score(s) for s in ordinary[::5] if len(s) >= 20), default=0.0)
    random_scores = [model.score(s) for s in secrets[::5]]
    return model._replace(threshold=max(highest, float(np.quantile(random_scores, MISSED_SHARE)) if random_scores else 0.0))


def learn_string_model(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> StringModel:
    """Train on a bounded sample: values the patterns find and random strings, against words and names made of them."""
    total = docs.count()
    share = min(1.0, SAMPLE_DOCUMENTS / max(total, 1))
    sample = docs.where(F.pmod(F.xxhash64(id_col), F.lit(1_000_003)) < int(share * 1_000_003) + 1)
    words = sample.select(F.explode(F.regexp_extract_all(text_or_empty(text_col), F.lit(r"([A-Za-z0-9+/_=-]{8,})"), 1)).alias("word"))
    words = words.distinct().orderBy(F.xxhash64("word"), "word").limit(2 * SAMPLE_STRINGS)
    strings = [row.word for row in words.collect()]
    telling = re.compile(r"AKIA[A-Z0-9]{12,}|[0-9a-f]{32,}")
    secrets = [s for s in strings if telling.fullmatch(s)]
    ordinary = [s for s in strings if not re.search(r"\d", s)][:SAMPLE_STRINGS]
    return train_string_model(secrets + random_strings(SAMPLE_STRINGS), ordinary + identifiers(ordinary, SAMPLE_STRINGS))


def find_secrets(text: str, model: StringModel) -> list[tuple[int, int, str]]:
    """All secrets as (start, end, kind) in characters, by start; those of the patterns always stay."""
    found = []
    for kind, pattern, group, least in PATTERNS:
        for match in pattern.finditer(text):
            if match.end(group) - match.start(group) >= least:
                found.append((match.start(), match.end(), kind))
    known = sorted(found)
    for match in LONG_STRING.finditer(text):
        string = match.group()
        if any(a < match.end() and match.start() < b for a, b, _ in known):
            continue
        if re.search(r"\d", string) and re.search(r"[A-Za-z]", string) and model.score(string) > model.threshold:
            found.append((match.start(), match.end(), "random"))
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def scan_secrets(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id",
                 model: StringModel | None = None) -> DataFrame:
    """``docs`` plus secrets, an array of (kind, start, end) in characters, by start, end exclusive.

    Every whole text is searched. A null or empty text has none; repeated rows each get
    their own. Without a model, one is trained from a bounded sample of ``docs``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model or learn_string_model(docs, text_col, id_col))

    def compute(texts: pa.Array) -> list:
        trained = shared.value
        return [[[{"kind": kind, "start": start, "end": end} for start, end, kind in find_secrets(text or "", trained)]
                 for text in texts.to_pylist()]]

    return with_text_columns(docs, text_col, "secrets array<struct<kind:string,start:long,end:long>>", compute)


def mask_secrets(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", size_col: str = "n_chars") -> DataFrame:
    """``docs`` with every secret replaced by ``[secret]``; ``size_col``, if there, follows the new text.

    A null text stays null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn_string_model(docs, text_col, id_col))

    def masked(text: str | None) -> str | None:
        spans = find_secrets(text, shared.value) if text else []
        parts, at = [], 0
        for start, end, _ in spans:
            if start >= at:
                parts += [text[at:start], MASK]
            at = max(at, end)
        return "".join([*parts, text[at:]]) if spans else text

    clean = with_text_columns(docs, text_col, f"`{text_col}` string", lambda texts: [[masked(t) for t in texts.to_pylist()]])
    if size_col in docs.columns:
        changed = F.length(text_col).cast(docs.schema[size_col].dataType)
        clean = clean.withColumn(size_col, F.when(F.col(text_col).isNotNull(), changed).otherwise(F.col(size_col)))
    return clean.select(docs.columns)


def secret_digests(docs: DataFrame) -> DataFrame:
    """Counts per kind and the spans as text, with a digest of those the fixed patterns gave."""
    def joined(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    by_pattern = F.filter("secrets", lambda s: s["kind"] != "random")
    return scan_secrets(docs.select("doc_id", "text")).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(joined(by_pattern), 256).alias("base_sha256"),
        joined(F.col("secrets")).alias("spans"), count("random"))
