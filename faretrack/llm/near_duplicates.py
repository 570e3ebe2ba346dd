"""Near duplicates among documents: weighted-Jaccard sketches, banding, and an exact check.

A document is the multiset of its shingles of five words. BagMinHash sketches it: each
shingle and each unit of its count has a Poisson process of random points, every point
falls on one sketch position, and a position keeps its earliest point. Two documents agree
on a position with the probability of their weighted Jaccard similarity. Counts are cut
into levels that double, so a count of a thousand needs ten processes, and a process is
followed only while its points come before the latest one kept.

Documents that agree on a whole band of positions are candidates. Those that candidates
connect form a family. A task takes a family and searches it breadth first for links of the
wanted similarity, by exact overlaps of shingles. No pair of a family is written out, and a
family too large for a task is dealt out so that every two parts of it meet in one.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from faretrack.llm.tables import text_or_empty, with_text_columns, written
from faretrack.llm.textarrays import find_words, mix, range_hashes, text_slices, word_windows

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# A pair at the similarity wanted shares a band with a chance of 1 - (1 - 0.8^5)^24 = 0.99993.
BANDS, BAND_ROWS = 24, 5
# A family with more shingles than this is dealt out in parts, of which a task compares two.
PART_SHINGLES = 1_000_000

_FIRST = np.uint64(0x9E3779B97F4A7C15)
_STEP = np.uint64(0xD1342543DE82EF95)


def counted_shingles(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: hash, text and count, by text."""
    order = np.lexsort((hashes, owners))
    hashes, owners = hashes[order], owners[order]
    change = np.ones(len(hashes), dtype=bool)
    change[1:] = (hashes[1:] != hashes[:-1]) | (owners[1:] != owners[:-1])
    first = np.flatnonzero(change)
    return hashes[first], owners[first], np.diff(np.append(first, len(hashes)))


def bag_sketches(hashes: np.ndarray, owners: np.ndarray, counts: np.ndarray, texts: int, size: int) -> np.ndarray:
    """BagMinHash sketches, one row per text; texts without shingles keep infinity."""
    sketch = np.full((texts, size), np.inf)
    flat = sketch.reshape(-1)
    levels = np.where(counts > 1, np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int64) + 1, 1)
    source = np.repeat(np.arange(len(hashes)), levels)
    level = np.arange(len(source)) - np.repeat(np.cumsum(levels) - levels, levels)
    below = np.where(level > 0, 1 << np.maximum(level - 1, 0), 0)  # counts that earlier levels hold
    width = np.maximum(below, 1)  # counts 1, 2, 3-4, 5-8 and so on
    owner, reach = owners[source], counts[source] - below
    state = mix(hashes[source] + level.astype(np.uint64) * _FIRST)
    time = np.zeros(len(source))
    while len(state):
        state = state + _STEP
        drawn = mix(state.copy())
        time = time - np.log((drawn >> np.uint64(11)).astype(np.float64) * 2.0 ** -53 + 2.0 ** -54) / width
        place = mix(drawn + _FIRST)
        unit = (place >> np.uint64(32)).astype(np.int64) % width
        counted = unit < reach  # a point beyond the shingle's count belongs to larger counts only
        np.minimum.at(flat, owner[counted] * size + (place[counted] & np.uint64(0xFFFFFFFF)).astype(np.int64) % size,
                      time[counted])
        going = time < sketch.max(axis=1)[owner]
        state, time, width, owner, reach = state[going], time[going], width[going], owner[going], reach[going]
    return sketch


def _sketch_columns(texts: pa.Array) -> list:
    contents, bands, sizes = [], [], []
    for _, _, data, offsets in text_slices(texts):
        shingles = word_windows(find_words(data, offsets), SHINGLE_WORDS)
        rows = len(offsets) - 1
        hashes, owners, counts = counted_shingles(shingles.hashes, shingles.owner)
        sketch = bag_sketches(hashes, owners, counts, rows, BANDS * BAND_ROWS)
        filled = np.isfinite(sketch[:, 0])
        content = np.zeros((rows, 2), dtype=np.uint64)
        weight = counts.astype(np.uint64)
        for side, salt in enumerate((_FIRST, _STEP)):
            np.add.at(content[:, side], owners, mix(hashes ^ salt) * weight)
        values = sketch.reshape(-1).view(np.uint64)
        starts = np.arange(0, len(values), BAND_ROWS)
        keys = range_hashes(values, starts, starts + BAND_ROWS).reshape(rows, BANDS)
        keys = mix(keys + np.arange(BANDS, dtype=np.uint64) * _STEP)
        contents += [list(row) if full else None for row, full in zip(content.view(np.int64).tolist(), filled)]
        bands += [row if full else None for row, full in zip(keys.view(np.int64).tolist(), filled)]
        sizes += np.bincount(owners, weights=counts, minlength=rows).astype(np.int64).tolist()
    return [contents, bands, sizes]


class Family:
    """Documents of one family, with the texts of each shingle that several of them have."""

    def __init__(self, texts: pa.Array):
        bags, rows = [], 0
        for _, _, data, offsets in text_slices(texts):
            shingles = word_windows(find_words(data, offsets), SHINGLE_WORDS)
            hashes, owners, counts = counted_shingles(shingles.hashes, shingles.owner)
            bags.append((hashes, owners + rows, counts))
            rows += len(offsets) - 1
        hashes, self.owners, self.counts = (np.concatenate(column) for column in zip(*bags))
        self.sizes = np.bincount(self.owners, weights=self.counts, minlength=rows).astype(np.int64)
        _, self.names = np.unique(hashes, return_inverse=True)
        self.firsts = np.searchsorted(self.owners, np.arange(rows + 1))
        self._index(np.ones(rows, dtype=bool))

    def _index(self, wanted: np.ndarray) -> None:
        """List the wanted documents by shingle."""
        used = np.flatnonzero(wanted[self.owners])
        used = used[np.argsort(self.names[used], kind="stable")]
        self.listed_owners, self.listed_counts = self.owners[used], self.counts[used]
        self.places = np.searchsorted(self.names[used], np.arange(self.names.max(initial=-1) + 2))

    def partners(self, row: int) -> np.ndarray:
        """Listed documents that are alike enough to one document."""
        own = slice(self.firsts[row], self.firsts[row + 1])
        starts, ends = self.places[self.names[own]], self.places[self.names[own] + 1]
        sizes = ends - starts
        at = np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)
        shared = np.bincount(self.listed_owners[at], minlength=len(self.sizes),
                             weights=np.minimum(self.listed_counts[at], np.repeat(self.counts[own], sizes)))
        return np.flatnonzero((shared > 0) & (shared >= SIMILARITY * (self.sizes + self.sizes[row] - shared) - 1e-9))

    def groups(self) -> np.ndarray:
        """For each document, the first document of those that links connect it with."""
        group = np.full(len(self.sizes), -1)
        listed = len(group)
        for start in range(len(group)):
            if group[start] >= 0:
                continue
            group[start], waiting = start, [start]
            while waiting:
                near = self.partners(waiting.pop())
                near = near[group[near] < 0]
                group[near] = start
                waiting.extend(near.tolist())
                left = int((group < 0).sum())
                if left < 0.7 * listed:  # documents with a group need not be found again
                    self._index(group < 0)
                    listed = left
        return group


def family_links(sketches: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (member, leader) that connect all documents which similar pairs connect."""
    bucket = Window.partitionBy("bucket").orderBy("member")
    rows = sketches.select(F.explode("bands").alias("bucket"), F.col("owner").alias("member"))
    # A bucket is a star around its first member, so its rows pass one by one.
    first = F.first("member").over(bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    families = connected(rows.withColumn("leader", first).where("member <> leader").select("member", "leader"))
    sized = families.join(sketches.select(F.col("owner").alias("node"), "size"), "node")
    parts = sized.groupBy("root").agg(F.ceil(F.sum("size") / PART_SHINGLES).alias("parts"))
    # Each document goes to every pair of parts that has its own.
    own, other = F.pmod(F.xxhash64("node"), F.col("parts")), F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    dealt = (families.join(parts, "root").withColumn("own", own).select("*", other.alias("other"))
             .where("own <> other or parts = 1")
             .select(F.col("node").alias("owner"), "root", F.least("own", "other").alias("low"),
                     F.greatest("own", "other").alias("high")))

    def compare(family: pa.Table) -> pa.Table:
        owners = family["owner"].to_numpy()
        leaders = owners[Family(family["text"].combine_chunks()).groups()]
        linked = leaders != owners
        return pa.table({"member": owners[linked], "leader": leaders[linked]})

    return dealt.join(texts, "owner").groupBy("root", "low", "high").applyInArrow(compare, "member long, leader long")


def connected(links: DataFrame) -> DataFrame:
    """The smallest member (``root``) of the component of each linked ``node``."""
    # Many members share their leaders: joining these through a member's least one says the same in fewer links.
    least = F.min("leader").over(Window.partitionBy("member"))
    tied = links.withColumn("least", least).select(
        F.explode(F.array(F.struct("member", "least"), F.struct(F.col("leader").alias("member"), "least"))).alias("tie"))
    ties = tied.select("tie.*").where("member <> least").distinct()
    edges = written(ties.select(F.explode(F.array(
        F.struct(F.col("member").alias("node"), F.col("least").alias("other")),
        F.struct(F.col("least").alias("node"), F.col("member").alias("other")))).alias("edge")).select("edge.*"), "edges")
    roots = written(edges.groupBy("node").agg(F.least("node", F.min("other")).alias("root")), "roots")
    while True:
        near = edges.join(roots.select(F.col("node").alias("other"), "root"), "other").groupBy("node").agg(
            F.min("root").alias("near"))
        lower = roots.join(near, "node").select("node", F.least("root", "near").alias("next"), F.col("root").alias("was"))
        jumped = lower.join(roots.select(F.col("node").alias("next"), F.col("root").alias("beyond")), "next", "left").select(
            "node", F.least("next", "beyond").alias("root"), "was")
        step = written(jumped, "roots")
        roots = step.select("node", "root")
        if step.where("root <> was").isEmpty():
            return roots


def group_near_duplicates(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """One row per document id: the id, group_id (the smallest id of its group) and is_kept.

    Documents are in one group if links of a weighted Jaccard similarity of at least 0.8
    on shingles of five words connect them; a text of fewer words is one shingle. Exact
    copies count as alike and take part once. A null or wordless text is like no other. A
    repeated id gives one row, with the group of the smallest content. Rows without an id
    are left out.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("owner"), text_or_empty(text_col).alias("text"))
    sketches = written(with_text_columns(texts, "text", "content array<long>, bands array<long>, size long", _sketch_columns)
                       .drop("text"), "sketches")
    firsts = sketches.where("content is not null").groupBy("content").agg(
        F.min_by("bands", "owner").alias("bands"), F.min("owner").alias("owner"), F.first("size").alias("size"))
    firsts = written(firsts, "contents")
    roots = connected(family_links(firsts, texts))
    named = firsts.select("content", "owner").join(
        roots.withColumnRenamed("node", "owner"), "owner", "left").select(
        "content", F.coalesce("root", "owner").alias("group_id"))
    members = sketches.select("owner", "content").join(named, "content", "left").groupBy("owner").agg(
        F.coalesce(F.min("group_id"), F.col("owner")).alias("group_id"))
    return members.select(F.col("owner").alias(id_col), "group_id", (F.col("owner") == F.col("group_id")).alias("is_kept"))
