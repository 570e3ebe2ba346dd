"""Pack tokenized documents into training sequences of a fixed length.

A task tokenizes its documents and packs them there and then, block by block. Within a
block, best fit gives a first packing; then a local search empties the least filled
sequences one after the other. It moves a piece to where it fits, or exchanges one or two
pieces for a smaller one elsewhere. Each step raises the sum of squared fills, so the
search ends. Sequences that stay underfull are opened again for the next block of the task.

Those still underfull at the end of a task, or too many to be carried on, meet the ones of
all other tasks: rounds deal them into random groups, which are packed anew, until a round
saves no sequence. Only the lengths of their pieces take part in the rounds.
"""

from __future__ import annotations

import base64
import os
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from faretrack.llm.tables import written
from faretrack.llm.textarrays import text_slices
from faretrack.llm.token_counts import tokenizer_file

# Pieces that are packed together; a task holds this many at a time, whatever its input.
BLOCK_PIECES = 4096
# A sequence this full is closed; the rest of a block's sequences take part in the next.
CLOSED_FILL = 0.995

# Words of a byte-level vocabulary: contractions, then letters, digits or signs with the blank before them.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


class TextEncoder:
    """Token ids of texts: through the vocabulary's ranks, which is fast, or through the full
    tokenizer where a text spells out a special token."""

    def __init__(self, folder: str | None, name: str):
        import tiktoken
        from tokenizers import Tokenizer

        with open(tokenizer_file(name + ".tiktoken", folder), "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.plain = tiktoken.Encoding(name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.full = Tokenizer.from_file(tokenizer_file(name + ".json", folder))
        self.specials = [str(token.content) for token in self.full.get_added_tokens_decoder().values()]

    def encode(self, text: str) -> np.ndarray:
        if any(mark in text for mark in self.specials):
            return np.array(self.full.encode(text, add_special_tokens=False).ids, dtype="<u4")
        ids = array("I", self.plain.encode_ordinary(text))
        return np.frombuffer(ids, dtype=np.uint32).astype("<u4", copy=False)


@lru_cache(maxsize=2)
def _encoder(folder: str | None, name: str) -> TextEncoder:
    return TextEncoder(folder, name)


def best_fit(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each piece: largest first, each into the fullest bin that has room."""
    bins = np.empty(len(sizes), dtype=np.int64)
    rooms: list[tuple[int, int]] = []  # (free space, bin), sorted
    count = 0
    for i in np.argsort(-sizes, kind="stable"):
        size = int(sizes[i])
        at = bisect_left(rooms, (size, -1))
        if at < len(rooms):
            free, chosen = rooms.pop(at)
        else:
            free, chosen, count = capacity, count, count + 1
        bins[i] = chosen
        if free > size:
            insort(rooms, (free - size, chosen))
    return bins


def empty_bins(sizes: np.ndarray, bins: np.ndarray, capacity: int) -> np.ndarray:
    """Local search: try to empty each bin, least filled first, by moves and exchanges."""
    fills = np.bincount(bins, weights=sizes).astype(np.int64)
    taking_part = np.flatnonzero(fills[bins] < capacity)  # nothing can be added to a full bin
    used, own = np.unique(bins[taking_part], return_inverse=True)
    sizes, fills = sizes[taking_part], fills[used]
    stuck = np.zeros(len(fills), dtype=bool)
    while True:
        spare = int((capacity - fills[fills > 0]).sum())
        open_bins = np.flatnonzero((fills > 0) & (fills < capacity) & ~stuck)
        if not len(open_bins) or spare < capacity:
            break  # what is free in all bins together is less than one bin
        target = open_bins[np.argmin(fills[open_bins])]
        if _improve(target, sizes, own, fills, capacity):
            stuck[:] = False  # there may be room now for what was stuck
        else:
            stuck[target] = True
    bins = bins.copy()
    bins[taking_part] = used[own]
    return bins


def _improve(target: int, sizes: np.ndarray, bins: np.ndarray, fills: np.ndarray, capacity: int) -> bool:
    """One step that takes fill out of the target bin; False if there is none."""
    inside = np.flatnonzero(bins == target)
    free = capacity - fills
    free[target] = -1
    free[fills < fills[target]] = -1  # fill only moves to bins that are fuller
    for piece in inside[np.argsort(-sizes[inside])]:
        room = np.flatnonzero(free >= sizes[piece])
        if len(room):
            chosen = room[np.argmin(free[room])]
            _move([piece], chosen, sizes, bins, fills)
            return True
    free_here = free[bins]
    best = (0, None, None)
    for pieces in [*((p,) for p in inside), *combinations(inside, 2)]:
        size = int(sizes[list(pieces)].sum())
        gain = size - sizes
        gain[(gain > free_here) | (free_here < 0)] = 0
        other = int(np.argmax(gain))
        if gain[other] > best[0]:
            best = (int(gain[other]), pieces, other)
    if best[1] is None:
        return False
    _, pieces, other = best
    chosen = int(bins[other])
    _move([other], target, sizes, bins, fills)
    _move(list(pieces), chosen, sizes, bins, fills)
    return True


def _move(pieces: list[int], to: int, sizes: np.ndarray, bins: np.ndarray, fills: np.ndarray) -> None:
    for piece in pieces:
        fills[bins[piece]] -= sizes[piece]
        fills[to] += sizes[piece]
        bins[piece] = to


class _Packer:
    """Packs the pieces of one task; rows leave once their sequence is full, or as underfull."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.next_sequence = capacity, first_sequence
        self.rows: list[tuple] = []  # (doc_id, piece, start, length, crc32[, ids])

    def close(self, last: bool) -> list[tuple]:
        if not self.rows:
            return []
        sizes = np.array([row[3] for row in self.rows], dtype=np.int64)
        bins = empty_bins(sizes, best_fit(sizes, self.capacity), self.capacity)
        underfull = (np.bincount(bins, weights=sizes) < CLOSED_FILL * self.capacity)[bins]
        carried = not last and underfull.sum() <= BLOCK_PIECES // 2  # more would leave no room for new pieces
        done, kept, placed = [], [], {}
        for row, chosen, is_open in zip(self.rows, bins.tolist(), underfull.tolist()):
            if carried and is_open:
                kept.append(row)
                continue
            if chosen not in placed:
                placed[chosen] = [self.next_sequence, 0]
                self.next_sequence += 1
            sequence, offset = placed[chosen]
            placed[chosen][1] += row[3]
            done.append((*row[:5], sequence, offset, is_open, *row[5:]))
        self.rows = kept
        return done


def merge_sequences(pieces: DataFrame, capacity: int) -> DataFrame:
    """New places for the pieces (sequence_id, offset, length) of underfull sequences.

    Each round deals whole sequences into random groups of about BLOCK_PIECES pieces and packs
    each group anew where that takes fewer sequences. Full ones leave; the rounds end when one
    saves nothing, or when no packing could take fewer. Per piece: was_sequence and was_offset,
    and the sequence_id and offset it has now.
    """
    def repack(group: pa.Table) -> pa.Table:
        sizes = group["length"].to_numpy()
        names, bins = np.unique(group["sequence_id"].to_numpy(), return_inverse=True)
        used, packed = np.unique(empty_bins(sizes, best_fit(sizes, capacity), capacity), return_inverse=True)
        if len(used) < len(names):
            bins = packed
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        offsets = np.empty_like(before)
        offsets[order] = before - before[np.searchsorted(bins[order], bins[order])]
        underfull = np.bincount(bins, weights=sizes) < CLOSED_FILL * capacity
        return pa.table({"was_sequence": group["was_sequence"], "was_offset": group["was_offset"], "length": sizes,
                         "sequence_id": names[bins], "offset": offsets, "underfull": underfull[bins]})

    def totals(of: DataFrame) -> tuple[int, int, int]:
        """Pieces, sequences, and the least number of sequences that could hold them."""
        found = of.agg(F.count("*"), F.count_if(F.col("offset") == 0), F.coalesce(F.sum("length"), F.lit(0)),
                       F.count_if(F.col("length") * 2 > capacity)).first()
        return found[0], found[1], max(-(-found[2] // capacity), found[3])

    left = pieces.select(F.col("sequence_id").alias("was_sequence"), F.col("offset").alias("was_offset"), "length",
                         "sequence_id", "offset", F.lit(True).alias("underfull"))
    settled, turn = left.limit(0), 0
    count, sequences, least = totals(left)
    while sequences > least:
        groups = -(-count // BLOCK_PIECES)
        dealt = left.withColumn("group", F.pmod(F.xxhash64("sequence_id", F.lit(turn)), F.lit(groups)))
        packed = written(dealt.groupBy("group").applyInArrow(repack, left.schema), "sequences")
        saved = sequences - packed.where("offset = 0").count()
        settled, left, turn = settled.union(packed.where("not underfull")), packed.where("underfull"), turn + 1
        if not saved or groups == 1:
            break
        count, sequences, least = totals(left)
    return settled.union(left).drop("length", "underfull")


def pack_documents(docs: DataFrame, text_col: str = "text", id_col: str = "doc_id", capacity: int = 2048,
                   tokenizer: str = "byte_bpe_50k", end_token: int = 0, folder: str | None = None,
                   with_ids: bool = False) -> DataFrame:
    """Pieces of all documents with their place in sequences of at most ``capacity`` tokens.

    A document is the tokens of its text and ``end_token``. Only a longer one is cut, into
    pieces of ``capacity`` tokens, of which the first may be shorter. A null text counts as
    empty, so it is one piece with the end token alone; a null id is kept as it is, and
    repeated rows are packed each for itself. Per piece: the id, piece (from 0), start (tokens
    of the document before it), length, ids_crc32 (of the ids as little-endian 32-bit
    numbers), sequence_id, offset, and with ``with_ids`` the token_ids themselves.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = StructType.fromDDL(
        f"`{id_col}` {id_type}, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, "
        "underfull boolean"
        + (", token_ids array<int>" if with_ids else ""))
    arrow = to_arrow_schema(schema)

    def rows_out(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*rows)) or [()] * len(arrow)
        made = [pa.array(c, f.type) for c, f in zip(columns[:8], arrow)]
        if with_ids:
            ids = columns[8]
            ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            values = np.concatenate(ids).view(np.int32) if ids else np.empty(0, dtype=np.int32)
            made.append(pa.ListArray.from_arrays(ends, values, type=arrow.field(8).type))
        return pa.RecordBatch.from_arrays(made, schema=arrow)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(folder, tokenizer)
        packer = _Packer(capacity, TaskContext.get().partitionId() << 40)
        whole: list[tuple] = []  # pieces that fill a sequence alone
        for batch in batches:
            for start, end, _, _ in text_slices(batch.column(1), 1 << 22):
                part = batch.slice(start, end - start)
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                    ids = np.append(encoder.encode(text or ""), np.uint32(end_token)).astype("<u4", copy=False)
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    if len(ids) <= capacity:
                        cuts = [0, len(ids)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:])):
                        row = (doc_id, piece, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                        row += (ids[a:b].copy(),) if with_ids else ()  # a slice would hold the whole document
                        if b - a == capacity:
                            whole.append((*row[:5], packer.next_sequence, 0, False, *row[5:]))
                            packer.next_sequence += 1
                        else:
                            packer.rows.append(row)
                    if len(packer.rows) >= BLOCK_PIECES:
                        yield rows_out(packer.close(False))
                if whole:
                    yield rows_out(whole)
                    whole = []
        yield rows_out(packer.close(True))

    pieces = written(docs.select(id_col, text_col).mapInArrow(run, schema), "pieces")
    underfull = pieces.where("underfull")
    places = merge_sequences(underfull.select("sequence_id", "offset", "length"), capacity)
    moved = underfull.withColumnsRenamed({"sequence_id": "was_sequence", "offset": "was_offset"}).join(
        places, ["was_sequence", "was_offset"])
    return pieces.where("not underfull").unionByName(moved.select(pieces.columns)).drop("underfull")
