"""Pack tokenised documents into as few fixed-length sequences as possible.

Pieces are dealt into partitions and packed there by best-fit decreasing.  A
lower bound from dual feasible functions certifies each partition's sequence
count.  Partitions above their bound give the documents of their sequences
that are not full to a common pool, which is dealt anew and packed again, as
long as that saves sequences.  At last, sequences of all partitions that are at
most half full are packed together in the same way.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.bpe import vocabulary_path, worker_bpe
from fleetlens.session import checkpoint_root

PIECES_PER_PARTITION = 100_000
PIECE_COLUMNS = "piece int, start bigint, length bigint, ids_crc32 bigint"
PIECE_NAMES = ["id", "piece", "start", "length", "ids_crc32"]
PIECE_TYPES = (pa.int32(), pa.int64(), pa.int64(), pa.int64())


def token_pieces(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1024,
                 end_id: int = 2, vocabulary: str | None = None) -> DataFrame:
    """The pieces to pack: one per document, or several of a longer one.

    A document is its ids followed by ``end_id``.  Longer ones are cut so that
    every piece but the first holds ``capacity`` ids.  A null text is empty.
    """
    path = vocabulary_path(vocabulary)
    end = end_id.to_bytes(4, "little")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = worker_bpe(path)
        for batch in batches:
            rows = []
            for row, ids in enumerate(bpe.encode_all(batch.column("text").to_pylist())):
                ids += end
                n = len(ids) // 4
                cuts = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                rows += [(row, k, a, b - a, zlib.crc32(ids[4 * a:4 * b])) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            row, *values = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(row)), *(pa.array(v, t) for v, t in zip(values, PIECE_TYPES))], PIECE_NAMES)

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(run, f"id {id_type}, {PIECE_COLUMNS}")


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """Lower bound on the bins that ``lengths`` need.

    For each threshold t up to half the capacity, the dual feasible function
    counts items over ``capacity - t`` as full, those under ``t`` as nothing
    and the rest as they are; the largest sum over all t is the bound.
    """
    count = np.bincount(lengths, minlength=capacity + 1)
    items, space = np.cumsum(count), np.cumsum(count * np.arange(capacity + 1))
    t = np.arange(capacity // 2 + 1)
    below = np.where(t > 0, space[t - 1], 0)
    full = (items[-1] - items[capacity - t]) * capacity
    return int(-(-(full + space[capacity - t] - below).max() // capacity))


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item; bins are numbered from 0.

    Open bins are stacked by the room they have left; the set bits of one
    integer tell which rooms occur, so the tightest fit is its lowest set bit
    from the item's length upwards.
    """
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    stacks: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, used = 0, 0
    order = np.argsort(-lengths, kind="stable")
    for i, length in zip(order.tolist(), lengths[order].tolist()):
        fits = rooms >> length
        if fits:
            room = length + (fits & -fits).bit_length() - 1
            b = stacks[room].pop()
            if not stacks[room]:
                rooms ^= 1 << room
        else:
            room, b, used = capacity, used, used + 1
        bins[i], offsets[i] = b, capacity - room
        if left := room - length:
            if not stacks[left]:
                rooms |= 1 << left
            stacks[left].append(b)
    return bins, offsets


def _pack_once(pieces: DataFrame, n_pieces: int, capacity: int, turn: int) -> DataFrame:
    """Deal the pieces into partitions of bounded size and pack each one.

    Adds ``fill`` of each piece's sequence and ``above``, whether its partition's
    count is above the lower bound.
    """
    partitions = max(1, -(-n_pieces // PIECES_PER_PARTITION))

    def pack(group: pa.Table) -> pa.Table:
        lengths = group["length"].to_numpy()
        bins, offsets = best_fit_decreasing(lengths, capacity)
        above = bool(bins.max() + 1 > fewest_bins(lengths, capacity))
        fill = np.bincount(bins, weights=lengths).astype(np.int64)
        sequence = (turn << 52) + (group["part"][0].as_py() << 28) + bins
        out = group.select(PIECE_NAMES)
        for name, values in (("sequence_id", sequence), ("offset", offsets), ("fill", fill[bins]),
                             ("above", np.full(len(bins), above))):
            out = out.append_column(name, pa.array(values))
        return out

    id_type = pieces.schema["id"].dataType.simpleString()
    return (pieces.select(*PIECE_NAMES, F.pmod(F.xxhash64("id", "piece", "start", "length", F.lit(turn)), F.lit(partitions))
                          .alias("part"))
            .groupBy("part").applyInArrow(
                pack, f"id {id_type}, {PIECE_COLUMNS}, sequence_id bigint, offset bigint, fill bigint, above boolean"))


def pack_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1024,
                   end_id: int = 2, vocabulary: str | None = None) -> DataFrame:
    """Place every document in sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``id_col``, ``piece``, ``start`` (ids of the
    document before it), ``length``, ``ids_crc32``, ``sequence_id`` and
    ``offset`` in that sequence.  A null text is packed as an empty one (its
    end id alone); repeated rows are packed each; an empty table gives an
    empty result; further columns are ignored.
    """
    checkpoint_root(docs.sparkSession)
    pieces = token_pieces(docs, id_col, text_col, capacity, end_id, vocabulary).checkpoint()
    packed, turn = _pack_once(pieces, pieces.count(), capacity, 0).checkpoint(), 0
    open_sequences = F.col("above") & (F.col("fill") < capacity)
    for pooled in (open_sequences, F.col("fill") <= capacity // 2):
        while True:
            turn += 1
            pool = packed.filter(pooled)
            before, parts, n = pool.agg(F.count_distinct("sequence_id"), F.count_distinct(F.shiftright("sequence_id", 28)),
                                        F.count(F.lit(1))).first()
            # One partition's sequences were packed together already.
            if parts < 2:
                break
            again = _pack_once(pool, n, capacity, turn).checkpoint()
            if again.select("sequence_id").distinct().count() >= before:
                break
            packed = packed.filter(~pooled).unionByName(again)
    return packed.drop("fill", "above").withColumnRenamed("id", id_col)
