"""Exact search for the largest inner products with a bit-sliced index.

A block of vectors is stored as bitmaps: one per component and binary digit,
with one bit per row.  A query adds the slices of its non-zero digits with
bitmap full adders, which gives the scores of all rows as slices again.  The
best rows are selected from the most significant slice downwards, and rows
that tie at the boundary are settled by their ids.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.near_vectors import usable
from fleetlens.session import checkpoint_root

BLOCK_ROWS = 16_384
QUERIES_AT_ONCE = 256


class SlicedBlock:
    """Bitmaps of the digits of integer vectors; row r is bit r of each."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        self.low = rows.min(axis=0)
        above = rows - self.low
        self.digits = max(1, int(above.max()).bit_length())
        words = -(-len(rows) // 64)
        packed = np.zeros((rows.shape[1], self.digits, words * 8), np.uint8)
        for k in range(self.digits):
            bits = np.packbits((above >> k & 1).astype(np.uint8), axis=0, bitorder="little")
            packed[:, k, :bits.shape[0]] = bits.T
        up = packed.view(np.uint64)
        self.slices = np.stack((up, ~up)).reshape(-1, words)
        self.valid = np.packbits(np.arange(words * 64) < len(rows), bitorder="little").view(np.uint64)

    def scores(self, query: np.ndarray) -> list[np.ndarray]:
        """Slices of the scores, up to a constant that all rows share.

        A negative factor adds the complement of a component, so all terms
        are positive.
        """
        width = len(query)
        columns: dict[int, list[np.ndarray]] = {}
        size, flat = np.abs(query), np.arange(width) * self.digits + (query < 0) * width * self.digits
        for m in range(int(size.max(initial=0)).bit_length()):
            used = flat[size >> m & 1 == 1]
            for k in range(self.digits if len(used) else 0):
                columns.setdefault(m + k, []).append(self.slices[used + k])
        out, place = [], 0
        while columns:
            planes = columns.pop(place, [])
            stack = np.concatenate(planes) if planes else np.zeros((0, len(self.valid)), np.uint64)
            carried = []
            while len(stack) > 1:
                n = max(1, len(stack) // 3)
                a, b = stack[:n], stack[n:2 * n]
                half = a ^ b
                if len(stack) == 2:
                    carried.append(a & b)
                    stack = half
                else:
                    c = stack[2 * n:3 * n]
                    carried.append((a & b) | (half & c))
                    stack = np.concatenate((half ^ c, stack[3 * n:]))
            out.append(stack[0] if len(stack) else np.zeros_like(self.valid))
            if carried:
                columns.setdefault(place + 1, []).extend(carried)
            place += 1
        return out

    def best(self, query: np.ndarray, k: int, without: int = -1) -> np.ndarray:
        """The ``k`` rows of highest score, ties to earlier rows."""
        sure, tied = np.zeros_like(self.valid), self.valid.copy()
        if without >= 0:
            tied[without // 64] &= ~(np.uint64(1) << np.uint64(without % 64))
        for plane in reversed(self.scores(query)):
            high = tied & plane
            if int(np.bitwise_count(sure | high).sum()) > k:
                tied = high
            else:
                sure, tied = sure | high, tied & ~plane
        rows = lambda bits: np.flatnonzero(np.unpackbits(bits.view(np.uint8), bitorder="little"))
        chosen = rows(sure)
        return np.concatenate((chosen, rows(tied)[:k - len(chosen)]))


def top_vectors(vectors: DataFrame, is_query, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5,
                scale: int = 256, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` best other rows for every row that meets ``is_query``.

    Components become ``floor(scale * x)``; the score is the integer inner
    product, and ties go to the smaller id.  Returns ``query_id``, ``rank``
    (from 1), ``id_col`` and ``score``.  Vectors that are null or hold null or
    non-finite components take no part; shorter vectors count as padded with
    zeros.  Rows with a null id take no part either.  Repeated ids are
    separate candidates, but a row never finds its own id.  Scores must fit 62
    bits.  Queries meet the rows in blocks of bounded size.
    """
    checkpoint_root(vectors.sparkSession)
    rows = (vectors.filter(usable(vector_col) & F.col(id_col).isNotNull())
            .select(F.col(id_col).alias("id"), is_query.alias("asks"),
                    F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale)).alias("v"))).checkpoint()
    n, n_queries = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    n_blocks, n_parts = max(1, -(-n // block_rows)), max(1, -(-n_queries // QUERIES_AT_ONCE))
    deal = lambda count: F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")
    spread = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    candidates = rows.select("id", "v", deal(n_blocks).alias("block"), spread(n_parts).alias("part"))
    queries = rows.filter("asks").select("id", "v", deal(n_parts).alias("part"), spread(n_blocks).alias("block"))
    kind = rows.schema["id"].dataType.simpleString()

    def search(asked: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked) and len(held):
            held = held.sort_values("id", ignore_index=True)
            width = max(1, held["v"].map(len).max(), asked["v"].map(len).max())
            pad = lambda frame: np.stack([np.pad(np.asarray(v, np.int64), (0, width - len(v))) for v in frame["v"]])
            block, ids = SlicedBlock(pad(held)), held["id"].to_numpy()
            repeated = len(np.unique(ids)) < len(ids)
            for query, v in zip(asked["id"], pad(asked)):
                own = np.flatnonzero(ids == query) if repeated else np.searchsorted(ids, [query])
                own = own[(own < len(ids))]
                own = own[ids[own] == query]
                found = block.best(v, k + max(0, len(own) - 1), own[0] if len(own) else -1)
                found = found[ids[found] != query]
                score = block.rows[found] @ v
                best = np.lexsort((ids[found], -score))[:k]
                out.append(pd.DataFrame({"query_id": query, "id": ids[found][best], "score": score[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "score": []})

    found = (queries.groupBy("block", "part").cogroup(candidates.groupBy("block", "part"))
             .applyInPandas(search, f"query_id {kind}, id {kind}, score bigint"))
    best = F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("down"), "id", "score"))), 1, k)
    return (found.groupBy("query_id").agg(best.alias("best"))
            .select("query_id", F.posexplode("best").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias(id_col), "hit.score"))
