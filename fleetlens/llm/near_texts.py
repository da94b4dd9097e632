"""N-gram Jaccard join of a text table with itself.

Texts that share a band of MinHash values are candidates.  Their values are
compared step by step, and a pair is dropped as soon as the posterior
probability that its similarity reaches the threshold falls below a tolerance.
The groups that the remaining pairs span are verified exactly on the full
shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.links import (cell_pairs, cells, connected_components, gathered, link_sums,
                                 whole_groups)
from fleetlens.llm.words import blocks, gram_hashes, ranges_hash, split_words
from fleetlens.session import checkpoint_root

BANDS, ROWS = 25, 5
TOLERANCE = 1e-5
VERIFIED_TOGETHER = 256
SHINGLES_AT_ONCE = 4096


def needed_matches(compared: int, threshold: float, tolerance: float = TOLERANCE) -> int:
    """Fewest equal MinHash values with which a pair stays a candidate.

    With a uniform prior, the similarity given m of n equal values has a beta
    distribution, whose upper tail is a binomial sum.
    """
    n, tail = compared + 1, 0.0
    for m in range(compared + 1):
        tail += comb(n, m) * threshold**m * (1 - threshold) ** (n - m)
        if tail >= tolerance:
            return m
    return compared


def shingle_ranges(hashes: np.ndarray, first: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Shingles of all texts, and where those of each begin.

    A text of fewer than ``n`` words has one shingle of all its words.
    """
    count = np.diff(first)
    shingles = np.where(count >= n, count - n + 1, np.minimum(count, 1))
    start = np.concatenate(([0], np.cumsum(shingles)))
    at = np.arange(start[-1]) - np.repeat(start[:-1] - first[:-1], shingles)
    return ranges_hash(hashes, at, np.minimum(at + n, np.repeat(first[1:], shingles))), start


def _sketches(texts: list[str], n: int) -> tuple[np.ndarray, np.ndarray]:
    """Word count and MinHash values of each text."""
    words = split_words(texts)
    shingles, start = shingle_ranges(words.hashes, words.first, n)
    some = start[1:] > start[:-1]
    values = np.zeros((BANDS * ROWS, len(texts)), np.uint32)
    if len(shingles):
        h = (shingles >> np.uint64(32)).astype(np.uint32)
        random = np.random.default_rng(11)
        for row in values:
            a, b = random.integers(1, 2**32, 2, dtype=np.uint32)
            row[some] = np.minimum.reduceat((h ^ b) * (a | np.uint32(1)), start[:-1][some])
    return np.diff(words.first), values.T.copy()


def _shingle_sets(texts: list[str], n: int) -> list[np.ndarray]:
    words = split_words(texts)
    shingles, start = shingle_ranges(words.hashes, words.first, n)
    return [np.unique(shingles[a:b]) for a, b in zip(start, start[1:])]


def shared_counts(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles every two sets share, from blocks of an incidence matrix."""
    value, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), list(map(len, sets)))
    _, column, uses = np.unique(value, return_inverse=True, return_counts=True)
    number = np.cumsum(uses > 1) - 1
    kept = uses[column] > 1
    row, column = row[kept], number[column[kept]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float64)
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, SHINGLES_AT_ONCE):
        a, b = np.searchsorted(column, (low, low + SHINGLES_AT_ONCE))
        block = np.zeros((len(sets), SHINGLES_AT_ONCE), np.float32)
        block[row[a:b], column[a:b] - low] = 1
        shared += block @ block.T
    return shared


def similar_pairs(sets: list[np.ndarray], threshold: float) -> np.ndarray:
    """Upper triangle of the pairs whose Jaccard similarity reaches ``threshold``."""
    size = np.array(list(map(len, sets)), np.float64)
    if len(sets) == 2:
        shared = np.zeros((2, 2))
        shared[0, 1] = len(np.intersect1d(*sets, assume_unique=True))
    else:
        shared = shared_counts(sets)
    # Rounding must not decide a pair that lies on the threshold.
    return np.triu(shared + 1e-9 >= threshold * (size[:, None] + size - shared), 1)


def near_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
               threshold: float = 0.8, carried: Sequence[str] = ()) -> DataFrame:
    """Link texts whose sets of ``n``-word shingles have a Jaccard similarity of ``threshold`` or more.

    Returns one row per input row: ``id_col``, ``n_links`` (other rows linked
    directly, copies included), ``cluster_id`` (smallest id among the rows
    reachable by links) and ``kept`` (the row has that smallest id).  Equal
    texts are compared once.  Texts of fewer than ``n`` words have one shingle;
    null texts and those without words link with nothing.  Rows that repeat an
    id are rows of their own, a null id is smaller than none.  An empty table
    gives an empty result.  Of the other columns, those ``carried`` stay.

    A pair that lies on a threshold of 0.8 is missed by all bands with a
    probability of 0.005 %, one at 0.85 with 0.0002 %.
    """
    checkpoint_root(docs.sparkSession)
    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("node"), text.alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    classes = (texts.filter(F.regexp_like("text", F.lit(r"[^\x20\x09-\x0D]"))).groupBy("node")
               .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"))).checkpoint()

    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            every = batch["text"].tolist()
            for part in blocks(every):
                words, values = _sketches(every[part], n)
                at = np.arange(0, BANDS * ROWS, ROWS)
                bands = [ranges_hash(v.astype(np.uint64), at, at + ROWS).view(np.int64) for v in values]
                yield pd.DataFrame({"node": batch["node"].iloc[part].array, "bands": bands,
                                    "sketch": [v.tobytes() for v in values.astype(np.uint16)]})[words > 0]

    sketches = (texts.select("node", "text").mapInPandas(sketch, "node bigint, bands array<bigint>, sketch binary")
                .dropDuplicates(["node"])).checkpoint()
    steps = [(k, k + BANDS, needed_matches(k + BANDS, threshold)) for k in range(0, BANDS * ROWS, BANDS)]
    slot, pair = ["band", "value"], ["component"]

    def prune(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, [*slot, "low", "high"]):
            values = np.frombuffer(b"".join(group["sketch"]), np.uint16).reshape(len(group), -1)
            likely = [(np.zeros(0, np.int64),) * 2]
            for i, j in cell_pairs(group, slot):
                equal = np.zeros(len(i), np.int64)
                for a, b, needed in steps:
                    equal += (values[i, a:b] == values[j, a:b]).sum(axis=1)
                    stays = equal >= needed
                    i, j, equal = i[stays], j[stays], equal[stays]
                likely.append((i, j))
            i, j = map(np.concatenate, zip(*likely))
            yield link_sums(group["node"].to_numpy(), np.ones(len(group), np.int64), i, j)[["id", "root"]]

    def verify(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, [*pair, "low", "high"]):
            group = group.drop_duplicates([*pair, "low", "high", "node"], ignore_index=True)
            chunk, found = group["chunk"].to_numpy(), [(np.zeros(0, np.int64),) * 2]
            for cell in group.groupby([*pair, "low", "high"], sort=False).indices.values():
                near = similar_pairs(_shingle_sets(group["text"].iloc[cell].tolist(), n), threshold)
                if group["low"].iloc[cell[0]] != group["high"].iloc[cell[0]]:
                    near &= chunk[cell][:, None] != chunk[cell]
                i, j = np.nonzero(near)
                found.append((cell[i], cell[j]))
            i, j = map(np.concatenate, zip(*found))
            yield link_sums(group["node"].to_numpy(), group["copies"].to_numpy(), i, j)

    banded = sketches.select("node", F.posexplode("bands").alias(*slot))
    dealt = cells(banded, slot, "node").join(sketches.select("node", "sketch"), "node")
    likely = gathered(dealt, [*slot, "low", "high"]).mapInPandas(prune, "id bigint, root bigint")
    groups = connected_components(likely.select(F.col("id").alias("a"), F.col("root").alias("b")))

    compared = cells(groups, pair, "node", VERIFIED_TOGETHER).join(classes, "node").alias("c")
    with_text = (texts.alias("t").join(compared, (F.col("t.node") == F.col("c.node")) & F.col("t.id").eqNullSafe(F.col("c.id")))
                 .select("c.*", "t.text"))
    found = gathered(with_text, [*pair, "low", "high"]).mapInPandas(verify, "id bigint, n bigint, root bigint").checkpoint()
    linked = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    names = linked.join(classes, "node").groupBy("component").agg(F.min("id").alias("cluster_id"))
    per_class = (classes.join(found.groupBy(F.col("id").alias("node")).agg(F.sum("n").alias("n")), "node", "left")
                 .join(linked.join(names, "component"), "node", "left")
                 .select("node", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("cluster_id", "id").alias("cluster_id")))
    cluster = F.coalesce("cluster_id", "id")
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text).alias("node"), F.struct(*carried).alias("carried")
                       if carried else F.lit(None).alias("carried"))
    return rows.join(per_class, "node", "left").select(
        F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        cluster.alias("cluster_id"), cluster.eqNullSafe(F.col("id")).alias("kept"),
        *(F.col("carried")[c].alias(c) for c in carried))
