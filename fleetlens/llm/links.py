"""Links between rows of large groups, without collecting a group or emitting its pairs.

Rows that share a bucket are compared in cells: a bucket above a size limit is
cut into chunks, and every two chunks meet in one cell.  A cell reports sums
per row and a spanning forest of the links found, never the links themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.session import checkpoint_root

CHUNK_ROWS = 1024
FEW_ROWS = 32
PAIRS_AT_ONCE = 500_000


def cells(members: DataFrame, keys: list[str], id_col: str, chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """Deal the members of every bucket with two rows or more into cells.

    Adds ``low`` and ``high`` (the chunks that meet) and ``chunk`` (the row's
    own).  Rows of a cell with equal ``low`` and ``high`` are compared with
    each other, else across chunks.
    """
    sizes = members.groupBy(*keys).agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    return (members.join(sizes, keys)
            .withColumn("chunks", F.ceil(F.col("size") / chunk_rows).cast("int"))
            .withColumn("chunk", F.pmod(F.xxhash64(id_col), F.col("chunks")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
            .withColumns({"low": F.least("chunk", "other"), "high": F.greatest("chunk", "other")})
            .drop("size", "chunks", "other"))


def gathered(frame: DataFrame, keys: list[str]) -> DataFrame:
    """Rows with equal keys next to each other, as ``whole_groups`` needs them."""
    return frame.repartition(*keys).sortWithinPartitions(*keys)


def whole_groups(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[pd.DataFrame]:
    """Batches cut so that no run of equal keys is split."""
    parts: list[pd.DataFrame] = []
    for batch in batches:
        if not len(batch):
            continue
        own = batch[keys]
        last = own.iloc[-1]
        cut = int((own == last).all(axis=1).to_numpy()[::-1].argmin())
        cut = len(batch) - cut if cut else 0
        if parts and (cut or not (parts[-1][keys].iloc[-1] == last).all()):
            yield pd.concat([*parts, batch.iloc[:cut]], ignore_index=True)
            parts = []
        elif cut:
            yield batch.iloc[:cut].reset_index(drop=True)
        parts.append(batch.iloc[cut:])
    if parts:
        yield pd.concat(parts, ignore_index=True)


def cell_pairs(frame: pd.DataFrame, keys: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers of the pairs to compare in a frame of whole cells."""
    low, high, chunk = (frame[c].to_numpy() for c in ("low", "high", "chunk"))
    change = np.zeros(len(frame), bool)
    for key in (*keys, "low", "high"):
        values = frame[key].to_numpy()
        change[1:] |= values[1:] != values[:-1]
    first = np.concatenate(([0], np.flatnonzero(change)))
    size = np.diff(np.append(first, len(frame)))
    meets = lambda i, j: (low[i] == high[i]) | (chunk[i] != chunk[j])
    # Small cells: rows a fixed distance apart, over all cells at once.
    cell = np.repeat(np.arange(len(first)), size)
    few = np.repeat(size <= FEW_ROWS, size)
    for step in range(1, min(FEW_ROWS, size.max())):
        i = np.flatnonzero((cell[:-step] == cell[step:]) & few[step:])
        i = i[meets(i, i + step)]
        for k in range(0, len(i), PAIRS_AT_ONCE):
            yield i[k:k + PAIRS_AT_ONCE], i[k:k + PAIRS_AT_ONCE] + step
    for start, n in zip(first[size > FEW_ROWS], size[size > FEW_ROWS]):
        rows = max(1, PAIRS_AT_ONCE // n)
        for top in range(0, n, rows):
            i, j = np.triu_indices(min(rows, n - top), 1, n - top)
            i, j = i + start + top, j + start + top
            keep = meets(i, j)
            yield i[keep], j[keep]


def link_sums(ids: np.ndarray, weights: np.ndarray, left: np.ndarray, right: np.ndarray) -> pd.DataFrame:
    """Per linked id: the weight of its partners, and the root of its tree."""
    node, root = forest(ids[left], ids[right])
    ends, partners = np.concatenate((ids[left], ids[right])), np.concatenate((weights[right], weights[left]))
    n = np.zeros(len(node), np.int64)
    np.add.at(n, np.searchsorted(node, ends), partners)
    return pd.DataFrame({"id": node, "n": n, "root": root})


def forest(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked node and the smallest node that the links connect it with."""
    nodes, at = np.unique(np.concatenate((left, right)), return_inverse=True)
    a, b = at[:len(left)], at[len(left):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if np.array_equal(new, label):
            return nodes, nodes[label]
        label = new


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node of ``edges`` (columns ``a``, ``b``).

    Alternates the large-star and small-star steps: every node's neighbours
    are joined to the smallest node near it, until only stars remain.  Each
    step is a few joins and aggregates whose lineage ends in a checkpoint.
    Returns ``node`` and ``component``; loops and nulls are ignored.
    """
    checkpoint_root(edges.sparkSession)

    def star(pairs: DataFrame) -> DataFrame:
        lowest = pairs.groupBy("u").agg(F.min("v").alias("m"))
        return pairs.join(lowest, "u").withColumn("m", F.least("u", "m"))

    def state(frame: DataFrame):
        return frame.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()

    links = (edges.filter("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
             .distinct().checkpoint())
    before = state(links)
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = star(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u > v").distinct()
        small = star(large)
        links = (small.select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                                F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                 .select("e.*").filter("u > v").distinct().checkpoint())
        after = state(links)
        if after == before:
            break
        before = after
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
