"""Near-duplicate vectors by random-hyperplane hashing.

Each table hashes a vector to the signs of its products with random
hyperplanes.  Vectors that share a hash in any table are compared by exact
cosine; links are counted in the first table that a pair shares.  Equal
vectors are compared once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.links import (cell_pairs, cells, connected_components, gathered, link_sums,
                                 whole_groups)
from fleetlens.session import checkpoint_root


def usable(vector: str):
    """Condition for a vector without null, infinite or NaN components."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _planes(tables: int, bits: int, width: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).standard_normal((width, tables * bits))


def _hashes(unit: np.ndarray, tables: int, bits: int, seed: int) -> np.ndarray:
    signs = unit @ _planes(tables, bits, unit.shape[1], seed) > 0
    return signs.reshape(len(unit), tables, bits) @ (1 << np.arange(bits))


def _units(vectors: pd.Series) -> np.ndarray:
    x = np.stack(vectors.to_numpy()).astype(np.float64)
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", threshold: float = 0.9,
                 tables: int = 48, bits: int = 16, seed: int = 7) -> DataFrame:
    """Group vectors whose cosine is ``threshold`` or more.

    Returns one row per input row: ``id_col``, ``n_links`` (other vectors
    linked directly), ``component_id`` (smallest id reachable by links) and
    ``kept`` (the row has that id).  Null, zero and non-finite vectors
    link with nothing, nor do vectors of different lengths.  Rows are told by
    their vectors, so a repeated or null id neither adds links nor loses any; a
    component without any id has a null one.  An empty table gives an empty
    result; further columns are ignored.

    A pair at the threshold of 0.9 is missed with a probability of 1.5 %, one
    at 0.95 with less than 0.01 %.
    """
    checkpoint_root(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"))
    compared = rows.filter(usable("v") & F.exists("v", lambda x: x != 0))
    distinct = (compared.groupBy("v").agg(F.min("id").alias("least_id"), F.count(F.lit(1)).alias("copies"))
                .withColumn("id", F.monotonically_increasing_id())).checkpoint()

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for width, part in batch.groupby(batch["v"].map(len)):
                h = _hashes(_units(part["v"]), tables, bits, seed)
                yield pd.DataFrame({"id": np.repeat(part["id"].to_numpy(), tables), "width": width,
                                    "slot": np.tile(np.arange(tables), len(part)), "hash": h.ravel()})

    keys = ["width", "slot", "hash"]

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, [*keys, "low", "high"]):
            for width, part in group.groupby("width"):
                unit, slot = _units(part["v"]), part["slot"].to_numpy()
                h = _hashes(unit, tables, bits, seed)
                near = [(slot[:0], slot[:0])]
                for i, j in cell_pairs(part, keys):
                    close = np.einsum("ij,ij->i", unit[i], unit[j]) >= threshold
                    i, j = i[close], j[close]
                    for t in range(slot.max()):
                        new = (t >= slot[i]) | (h[i, t] != h[j, t])
                        i, j = i[new], j[new]
                    near.append((i, j))
                i, j = map(np.concatenate, zip(*near))
                yield link_sums(part["id"].to_numpy(), part["copies"].to_numpy(), i, j)

    slots = distinct.select("id", "v").mapInPandas(hashed, "id bigint, width int, slot int, hash bigint")
    found = (gathered(cells(slots, keys, "id").join(distinct, "id"), [*keys, "low", "high"])
             .mapInPandas(compare, "id bigint, n bigint, root bigint")).checkpoint()
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")))
    groups = groups.withColumnRenamed("node", "id").join(distinct.select("id", "least_id"), "id")
    named = groups.groupBy("component").agg(F.min("least_id").alias("component_id"))
    per_class = (distinct.join(found.groupBy("id").agg(F.sum("n").alias("n")), "id", "left")
                 .join(groups.select("id", "component").join(named, "component"), "id", "left")
                 .select("v", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                         F.coalesce("component_id", "least_id").alias("component_id")))
    every = rows.join(per_class, "v", "left")
    component = F.coalesce("component_id", "id")
    return every.select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
                        component.alias("component_id"), component.eqNullSafe(F.col("id")).alias("kept"))
