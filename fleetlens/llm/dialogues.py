"""Trie of the beginnings that conversations share, built by peeling.

Peeling starts at the longest conversations.  At each depth, conversations that
end there join the nodes that survived from below, equal ones merge, and what is
left loses its last turn and is grouped again, so every node is found with its
totals complete.  Beginnings with few turns below them are peeled to their root
in one task each; only the crowded top of the trie is peeled depth by depth over
the whole cluster, with totals added up before each shuffle.

Turns are known by digests, so no text travels.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.links import gathered, whole_groups
from fleetlens.llm.scratch import Scratch

# A beginning with more turns below it is split by its next turn.
TURNS_PER_TASK = 20_000
IDS_PER_RUN = 4096
WORD = r"[^\x20\x09-\x0D]+"
EMPTY = b"\0" * 16
SUMS = ("n_convs", "n_leaves", "saved_tokens")
NODE_COLUMNS = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
NODE = f"{', '.join(f'{c} bigint' for c in NODE_COLUMNS)}, key binary, path array<binary>, words array<bigint>"


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """The turns of each conversation in order: ``conv_id`` and ``turns`` (digest, words).

    Turns are ordered by ``turn``, null first; equal numbers by role and digest.
    Null roles and texts are empty.  Rows without ``conv_id`` belong to no
    conversation and are left out; repeated rows count each.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat_ws(":", F.length(role), role, text)))
    turn = F.struct("turn", role.alias("role"), digest.alias("digest"),
                    F.regexp_count(text, F.lit(WORD)).cast("bigint").alias("words"))
    return (conversations.filter("conv_id is not null").groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(turn)).alias("t"))
            .select("conv_id", F.transform("t", lambda x: F.struct(x["digest"], x["words"])).alias("turns")))


def with_shared_openings(own: DataFrame, block: int = 20, most: int = 3) -> DataFrame:
    """Let conversations begin like the first of their block of ids.

    The first h turns of conversation c come from c - c % ``block``, as far as it
    has them; c's own turns follow after its first h.  h is the CRC-32 of c in
    decimal, modulo ``most + 1``.
    """
    openings = own.select(F.col("conv_id").alias("_from"), F.slice("turns", 1, most).alias("_opening"))
    h = F.pmod(F.crc32(F.col("conv_id").cast("string").cast("binary")), F.lit(most + 1)).cast("int")
    none = F.slice("turns", 1, 0)
    return (own.withColumns({"_from": F.col("conv_id") - F.col("conv_id") % block, "_h": h})
            .join(openings, "_from", "left")
            .select("conv_id", F.concat(F.slice(F.coalesce("_opening", none), F.lit(1), F.col("_h")),
                                        F.slice("turns", F.col("_h") + 1, F.greatest(F.size("turns"), F.lit(1)))).alias("turns")))


def _paths(sequences: DataFrame) -> DataFrame:
    """Each conversation with ``path``, the digests of its beginnings from the empty one on."""
    def chain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            paths = []
            for turns in batch["turns"]:
                path = [EMPTY]
                for turn in turns:
                    path.append(hashlib.blake2b(path[-1] + turn, digest_size=16).digest())
                paths.append(path)
            yield pd.DataFrame({"conv_id": batch["conv_id"], "path": paths, "words": batch["words"]})

    digests = sequences.select("conv_id", F.col("turns.digest").alias("turns"), F.col("turns.words").alias("words"))
    return digests.mapInPandas(chain, "conv_id bigint, path array<binary>, words array<bigint>")


def _node(like: dict) -> dict:
    return {"conv_id": like["conv_id"], "path": like["path"], "words": like["words"], "parent_conv_id": None,
            "n_convs": 0, "n_children": 0, "n_leaves": 0, "saved_tokens": 0, "children": []}


def peel(ended: list[dict], top: int) -> list[dict]:
    """All nodes of at least ``top`` turns, given the distinct sequences below one node of ``top`` turns.

    A sequence has ``conv_id``, ``path``, ``words`` and ``n_convs``.
    """
    ending: dict[int, list[dict]] = {}
    for row in ended:
        ending.setdefault(len(row["path"]) - 1, []).append(row)
    nodes, survivors = [], {}
    for depth in range(max(ending), top - 1, -1):
        for row in ending.get(depth, ()):
            node = survivors.setdefault(row["path"][depth], _node(row))
            node["conv_id"] = min(node["conv_id"], row["conv_id"])
            node["n_convs"] += row["n_convs"]
        shorter: dict[bytes, dict] = {}
        for node in survivors.values():
            node["depth"], node["key"], node["n_leaves"] = depth, node["path"][depth], node["n_leaves"] or 1
            node["saved_tokens"] += (node["n_convs"] - 1) * (int(node["words"][depth - 1]) if depth else 0)
            for child in node["children"]:
                child["parent_conv_id"] = node["conv_id"]
            nodes.append(node)
            if depth > top:
                parent = shorter.setdefault(node["path"][depth - 1], _node(node))
                parent["children"].append(node)
                parent["n_children"] += 1
                parent["conv_id"] = min(parent["conv_id"], node["conv_id"])
                for total in SUMS:
                    parent[total] += node[total]
        survivors = shorter
    return nodes


def _ends(paths: DataFrame) -> DataFrame:
    """Digest of the ids that end at each node, as ``end`` and ``ends_sha256``.

    The ids of one node come as sorted runs and pass through the hash one run at
    a time, so a node may end any number of conversations.
    """
    def digest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, state = None, None
        for batch in batches:
            done = []
            for end, ids in zip(batch["end"], batch["ids"]):
                if end != at:
                    if at is not None:
                        done.append((at, state.hexdigest()))
                    at, state = end, hashlib.sha256(ids.encode())
                else:
                    state.update(f",{ids}".encode())
            yield pd.DataFrame(done, columns=["end", "ends_sha256"])
        if at is not None:
            yield pd.DataFrame({"end": [at], "ends_sha256": [state.hexdigest()]})

    runs = (paths.groupBy(F.element_at("path", -1).alias("end"), F.floor(F.col("conv_id") / IDS_PER_RUN).alias("run"))
            .agg(F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")))
    return (runs.repartition("end").sortWithinPartitions("end", "run")
            .mapInPandas(digest, "end binary, ends_sha256 string"))


def _summed(arrived: DataFrame, depth: int) -> DataFrame:
    """The crowded nodes of one depth from all that reaches them."""
    last_words = F.coalesce(F.get(F.first("words"), F.lit(depth - 1)), F.lit(0))
    return (arrived.groupBy(F.element_at("path", depth + 1).alias("key"))
            .agg(F.min("conv_id").alias("conv_id"), F.lit(depth).cast("bigint").alias("depth"),
                 F.lit(None).cast("bigint").alias("parent_conv_id"), F.sum("n_convs").alias("n_convs"),
                 F.sum("n_children").alias("n_children"), F.greatest(F.sum("n_leaves"), F.lit(1)).alias("n_leaves"),
                 (F.sum("saved_tokens") + (F.sum("n_convs") - 1) * last_words).alias("saved_tokens"),
                 F.slice(F.first("path"), 1, depth + 1).alias("path"), F.slice(F.first("words"), 1, depth).alias("words"))
            .select(*NODE_COLUMNS, "key", "path", "words"))


def _handed_up(nodes: DataFrame) -> DataFrame:
    """Nodes without their last turn, as what they add to their parents."""
    return nodes.withColumns({"depth": F.col("depth") - 1, "n_children": F.lit(1).cast("bigint")})


def prefix_trie(sequences: DataFrame, turns_per_task: int = TURNS_PER_TASK) -> DataFrame:
    """One row per distinct beginning of the conversations, the empty one included.

    ``sequences`` holds ``conv_id`` (once each) and ``turns`` (digest, words).
    A node's members are the conversations that start with it.  Returns
    ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null for the
    root), ``n_convs`` (members), ``n_children``, ``n_leaves`` (childless nodes
    from here on), ``saved_tokens`` (words that members need not repeat, from
    here on) and ``ends_sha256`` (digest of the ids that end here, ascending,
    joined by commas).  Conversations without turns are members of the root; an
    empty table has no nodes.

    The digests of one conversation have to fit a task, its texts do not.
    """
    stored = Scratch(sequences.sparkSession, "dialogues").stored
    paths = stored(_paths(sequences), "paths")
    ended = stored(paths.groupBy(F.element_at("path", -1).alias("end")).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), F.first("path").alias("path"),
        F.first("words").alias("words")), "ended")
    steps = ended.select("end", F.size("path").alias("size"), F.posexplode("path").alias("depth", "key"))
    crowded = stored(steps.groupBy("key")
                     .agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n"), F.max("depth").alias("depth"))
                     .filter((F.col("size") > turns_per_task) & (F.col("n") > 1)).select("key", "depth"), "crowded")
    below = steps.join(crowded.select("key"), "key").groupBy("end").agg((F.max("depth") + 1).alias("top"))
    ended = stored(ended.join(below, "end", "left").withColumn("top", F.coalesce("top", F.lit(0))).drop("end"), "placed")

    def peel_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in whole_groups(batches, ["key"]):
            found = []
            for _, group in groupby(frame.to_dict("records"), itemgetter("key")):
                group = list(group)
                top = group[0]["top"]
                for node in peel(group, top):
                    # Only the node that is handed up needs its way from the root.
                    way = (node["path"][:top + 1], node["words"][:top]) if node["depth"] == top else (None, None)
                    found.append((*(node[c] for c in (*NODE_COLUMNS, "key")), *way))
            columns = dict(zip((*NODE_COLUMNS, "key", "path", "words"), zip(*found)))
            yield pd.DataFrame(columns | {"parent_conv_id": pd.array(columns["parent_conv_id"], "Int64")})

    quiet = ended.filter(F.col("top") < F.size("path")).withColumn("key", F.get("path", F.col("top")))
    nodes = stored(gathered(quiet, ["key"]).mapInPandas(peel_groups, NODE), "nodes")
    inner, outer = nodes.filter("path is null"), nodes.filter("path is not null")

    zero = F.lit(0).cast("bigint")
    ending = ended.filter(F.col("top") >= F.size("path")).select(
        "conv_id", (F.size("path") - 1).cast("bigint").alias("depth"), zero.alias("parent_conv_id"), "n_convs",
        zero.alias("n_children"), zero.alias("n_leaves"), zero.alias("saved_tokens"), F.get("path", F.size("path") - 1).alias("key"),
        "path", "words")
    waiting = _handed_up(outer).unionByName(ending)
    deepest = crowded.agg(F.max("depth")).first()[0]
    survivors = waiting.limit(0)
    for depth in range(-1 if deepest is None else deepest, -1, -1):
        level = stored(_summed(waiting.filter(F.col("depth") == depth).unionByName(survivors), depth), f"level-{depth}")
        outer, survivors = outer.unionByName(level), _handed_up(level)

    parents = outer.select(F.col("key").alias("up"), F.col("conv_id").alias("up_conv_id"))
    outer = (outer.withColumn("up", F.get("path", F.col("depth").cast("int") - 1)).join(parents, "up", "left")
             .withColumn("parent_conv_id", F.col("up_conv_id")))
    return (inner.select(*NODE_COLUMNS, "key").unionByName(outer.select(*NODE_COLUMNS, "key"))
            .join(_ends(paths), F.col("key") == F.col("end"), "left")
            .select(*NODE_COLUMNS, F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
