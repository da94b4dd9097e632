"""Phrases that belong together, mined by set-oriented joins.

The occurrences of words form a relation of piece, position and word, stored in
sorted blocks.  Phrases grow by one word at a time: the occurrences of frequent
phrases are merge-joined with those at the next position of the same piece,
counted in groups, and semi-joined with the groups that are frequent before they
grow further.  Blocks count their own groups first, so a phrase costs one row
per block however often it occurs, and no list of phrases is broadcast.  No row
holds a list of groups, so a task needs memory for one block at a time, however
many it reads.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.scratch import Scratch
from fleetlens.llm.words import SPACES, blocks, ranges_hash

# Characters that end a piece; phrases do not cross them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
# A byte that UTF-8 never uses stands for the gap between two pieces.
GAP = b"\xff"
TO_GAP = bytes(GAP[0] if b in PIECE_ENDS else b for b in range(256))
GAP_HASH = ranges_hash(np.frombuffer(GAP, np.uint8).astype(np.uint64), np.array([0]), np.array([1]))[0]
BLOCK_CHARACTERS = 5_000_000
# Into so many shares the phrases of a language are dealt to find the best of each.
SHARES = 64
ROWS_TOGETHER = 100_000
# A block is one row with its places and one row for each of its groups.
BLOCK = [("block", pa.int64()), ("lang", pa.string()), ("places", pa.binary()), ("number", pa.int32())]
WORDS = pa.schema([*BLOCK, ("word", pa.string()), ("times", pa.int64())])
PAIRS = pa.schema([*BLOCK, ("first", pa.int64()), ("last", pa.int64()), ("times", pa.int64())])


def _block_rows(schema: pa.Schema, block: int, lang: str, places: np.ndarray, *groups) -> Iterator[pa.RecordBatch]:
    head = [pa.array([v], f.type) for v, f in zip((block, lang, places.tobytes()), schema)]
    yield pa.RecordBatch.from_arrays(head + [pa.nulls(1, f.type) for f in list(schema)[3:]], schema=schema)
    for at in range(0, len(groups[0]), ROWS_TOGETHER):
        columns = [pa.array(g[at:at + ROWS_TOGETHER], f.type) for g, f in zip(groups, list(schema)[4:])]
        n = len(columns[0])
        yield pa.RecordBatch.from_arrays([
            pa.repeat(pa.scalar(block, pa.int64()), n), pa.repeat(lang, n), pa.nulls(n, pa.binary()),
            pa.array(np.arange(at, at + n, dtype=np.int32)), *columns], schema=schema)


def _places(texts: list[str]) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Hash of the word or gap at every place, and the distinct hashes with their words."""
    text = b"".join(t.encode("utf-8", "replace").lower().translate(TO_GAP) + GAP for t in texts)
    data = text.replace(GAP, b" " + GAP + b" ")
    chars = np.frombuffer(data, np.uint8)
    edge = np.flatnonzero(np.diff(SPACES[chars], prepend=True))
    begin, end = edge[::2], edge[1::2]
    hashes = ranges_hash(chars.astype(np.uint64), begin, end)
    known, first = np.unique(hashes, return_index=True)
    return hashes, known, [data[a:b] for a, b in zip(begin[first], end[first])]


def _word_block(number: int, lang: str, parts: list[tuple[np.ndarray, np.ndarray, list[bytes]]]) -> Iterator[pa.RecordBatch]:
    """A sorted block of occurrences; its words are numbered from the most frequent one, gaps are -1."""
    known, first = np.unique(np.concatenate([k for _, k, _ in parts]), return_index=True)
    every = [word for *_, words in parts for word in words]
    places = np.searchsorted(known, np.concatenate([hashes for hashes, *_ in parts]))
    times = np.bincount(places, minlength=len(known))
    times[np.searchsorted(known, GAP_HASH)] = 0
    order = np.argsort(-times, kind="stable")[:-1]
    rank = np.full(len(known), -1, np.int32)
    rank[order] = np.arange(len(order))
    words = [every[first[i]].decode("utf-8", "replace") for i in order]
    return _block_rows(WORDS, number, lang, rank[places], words, times[order])


def word_occurrences(docs: DataFrame) -> DataFrame:
    """Blocks of the word occurrences of ``text`` by ``lang``, with each block's own counts."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        held: dict[str, list] = {}
        size: dict[str, int] = {}
        for batch in batches:
            for lang, rows in batch.to_pandas().groupby("lang")["text"]:
                texts = rows.tolist()
                for part in blocks(texts):
                    held.setdefault(lang, []).append(_places(texts[part]))
                    size[lang] = size.get(lang, 0) + sum(map(len, texts[part]))
                    if size[lang] >= BLOCK_CHARACTERS:
                        yield from _word_block(number, lang, held.pop(lang))
                        number, size[lang] = number + 1, 0
        for lang, parts in held.items():
            yield from _word_block(number, lang, parts)
            number += 1

    return docs.mapInArrow(read, "block bigint, lang string, places binary, number int, word string, times bigint")


def longer_occurrences(occurrences: DataFrame, frequent: DataFrame) -> DataFrame:
    """Merge-join the occurrences of frequent phrases with those at the next position.

    ``frequent`` has the number and id of the phrases of each block that stay.
    Two that begin next to each other make a phrase of one word more.
    """
    def join(block: pa.Table, kept: pa.Table) -> pa.Table:
        if not (block.num_rows and kept.num_rows):
            return PAIRS.empty_table()
        number, lang, places = (block.column(c)[0].as_py() for c in ("block", "lang", "places"))
        places = np.frombuffer(places, np.int32)
        numbers, ids = (kept.column(c).to_numpy() for c in ("number", "id"))
        index = np.full(max(places.max(initial=-1), numbers.max()) + 2, -1, np.int64)
        index[numbers] = np.arange(len(numbers))
        held = index[places]
        at = np.flatnonzero((held[:-1] >= 0) & (held[1:] >= 0))
        pairs, which, times = np.unique(held[at] * len(ids) + held[at + 1], return_inverse=True, return_counts=True)
        longer = np.full(len(places), -1, np.int32)
        longer[at] = which
        return pa.Table.from_batches(_block_rows(PAIRS, number, lang, longer, ids[pairs // len(ids)],
                                                 ids[pairs % len(ids)], times))

    places = occurrences.filter("places is not null").select("block", "lang", "places")
    stays = frequent.select(F.col("block").alias("within"), "number", "id")
    return places.groupBy("block").cogroup(stays.groupBy("within")).applyInArrow(
        join, "block bigint, lang string, places binary, number int, first bigint, last bigint, times bigint")


def weakest_cut() -> Column:
    """The cut of least score, the earliest if equal, from ``a`` and the counts ``heads`` and ``tails``.

    ``heads`` counts the first word, the first two and so on, ``tails`` the last ones.
    """
    return F.expr("""array_min(transform(
        transform(heads, (l, k) -> struct(k, l, tails[size(tails) - 1 - k] AS r)),
        c -> struct(CAST(a AS DECIMAL(19, 0)) * CAST(a AS DECIMAL(19, 0)) * 1000000
                    DIV (CAST(c.l AS DECIMAL(19, 0)) * CAST(c.r AS DECIMAL(19, 0))) AS score, c.k, c.l, c.r)))""")


def mine_phrases(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", longest: int = 3,
                 fewest: int = 10, absorbed_pct: int = 50, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of two to ``longest`` words of each language.

    A phrase occurs at least ``fewest`` times.  With a its occurrences and l and r
    those of the two parts of a cut, its score is the least
    ``floor(1000000 * a * a / (l * r))`` over all cuts.  A phrase goes if a longer
    frequent one holds it and occurs ``absorbed_pct`` percent as often or more.

    Letters A to Z are lower-cased.  Words are divided by blanks and tabs, pieces
    by ``.,;:!?`` and line ends.  Returns ``lang``, ``rank``, ``phrase``, ``a``,
    ``l``, ``r`` (of the cut), ``n`` (all words of the language) and ``score``;
    ties go by occurrences, then by phrase.  A null language is ``und``; null and
    empty texts have no words; repeated rows count each; other columns are ignored.
    """
    stored = Scratch(docs.sparkSession, "phrases").stored
    texts = docs.select(F.coalesce(F.col(lang_col), F.lit("und")).alias("lang"), F.col(text_col).alias("text"))
    occurrences = stored(word_occurrences(texts.filter("text is not null")), "places-1")
    groups, key = occurrences.filter("number is not null"), ["word"]
    totals = groups.groupBy("lang").agg(F.sum("times").alias("n"))
    frequent = []
    for length in range(1, longest + 1):
        counts = groups.groupBy("lang", *key).agg(F.sum("times").alias("a"))
        frequent.append(stored(counts.filter(F.col("a") >= fewest).withColumn("id", F.monotonically_increasing_id()),
                               f"frequent-{length}"))
        if length == longest:
            break
        kept = groups.join(frequent[-1].select("lang", *key, "id"), ["lang", *key])
        occurrences = stored(longer_occurrences(occurrences, kept), f"places-{length + 1}")
        groups, key = occurrences.filter("number is not null"), ["first", "last"]

    none = F.array().cast("array<bigint>")
    shorter = frequent[0].select("lang", "id", "a", F.col("word").alias("phrase"), none.alias("heads"), none.alias("tails"))
    candidates = []
    for pairs in frequent[1:]:
        # Every phrase knows how often its beginnings and its ends occur.
        begins = shorter.select(F.col("id").alias("first"), F.col("phrase").alias("begin"),
                                F.concat("heads", F.array("a")).alias("heads"))
        ends = shorter.select(F.col("id").alias("last"), F.substring_index("phrase", " ", -1).alias("end"),
                              F.concat("tails", F.array("a")).alias("tails"))
        shorter = stored(pairs.join(begins, "first").join(ends, "last").select(
            "lang", "id", "a", F.concat_ws(" ", "begin", "end").alias("phrase"), "heads", "tails"), f"phrases-{len(candidates)}")
        candidates.append(shorter)
    for i, longer in enumerate(frequent[2:]):
        inside = (longer.select(F.explode(F.array("first", "last")).alias("id"), F.col("a").alias("longer"))
                  .groupBy("id").agg(F.max("longer").alias("longer")))
        candidates[i] = (candidates[i].join(inside, "id", "left")
                         .filter(F.coalesce(100 * F.col("longer") < absorbed_pct * F.col("a"), F.lit(True))).drop("longer"))

    every = candidates[0]
    for more in candidates[1:]:
        every = every.unionByName(more)
    scored = every.withColumn("cut", weakest_cut()).select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")
    order = [F.desc("score"), F.desc("a"), "phrase"]
    # The best of a language are among the best of each of its shares.
    for group in (["lang", F.pmod(F.xxhash64("phrase"), F.lit(SHARES))], ["lang"]):
        scored = (scored.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
                  .filter(F.col("rank") <= best))
    return scored.join(totals, "lang").select("lang", F.col("rank").cast("bigint").alias("rank"), "phrase", "a", "l", "r", "n", "score")
