"""Remove passages that occur more than once in a corpus.

Every window of words is filed under its smallest run of eight words, a choice
that depends on the window's words alone, so equal windows meet under the same
anchor wherever they stand.  The passages around an anchor that occurs again
are the reference shard of that anchor.  A suffix automaton is built over the
shard, the passages are streamed through it, and the matching statistics tell
which windows occur elsewhere.  A shard travels to one task instead of all
executors, because the repeated text of a corpus has no bound.

Anchors above a size limit, as in boilerplate shared by much of the corpus,
have their windows counted by hash instead, which no single task has to hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from fleetlens.llm.links import gathered, whole_groups
from fleetlens.llm.words import blocks, gram_hashes, split_words

ANCHOR_WORDS = 8
LARGEST_SHARD = 20_000
# Of each word's hash; two words of one shard are taken for equal with odds of 2 ** -48.
WORD_BYTES = 6
ADDED = ("n_words", "n_removed", "kept_text")


class PassageAutomaton:
    """Suffix automaton of several word sequences with occurrence counts."""

    def __init__(self):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.count = [-1], [0], [0]

    def _state(self, length: int, edges: dict[bytes, int], link: int) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        self.count.append(0)
        return len(self.next) - 1

    def _split(self, p: int, word: bytes, q: int) -> int:
        """The state for words of ``p`` plus ``word`` alone, cut off from ``q``."""
        if self.length[q] == self.length[p] + 1:
            return q
        short = self._state(self.length[p] + 1, dict(self.next[q]), self.link[q])
        self.link[q] = short
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = short
            p = self.link[p]
        return short

    def add(self, words: list[bytes], times: int = 1) -> None:
        last = 0
        for word in words:
            known = self.next[last].get(word)
            if known is not None:
                last = self._split(last, word, known)
            else:
                new, p = self._state(self.length[last] + 1, {}, 0), last
                while p >= 0 and word not in self.next[p]:
                    self.next[p][word] = new
                    p = self.link[p]
                if p >= 0:
                    self.link[new] = self._split(p, word, self.next[p][word])
                last = new
            self.count[last] += times

    def close(self) -> None:
        """Let every state count the occurrences of its longer words too."""
        for state in sorted(range(1, len(self.next)), key=self.length.__getitem__, reverse=True):
            self.count[self.link[state]] += self.count[state]

    def repeated(self, words: list[bytes], window: int) -> list[bool]:
        """For each window of an added sequence: does it occur more than once?"""
        state, matched, out = 0, 0, []
        for word in words:
            state, matched = self.next[state][word], matched + 1
            if matched > window:
                matched = window
                while self.length[self.link[state]] >= window:
                    state = self.link[state]
            if matched == window:
                while self.length[self.link[state]] >= window:
                    state = self.link[state]
                out.append(self.count[state] > 1)
        return out


def _anchored(texts: list[str], window: int) -> tuple[np.ndarray, ...]:
    """Runs of windows that share an anchor.

    Returns the anchors, the number of each one's text, the words, the first
    and last window of each run, and whether the anchor occurs again in its run.
    """
    words = split_words(texts)
    gram = min(ANCHOR_WORDS, window)
    grams = gram_hashes(words.hashes, gram)
    least, span, reach = grams, 1, window - gram + 1
    n = max(0, len(words.hashes) - window + 1)
    while span < reach:
        step = min(span, reach - span)
        least, span = np.minimum(least[:-step], least[step:]), span + step
    text = np.repeat(np.arange(len(texts)), np.diff(words.first))
    inside = np.flatnonzero(text[:n] == text[window - 1:window - 1 + n])
    key, owner = least[inside], text[inside]
    edge = np.flatnonzero(np.concatenate(([True], (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])))) if len(key) else inside
    last = np.append(edge[1:], len(key))[:len(edge)] - 1
    # The anchor leaves with a window's first word, yet the next window has it too.
    stays = np.concatenate(([0], np.cumsum(grams[inside] == key)))
    return key[edge].view(np.int64), owner[edge], words, inside[edge], inside[last], stays[last] > stays[edge]


def repeated_spans(docs: DataFrame, text_col: str, window: int, largest_shard: int) -> DataFrame:
    """Runs of repeated windows in ``docs``, whose rows ``_k1`` and ``_k2`` identify.

    Returns ``k1``, ``k2`` and the half-open word range ``begin``, ``end``.
    All columns of ``docs`` go through the join with the anchors, so that the
    later join with the spans can use the same shuffled rows.
    """
    texts = docs.select(F.col("_k1").alias("k1"), F.col("_k2").alias("k2"),
                        F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            every = batch["text"].tolist()
            for part in blocks(every):
                key, owner, *_, again = _anchored(every[part], window)
                yield batch[["k1", "k2"]].iloc[part].iloc[owner].assign(anchor=key, times=1 + again)

    found = texts.mapInPandas(anchors, "k1 bigint, k2 int, anchor bigint, times int")
    shared = found.groupBy("anchor").agg(F.sum("times").alias("size")).filter("size > 1")
    wanted = (found.join(shared, "anchor").groupBy("k1", "k2")
              .agg(F.collect_set(F.struct("anchor", (F.col("size") > largest_shard).alias("large"))).alias("anchors"))
              .select(F.col("k1").alias("_k1"), F.col("k2").alias("_k2"), F.col("anchors.anchor").alias("_anchors"),
                      F.col("anchors.large").alias("_large")))
    used = ["_k1", "_k2", text_col, "_anchors", "_large"]
    passage = pa.schema([("k1", pa.int64()), ("k2", pa.int32()), ("anchor", pa.int64()), ("begin", pa.int64()),
                         ("words", pa.binary())])

    def read_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = (b.select(used).to_pandas().set_axis(["k1", "k2", "text", "anchors", "large"], axis=1) for b in batches)
        for found in passages(frames):
            yield pa.RecordBatch.from_pandas(found, passage, preserve_index=False)

    def passages(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            every = batch["text"].tolist()
            for part in blocks(every):
                rows = batch.iloc[part]
                key, owner, words, low, high, _ = _anchored(every[part], window)
                if not len(key):
                    continue
                shared = pd.DataFrame({"owner": np.repeat(np.arange(len(rows)), rows["anchors"].map(len)),
                                       "key": np.concatenate(rows["anchors"].to_list()).astype(np.int64),
                                       "large": np.concatenate(rows["large"].to_list()).astype(bool)})
                runs = pd.DataFrame({"owner": owner, "key": key, "low": low, "high": high}).merge(shared, on=["owner", "key"])
                few = runs[~runs["large"]]
                short = words.hashes.view(np.uint8).reshape(-1, 8)[:, :WORD_BYTES]
                out = rows[["k1", "k2"]].iloc[few["owner"]].assign(
                    anchor=few["key"].to_numpy(), begin=(few["low"] - words.first[few["owner"]]).to_numpy(),
                    words=[short[a:b + window].tobytes() for a, b in zip(few["low"], few["high"])])
                yield out
                many = runs[runs["large"]]
                if len(many):
                    at = np.concatenate([np.arange(a, b + 1) for a, b in zip(many["low"], many["high"])])
                    text = np.repeat(many["owner"].to_numpy(), many["high"] - many["low"] + 1)
                    grams = gram_hashes(words.hashes, window)
                    yield rows[["k1", "k2"]].iloc[text].assign(anchor=grams[at].view(np.int64),
                                                               begin=at - words.first[text], words=None)

    def match(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for group in whole_groups(batches, ["anchor"]):
            out = []
            for rows in group.groupby("anchor", sort=False).indices.values():
                times: dict[bytes, int] = {}
                held = group["words"].iloc[rows].tolist()
                for passage in held:
                    times[passage] = times.get(passage, 0) + 1
                shard = PassageAutomaton()
                sequences = {p: np.frombuffer(p, f"V{WORD_BYTES}").tolist() for p in times}
                for passage, words in sequences.items():
                    shard.add(words, times[passage])
                shard.close()
                runs = {p: _runs(shard.repeated(words, window), window) for p, words in sequences.items()}
                out += [(row, a, b) for row, passage in zip(rows, held) for a, b in runs[passage]]
            row, a, b = (np.array(x, np.int64) for x in (zip(*out) if out else ((), (), ())))
            begin = group["begin"].to_numpy()[row]
            yield group[["k1", "k2"]].iloc[row].assign(begin=begin + a, end=begin + b)

    around = docs.join(wanted, ["_k1", "_k2"]).mapInArrow(
        read_passages, "k1 bigint, k2 int, anchor bigint, begin bigint, words binary")
    matched = gathered(around.filter("words is not null"), ["anchor"]).mapInPandas(
        match, "k1 bigint, k2 int, begin bigint, end bigint")
    single = around.filter("words is null").drop("words")
    again = single.groupBy("anchor").agg(F.count(F.lit(1)).alias("size")).filter("size > 1")
    counted = single.join(again, "anchor").select("k1", "k2", "begin", (F.col("begin") + window).alias("end"))
    return matched.unionByName(counted)


def _runs(flags: list[bool], window: int) -> list[tuple[int, int]]:
    """Word ranges that the flagged windows cover, one per run of windows."""
    edge = np.flatnonzero(np.diff(np.array([False, *flags, False], np.int8)))
    return [(int(a), int(b) + window - 1) for a, b in zip(edge[::2], edge[1::2])]


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35,
                   largest_shard: int = LARGEST_SHARD) -> DataFrame:
    """Remove every word that lies in a repeated window of ``window`` words.

    A window is repeated if its word sequence also starts anywhere else, in
    the same text or another; windows are judged on the input, not on what is
    left.  All columns and rows stay; added are ``n_words``, ``n_removed`` and
    ``kept_text``, the remaining words joined by single blanks.  Null and empty
    texts have no words.  Of two equal rows, both lose their repeated windows.
    ``id_col`` only spreads equal texts; it may be null or repeated.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.drop(*ADDED).withColumns({"_k1": F.xxhash64(F.col(id_col), text), "_k2": F.hash(text, F.col(id_col))})
    spans = (repeated_spans(keyed, text_col, window, largest_shard).groupBy("k1", "k2")
             .agg(F.collect_set(F.struct("begin", "end")).alias("spans"))
             .select(F.col("k1").alias("_k1"), F.col("k2").alias("_k2"), F.col("spans.begin").alias("_begins"),
                     F.col("spans.end").alias("_ends")))
    columns = docs.drop(*ADDED).columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_words, n_removed, kept = [], [], []
            held = zip(*(batch.column(batch.schema.get_field_index(c)) for c in (text_col, "_begins", "_ends")))
            for text, begins, ends in held:
                words = (text.as_py() or "").encode("utf-8").split()
                n_words.append(len(words))
                if begins.is_valid:
                    covered = np.zeros(len(words) + 1, np.int64)
                    np.add.at(covered, begins.values.to_numpy(), 1)
                    np.add.at(covered, ends.values.to_numpy(), -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(covered[:-1]) == 0)]
                n_removed.append(n_words[-1] - len(words))
                kept.append(b" ".join(words).decode("utf-8"))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.get_field_index(c)) for c in columns), pa.array(n_words, pa.int64()),
                 pa.array(n_removed, pa.int64()), pa.array(kept, pa.string())], [*columns, *ADDED])

    schema = StructType([*docs.select(*columns).schema, *(StructField(c, t) for c, t in zip(
        ADDED, (LongType(), LongType(), StringType())))])
    return keyed.join(spans, ["_k1", "_k2"], "left").mapInArrow(cut, schema)
