"""Byte-pair encoding and decoding with a published vocabulary.

The merge loop of one pre-token keeps the ranks of its adjacent pairs in a
segment tree.  The root names the leftmost pair of lowest rank; a merge
changes three leaves, each in logarithmic time, so a single pre-token of a
hundred thousand characters is no special case.

Texts are cut in front of blanks that a visible character follows.  No pre-token
crosses such a cut, so the pieces are encoded independently.  Equal pieces are
told by 64-bit hashes, and each Python worker keeps the ids of those it met last
in a few flat arrays of bounded size.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.llm.words import ranges_hash

# Split pattern of byte-level vocabularies: contractions, then letters,
# numbers and other signs with one leading blank, then white space.
PRE_TOKEN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
NO_PAIR = 1 << 62
# Ids kept by a Python worker, at four bytes each and twenty more for every piece.
KEPT_IDS = 4_000_000
BLOCK_CHARACTERS = 2_000_000
# Bytes behind a blank that certainly begin a visible character: some characters
# that start with the bytes left out are white space.
VISIBLE = np.ones(256, bool)
VISIBLE[[*range(0x21), 0x7F, 0xC2, 0xE1, 0xE2, 0xE3]] = False
MERGED_TOGETHER = 4096


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in the vocabulary file."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class PairRanks:
    """Segment tree over the ranks of adjacent token pairs.

    A leaf holds ``rank * size + position``, so the minimum at the root is the
    lowest rank and, among equals, the leftmost pair.
    """

    def __init__(self, ranks: list[int]):
        self.size = 1 << max(0, (len(ranks) - 1).bit_length())
        self.tree = [NO_PAIR] * (2 * self.size)
        for i, rank in enumerate(ranks):
            if rank < NO_PAIR:
                self.tree[self.size + i] = rank * self.size + i
        for node in range(self.size - 1, 0, -1):
            self.tree[node] = min(self.tree[2 * node], self.tree[2 * node + 1])

    def lowest(self) -> int:
        """Position of the leftmost pair of lowest rank, or -1."""
        return -1 if self.tree[1] == NO_PAIR else self.tree[1] % self.size

    def set(self, position: int, rank: int) -> None:
        tree, node = self.tree, self.size + position
        tree[node] = NO_PAIR if rank == NO_PAIR else rank * self.size + position
        while node > 1:
            node >>= 1
            tree[node] = min(tree[2 * node], tree[2 * node + 1])


class KnownIds:
    """Ids of pieces by the hash of their bytes.

    When it is full, the older half of the ids goes.
    """

    def __init__(self):
        self.hashes, self.rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
        self.first, self.ids = np.zeros(1, np.int64), np.zeros(0, np.uint32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Row of each hash, or -1."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.rows[at], -1)

    def add(self, hashes: np.ndarray, sizes: np.ndarray, ids: np.ndarray) -> None:
        """Add distinct new pieces."""
        rows = len(self.first) - 1 + np.arange(len(hashes))
        self.first = np.append(self.first, len(self.ids) + np.cumsum(sizes))
        self.ids = np.concatenate((self.ids, ids))
        every, rows = np.concatenate((self.hashes, hashes)), np.concatenate((self.rows, rows))
        order = np.argsort(every, kind="stable")
        self.hashes, self.rows = every[order], rows[order]

    def trim(self) -> None:
        if len(self.ids) > KEPT_IDS:
            gone = int(np.searchsorted(self.first, len(self.ids) - KEPT_IDS // 2))
            stay = self.rows >= gone
            self.hashes, self.rows = self.hashes[stay], self.rows[stay] - gone
            self.ids = self.ids[self.first[gone]:].copy()
            self.first = self.first[gone:] - self.first[gone]

    def read(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of the rows one after another, and how many each has."""
        first, sizes = self.first[rows], self.first[rows + 1] - self.first[rows]
        return self.ids[np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)], sizes


class ByteBpe:
    """Encoder and decoder of one byte-level vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        to_byte = byte_characters()
        vocab = spec["model"]["vocab"]
        self.bytes_of = {i: bytes(to_byte[c] for c in token) for token, i in vocab.items()}
        self.byte_id = np.zeros(256, np.int64)
        for i, token in self.bytes_of.items():
            if len(token) == 1:
                self.byte_id[token[0]] = i
        pairs = [p.split(" ") if isinstance(p, str) else p for p in spec["model"]["merges"]]
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        keys = np.array([(vocab[a] << 32) + vocab[b] for a, b in pairs], np.int64)
        self.pair_rank = {k: rank for rank, k in enumerate(keys.tolist())}
        self._rank_order = np.argsort(keys)
        self._pair_keys = keys[self._rank_order]
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.bytes_of |= {i: token.encode() for token, i in self.added.items()}
        self._added_split = re.compile("(" + "|".join(map(re.escape, self.added)) + ")")
        self._pre_tokens = regex.compile(PRE_TOKEN)
        self._known = KnownIds()

    def merge(self, token: bytes) -> list[int]:
        """Ids of one pre-token of any length."""
        ids = self.byte_id[list(token)].tolist()
        if len(ids) < 2:
            return ids
        rank_of = self.pair_rank.get
        pairs = PairRanks([rank_of((a << 32) + b, NO_PAIR) for a, b in zip(ids, ids[1:])])
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        while (i := pairs.lowest()) >= 0:
            j = after[i]
            ids[i], ids[j] = int(self.merged[rank_of((ids[i] << 32) + ids[j])]), -1
            k = after[i] = after[j]
            if k < len(ids):
                before[k] = i
                pairs.set(j, NO_PAIR)
                pairs.set(i, rank_of((ids[i] << 32) + ids[k], NO_PAIR))
            else:
                pairs.set(i, NO_PAIR)
                if j < len(ids) - 1:
                    pairs.set(j, NO_PAIR)
            if (h := before[i]) >= 0:
                pairs.set(h, rank_of((ids[h] << 32) + ids[i], NO_PAIR))
        return [i for i in ids if i >= 0]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = (left << 32) + right
        at = np.minimum(np.searchsorted(self._pair_keys, keys), len(self._pair_keys) - 1)
        return np.where((self._pair_keys[at] == keys) & (left >= 0) & (right >= 0), self._rank_order[at], NO_PAIR)

    def merge_many(self, tokens: list[bytes], leaves: int) -> list[bytes]:
        """Ids of many pre-tokens of at most ``leaves`` bytes, as 32-bit integers.

        One segment tree per pre-token, all advanced together: each turn takes
        every root's pair and updates the three leaves it touches.
        """
        n, width = len(tokens), leaves + 2
        lengths = np.fromiter(map(len, tokens), np.int64, n)
        # Column 0 stands before the first token, a last column behind the last.
        filled = np.arange(width) - 1 < lengths[:, None]
        filled[:, 0] = False
        ids = np.full((n, width), -1, np.int64)
        ids[filled] = self.byte_id[np.frombuffer(b"".join(tokens), np.uint8)]
        after = np.tile(np.minimum(np.arange(width) + 1, width - 1), (n, 1)).ravel()
        before = np.tile(np.maximum(np.arange(width) - 1, 0), (n, 1)).ravel()
        tree = np.full((n, 2 * leaves), NO_PAIR, np.int64)
        ranks = self._ranks(ids[:, 1:-1], ids[:, 2:])
        tree[:, leaves:] = np.where(ranks < NO_PAIR, ranks * leaves + np.arange(leaves), NO_PAIR)
        for node in range(leaves - 1, 0, -1):
            np.minimum(tree[:, 2 * node], tree[:, 2 * node + 1], out=tree[:, node])
        ids, tree = ids.ravel(), tree.ravel()
        rows = np.arange(n)
        while len(rows := rows[tree[rows * 2 * leaves + 1] < NO_PAIR]):
            base, top = rows * width, rows * 2 * leaves
            rank, i = np.divmod(tree[top + 1], leaves)
            i += 1
            j = after[base + i]
            k = after[base + j]
            h = before[base + i]
            new = self.merged[rank]
            ids[base + i], ids[base + j] = new, -1
            after[base + i], before[base + k] = k, i
            nodes = []
            for at, ranks in ((j, None), (i, self._ranks(new, ids[base + k])), (h, self._ranks(ids[base + h], new))):
                node = leaves + np.maximum(at, 1) - 1
                if ranks is None:
                    tree[top + node] = NO_PAIR
                else:
                    held = np.where(ranks < NO_PAIR, ranks * leaves + at - 1, NO_PAIR)
                    tree[top + node] = np.where(at > 0, held, tree[top + node])
                nodes.append(node)
            for _ in range(leaves.bit_length() - 1):
                for at, node in enumerate(nodes):
                    nodes[at] = node = node >> 1
                    tree[top + node] = np.minimum(tree[top + 2 * node], tree[top + 2 * node + 1])
        ids = ids.reshape(n, width)
        kept = ids >= 0
        flat, ends = ids[kept].astype("<u4").tobytes(), np.cumsum(kept.sum(1)) * 4
        return [flat[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]

    def _merge_all(self, tokens: list[bytes]) -> list[bytes]:
        """Ids of each pre-token."""
        out: list[bytes] = [b""] * len(tokens)
        size = np.fromiter(map(len, tokens), np.int64, len(tokens))
        for i in np.flatnonzero(size > 32).tolist():
            out[i] = np.array(self.merge(tokens[i]), "<u4").tobytes()
        for shortest, leaves in ((0, 8), (9, 16), (17, 32)):
            members = np.flatnonzero((size >= shortest) & (size <= leaves)).tolist()
            for at in range(0, len(members), MERGED_TOGETHER):
                part = members[at:at + MERGED_TOGETHER]
                for i, ids in zip(part, self.merge_many([tokens[i] for i in part], leaves)):
                    out[i] = ids
        return out

    def _pre_split(self, piece: str) -> list[str]:
        """Pre-tokens of a piece."""
        word = piece[1:]
        if piece[:1] == " ":
            if word.isalpha():
                return [piece]
            if word[-1:] in (",", ".") and word[:-1].isalpha():
                return [piece[:-1], piece[-1]]
        return self._pre_tokens.findall(piece)

    def _learn(self, hashes: np.ndarray, pieces: list[bytes]) -> None:
        """Encode distinct pieces that are not known yet."""
        split = [self._pre_split(piece.decode("utf-8")) for piece in pieces]
        number: dict[str, int] = {}
        used = np.array([number.setdefault(token, len(number)) for tokens in split for token in tokens], np.int64)
        tokens = [token.encode("utf-8") for token in number]
        end = np.cumsum(np.fromiter(map(len, tokens), np.int64, len(tokens)))
        chars = np.frombuffer(b"".join(tokens), np.uint8).astype(np.uint64)
        token_hashes = ranges_hash(chars, np.append(0, end[:-1]), end)
        new = np.flatnonzero(self._known.find(token_hashes) < 0)
        merged = self._merge_all([tokens[i] for i in new.tolist()])
        self._add(token_hashes[new], merged)
        # What is left are pieces of several pre-tokens.
        counts = np.fromiter(map(len, split), np.int64, len(split))
        left = np.flatnonzero(counts > 1)
        ids, sizes = self._known.read(self._known.find(token_hashes[used[np.repeat(counts > 1, counts)]]))
        first = np.cumsum(counts[left]) - counts[left]
        self._known.add(hashes[left], np.add.reduceat(sizes, first) if len(left) else sizes, ids)

    def _add(self, hashes: np.ndarray, ids: list[bytes]) -> None:
        sizes = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
        self._known.add(hashes, sizes, np.frombuffer(b"".join(ids), "<u4"))

    def encode_all(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        block, size = [], 0
        for text in texts:
            block.append(text)
            size += len(text)
            if size >= BLOCK_CHARACTERS:
                yield from self._encode_block(block)
                block, size = [], 0
        yield from self._encode_block(block)

    def _encode_block(self, texts: list[str]) -> Iterator[bytes]:
        """Cut each text at the added tokens and encode what lies between them."""
        cut = [self._added_split.split(text) if any(t in text for t in self.added) else [text] for text in texts]
        plain = self._encode_plain([part for parts in cut for part in parts[::2]])
        for parts in cut:
            yield b"".join(self.added[part].to_bytes(4, "little") if i % 2 else next(plain) for i, part in enumerate(parts))

    def _encode_plain(self, texts: list[str]) -> Iterator[bytes]:
        raw = [text.encode("utf-8") for text in texts]
        data = b"".join(raw)
        if not data:
            return iter([b""] * len(texts))
        chars = np.frombuffer(data, np.uint8)
        text_end = np.cumsum(np.fromiter(map(len, raw), np.int64, len(raw)))
        starts = np.zeros(len(chars) + 1, bool)
        starts[:-2] = (chars[:-1] == 0x20) & VISIBLE[chars[1:]]
        # Behind a text's last blank stands another text.
        starts[text_end[:-1] - 1] = False
        starts[0] = starts[text_end] = True
        begin = np.flatnonzero(starts)
        begin, end = begin[:-1], begin[1:]
        hashes = ranges_hash(chars.astype(np.uint64), begin, end)
        distinct, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        self._known.trim()
        new = np.flatnonzero(self._known.find(distinct) < 0)
        self._learn(distinct[new], [data[a:b] for a, b in zip(begin[first[new]].tolist(), end[first[new]].tolist())])
        ids, sizes = self._known.read(self._known.find(distinct)[which])
        bounds = np.append(0, np.cumsum(sizes))[np.searchsorted(begin, text_end)] * 4
        flat = ids.astype("<u4").tobytes()
        return (flat[a:b] for a, b in zip([0, *bounds[:-1].tolist()], bounds.tolist()))

    def decode(self, ids: bytes) -> bytes:
        """UTF-8 of the text that the ids stand for; broken sequences become U+FFFD."""
        raw = b"".join(map(self.bytes_of.__getitem__, memoryview(ids).cast("I")))
        try:
            raw.decode("utf-8")
        except UnicodeDecodeError:
            raw = raw.decode("utf-8", errors="replace").encode("utf-8")
        return raw


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the byte-level vocabulary in the folder ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@lru_cache(maxsize=2)
def worker_bpe(path: str) -> ByteBpe:
    """One encoder per Python worker and vocabulary."""
    return ByteBpe(path)


def round_trip(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
               vocabulary: str | None = None) -> DataFrame:
    """Encode every whole text and decode its ids again.

    Returns ``id_col``, ``n_tokens``, ``ids_sha256`` (of the ids as
    little-endian unsigned 32-bit integers) and ``decoded_sha256`` (of the
    decoded text in UTF-8), one row per input row.  A null text counts as
    empty and has no tokens; repeated rows and null ids are kept; further
    columns are ignored.
    """
    path = vocabulary_path(vocabulary)

    columns = ["n_tokens", "ids_sha256", "decoded_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = worker_bpe(path)
        for batch in batches:
            rows = [(len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(bpe.decode(ids)).hexdigest())
                    for ids in bpe.encode_all(batch.column("text").to_pylist())]
            values = zip(*rows) if rows else ((), (), ())
            types = (pa.int64(), pa.string(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(v, t) for v, t in zip(values, types))], ["id", *columns])

    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return (texts.mapInArrow(run, f"id {id_type}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
            .withColumnRenamed("id", id_col))
