"""Language of a text by cross-parsing.

A suffix automaton per language holds the words of labelled texts.  A text is
read from left to right as phrases, each the longest run of letters that the
automaton knows; phrases end with their word.  Naming one phrase takes the
logarithm of the automaton's text length in bits, so the number of phrases times
that logarithm estimates the cross-entropy, and the language with the least wins.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetlens.llm.repeats import PassageAutomaton
from fleetlens.llm.words import blocks, split_words

UNKNOWN = "und"
EDGE = " "
# Longer words, such as encoded data, are parsed in parts of this length.
LETTERS_AT_ONCE = 64


@dataclass(frozen=True)
class LanguageModel:
    """The distinct words of each language's labelled texts, in alphabetical order of languages."""

    languages: tuple[str, ...]
    words: tuple[tuple[str, ...], ...]


class CrossParser:
    """Suffix automaton of a language's words as a table of state and letter."""

    def __init__(self, words: tuple[str, ...]):
        automaton = PassageAutomaton()
        for word in words:
            automaton.add(f"{EDGE}{word}{EDGE}")
        letters = sorted({*EDGE, *"".join(words)})
        self.column = np.full(0x110000, len(letters), np.int32)
        self.column[[ord(c) for c in letters]] = np.arange(len(letters))
        place = {c: i for i, c in enumerate(letters)}
        # The last column stands for letters that the language does not have.
        self.next = np.full((len(automaton.next), len(letters) + 1), -1, np.int32)
        for state, edges in enumerate(automaton.next):
            for letter, target in edges.items():
                self.next[state, place[letter]] = target
        self.bits = float(np.log2(2 + sum(len(w) + 2 for w in words)))

    def phrases(self, codes: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Number of phrases of each ``codes[b:e]``, all read in step."""
        order = np.argsort(begin - end, kind="stable")
        at, length = begin[order], (end - begin)[order]
        columns = self.column[codes]
        state, count = np.zeros(len(at), np.int32), np.zeros(len(at), np.int64)
        for step in range(int(length[0]) if len(length) else 0):
            n = int(np.searchsorted(-length, -step, side="left"))
            held, letter = state[:n], columns[at[:n] + step]
            to = self.next[held, letter]
            count[:n] += (held == 0) | (to < 0)
            # A letter without a match begins the next phrase, or is one by itself.
            state[:n] = np.where(to < 0, np.maximum(self.next[0, letter], 0), to)
        out = np.empty_like(count)
        out[order] = count
        return out


@lru_cache(maxsize=2)
def _parsers(model: LanguageModel) -> list[CrossParser]:
    """One set of automata per Python worker and model."""
    return [CrossParser(words) for words in model.words]


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def _letter_runs(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Code points of the lower-cased words, and begin, end and word of each run of
    letters, with the blank on both sides included."""
    codes = np.frombuffer((EDGE + EDGE.join(words).lower() + EDGE).encode("utf-32-le", "replace"), np.uint32)
    edge = np.flatnonzero(np.diff(_letters()[codes].astype(np.int8)))
    begin, end = edge[::2] + 1, edge[1::2] + 1
    word = np.searchsorted(np.flatnonzero(codes == ord(EDGE)), begin) - 1
    codes = np.where(_letters()[codes], codes, ord(EDGE))
    parts = -(-(end - begin) // LETTERS_AT_ONCE)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    begin, end, word = (np.repeat(x, parts) for x in (begin, end, word))
    first, begin = part == 0, begin + part * LETTERS_AT_ONCE
    last = begin + LETTERS_AT_ONCE >= end
    return codes, begin - first, np.minimum(begin + LETTERS_AT_ONCE, end) + last, word


def phrase_counts(texts: list[str], parsers: list[CrossParser]) -> np.ndarray:
    """Phrases of every whole text in every language.

    Each distinct word of a block of texts is parsed once.
    """
    out = np.zeros((len(texts), len(parsers)))
    for part in blocks(texts):
        words = split_words(texts[part])
        owner = np.repeat(np.arange(part.start, part.stop), np.diff(words.first))
        _, first, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        held = [words.data[a:b].decode("utf-8", "replace") for a, b in zip(words.begin[first], words.end[first])]
        codes, begin, end, word = _letter_runs(held)
        for i, parser in enumerate(parsers):
            per_word = np.bincount(word, parser.phrases(codes, begin, end), len(held))
            out[:, i] += np.bincount(owner, per_word[which], len(texts))
    return out


def train_languages(docs: DataFrame, text_col: str = "text", lang_col: str = "lang",
                    per_language: int = 1000, least_share: float = 0.01) -> LanguageModel:
    """Learn from at most ``per_language`` labelled texts of each language.

    The texts are chosen by their hash and read whole; equal texts count once.
    A word counts if ``least_share`` of its language's texts have it, which
    leaves out what single texts with a wrong label bring in.  Rows without
    text or language are left out.
    """
    labelled = (docs.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text")).dropna()
                .withColumn("order", F.xxhash64("text")))
    chosen = (labelled.select("lang", "order").distinct()
              .withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy("order")))
              .filter(F.col("rank") <= per_language).drop("rank"))
    sizes = chosen.groupBy("lang").agg((F.count(F.lit(1)) * least_share).alias("fewest"))
    words = (labelled.join(chosen, ["lang", "order"]).dropDuplicates(["lang", "order"])
             .select("lang", F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))).alias("word"))
             .filter("word != ''").groupBy("lang", "word").count()
             .join(sizes, "lang").filter("count >= fewest").select("lang", "word"))
    held: dict[str, list[str]] = {}
    for lang, word in words.toPandas().itertuples(index=False):
        held.setdefault(lang, []).append(word)
    return LanguageModel(tuple(sorted(held)), tuple(tuple(sorted(held[lang])) for lang in sorted(held)))


def predict_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1, higher: surer) to each text.

    Texts are read whole.  A null text, one without a letter and any text under
    a model without languages is ``und`` with score 0; of languages that fit
    equally well, the first in alphabetical order wins.  Rows stay as they are.
    """
    @F.pandas_udf("struct<lang_pred:string,score:double>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        parsers = _parsers(model)
        bits = np.array([p.bits for p in parsers])
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            cost = phrase_counts(batch.tolist(), parsers) * bits
            known = cost.any(axis=1)
            best = np.where(known, cost.argmin(axis=1), -1)
            share = np.exp2(cost.min(axis=1, keepdims=True) - cost).sum(axis=1)
            yield pd.DataFrame({"lang_pred": names[best], "score": np.where(known, 1 / share, 0.0)})

    columns = docs.drop("lang_pred", "score").columns
    if not model.languages:
        return docs.select(*columns, F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    judged = docs.select(*columns, judge(F.coalesce(F.col(text_col), F.lit(""))).alias("_judged"))
    return judged.select(*columns, "_judged.lang_pred", "_judged.score")
