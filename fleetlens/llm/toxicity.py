"""Toxic passages by maximum-scoring segments.

Every word weighs the log-odds of occurring in toxic against clean texts,
smoothed by a Dirichlet prior with the frequencies of both together.  Words
are known by themselves or by their first letters, which catches inflected
forms.  One linear scan over the words finds all maximal segments of a text.
Their scores are calibrated against the extreme values that clean texts of the
same length reach by chance, and a logistic curve turns the result into a
probability.  A text without a toxic segment gives no evidence, however short.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import exp, inf, log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STEMS = (4, 5)
PRIOR = 20.0
FEWEST_TEXTS = 4
# A word speaks for toxicity from these log-odds on; lower ones only tell, for
# instance, in which language most toxic texts are.
LEAST_LOG_ODDS = 2.0
# Log-odds nearer to zero than so many standard errors count as zero.
LEAST_Z = 3.0
# Every word costs this much, so that segments end where nothing speaks for them.
BACKGROUND = 0.05
CACHED_WORDS = 200_000
_EDGES = re.compile(r"^\W+|\W+$")


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of words and word beginnings (ending in ``*``), the share of clean
    texts whose best segment passes the logarithm of their length, and the logistic curve."""

    weights: dict[str, float]
    chance: float
    intercept: float
    slope: float


def word_keys(word: str) -> list[str]:
    """Under which entries a word of a lower-cased text may be listed, the closest first."""
    word = _EDGES.sub("", word)
    return [word, *(word[:n] + "*" for n in sorted(STEMS, reverse=True) if len(word) > n)] if word else []


def maximal_segments(weights: list[float]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a text as (first word, last word, score).

    A segment joins an earlier one only if that raises the score of both.
    """
    held: list[tuple[int, int, float, float]] = []  # first, last, total before, total after
    total = 0.0
    for i, weight in enumerate(weights):
        first, before = i, total
        total += weight
        if weight <= 0:
            continue
        while held:
            k = len(held) - 1
            while k >= 0 and held[k][2] >= before:
                k -= 1
            if k < 0 or held[k][3] >= total:
                break
            first, before = held[k][0], held[k][2]
            del held[k:]
        held.append((first, i, before, total))
    return [(a, b, after - before) for a, b, before, after in held]


class _Weights(dict):
    def __init__(self, weights: dict[str, float]):
        super().__init__()
        self._weights = weights

    def __missing__(self, word: str) -> float:
        weight = next((self._weights[k] for k in word_keys(word) if k in self._weights), 0.0) - BACKGROUND
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = weight
        return weight


def _excess(text: str, weights: _Weights) -> tuple[float, list[tuple[int, int, float]]]:
    """Logarithm of the summed odds of a text's segments per word, and the segments
    that pass the text's length by themselves."""
    scores = list(map(weights.__getitem__, text.lower().split()))
    segments, length = maximal_segments(scores), log(len(scores) + 1)
    top = max((s for *_, s in segments), default=0.0)
    excess = top + log(sum(exp(s - top) for *_, s in segments)) - length if segments else -inf
    return excess, [s for s in segments if s[2] > length]


def _evidence(excess: float, chance: float) -> float:
    """The excess against what chance gives clean texts, from 0 for texts without segments."""
    return float(np.logaddexp(0, excess - log(chance)))


def _balanced(labelled: DataFrame, per_class: int) -> DataFrame:
    """At most ``per_class`` rows of each label, chosen by the hash of their id."""
    order = F.xxhash64("id")
    toxic, clean = (labelled.filter(F.col("toxic") == y).orderBy(order).limit(per_class) for y in (1, 0))
    return toxic.unionByName(clean)


def train_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "toxic", per_class: int = 10_000) -> ToxicityModel:
    """Fit the model to at most ``per_class`` labelled texts of each class.

    One half gives the word weights, the other the calibration.  Equal texts
    count once.  Null texts and labels are left out.  Without toxic or clean
    texts, the model gives every text the share of toxic ones.
    """
    chosen = _balanced(labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("toxic"))
                       .filter("id is not null"), per_class)
    sample = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter("text is not null")
              .join(F.broadcast(chosen), "id").dropDuplicates(["text"])
              .withColumn("fits", F.pmod(F.xxhash64("text"), F.lit(2)) == 0).select("text", "toxic", "fits").persist())
    sizes = {(r["fits"], r["toxic"]): r["count"] for r in sample.groupBy("fits", "toxic").count().collect()}
    toxic, clean = sizes.get((True, 1), 0), sizes.get((True, 0), 0)

    def keys(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for text, label in zip(batch["text"], batch["toxic"]):
                found = {k for word in set(text.lower().split()) for k in word_keys(word)}
                yield pd.DataFrame({"key": list(found), "toxic": label})

    n1, n0 = F.sum("toxic"), F.sum(1 - F.col("toxic"))
    part = PRIOR * (F.col("n1") + F.col("n0")) / max(1, toxic + clean)
    odds = lambda n, size: F.log((F.col(n) + part) / (size + PRIOR - F.col(n) - part))
    spread = F.sqrt(1 / (F.col("n1") + part) + 1 / (F.col("n0") + part))
    lexicon = (sample.filter("fits").mapInPandas(keys, "key string, toxic int").groupBy("key")
               .agg(n1.alias("n1"), n0.alias("n0")).filter(F.col("n1") + F.col("n0") >= FEWEST_TEXTS)
               .withColumn("weight", odds("n1", toxic) - odds("n0", clean))
               .filter((F.abs("weight") / spread >= LEAST_Z) & ((F.col("weight") >= LEAST_LOG_ODDS) | (F.col("weight") < 0)))
               .select("key", "weight"))
    weights = {r["key"]: r["weight"] for r in lexicon.collect()} if toxic and clean else {}

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = _Weights(weights)
        for batch in batches:
            yield pd.DataFrame({"x": [_excess(t, known)[0] for t in batch["text"]], "toxic": batch["toxic"].array})

    held = sample.filter("not fits").mapInPandas(measure, "x double, toxic int").toPandas()
    sample.unpersist()
    x, y = held["x"].to_numpy(), held["toxic"].to_numpy(dtype=float)
    if not len(y) or y.min() == y.max():
        share = (y.sum() + 0.5) / (len(y) + 1) if len(y) else 0.01
        return ToxicityModel({}, 1.0, log(share / (1 - share)), 0.0)
    chance = float(((x > 0) & (y == 0)).sum() + 0.5) / float((y == 0).sum() + 1)
    return ToxicityModel(weights, chance, *_logistic(np.array([_evidence(v, chance) for v in x]), y))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Intercept and slope with both classes weighing alike and a small ridge."""
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    design, b = np.stack((np.ones_like(x), x), axis=1), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ b, -30, 30)))
        slope = design.T @ (weight * (y - p)) - 0.1 * b
        step = np.linalg.solve((design * (weight * p * (1 - p))[:, None]).T @ design + 0.1 * np.eye(2), slope)
        b += np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return float(b[0]), float(b[1])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``score`` (0 to 1, higher: more likely toxic) and ``passages`` to each text.

    ``passages`` holds the segments that chance does not explain, as first
    word, last word and score.  Null and empty texts are scored as texts
    without toxic words.  Rows stay as they are.
    """
    @F.pandas_udf("struct<score:double,passages:array<struct<first:int,last:int,score:double>>>")
    def judge(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = _Weights(model.weights)
        for batch in batches:
            scores, passages = [], []
            for text in batch:
                excess, segments = _excess(text, known)
                z = model.intercept + model.slope * _evidence(excess, model.chance)
                scores.append(1 / (1 + exp(-max(-30.0, min(30.0, z)))))
                passages.append(segments)
            yield pd.DataFrame({"score": scores, "passages": [
                [{"first": a, "last": b, "score": s} for a, b, s in p] for p in passages]})

    judged = docs.drop("score", "passages").withColumn("_judged", judge(F.coalesce(F.col(text_col), F.lit(""))))
    return judged.select(*docs.drop("score", "passages").columns, "_judged.score", "_judged.passages")


def held_out(id_column: Column) -> Column:
    """The third of ids that no model learns from."""
    return F.coalesce(F.pmod(F.crc32(id_column.cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))
