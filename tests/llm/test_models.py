"""Vectors, tokens, packing, toxicity and the corpus pipeline on small rows."""

import math
import os
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from fleetlens.llm.bpe import ByteBpe, round_trip, vocabulary_path
from fleetlens.llm.near_vectors import near_vectors
from fleetlens.llm.packing import best_fit_decreasing, fewest_bins, pack_documents
from fleetlens.llm.top_vectors import top_vectors
from fleetlens.llm.toxicity import held_out, maximal_segments, score_toxicity, train_toxicity

ODD_VECTORS = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [float("inf")] * 16)]


def _vectors(spark):
    random = np.random.default_rng(1)
    x = random.standard_normal((150, 16))
    x[50:100] = x[0] + 0.05 * random.standard_normal((50, 16))
    x[100:120] = x[1]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    return x, spark.createDataFrame(rows + ODD_VECTORS, "vec_id bigint, embedding array<double>")


def test_repeated_and_null_vector_ids_keep_their_own_links(spark):
    rows = [(5, [1.0, 0.0]), (5, [0.0, 1.0]), (7, [0.01, 1.0]), (None, [1.0, 0.01]), (None, [-1.0, 0.0]), (None, None)]
    got = near_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    assert sorted(map(tuple, got), key=str) == sorted(
        [(5, 1, 5, True), (5, 1, 5, True), (7, 1, 5, False), (None, 1, 5, False), (None, 0, None, True), (None, 0, None, True)], key=str)


def test_near_vectors_match_all_cosines(spark):
    x, table = _vectors(spark)
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.9
    got = {r["vec_id"]: r for r in near_vectors(table).collect()}
    assert [got[i]["n_links"] for i in range(150)] == (near.sum(1) - 1).tolist()
    assert got[70]["component_id"] == 0 and got[110]["component_id"] == 1
    assert all(got[i]["n_links"] == 0 and got[i]["kept"] for i, _ in ODD_VECTORS)


def test_top_vectors_match_all_products(spark):
    x, table = _vectors(spark)
    scores = np.floor(256 * x).astype(int) @ np.floor(256 * x).astype(int).T
    got = defaultdict(list)
    for r in top_vectors(table, F.col("vec_id") % 50 == 0, block_rows=40).orderBy("query_id", "rank").collect():
        got[r["query_id"]].append((r["vec_id"], r["score"]))
    assert set(got) == {0, 50, 100}
    for q, found in got.items():
        assert found == sorted(((i, scores[q, i]) for i in range(150) if i != q), key=lambda p: (-p[1], p[0]))[:5]


def test_ids_and_texts_equal_the_tokenizers_library():
    path = vocabulary_path()
    own, other = ByteBpe(path), Tokenizer.from_file(path)
    random.seed(1)
    texts = ["", " ", "a  b", "foo \n\n  bar", "it's 'll  don't\x1c x", "a<|endoftext|>b  <|endoftext|>", "日本語 ²³",
             "x" * 5000, "é \x85 k", "\U0001F44D\U0001F3FD  q"]
    texts += ["".join(random.choice(" \n\tab'1.,és<|") for _ in range(random.randint(1, 14))) for _ in range(1000)]
    for text, ids in zip(texts, own.encode_all(texts)):
        expected = other.encode(text, add_special_tokens=False).ids
        assert list(memoryview(ids).cast("I")) == expected, text
        assert own.decode(ids).decode() == other.decode(expected, skip_special_tokens=False)


def test_packing_is_gapless_and_near_its_bound(spark):
    random.seed(2)
    texts = [(i, "word " * random.randint(0, 900)) for i in range(400)] + [(400, None), (401, "long " * 5000), (5, "a"), (5, "a")]
    rows = pack_documents(spark.createDataFrame(texts, "doc_id bigint, text string")).collect()
    sequences, starts = defaultdict(list), defaultdict(int)
    for r in sorted(rows, key=lambda r: (r["doc_id"], r["piece"])):
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        if r["doc_id"] != 5:
            assert r["start"] == starts[r["doc_id"]]
            starts[r["doc_id"]] += r["length"]
    for placed in sequences.values():
        end = 0
        for offset, length in sorted(placed):
            assert offset == end
            end += length
        assert end <= 1024
    total = sum(r["length"] for r in rows)
    assert len(sequences) <= math.ceil(total / 1024) + 2


def test_bound_never_exceeds_a_packing():
    random = np.random.default_rng(4)
    for high in (30, 60, 101):
        lengths = random.integers(1, high, 200)
        bins, _ = best_fit_decreasing(lengths, 100)
        assert fewest_bins(lengths, 100) <= bins.max() + 1
    assert fewest_bins(np.full(10, 60), 100) == 10


def _best_segments(weights, first=0):
    """The best segment (the shortest if equal), then those left and right of it."""
    spans = [(sum(weights[a:b]), a - b, a, b) for a in range(len(weights)) for b in range(a + 1, len(weights) + 1)]
    score, _, a, b = max(spans, default=(0, 0, 0, 0))
    if score <= 0:
        return []
    return (_best_segments(weights[:a], first) + [(first + a, first + b - 1, score)]
            + _best_segments(weights[b:], first + b))


def test_segments_match_searching_all_of_them():
    random.seed(7)
    for _ in range(300):
        weights = [random.randint(-40, 40) / 8 + random.random() / 64 for _ in range(random.randint(0, 14))]
        got, want = maximal_segments(weights), _best_segments(weights)
        assert [s[:2] for s in got] == [s[:2] for s in want]
        assert np.allclose([s[2] for s in got], [s[2] for s in want])


def test_large_ids_stay_exact_beside_null_ids(spark):
    large = (1 << 60) + 1
    docs = spark.createDataFrame([(large, "a b"), (None, "a b"), (large, None)], "doc_id bigint, text string").coalesce(1)
    for result in (round_trip(docs), pack_documents(docs)):
        assert sorted(str(r["doc_id"]) for r in result.collect()) == [str(large), str(large), "None"]


def test_toxicity_on_held_out_texts(spark):
    random.seed(6)
    rude = ["blorf", "snagg", "quirp"]  # invented words that stand for insults
    rows = []
    for i in range(600):
        words = [f"w{random.randint(0, 60)}" for _ in range(random.randint(5, 80))]
        if i % 5 == 0:
            words[1:1] = [random.choice(rude) + random.choice(["", "ing", "s"]) for _ in range(3)]
        rows.append((i, " ".join(words), int(i % 5 == 0)))
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows] + [(1000, None), (1001, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id bigint, toxic int").filter(~held_out(F.col("doc_id")))
    scored = {r["doc_id"]: r["score"] for r in score_toxicity(docs, train_toxicity(docs, labels)).collect()}
    assert all((scored[i] >= 0.7) == bool(y) for i, _, y in rows)
    assert scored[1000] == scored[1001] < 0.7
    model = train_toxicity(docs, labels)
    short = spark.createDataFrame([("hello",), ("thank you",), ("w1",)], "text string")
    assert {r["score"] for r in score_toxicity(short, model).collect()} == {scored[1000]}
    unknown = train_toxicity(docs, labels.filter("toxic > 1"))
    assert {r["score"] < 0.7 for r in score_toxicity(docs, unknown).collect()} == {True}


@pytest.mark.parametrize("scale", ["sf0.001"])
def test_pipeline_packs_what_every_stage_keeps(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns
        assert kept.count() > 0.6 * docs.count()
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() > 100
