"""The operators as jobs over a folder of tables.

Each job takes a session and the folder that holds ``documents``,
``embeddings``, ``pages`` and ``labels``, reads its whole table and returns
one DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.llm import (bpe, credentials, dialogues, html_text, languages, licenses, near_texts, near_vectors,
                           packing, phrases, repeats, top_vectors, toxicity)

REJECTED_FROM = 0.7


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-identical documents, with the number of links of each."""
    return near_texts.near_texts(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What removing repeated passages takes from each document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    return repeats.remove_repeats(docs).select("doc_id", "n_words", "n_removed",
                                               F.sha2("kept_text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all vectors."""
    return top_vectors.top_vectors(_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as pieces of sequences of at most 1024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text they decode to."""
    return bpe.round_trip(_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document, counted by kind and as spans."""
    found = credentials.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    number = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == credentials.KINDS.index(kind))).cast("bigint")
    known = F.filter("secrets", lambda s: s["kind"] != credentials.KINDS.index("entropy"))
    return found.select("doc_id", *(number(k).alias(f"n_{k}") for k in credentials.KINDS if k != "entropy"),
                        F.sha2(credentials.span_list(known), 256).alias("base_sha256"),
                        credentials.span_list(F.col("secrets")).alias("spans"), number("entropy").alias("n_entropy"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices and the documents that hold them."""
    return licenses.find_licenses(_table(spark, folder, "documents"))


def _toxicity_model(spark: SparkSession, folder: str) -> toxicity.ToxicityModel:
    labels = _table(spark, folder, "labels").filter(~toxicity.held_out(F.col("doc_id")))
    return toxicity.train_toxicity(_table(spark, folder, "documents"), labels)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the held-out third."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    scored = toxicity.score_toxicity(docs, _toxicity_model(spark, folder))
    return scored.select("doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= REJECTED_FROM).cast("int").alias("predicted"), "passages")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-identical vectors, with the number of links of each."""
    return near_vectors.near_vectors(_table(spark, folder, "embeddings"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    return html_text.main_texts(_table(spark, folder, "pages"))


def text_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, by a model that never saw the held-out third."""
    docs = _table(spark, folder, "documents").select("doc_id", "text", "lang")
    held_out = toxicity.held_out(F.col("doc_id"))
    found = languages.predict_languages(docs, languages.train_languages(docs.filter(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def dialogue_trie(spark: SparkSession, folder: str) -> DataFrame:
    """Shared beginnings of all conversations, each with up to three opening turns of its block's first."""
    own = dialogues.turn_sequences(_table(spark, folder, "conversations"))
    return dialogues.prefix_trie(dialogues.with_shared_openings(own))


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """Phrases of two and three words that belong together, best 2000 of each language."""
    return phrases.mine_phrases(_table(spark, folder, "documents"))


# Stages of a corpus build: each takes and returns the columns of ``documents``.


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    scored = toxicity.score_toxicity(docs, _toxicity_model(spark, folder))
    return scored.filter(F.col("score") < REJECTED_FROM).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of smallest id from each group of near copies."""
    others = [c for c in docs.columns if c != "doc_id"]
    grouped = near_texts.near_texts(docs, carried=others)
    return grouped.filter("kept").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take repeated passages out of the texts; documents left empty go."""
    cut = repeats.remove_repeats(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return (cut.filter((F.col("n_removed") == 0) | (F.col("n_removed") < F.col("n_words")))
            .withColumn("text", text).withColumn("n_chars", F.length("text").cast("bigint")).select(*docs.columns))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials in the texts."""
    return (credentials.mask_secrets(docs).withColumn("n_chars", F.length("text").cast("bigint"))
            .select(*docs.columns))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the documents into sequences of at most 1024 tokens."""
    return packing.pack_documents(docs)
