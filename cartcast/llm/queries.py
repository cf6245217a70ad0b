"""Corpus jobs over a folder that holds ``documents``, ``labels`` and ``embeddings`` as Parquet."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.llm import (embedding_links, language_id, lexical_search, line_dedup, mixing, ngram_join, packing,
                          substring_dedup, token_files, toxicity)
from cartcast.operators.ordering import with_position
from cartcast.session import fresh_location

END_OF_TEXT = 1
END_OF_DOCUMENT = 2  # in token files


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def _id_bucket(buckets: int):
    """A fixed part of all documents, by checksum of the id, to hold out for evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % buckets


def tokenizer_file(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each tokenized document stands in the training sequences."""
    return packing.pack_texts(documents(spark, folder), "doc_id", "text", tokenizer_file(), END_OF_TEXT)


def source_weights(docs: DataFrame) -> DataFrame:
    """Weights 1, 2, 3, 1, ... for the sources in alphabetical order, null last."""
    sources = with_position(docs.select("source").distinct(), [F.col("source").asc_nulls_last()])
    return sources.select("source", ((F.col("position") - 1) % 3 + 1).alias("weight"))


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a weighted mix of all sources takes."""
    docs = documents(spark, folder).select("doc_id", "source", mixing.word_count(F.col("text")).alias("words"))
    mixed = mixing.mix_sources(docs, F.col("words"), "source", source_weights(docs))
    return mixed.select("doc_id", "source", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "copies")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out."""
    docs = documents(spark, folder)
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    model = toxicity.learn_toxicity(docs.where(_id_bucket(3) != 1), labels.where(_id_bucket(3) != 1),
                                    "doc_id", "text", "toxic")
    scored = docs.select("doc_id", (_id_bucket(3) == 1).alias("held_out"),
                         toxicity.toxicity(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages that stand in earlier ones."""
    return line_dedup.drop_repeated_lines(documents(spark, folder), "doc_id", "text")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a quarter of the labels is held out."""
    docs = documents(spark, folder)
    held_out = _id_bucket(4) == 2
    prototypes = language_id.learn_prototypes(docs.where(~held_out), "text", "lang")
    return language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), "text",
                                prototypes).drop("text")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles."""
    return ngram_join.similar_documents(documents(spark, folder), "doc_id", "text", ngram_join.Similarity(4, 85))


def deduplicated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document without the passages of 50 bytes that earlier ones hold."""
    return substring_dedup.drop_repeated_passages(documents(spark, folder), "doc_id", "text")


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings that are nearly the same (cosine of at least 0.95)."""
    return embedding_links.link_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"), "vec_id", "embedding")


def tokens_in_files(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's token ids stand in files written by ascending id, and their checksum, as read back."""
    path = fresh_location(spark, "tokens")
    token_files.write_tokens(documents(spark, folder), "doc_id", "text", tokenizer_file("byte_bpe_50k.json"),
                             END_OF_DOCUMENT, path)
    return token_files.read_tokens(spark, path).select(
        F.col("key").alias("doc_id"), "start", "n_tokens", token_files.ids_crc32(F.col("ids")).alias("ids_crc32"))


def benchmark_hits(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to find leaked test items."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    found = lexical_search.search(documents(spark, folder), "doc_id", "text", items, "item_id", "text", top=50)
    return found.select("item_id", "rank", "doc_id", "score")
