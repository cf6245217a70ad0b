"""Prepare a text corpus for training: from raw documents to packed sequences.

Each stage takes (spark, docs, folder) and works on all that the one before it
kept.  ``run`` writes every stage's result to the shared checkpoint folder and reads it again,
so a lost executor never sets the job back by more than a stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartcast.llm import language_id, line_dedup, mixing, ngram_join, packing
from cartcast.llm.queries import END_OF_TEXT, documents, source_weights, tokenizer_file
from cartcast.session import fresh_location


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without a letter to judge by; fill in missing languages, if any are known to learn from."""
    prototypes = language_id.learn_prototypes(docs, "text", "lang")
    if not prototypes.languages:
        return docs.where(language_id.has_letter(F.col("text")))
    judged = language_id.identify(docs, "text", prototypes).where(F.col("lang_pred") != language_id.UNDETERMINED)
    return judged.withColumn("lang", F.coalesce("lang", "lang_pred")).select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take out passages of three lines that stand earlier, and documents of which nothing stays."""
    cut = line_dedup.drop_repeated_lines(docs, "doc_id", "text")
    cut = cut.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents that share 80 % of their five-word shingles, keep the one with the smallest id."""
    groups = ngram_join.similar_documents(docs, "doc_id", "text")
    later = groups.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(later, "doc_id", "left_anti").select(*docs.columns).dropDuplicates(["doc_id", "text"])


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Take documents as often as the weights of their sources ask for, at most three times."""
    mixed = mixing.mix_sources(docs, mixing.word_count(F.col("text")), "source", source_weights(docs))
    return mixing.take_copies(mixed).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenize the documents and place their token ids in sequences of 2048 tokens."""
    return packing.pack_texts(docs, "doc_id", "text", tokenizer_file(), END_OF_TEXT, with_ids=True)


STAGES = [
    ("language ID", keep_known_languages),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_similar),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = documents(spark, folder)
    for name, stage in STAGES:
        written = fresh_location(spark, name.replace(" ", "_"))
        stage(spark, docs, folder).write.parquet(written)
        docs = spark.read.parquet(written)
    return docs
