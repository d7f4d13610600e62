"""Queries that run the corpus operators with production settings on a directory of tables.

The directory contains `<table>.parquet` for `documents (doc_id, text, source, ...)`,
`labels (doc_id, quality)`, `benchmark (item_id, text)`, `pages (page_id, url, html)` and
`embeddings (vec_id, embedding)`.
"""

from __future__ import annotations

import os
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from demandsync.llm.decontamination import compute_contamination
from demandsync.llm.language_model import score_documents
from demandsync.llm.main_text import extract_main_text, train_extractor
from demandsync.llm.mixing import Mix, sample_mix, pack_blocks
from demandsync.llm.phrase_index import build_index
from demandsync.llm.pivot_search import build_pivot_table, quantize, top_k
from demandsync.llm.quality import fit_classifier
from demandsync.llm.sharding import assign_shards, build_regular_tree, shard_for_id
from demandsync.llm.simhash import find_near_duplicate_groups
from demandsync.llm.token_counts import Vocabulary, count_tokens

N_SHARDS = 40
QUALITY_THRESHOLD = 0.3
VOCABULARY_FILE = "piece_bpe_32k.model"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `source_dir`."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def is_held_out(n_folds: int) -> Column:
    """Return whether a document is in the one fold out of `n_folds` excluded from training.

    Documents with a null id are always held out.
    """
    return F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % n_folds == 0, F.lit(True)
    )


def training_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the 80% training split of the quality labels."""
    return read_table(spark, source_dir, "labels").filter(~is_held_out(5))


def production_mix(docs: DataFrame) -> Mix:
    """Sample as many words as `docs` has, weighting sources 1, 2, 3, 1, ... in sorted order."""
    packed = pack_blocks(docs)
    return sample_mix(packed, dict(zip(packed.sizes, cycle([1, 2, 3]))))


def stored_size_and_checksum() -> dict[str, Column]:
    """Return columns for a document's record size (text bytes plus 16) and its text's CRC-32."""
    text = F.coalesce("text", F.lit(""))
    return {"size": F.octet_length(text).cast("long") + 16, "text_crc32": F.crc32(text)}


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's word count, its source's total and target, and the words sampled."""
    return production_mix(read_table(spark, source_dir, "documents")).taken_words()


def page_texts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract each page's main text and add its character count."""
    pages = read_table(spark, source_dir, "pages")
    texts_df = extract_main_text(pages, train_extractor(pages))
    return texts_df.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each document's quality from 0 to 1, with the cutoff scaled to `QUALITY_THRESHOLD`."""
    docs = read_table(spark, source_dir, "documents")
    classifier = fit_classifier(docs, training_labels(spark, source_dir))
    score = classifier.threshold.score(F.col("rating"), QUALITY_THRESHOLD)
    return classifier.ratings.select(
        "doc_id",
        is_held_out(5).alias("held_out"),
        score.alias("score"),
        (score >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
        "rating",
    )


def token_counts(
    spark: SparkSession, source_dir: str, model_path: str | None = None
) -> DataFrame:
    """Count the unigram tokens in each document.

    `model_path` is a SentencePiece file and defaults to `VOCABULARY_FILE` in `$TOKENIZER_DIR`.
    """
    vocabulary = Vocabulary.from_sentencepiece(
        model_path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )
    counts_df = count_tokens(read_table(spark, source_dir, "documents"), vocabulary)
    return counts_df.select("doc_id", "source", "n_tokens")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the smallest id in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(read_table(spark, source_dir, "documents"))
    fingerprint_hex = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups_df.select(
        "doc_id", fingerprint_hex.alias("fingerprint"), "component_id"
    )


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's word count, benchmark overlap and a digest of the matched items."""
    index = build_index(read_table(spark, source_dir, "documents"))
    sorted_item_ids = F.array_sort(F.col("item_ids").cast("array<string>"))
    return compute_contamination(
        index, read_table(spark, source_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def language_model_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's log probability under a trigram model trained on 90% of the corpus."""
    return score_documents(
        read_table(spark, source_dir, "documents"), ~is_held_out(10)
    ).scores


def shard_placement(
    spark: SparkSession, source_dir: str, n_shards: int = N_SHARDS
) -> DataFrame:
    """Return each document's key-based shard and slot, and its shard after adding one shard."""
    records_df = read_table(spark, source_dir, "documents").withColumns(
        stored_size_and_checksum()
    )
    records_df = records_df.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law")
    )
    assigned_df = assign_shards(
        records_df, build_regular_tree(n_shards), ties=F.struct("text_crc32", "size")
    )
    return assigned_df.withColumn(
        "grown_shard", shard_for_id(F.col("doc_id"), build_regular_tree(n_shards + 1))
    )


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the top five other vectors by inner product for each id divisible by 50."""
    embeddings = read_table(spark, source_dir, "embeddings")
    table = build_pivot_table(
        embeddings.withColumn("vector", quantize(F.col("embedding")))
    )
    return top_k(table, table.rows.filter(F.col("vec_id") % 50 == 0), k=5)
