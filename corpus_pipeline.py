"""From raw documents to training shards: filter, deduplicate, decontaminate, mix and shard.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Stage outputs are materialized as Parquet, so losing an executor never recomputes an earlier stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from demandsync import build_session
from demandsync.llm import queries
from demandsync.llm.decontamination import drop_contaminated
from demandsync.llm.quality import fit_classifier
from demandsync.llm.sharding import assign_shards, build_regular_tree, write_shards
from demandsync.llm.simhash import SimHashRules, drop_near_duplicates
from demandsync.llm.tables import materialize_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labels in `sf_dir` and drop the documents it rejects."""
    return fit_classifier(docs, queries.training_labels(spark, sf_dir)).keep(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, SimHashRules(shingle_words=4, max_distance=4))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap the benchmark in `sf_dir`."""
    return drop_contaminated(docs, queries.read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source to its target: drop, repeat, or truncate at block boundaries."""
    mixed_df = queries.production_mix(docs).documents(docs)
    return mixed_df.withColumn("n_chars", F.length("text").cast("long"))


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's stored size and checksum, then assign it a shard and slot."""
    records_df = docs.withColumns(queries.stored_size_and_checksum())
    return assign_shards(records_df, build_regular_tree(queries.N_SHARDS))


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in `sf_dir`."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_table(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Run the pipeline with the source and output directories given on the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.source), args.output)


if __name__ == "__main__":
    main()
