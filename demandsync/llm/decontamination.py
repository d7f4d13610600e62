"""Detect and drop training documents that overlap a benchmark, using a positional index."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from demandsync.filesystem import passing_folder
from demandsync.llm.phrase_index import build_index, find_passages, indexed_documents
from demandsync.llm.tables import (
    document_id,
    join_lookup,
    text_hash,
    restore_columns,
    wrap,
)
from demandsync.session import get_shared_dir

_DOCUMENT_KEY = ["segment", "doc_no"]


@dataclass(frozen=True)
class ContaminationRule:
    """A document is contaminated if benchmark windows cover at least `min_share` of its words.

    `window_words` and `slop` define what counts as a window match; see `find_passages`.
    """

    window_words: int = 13
    slop: int = 0
    min_share: Fraction = Fraction(1, 20)


def compute_contamination(
    index_df: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Compute each indexed document's overlap with the `(item_id, text)` rows of `benchmark_df`.

    Return one row per document, including duplicates: `doc_id`, `text_hash`, `n_words`, `n_hit`
    (words in any matched passage, each counted once), the sorted distinct matching `item_ids`, and
    `contaminated`. A document with no words or no hits is clean, so an empty benchmark flags
    nothing. An item with a null id counts toward `n_hit` but is omitted from `item_ids`.
    """
    passages_df = find_passages(index_df, benchmark_df, rule.window_words, rule.slop)
    doc_window = Window.partitionBy(*_DOCUMENT_KEY).orderBy("start")
    prev_max_stop = F.max("stop").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    n_new_hits = F.greatest(
        F.col("stop") - F.greatest("start", prev_max_stop), F.lit(0)
    )
    hits_df = (
        passages_df.withColumn("n_hit", n_new_hits)
        .groupBy(*_DOCUMENT_KEY)
        .agg(
            F.sum("n_hit").alias("n_hit"),
            F.array_sort(F.collect_set("item_id")).alias("items"),
        )
    )
    n_hit = F.coalesce("n_hit", F.lit(0))
    threshold = rule.min_share
    meets_threshold = (
        n_hit * threshold.denominator >= F.col("n_words") * threshold.numerator
    )
    return (
        indexed_documents(index_df)
        .join(hits_df.hint("merge"), _DOCUMENT_KEY, "left")
        .select(
            "doc_id",
            "text_hash",
            "n_words",
            n_hit.alias("n_hit"),
            F.coalesce("items", F.array()).alias("item_ids"),
            ((n_hit > 0) & meets_threshold).alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark_df: DataFrame,
    rule: ContaminationRule = ContaminationRule(),
) -> DataFrame:
    """Return the uncontaminated rows of `docs`, unchanged. See `compute_contamination`."""
    spark = docs.sparkSession
    wrapped_df = wrap(docs, F.struct(document_id(), text_hash()).alias("key"))
    with passing_folder(spark, get_shared_dir(spark)) as temp_dir:
        report_df = compute_contamination(
            build_index(docs, f"{temp_dir}/index"), benchmark_df, rule
        )
        keys_df = report_df.filter("contaminated").select(
            F.struct("doc_id", "text_hash").alias("key")
        )
        return restore_columns(
            join_lookup(wrapped_df, keys_df.distinct(), "key", "left_anti")
        )
