"""Turn raw documents into training sequences: filter, deduplicate, decontaminate and pack.

Each stage takes (spark, docs, corpus_dir) and processes the full output of the previous stage.
Filter stages preserve all input columns, regardless of their names. Null and empty texts are
dropped in the first stage and duplicate rows in the third. Null ids are treated like any other
id, and every stage accepts an empty DataFrame.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm import queries
from tillbook.llm.decontamination import find_leaks
from tillbook.llm.near_duplicates import drop_near_duplicates
from tillbook.llm.quality_classifier import score_quality
from tillbook.llm.quality_rules import apply_rules
from tillbook.operators.frames import spread
from tillbook.storage.scratch import ScratchSpace, materialize


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Train a classifier on the corpus labels and keep documents that meet the quality threshold."""
    model = queries.build_quality_model(spark, docs, corpus_dir)
    return _filter_documents(
        docs, partial(score_quality, model=model), F.col("score") >= queries.MIN_QUALITY
    )


def keep_rule_abiding(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep documents that pass all quality rules."""
    return _filter_documents(docs, apply_rules, F.col("kept"))


def keep_one_per_group(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each group of near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> DataFrame:
    """Keep documents that contain no item from the corpus's benchmark table."""
    benchmark = queries.read_table(spark, corpus_dir, "benchmark")
    return _filter_documents(
        docs, partial(find_leaks, benchmark=benchmark), ~F.col("contaminated")
    )


def pack(spark: SparkSession, docs: DataFrame, corpus_dir: str) -> DataFrame:
    """Pack documents into sequences and return each piece with its token ids and position."""
    return queries.pack_into_pieces(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("quality_rules", keep_rule_abiding),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in the corpus directory `sf_dir`.

    Each stage's output is written to shared storage and read back, so losing an executor recomputes
    at most one stage. Only the final output is retained after the call returns.
    """
    docs = spread(queries.read_table(spark, sf_dir, "documents"), "doc_id")
    *filter_stages, (_, final_stage) = STAGES
    with ScratchSpace(spark, "corpus") as scratch:
        for _, stage in filter_stages:
            docs = scratch.keep(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))


def _filter_documents(
    docs: DataFrame, annotate: Callable[[DataFrame], DataFrame], condition: Column
) -> DataFrame:
    """Filter by `condition` on the columns `annotate` adds, returning only the original columns."""
    wrapped_df = docs.select("text", F.struct("*").alias("row"))
    return annotate(wrapped_df).filter(condition).select("row.*")
