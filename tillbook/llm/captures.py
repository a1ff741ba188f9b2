"""Assembles WARC records into captures: a response with its requests and metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillbook.llm.frames import broadcast_if_small
from tillbook.storage.scratch import materialize

# Response records contain the fetched content; auxiliary records describe the fetch.
RESPONSE_TYPES = ("response", "revisit", "resource")
AUXILIARY_TYPES = ("request", "metadata")


def assemble_captures(records_df: DataFrame, records_per_row: int = 1000) -> DataFrame:
    """Group WARC records into one row per capture.

    The output columns are ``capture_id``, ``part``, ``response``, ``requests`` and ``metadata``.

    `records_df` requires ``record_id``, ``record_type`` and ``concurrent_to``. Each record is
    nested as a struct of all its columns, regardless of name, so drop unneeded payloads first.
    Records may be in any file and order. Links are undirected, and an auxiliary record may also
    link to its response through another auxiliary record. If several responses are reachable, the
    nearest is chosen, with ties broken by the smallest ID.

    An auxiliary record with no reachable response, e.g. after a failed fetch, forms a capture with
    a null response, together with the auxiliary record it references. A missing ID is replaced by
    a content hash, and records are deduplicated by ID. Other record types, such as ``warcinfo``,
    are dropped. A capture with more than `records_per_row` records is split across several rows,
    numbered by ``part``, with the response in part 0. All other captures have only part 0.
    """
    record_struct = F.struct("*")
    records_df = materialize(
        records_df.filter(
            F.col("record_type").isin(*RESPONSE_TYPES, *AUXILIARY_TYPES)
        ).select(
            F.coalesce("record_id", F.md5(F.to_json(record_struct))).alias("id"),
            F.col("record_type").isin(*RESPONSE_TYPES).alias("is_answer"),
            "concurrent_to",
            record_struct.alias("record"),
        )
    )
    capture_ids_df = materialize(_assign_capture_ids(records_df.drop("record")))
    oversized_df = materialize(
        capture_ids_df.groupBy("capture_id")
        .agg(F.ceil(F.count("*") / records_per_row).alias("parts"))
        .filter("parts > 1")
    )
    part = F.when(~F.col("is_answer"), F.pmod(F.xxhash64("id"), "parts"))

    def collect_records(*types: str) -> Column:
        matching = F.when(
            F.col("record.record_type").isin(*types), F.struct("id", "record")
        )
        return F.array_sort(F.collect_list(matching), _compare_by_id)["record"]

    return (
        records_df.dropDuplicates(["id"])
        .join(
            capture_ids_df.join(broadcast_if_small(oversized_df), "capture_id", "left"),
            "id",
        )
        .groupBy("capture_id", F.coalesce(part, F.lit(0)).alias("part"))
        .agg(
            F.get(collect_records(*RESPONSE_TYPES), 0).alias("response"),
            collect_records("request").alias("requests"),
            collect_records("metadata").alias("metadata"),
        )
    )


def _compare_by_id(one: Column, other: Column) -> Column:
    return (
        F.when(one["id"] < other["id"], -1)
        .when(one["id"] > other["id"], 1)
        .otherwise(0)
    )


def _assign_capture_ids(records_df: DataFrame) -> DataFrame:
    """Assign a ``capture_id`` to each record ``id`` by label propagation over the record links.

    Each record starts with its own label (the ``claim`` column) and keeps the minimum label seen
    over two rounds of propagation. Labels are ordered by rank, with responses ahead of auxiliary
    records, then by hop count, so a response always keeps its own label.
    """
    links_df = records_df.select("id", F.explode("concurrent_to").alias("neighbour"))
    edges_df = links_df.union(links_df.select("neighbour", "id"))
    has_links = F.coalesce(F.array_size("concurrent_to") > 0, F.lit(False))
    rank = F.when(F.col("is_answer"), 0).when(~has_links, 1).otherwise(2)
    label = F.struct(
        rank.alias("standing"), F.lit(0).alias("hops"), F.col("id").alias("leader")
    )
    labels_df = messages_df = records_df.select("id", label.alias("claim"))
    for _ in range(2):
        next_label = F.col("claim").withField("hops", F.col("claim.hops") + 1)
        messages_df = (
            messages_df.join(edges_df, "id")
            .select("neighbour", next_label)
            .toDF("id", "claim")
        )
        messages_df = messages_df.groupBy("id").agg(F.min("claim").alias("claim"))
        labels_df = labels_df.union(messages_df)
    return labels_df.groupBy("id").agg(F.min("claim")["leader"].alias("capture_id"))
