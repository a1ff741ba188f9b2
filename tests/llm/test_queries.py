"""Test the queries and the pipeline on a realistic sample corpus and an empty corpus."""

from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, documents, sorted_rows
from tillbook.llm import frames, queries

TABLES = ("documents", "pages", "labels", "benchmark")


@pytest.fixture(autouse=True)
def small_portions(monkeypatch):
    monkeypatch.setattr(frames, "PORTION_BYTES", 200_000)


@pytest.fixture
def select(sample_dir):
    """Return a function that runs DuckDB SQL on the sample corpus and DataFrames passed by name."""

    def run_query(sql, **dataframes):
        with duckdb.connect() as connection:
            for name in TABLES:
                connection.register(
                    name, pq.read_table(Path(sample_dir) / f"{name}.parquet")
                )
            for name, df in dataframes.items():
                connection.register(name, df.toArrow())
            return connection.sql(sql).fetchall()

    return run_query


@pytest.mark.parametrize("name", ["archived_pages", "near_duplicate_groups"])
def test_query_matches_reference_sql(spark, sample_dir, select, name):
    actual = getattr(queries, name)(spark, sample_dir).collect()
    assert sorted_rows(actual) == sorted_rows(select(queries.get_reference_sql(name)))


def test_token_counts_are_consistent_with_stored_tokens(spark, sample_dir, select):
    assert (
        select(
            """SELECT bool_and(stored.n_tokens = counted.n_tokens + 1 AND n_bytes = strlen(text)
            AND over_limit = (counted.n_tokens > 512)), count(*) = (SELECT count(*) FROM documents)
        FROM documents JOIN counted USING (doc_id) JOIN stored USING (doc_id)""",
            counted=queries.token_counts(spark, sample_dir),
            stored=queries.stored_tokens(spark, sample_dir),
        )
        == [(True, True)]
    )


def test_language_model_beats_unigram_baseline_on_held_out_texts(
    spark, sample_dir, select
):
    assert (
        select(
            """SELECT avg((score > base_score)::INT) FILTER (held_out) > 0.9,
            sum(n_tokens) FILTER (NOT held_out) = max(train_tokens) FROM scores""",
            scores=queries.language_model_scores(spark, sample_dir),
        )
        == [(True, True)]
    )


def test_both_quality_filters_agree_with_held_out_labels(spark, sample_dir, select):
    assert (
        select(
            """SELECT avg((predicted = quality)::INT) > 0.98, avg((kept::INT = quality)::INT) > 0.95,
            bool_or(kept AND base_failed)
        FROM labels JOIN scores USING (doc_id) JOIN verdicts USING (doc_id) WHERE held_out""",
            scores=queries.quality_scores(spark, sample_dir),
            verdicts=queries.rule_verdicts(spark, sample_dir),
        )
        == [(True, True, False)]
    )


def test_detects_benchmark_leaks_and_licence_notices(spark, sample_dir, select):
    assert (
        select(
            """SELECT bool_and(contaminated = EXISTS (FROM benchmark b WHERE contains(d.text, b.text))),
            bool_and(('MIT' IN licences) = contains(d.text, 'under the MIT License'))
        FROM documents d JOIN leaks USING (doc_id) JOIN scanned USING (doc_id)""",
            leaks=queries.benchmark_leaks(spark, sample_dir),
            scanned=queries.document_licences(spark, sample_dir),
        )
        == [(True, True)]
    )


def test_stages_drop_bad_documents_and_pack_clean_ones(
    spark, sample_dir, select, tmp_path
):
    docs = queries.read_table(spark, sample_dir, "documents")
    edge_case_df = documents(spark, EDGE_CASE_ROWS).withColumn(
        "doc_id", F.col("doc_id") - 100
    )
    docs = docs.union(docs.limit(50)).unionByName(
        edge_case_df, allowMissingColumns=True
    )
    conflicting_columns = ("score", "kept", "contaminated", "row", "ids")
    docs = docs.withColumns(dict.fromkeys(conflicting_columns, F.lit("own")))
    stage_outputs, expected_dtypes = {}, docs.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        stage(spark, docs, sample_dir).write.parquet(str(tmp_path / name))
        docs = stage_outputs[name] = spark.read.parquet(str(tmp_path / name))

    [(low_quality, recall, too_short, duplicates, leaks, unpacked, fill_ratio)] = (
        select(
            """SELECT
            (SELECT count(*) FROM quality_classifier JOIN labels USING (doc_id) WHERE quality = 0),
            (SELECT avg((doc_id IN (SELECT doc_id FROM quality_rules) IS TRUE)::INT)
                FROM labels WHERE quality = 1),
            (SELECT count(*) FROM quality_rules WHERE len(regexp_extract_all(text, '\\S+')) < 10),
            (SELECT count(*) - count(DISTINCT text) FROM near_duplicates),
            (SELECT count(*) FROM decontamination d JOIN benchmark b ON contains(d.text, b.text)),
            (SELECT count(*) FROM decontamination) - (SELECT count(*) FROM packing WHERE start = 0),
            (SELECT sum(length) / count(DISTINCT sequence_id) / 4096 FROM packing)""",
            **stage_outputs,
        )
    )
    assert (low_quality, too_short, duplicates, leaks, unpacked) == (0, 0, 0, 0, 0)
    assert recall > 0.95 and fill_ratio > 0.97


def test_pipeline_handles_empty_corpus(spark, sample_dir, tmp_path):
    for name in TABLES:
        schema = pq.read_schema(Path(sample_dir) / f"{name}.parquet")
        pq.write_table(schema.empty_table(), tmp_path / f"{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
