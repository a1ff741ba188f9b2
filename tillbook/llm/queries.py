"""Jobs that run each operator with its production settings on the tables in a corpus directory.

The directory contains ``documents``, ``pages``, ``labels`` and ``benchmark``, each a Parquet file
or directory named ``<name>.parquet``. Jobs that write files take a new output `folder`; if it is
omitted, they write to a scratch path under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from datetime import UTC, datetime
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.captures import assemble_captures
from tillbook.llm.decontamination import find_leaks
from tillbook.llm.kneser_ney import train_language_model
from tillbook.llm.licences import scan_licences
from tillbook.llm.minhash import SimilarityConfig
from tillbook.llm.near_duplicates import near_duplicate_components
from tillbook.llm.packing import list_pieces, pack_documents
from tillbook.llm.perplexity import score_perplexity
from tillbook.llm.quality_classifier import (
    QualityModel,
    score_quality,
    train_quality_model,
)
from tillbook.llm.quality_rules import (
    MAX_REPEAT_PERCENT,
    MIN_WORDS,
    apply_rules,
    add_text_statistics,
)
from tillbook.llm.token_counts import count_tokens
from tillbook.llm.token_files import read_token_files, write_token_files
from tillbook.llm.tokenizing import get_tokenizer_path
from tillbook.llm.warc import read_records, write_archives
from tillbook.operators.frames import spread
from tillbook.storage import paths
from tillbook.storage.scratch import materialize, new_scratch_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
END_ID = 2
TOKEN_LIMIT = 512
SEQUENCE_TOKENS = 4096
MIN_QUALITY = 0.7

# WARC records require a date, but the pages table has no fetch timestamp.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)


def read_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read the corpus table `name`."""
    return spark.read.parquet(paths.join(corpus_dir, f"{name}.parquet"))


def get_reference_sql(name: str) -> str:
    """Return the DuckDB SQL that tests use as an independent reference for the job `name`."""
    return (
        resources.files(__package__).joinpath("sql", f"{name}.sql").read_text("utf-8")
    )


def token_counts(
    spark: SparkSession, corpus_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents over the token limit."""
    tokenizer_file = get_tokenizer_path(BYTE_TOKENIZER, tokenizers)
    counts_df = count_tokens(_read_documents(spark, corpus_dir), tokenizer_file)
    over_limit = (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit")
    return counts_df.select("doc_id", "n_bytes", "n_tokens", over_limit)


def archived_pages(
    spark: SparkSession, corpus_dir: str, folder: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, then read them back and summarise each capture.

    A revisit record reports the payload size and digest of the response that it ``refers_to``.
    """
    folder = folder or new_scratch_path(spark, "archives")
    write_archives(read_table(spark, corpus_dir, "pages"), folder, UNKNOWN_CAPTURE_TIME)
    fields = F.when(F.col("record_type") == "metadata", F.col("payload").cast("string"))
    records = read_records(spark, folder).select(
        "record_id",
        "record_type",
        "concurrent_to",
        "refers_to",
        F.octet_length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        F.regexp_extract(fields, r"page-id: (\S+)", 1)
        .try_cast("long")
        .alias("page_id"),
    )
    captures = materialize(
        assemble_captures(records).selectExpr(
            "capture_id",
            "coalesce(response.refers_to, capture_id) AS stored_in",
            "get(metadata, 0).page_id AS page_id",
            "1 + size(requests) + size(metadata) AS n_records",
            "response",
        )
    )
    payload_lookup = captures.selectExpr(
        "capture_id AS stored_in", "page_id AS holder", "response AS held"
    )
    return captures.join(payload_lookup, "stored_in", "left").selectExpr(
        "page_id",
        "held.payload_bytes",
        "held.payload_digest",
        "response.record_type",
        "IF(response.record_type = 'revisit', holder, NULL) AS refers_to",
        "n_records",
    )


def pack_into_pieces(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """Pack `docs` into training sequences and return each piece's position, ids and checksum."""
    tokenizer_file = get_tokenizer_path(WORD_TOKENIZER, tokenizers)
    pieces = list_pieces(pack_documents(docs, tokenizer_file, END_ID, SEQUENCE_TOKENS))
    return pieces.select(
        "doc_id",
        "start",
        "length",
        _checksum(),
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(
    spark: SparkSession, corpus_dir: str, tokenizers: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_into_pieces(_read_documents(spark, corpus_dir), tokenizers).drop("ids")


def language_model_scores(
    spark: SparkSession, corpus_dir: str, folder: str | None = None
) -> DataFrame:
    """Train a trigram model with one of seven folds held out, then score all documents."""
    docs = _read_documents(spark, corpus_dir).withColumn(
        "held_out", _is_holdout(folds=7)
    )
    model = train_language_model(
        docs.filter("NOT held_out"), folder or new_scratch_path(spark, "model")
    )
    return score_perplexity(docs, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def build_quality_model(
    spark: SparkSession, docs: DataFrame, corpus_dir: str
) -> QualityModel:
    """Train a quality model on `docs`, holding out a quarter of the labels for evaluation."""
    labels = read_table(spark, corpus_dir, "labels")
    return train_quality_model(docs, labels.filter(~_is_holdout(folds=4)))


def quality_scores(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Score document quality from 0 to 1, and flag documents that meet the quality threshold."""
    docs = _read_documents(spark, corpus_dir)
    return score_quality(docs, build_quality_model(spark, docs, corpus_dir)).select(
        "doc_id",
        _is_holdout(folds=4).alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
    )


def rule_verdicts(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return each document's text statistics and whether it passes the quality rules."""
    too_short = F.col("n_words") < MIN_WORDS
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")
    return add_text_statistics(apply_rules(_read_documents(spark, corpus_dir))).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (too_short | repetitive).alias("base_failed"),
        "kept",
    )


def near_duplicate_groups(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    return near_duplicate_components(
        _read_documents(spark, corpus_dir), SimilarityConfig(shingle_words=4)
    )


def benchmark_leaks(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Check each document for benchmark contamination and list the leaked items."""
    leaks_df = find_leaks(
        _read_documents(spark, corpus_dir), read_table(spark, corpus_dir, "benchmark")
    )
    return leaks_df.select("doc_id", "contaminated", "leaks")


def document_licences(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Return the licences declared in each document and their most restrictive terms."""
    licences_df = scan_licences(read_table(spark, corpus_dir, "documents"))
    return licences_df.select(
        "doc_id", "licences", "licence_terms", "licence_sentences"
    )


def stored_tokens(
    spark: SparkSession,
    corpus_dir: str,
    folder: str | None = None,
    tokenizers: str | None = None,
) -> DataFrame:
    """Write token files, then read them back and return each document's position and checksum."""
    folder = folder or new_scratch_path(spark, "tokens")
    tokenizer_file = get_tokenizer_path(BYTE_TOKENIZER, tokenizers)
    write_token_files(
        _read_documents(spark, corpus_dir), folder, tokenizer_file, END_ID
    )
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", _checksum()
    )


def _read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return spread(
        read_table(spark, corpus_dir, "documents").select("doc_id", "text"), "doc_id"
    )


def _is_holdout(folds: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(2)


def _checksum() -> Column:
    return F.crc32("ids").alias("ids_crc32")
