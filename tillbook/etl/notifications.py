"""Build ingest notifications as outbox rows for an email or paging service to consume."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.etl import tables
from tillbook.etl.ingest import Ingest
from tillbook.etl.storing import WRITE_FAILED
from tillbook.operators.frames import union_all


def build_outbox(ingest: Ingest) -> DataFrame:
    """Return one message per rejected branch file, unwritten file, failed job and delivery date.

    ``message_id`` is a hash of the subject and body. A sender that deduplicates on it never repeats
    a message, and resends a daily summary only if it has changed.
    """
    rejections_df = tables.rejected_files(ingest.warehouse).read()
    rejections_df = rejections_df.selectExpr(
        "'rejection' AS kind",
        "drop_date",
        "'Rejected: ' || file_path AS subject",
        "report AS body",
    )
    alerts_df = tables.write_alerts(ingest.warehouse).read()
    is_write_failure = F.col("status") == WRITE_FAILED
    failed_core_files_df = (
        tables.file_status(ingest.warehouse).read().filter(is_write_failure)
    )
    write_failures_df = (
        alerts_df.join(
            ingest.status.read().filter(is_write_failure), "file_path", "left_semi"
        )
        .unionByName(
            alerts_df.join(failed_core_files_df, ["dataset", "file_id"], "left_semi")
        )
        .withColumn(
            "file", F.expr("coalesce(file_path, dataset || ' file ' || file_id)")
        )
        .selectExpr(
            "'failure' kind",
            "drop_date",
            "'Not stored: ' || file subject",
            "error body",
        )
    )
    job_failures_df = (
        tables.job_alerts(ingest.warehouse)
        .read()
        .withColumn("subject", F.expr("'The ' || job || ' failed on ' || day"))
        .selectExpr("'failure' kind", "day drop_date", "subject", "error body")
        .distinct()
    )
    summary_expr = """format_string(
        '%d files saved with %d rows; %d rejected, %d empty, %d duplicate, %d not stored.',
        count_if(saved), sum(rows_saved), count_if(NOT valid), count_if(status = 'empty'),
        count_if(status = 'duplicate'), count_if(status = 'write_failed')
    )"""
    summaries_df = (
        ingest.outcomes()
        .groupBy("drop_date")
        .agg(F.expr(summary_expr).alias("body"))
        .selectExpr(
            "'summary' kind", "drop_date", "'Ingest of ' || drop_date subject", "body"
        )
    )
    messages_df = union_all(
        [rejections_df, write_failures_df, job_failures_df, summaries_df]
    )
    return messages_df.selectExpr(
        "sha2(concat_ws(' ', subject, body), 256) AS message_id", "*"
    )
