"""Landed input tables, one Parquet dataset per name under a base folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

PAYMENT_FILES = "payment_files"
PAYMENT_LINES = "payment_lines"
LANDED_FILES = "landed_files"
API_PAYLOADS = "api_payloads"
HTML_PAGES = "html_pages"
INGEST_LOG = "ingest_log"
STATE_CODES = "state_codes"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read ``<base_dir>/<name>.parquet``; filters and projections applied
    later are pushed into this scan by the optimizer."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
