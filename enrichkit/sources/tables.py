"""Reading the input tables of a run.

Each input is a Parquet directory or file named after the table, below one
folder (``<folder>/<table>.parquet``).  Reads are plain ``spark.read.parquet``
scans, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SITE_VISITS = "site_visits"
PURCHASES = "purchases"
TRANSACTION_FILES = "transaction_files"
RETRIED_FILES = "retried_files"
API_RESPONSES = "api_responses"
UPLOAD_EVENTS = "upload_events"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a whole Parquet directory (or file); the schema comes from its footers."""
    return spark.read.parquet(path)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``folder``."""
    return scan_parquet(spark, table_path(folder, name))
