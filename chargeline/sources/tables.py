"""The landing tables: file records, worksheet rows and console requests.

Workbooks are delivered as their worksheet rows (one list of cell texts per
sheet row), the way a spreadsheet reader returns them, next to a record per
landing file.  Schemas are declared, never inferred.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

LANDING_FILES_SCHEMA = ("file_id bigint, path string, size_bytes bigint, "
                        "modified_at timestamp, header_bytes binary")
SHEET_ROWS_SCHEMA = "file_id bigint, sheet_index int, sheet_row int, cells array<string>"
CONSOLE_REQUESTS_SCHEMA = ("request_id bigint, requested_at timestamp, action string, "
                           "state_label string, district_label string")
COMMISSIONING_SCHEMA = "notice_id bigint, file_id bigint, sheet_row int, commissioned_at timestamp"

LANDING_FILES = "landing_files"
REGISTRATION_ROWS = "registration_rows"
CHARGER_ROWS = "charger_rows"
CONSOLE_REQUESTS = "console_requests"
CHARGER_COMMISSIONING = "charger_commissioning"

SCHEMAS = {
    LANDING_FILES: LANDING_FILES_SCHEMA,
    REGISTRATION_ROWS: SHEET_ROWS_SCHEMA,
    CHARGER_ROWS: SHEET_ROWS_SCHEMA,
    CONSOLE_REQUESTS: CONSOLE_REQUESTS_SCHEMA,
    CHARGER_COMMISSIONING: COMMISSIONING_SCHEMA,
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landing table stored as ``<root>/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


@dataclass(frozen=True)
class Landing:
    """The three tables that describe the landing folder."""

    files: DataFrame
    registration_rows: DataFrame
    charger_rows: DataFrame


def read_landing(spark: SparkSession, root: str) -> Landing:
    return Landing(read_table(spark, root, LANDING_FILES),
                   read_table(spark, root, REGISTRATION_ROWS),
                   read_table(spark, root, CHARGER_ROWS))


def read_console_requests(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CONSOLE_REQUESTS)


def read_commissioning(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, CHARGER_COMMISSIONING)
