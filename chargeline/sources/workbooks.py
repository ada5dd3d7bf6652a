"""Reading worksheets: per-file headers, data rows below the header, ingest report.

A workbook is never split across tasks' logic: per-file facts (header, year,
column layout) are computed once per file on the small file table and joined
onto the sheet rows by ``file_id``, an equi-join that Spark can broadcast or
shuffle (with adaptive skew splitting for very large files).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .inventory import CHARGERS, REGISTRATIONS, with_lineage
from .sinks import union_by_name


@dataclass(frozen=True)
class SheetLayout:
    """Where a kind of workbook keeps its header, and how wide it must be."""

    kind: str
    header_row: int
    min_columns: int


REGISTRATION_LAYOUT = SheetLayout(REGISTRATIONS, header_row=4, min_columns=39)
CHARGER_LAYOUT = SheetLayout(CHARGERS, header_row=1, min_columns=15)

LOADED = "loaded"
UNREADABLE = "unreadable"
TOO_FEW_COLUMNS = "too_few_columns"


def first_sheet(rows: DataFrame) -> DataFrame:
    return rows.filter(F.col("sheet_index") == 0)


def workbook_files(inventory: DataFrame, rows: DataFrame, layout: SheetLayout) -> DataFrame:
    """Readable workbooks of one kind with their header row (null when absent)."""
    files = inventory.filter((F.col("kind") == layout.kind) & F.col("is_workbook") & F.col("readable"))
    header = (first_sheet(rows).filter(F.col("sheet_row") == layout.header_row)
              .select("file_id", F.col("cells").alias("header")))
    return files.join(header, "file_id", "left")


def body_rows(rows: DataFrame, layout: SheetLayout) -> DataFrame:
    """First-sheet rows below the header row."""
    return (first_sheet(rows).filter(F.col("sheet_row") > layout.header_row)
            .select("file_id", "sheet_row", "cells"))


def workbook_scan(inventory: DataFrame, rows: DataFrame, layout: SheetLayout) -> DataFrame:
    """One row per first-sheet row below the header of every readable workbook."""
    files = workbook_files(inventory, rows, layout).select("file_id", "path", "header")
    return (body_rows(rows, layout).join(files, "file_id")
            .select("file_id", "path", "sheet_row", "header", "cells"))


def is_loaded(layout: SheetLayout) -> Column:
    """Condition on a file table: the header row exists and is wide enough."""
    return F.size("header") >= layout.min_columns


def loaded_files(inventory: DataFrame, rows: DataFrame, layout: SheetLayout) -> DataFrame:
    """Workbooks that load, with lineage columns (state, source_file, data_year)."""
    return with_lineage(workbook_files(inventory, rows, layout).filter(is_loaded(layout)))


def blank_registration_row(cells: Column) -> Column:
    """A registration row with neither serial number nor office is dropped."""
    return F.get(cells, 0).isNull() & F.get(cells, 1).isNull()


def _kind_report(inventory: DataFrame, rows: DataFrame, layout: SheetLayout) -> DataFrame:
    first = F.col("sheet_index") == 0
    if layout.kind == REGISTRATIONS:
        kept = ~blank_registration_row(F.col("cells"))
    else:
        kept = F.lit(True)
    stats = rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("sheet_rows"),
        F.max(F.when(first & (F.col("sheet_row") == layout.header_row), F.size("cells"))).alias("header_cells"),
        F.count_if(first & (F.col("sheet_row") > layout.header_row) & kept).alias("kept_rows"))
    files = with_lineage(inventory.filter(F.col("is_workbook") & (F.col("kind") == layout.kind)))
    status = (F.when(~F.col("readable") | F.col("sheet_rows").isNull(), F.lit(UNREADABLE))
              .when(F.col("header_cells").isNull() | (F.col("header_cells") < layout.min_columns),
                    F.lit(TOO_FEW_COLUMNS))
              .otherwise(F.lit(LOADED)))
    loaded = F.col("status") == LOADED
    unknown_year = loaded & F.col("data_year").isNull() if layout.kind == REGISTRATIONS else F.lit(False)
    return (files.join(stats, "file_id", "left")
            .withColumn("status", status)
            .select("file_id", "path", "kind", "status",
                    F.when(loaded, F.col("kept_rows")).otherwise(F.lit(0)).cast("bigint").alias("data_rows"),
                    unknown_year.alias("unknown_year")))


def ingest_report(inventory: DataFrame, registration_rows: DataFrame, charger_rows: DataFrame) -> DataFrame:
    """Per landing workbook: loaded, unreadable or too few columns, and rows given.

    A bad file only produces a report row; it never stops the other files."""
    return union_by_name([_kind_report(inventory, registration_rows, REGISTRATION_LAYOUT),
                          _kind_report(inventory, charger_rows, CHARGER_LAYOUT)])
