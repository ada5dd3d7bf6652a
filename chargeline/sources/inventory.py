"""Landing inventory and file lineage, derived from landing paths."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REGISTRATIONS = "registrations"
CHARGERS = "chargers"
OTHER = "other"

REGISTRATION_FOLDER = "States"
CHARGER_FOLDER = "Charging_stations"
WORKBOOK_SUFFIX = ".xlsx"
# Every .xlsx file is a zip archive and starts with the local-file-header bytes 50 4B 03 04.
WORKBOOK_MAGIC_HEX = "504B0304"

# Year tokens tried in this order against the file name; the first token that
# occurs anywhere wins, so order beats position ('a_2021_2022' -> 2022).
YEAR_TOKENS = ("2022", "2023", "2024", "2025", "2026", "21", "22", "23", "24", "25", "26")


def _token_year(token: str) -> int:
    return int(token) if len(token) == 4 else 2000 + int(token)


def year_from_name(file_name: Column, tokens=YEAR_TOKENS) -> Column:
    """Data year named by a file: first token in ``tokens`` order, else null."""
    return F.coalesce(*[F.when(file_name.contains(t), F.lit(_token_year(t))) for t in tokens])


def landing_inventory(files: DataFrame, only_workbooks: bool = False) -> DataFrame:
    """One row per landing file with folder, name, kind and readability."""
    parts = F.split(F.col("path"), "/", -1)
    n = F.size(parts)
    first = F.element_at(parts, 1)
    file_name = F.element_at(parts, -1)
    kind = (F.when((n == 3) & (first == REGISTRATION_FOLDER), F.lit(REGISTRATIONS))
            .when((n == 2) & (first == CHARGER_FOLDER), F.lit(CHARGERS))
            .otherwise(F.lit(OTHER)))
    out = files.select(
        "file_id", "path",
        F.when(n >= 2, F.element_at(parts, -2)).alias("folder"),
        file_name.alias("file_name"),
        "size_bytes",
        kind.alias("kind"),
        file_name.endswith(WORKBOOK_SUFFIX).alias("is_workbook"),
        (F.hex(F.substring("header_bytes", 1, 4)) == WORKBOOK_MAGIC_HEX).alias("readable"),
        "modified_at",
    )
    if only_workbooks:
        out = out.filter("is_workbook")
    return out


def with_lineage(inventory: DataFrame) -> DataFrame:
    """Adds state (folder lower-cased, not trimmed), source_file and data_year."""
    return (inventory
            .withColumn("state", F.lower("folder"))
            .withColumn("source_file", F.col("file_name"))
            .withColumn("data_year", year_from_name(F.col("file_name"))))


def file_lineage(inventory: DataFrame) -> DataFrame:
    """State, source file and data year of every registration file."""
    return (with_lineage(inventory.filter(F.col("kind") == REGISTRATIONS))
            .select("file_id", "path", "state", "source_file", "data_year"))
