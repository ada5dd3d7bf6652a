"""Typed tables from worksheet rows, bound by column position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.numbers import count_cell, coordinate, decimal_value, is_decimal_number, truncated, without_commas
from ..functions.text import lower_trim, trim_spaces
from ..sources.workbooks import blank_registration_row

# Registration layout: 0 serial, 1 office, 2..37 one fuel type each, 38 total.
FUEL_FIRST, FUEL_LAST, TOTAL_POSITION = 2, 37, 38


def fuel_slots(header: Column, first: int = FUEL_FIRST, last: int = FUEL_LAST) -> Column:
    """(h, i) pairs for the fuel positions of a header: null headers skipped,
    and a header repeated within the file keeps its first position."""
    width = last - first + 1
    pairs = F.transform(F.sequence(F.lit(first), F.lit(last)),
                        lambda i: F.struct(F.get(header, i).alias("h"), i.alias("i")))
    return F.filter(pairs, lambda s: s["h"].isNotNull()
                    & (F.array_position(F.slice(header, first + 1, width), s["h"]) == s["i"] - first + 1))


def with_fuel_slots(files: DataFrame) -> DataFrame:
    return files.withColumn("fuel_slots", fuel_slots(F.col("header")))


def header_position(header: Column, name: str, first: int = FUEL_FIRST, last: int = FUEL_LAST) -> Column:
    """0-based cell position of the first fuel column titled ``name``; null when absent."""
    index = F.array_position(F.slice(header, first + 1, last - first + 1), F.lit(name))
    return F.when(index > 0, (index + first - 1).cast("int"))


def count_at(cells: Column, position: Column) -> Column:
    """The count in the cell at ``position``; null when the position is null
    (the column is absent), 0 for a blank or unreadable cell."""
    return F.when(position.isNotNull(), count_cell(F.get(cells, position)))


def fuel_counts(cells: Column, slots: Column) -> Column:
    """Map header text -> count for one row; blank or unreadable cells count 0."""
    return F.map_from_entries(F.transform(
        slots, lambda s: F.struct(s["h"].alias("key"), count_cell(F.get(cells, s["i"])).alias("value"))))


def registration_rows_kept(files: DataFrame, body: DataFrame) -> DataFrame:
    """Body rows of loaded registration files that are not blank, with the
    file's header, fuel slots and lineage attached."""
    per_file = with_fuel_slots(files).select(
        "file_id", "path", "header", "fuel_slots", "state", "data_year", "source_file")
    return (body.filter(~blank_registration_row(F.col("cells")))
            .join(per_file, "file_id"))


def fuel_headers(header: Column) -> Column:
    """The non-null fuel header texts of a header row."""
    return F.filter(F.slice(header, FUEL_FIRST + 1, FUEL_LAST - FUEL_FIRST + 1), lambda h: h.isNotNull())


def distinct_fuel_headers(files: DataFrame) -> list[str]:
    """Distinct non-null fuel header texts of the given workbooks, from their
    header rows only (one small row per file reaches the aggregate)."""
    texts = files.select(F.explode(fuel_headers(F.col("header"))).alias("h")).distinct()
    return sorted(r["h"] for r in texts.collect())


def wide_registrations(files: DataFrame, body: DataFrame, headers: list[str]) -> DataFrame:
    """Cleaned registrations with one count column per fuel header instead of
    the map: each column is parsed from the file's first cell with that
    header and is null where the file lacks the header.

    The cell position of every header is looked up once per file; each row
    then parses its cells with one higher-order ``transform`` and the counts
    are picked out by index, which keeps generated code small for wide header
    sets."""
    width = FUEL_LAST - FUEL_FIRST + 1
    names = F.array(*[F.lit(h) for h in headers]) if headers else F.array().cast("array<string>")
    positions = F.transform(names, lambda h: F.array_position(F.slice(F.col("header"), FUEL_FIRST + 1, width), h))
    per_file = files.select("file_id", "state", "data_year", "source_file", positions.alias("__positions"))
    cells = F.col("cells")
    counts = F.transform(F.col("__positions"), lambda p: F.when(
        p > 0, count_cell(F.get(cells, (p + FUEL_FIRST - 1).cast("int")))))
    parsed = (body.filter(~blank_registration_row(cells)).join(per_file, "file_id")
              .select("file_id", "sheet_row",
                      F.get(cells, 0).alias("serial"),
                      lower_trim(F.get(cells, 1)).alias("district"),
                      counts.alias("__counts"),
                      count_cell(F.get(cells, TOTAL_POSITION), default=None).alias("total_sales"),
                      "state", "data_year", "source_file"))
    fuel = [F.get(F.col("__counts"), i).alias(h) for i, h in enumerate(headers)]
    return parsed.select("file_id", "sheet_row", "serial", "district", *fuel,
                         "total_sales", "state", "data_year", "source_file")


def clean_registrations(kept: DataFrame) -> DataFrame:
    """Office, fuel counts by header, total, state, year and source file."""
    cells = F.col("cells")
    return kept.select(
        "file_id", "sheet_row",
        F.get(cells, 0).alias("serial"),
        lower_trim(F.get(cells, 1)).alias("district"),
        fuel_counts(cells, F.col("fuel_slots")).alias("fuel_counts"),
        count_cell(F.get(cells, TOTAL_POSITION), default=None).alias("total_sales"),
        "state", "data_year", "source_file")


def _charger_int(cell: Column) -> Column:
    return truncated(trim_spaces(cell), "int", 0)


def clean_chargers(body: DataFrame) -> DataFrame:
    """Thirteen typed station columns by position; nothing filtered or de-duplicated.

    Commas are not removed here, so '1,200' and '50 kW' read as 0."""
    c = F.col("cells")
    return body.select(
        "file_id", "sheet_row",
        lower_trim(F.get(c, 1)).alias("operators"),
        F.get(c, 2).alias("govt_private"),
        lower_trim(F.get(c, 3)).alias("state"),
        lower_trim(F.get(c, 4)).alias("district_v1"),
        lower_trim(F.get(c, 5)).alias("district_v2"),
        _charger_int(F.get(c, 6)).alias("district_code"),
        lower_trim(F.get(c, 7)).alias("city_village"),
        coordinate(F.get(c, 9)).alias("lat"),
        coordinate(F.get(c, 10)).alias("long"),
        trim_spaces(F.get(c, 11)).alias("chargers_type"),
        _charger_int(F.get(c, 12)).alias("charger_rating"),
        _charger_int(F.get(c, 13)).alias("conn_rating"),
        _charger_int(F.get(c, 14)).alias("total_connector"))


def unparsable_text(raw: Column) -> Column:
    """A count cell that is neither blank (null or spaces) nor a number once
    commas are removed; such a cell was read as 0 (or null for the total)."""
    return raw.isNotNull() & (F.trim(raw) != "") & ~is_decimal_number(without_commas(raw))


def count_cells(cells: Column) -> Column:
    """The cells at positions 2..38 that hold counts (fuel columns and total)."""
    return F.slice(cells, FUEL_FIRST + 1, TOTAL_POSITION - FUEL_FIRST + 1)


def unparsable_cells(kept: DataFrame) -> DataFrame:
    """Count cells (positions 2..38) holding text that is not a number.

    Null cells and cells of spaces only are blanks, not errors."""
    cells = count_cells(F.col("cells"))
    exploded = kept.select("file_id", "sheet_row", "header", F.posexplode(cells).alias("offset", "raw"))
    position = (F.col("offset") + FUEL_FIRST).cast("int")
    return (exploded.filter(unparsable_text(F.col("raw")))
            .select("file_id", "sheet_row", position.alias("position"),
                    F.get(F.col("header"), position).alias("header"), "raw"))


MISSING, UNPARSABLE, OUT_OF_RANGE = "missing", "unparsable", "out_of_range"


def coordinate_fault(lat_raw: Column, long_raw: Column) -> Column:
    """Why a station's coordinates cannot be used; null when they can."""
    def blank(c: Column) -> Column:
        return c.isNull() | (F.trim(c) == "")

    lat, lng = decimal_value(lat_raw), decimal_value(long_raw)
    return (F.when(blank(lat_raw) | blank(long_raw), F.lit(MISSING))
            .when(lat.isNull() | lng.isNull(), F.lit(UNPARSABLE))
            .when((F.abs(lat) > 90) | (F.abs(lng) > 180), F.lit(OUT_OF_RANGE)))


def _raw_coordinates() -> tuple[Column, Column]:
    return F.get(F.col("cells"), 9), F.get(F.col("cells"), 10)


def coordinate_quarantine(body: DataFrame) -> DataFrame:
    """Station rows whose latitude (cell 9) or longitude (cell 10) is bad."""
    lat_raw, long_raw = _raw_coordinates()
    return (body.select("file_id", "sheet_row", lat_raw.alias("lat_raw"), long_raw.alias("long_raw"),
                        coordinate_fault(lat_raw, long_raw).alias("reason"))
            .filter(F.col("reason").isNotNull()))


def located_stations(body: DataFrame) -> DataFrame:
    """Cleaned station rows whose coordinates can be used."""
    return clean_chargers(body.filter(coordinate_fault(*_raw_coordinates()).isNull()))
