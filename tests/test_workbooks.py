"""Reading workbooks: inventory, header handling, ingest report, cleaning."""

from chargeline.plans.datasets import Datasets
from tests.landing import (HTML, charger_header, charger_row, file_record, make_landing, registration_header,
                           registration_row, registration_sheet, sheet)


def landing_with_bad_files(spark):
    # Made-up landing files for the test: good workbooks, a broken download saved as
    # .xlsx (HTML bytes), an office lock file, a short export and a stray text file.
    files = [file_record(1, "Charging_stations/a.xlsx", 1), file_record(2, "Charging_stations/b.xlsx", 2),
             file_record(3, "Charging_stations/broken.xlsx", 3, HTML),
             file_record(4, "States/North Land/reg_2024.xlsx", 4),
             file_record(5, "States/North Land/~$reg_2024.xlsx", 5, b"\x0bOwner  "),
             file_record(6, "States/North Land/short_2025.xlsx", 6),
             file_record(7, "States/North Land/notes.txt", 7),
             file_record(8, "States/North Land/empty_2026.xlsx", 8)]
    charger_rows = (sheet(1, 1, charger_header(), [charger_row("Op", "North Land", "Vale", "c1", 2)])
                    + sheet(2, 1, charger_header(), [charger_row("Op", "North Land", "Vale", "c2", 3),
                                                     charger_row("Op2", "x", "y", "c3", 1)]))
    reg = registration_sheet(4, registration_header(), [
        registration_row("1", " Vale RTO ", {"PURE EV": "1,200", "ELECTRIC(BOV)": "3"}, "10,000"),
        registration_row(None, None, {}, None),
        registration_row(None, "total", {"PURE EV": "NA"}, "n/a")])
    short = registration_sheet(6, registration_header()[:30], [["1", "x"]])
    return make_landing(spark, files, reg + short, charger_rows)


def test_inventory_kinds_and_readability(spark):
    inv = {r.file_id: r for r in Datasets(spark, landing=landing_with_bad_files(spark)).inventory.collect()}
    assert inv[1].kind == "chargers" and inv[1].readable and inv[1].is_workbook
    assert inv[3].readable is False
    assert inv[4].folder == "North Land" and inv[4].file_name == "reg_2024.xlsx"
    assert inv[5].is_workbook and not inv[5].readable
    assert inv[7].kind == "registrations" and not inv[7].is_workbook


def test_ingest_report_skips_bad_files_and_counts_rows(spark):
    d = Datasets(spark, landing=landing_with_bad_files(spark))
    report = {r.file_id: (r.status, r.data_rows) for r in d.ingest_report.collect()}
    assert report == {1: ("loaded", 1), 2: ("loaded", 2), 3: ("unreadable", 0), 4: ("loaded", 2),
                      5: ("unreadable", 0), 6: ("too_few_columns", 0), 8: ("unreadable", 0)}
    assert d.chargers.count() == 3
    assert d.registrations.count() == 2


def test_clean_registration_values(spark):
    d = Datasets(spark, landing=landing_with_bad_files(spark))
    rows = {r.sheet_row: r for r in d.registrations.collect()}
    vale = rows[5]
    assert vale.district == "vale rto" and vale.state == "north land" and vale.data_year == 2024
    assert vale.fuel_counts["PURE EV"] == 1200 and vale.fuel_counts["ELECTRIC(BOV)"] == 3
    assert vale.fuel_counts["FUEL 0"] == 0 and vale.total_sales == 10000
    assert rows[7].total_sales is None and rows[7].fuel_counts["PURE EV"] == 0


def test_repeated_header_keeps_first_position_and_absent_column_gives_null(spark):
    header = registration_header(["ELECTRIC(BOV)", "FUEL A", "FUEL A"] + [None] * 33)
    files = [file_record(1, "States/S/r_2023.xlsx")]
    reg = registration_sheet(1, header, [["1", "a", "5", "7", "9"] + [None] * 33 + ["21"]])
    d = Datasets(spark, landing=make_landing(spark, files, reg))
    row = d.registrations.first()
    assert dict(row.fuel_counts) == {"ELECTRIC(BOV)": 5, "FUEL A": 7}
    assert d.ev_panel.first().ev_sales is None
