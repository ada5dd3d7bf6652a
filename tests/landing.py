"""Building small landing tables inside tests (all values are made up)."""

from __future__ import annotations

import datetime as dt

from chargeline.sources.tables import LANDING_FILES_SCHEMA, SHEET_ROWS_SCHEMA, Landing

ZIP = b"PK\x03\x04\x14\x00\x06\x00"
HTML = b"<!DOCTYP"
FUELS = ["PURE EV", "ELECTRIC(BOV)"] + [f"FUEL {i}" for i in range(34)]


def registration_header(fuels=FUELS):
    return ["Sl No", "Registering Office", *fuels, "TOTAL"]


def registration_row(serial, office, counts: dict, total, fuels=FUELS):
    return [serial, office, *[counts.get(f) for f in fuels], total]


def charger_header():
    return ["S.No", "Operator", "Govt/Private", "State", "District", "Alt", "Code", "City", "Address",
            "Lat", "Long", "Type", "Rating", "Conn Rating", "Connectors"]


def charger_row(operator, state, district, city, connectors, lat="10.0", lng="70.0"):
    return ["1", operator, "Private", state, district, None, "1", city, "addr", lat, lng, "CCS2", "50", "25",
            str(connectors)]


def file_record(file_id, path, minute=0, header=ZIP):
    return (file_id, path, 100, dt.datetime(2026, 1, 1, 0, minute), header)


def sheet(file_id, header_row, header, rows, titles=()):
    out = [(file_id, 0, i + 1, t) for i, t in enumerate(titles)]
    out.append((file_id, 0, header_row, header))
    out += [(file_id, 0, header_row + 1 + i, r) for i, r in enumerate(rows)]
    return out


def registration_sheet(file_id, header, rows):
    return sheet(file_id, 4, header, rows, titles=(["Title"], [None], [None]))


def make_landing(spark, files, registration_rows=(), charger_rows=()) -> Landing:
    return Landing(spark.createDataFrame(list(files), LANDING_FILES_SCHEMA),
                   spark.createDataFrame(list(registration_rows), SHEET_ROWS_SCHEMA),
                   spark.createDataFrame(list(charger_rows), SHEET_ROWS_SCHEMA))
