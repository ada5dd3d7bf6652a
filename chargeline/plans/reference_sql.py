"""DuckDB SQL that states what the jobs return, used to test the Spark jobs.

The landing tables are registered as views under their own names
(landing_files, registration_rows, charger_rows, console_requests).  Shared
steps are named common table expressions; ``statement`` prefixes a final
SELECT with the steps it needs, so every entry is one self-contained query.
The containment match is written as the plain nested-loop predicate, which
makes it a brute-force check of the exploded equi-join used on Spark.
"""

from __future__ import annotations

# A decimal number with optional sign, fraction, exponent and surrounding white space.
NUMBER = r"'^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)\s*$'"


def _num(text: str) -> str:
    return f"(CASE WHEN regexp_matches({text}, {NUMBER}) THEN TRY_CAST(regexp_extract({text}, {NUMBER}, 1) AS DOUBLE) END)"


def _trunc(text: str, dtype: str = "BIGINT") -> str:
    return f"TRY_CAST(trunc({_num(text)}) AS {dtype})"


def _count(cell: str, default: str | None = "0") -> str:
    value = _trunc(f"replace({cell}, ',', '')")
    return value if default is None else f"COALESCE({value}, {default})"


def _charger_int(cell: str) -> str:
    return f"COALESCE({_trunc(f'trim({cell}, chr(32))', 'INTEGER')}, 0)"


def _lower_trim(c: str) -> str:
    return f"trim(lower({c}), chr(32))"


def _round2(x: str) -> str:
    return f"round(({x})::VARCHAR::DECIMAL(38, 18), 2)::DOUBLE"


_STOP = r"'(^|[^\p{L}\p{N}_])(?i:rto|uo|rta)([^\p{L}\p{N}_]|$)'"


def _office_key(c: str) -> str:
    once = f"regexp_replace({c}, {_STOP}, '\\1\\2', 'g')"
    twice = f"regexp_replace({once}, {_STOP}, '\\1\\2', 'g')"
    return f"lower(regexp_replace({twice}, '[ \\t\\n\\r\\f\\v,.]', '', 'g'))"


YEAR_TOKENS = ("2022", "2023", "2024", "2025", "2026", "21", "22", "23", "24", "25", "26")
_YEAR = "CASE " + " ".join(
    f"WHEN contains(file_name, '{t}') THEN {int(t) if len(t) == 4 else 2000 + int(t)}" for t in YEAR_TOKENS) + " END"

STEPS: dict[str, str] = {}
DEPENDS: dict[str, tuple] = {}


def step(name: str, sql: str, *deps: str) -> None:
    STEPS[name] = sql
    DEPENDS[name] = deps


step("inv_parts", "SELECT *, string_split(path, '/') AS parts FROM landing_files")
step("inventory", f"""
SELECT file_id, path, CASE WHEN len(parts) >= 2 THEN parts[-2] END AS folder, parts[-1] AS file_name,
       size_bytes,
       CASE WHEN len(parts) = 3 AND parts[1] = 'States' THEN 'registrations'
            WHEN len(parts) = 2 AND parts[1] = 'Charging_stations' THEN 'chargers' ELSE 'other' END AS kind,
       ends_with(parts[-1], '.xlsx') AS is_workbook,
       starts_with(hex(header_bytes), '504B0304') AS readable,
       modified_at
FROM inv_parts""", "inv_parts")
step("lineage", f"""
SELECT file_id, path, lower(folder) AS state, file_name AS source_file, {_YEAR} AS data_year
FROM inventory WHERE kind = 'registrations'""", "inventory")
step("reg_files", """
SELECT i.file_id, i.path, i.modified_at, h.cells AS header, l.state, l.source_file, l.data_year
FROM inventory i
LEFT JOIN registration_rows h ON h.file_id = i.file_id AND h.sheet_index = 0 AND h.sheet_row = 4
JOIN lineage l ON l.file_id = i.file_id
WHERE i.kind = 'registrations' AND i.is_workbook AND i.readable""", "inventory", "lineage")
step("reg_loaded", "SELECT * FROM reg_files WHERE len(header) >= 39", "reg_files")
step("reg_body", """
SELECT file_id, sheet_row, cells FROM registration_rows WHERE sheet_index = 0 AND sheet_row > 4""")
step("reg_kept", """
SELECT b.file_id, b.sheet_row, b.cells, f.path, f.header, f.state, f.source_file, f.data_year, f.modified_at
FROM reg_body b JOIN reg_loaded f ON f.file_id = b.file_id
WHERE NOT (b.cells[1] IS NULL AND b.cells[2] IS NULL)""", "reg_body", "reg_loaded")
step("reg_slots", """
SELECT file_id, h, min(pos) AS pos FROM (
  SELECT file_id, pos, header[pos + 1] AS h FROM (SELECT file_id, header, unnest(range(2, 38)) AS pos FROM reg_loaded)
) WHERE h IS NOT NULL GROUP BY file_id, h""", "reg_loaded")
step("reg_entries", f"""
SELECT k.file_id, k.sheet_row, s.h, {_count('k.cells[s.pos + 1]')} AS v
FROM reg_kept k JOIN reg_slots s ON s.file_id = k.file_id""", "reg_kept", "reg_slots")
step("reg_maps", """
SELECT file_id, sheet_row, map_from_entries(list({'k': h, 'v': v})) AS fuel_counts
FROM reg_entries GROUP BY file_id, sheet_row""", "reg_entries")
step("registrations", f"""
SELECT k.file_id, k.sheet_row, k.cells[1] AS serial, {_lower_trim('k.cells[2]')} AS district,
       COALESCE(m.fuel_counts, MAP {{}}::MAP(VARCHAR, BIGINT)) AS fuel_counts,
       {_count('k.cells[39]', None)} AS total_sales, k.state, k.data_year, k.source_file
FROM reg_kept k LEFT JOIN reg_maps m ON m.file_id = k.file_id AND m.sheet_row = k.sheet_row""",
     "reg_kept", "reg_maps")
step("chg_files", """
SELECT i.file_id, i.path, h.cells AS header FROM inventory i
LEFT JOIN charger_rows h ON h.file_id = i.file_id AND h.sheet_index = 0 AND h.sheet_row = 1
WHERE i.kind = 'chargers' AND i.is_workbook AND i.readable""", "inventory")
step("chg_body", """
SELECT b.file_id, b.sheet_row, b.cells FROM charger_rows b
JOIN (SELECT file_id FROM chg_files WHERE len(header) >= 15) f ON f.file_id = b.file_id
WHERE b.sheet_index = 0 AND b.sheet_row > 1""", "chg_files")


def _coord(c: str) -> str:
    return f"COALESCE({_num(c)}, 0.0)"


step("chargers", f"""
SELECT file_id, sheet_row, {_lower_trim('cells[2]')} AS operators, cells[3] AS govt_private,
       {_lower_trim('cells[4]')} AS state, {_lower_trim('cells[5]')} AS district_v1,
       {_lower_trim('cells[6]')} AS district_v2, {_charger_int('cells[7]')} AS district_code,
       {_lower_trim('cells[8]')} AS city_village, {_coord('cells[10]')} AS lat, {_coord('cells[11]')} AS long,
       trim(cells[12], chr(32)) AS chargers_type, {_charger_int('cells[13]')} AS charger_rating,
       {_charger_int('cells[14]')} AS conn_rating, {_charger_int('cells[15]')} AS total_connector
FROM chg_body""", "chg_body")
step("panel", """
SELECT file_id, sheet_row, state, district, data_year,
       fuel_counts['PURE EV'] + fuel_counts['ELECTRIC(BOV)'] AS ev_sales, total_sales, source_file
FROM registrations WHERE data_year IS NOT NULL""", "registrations")
step("share", """
SELECT *, CASE WHEN total_sales > 0 THEN ev_sales / total_sales * 100 ELSE 0.0 END AS share,
       lower(concat_ws('_', state, district)) AS unique_district
FROM panel""", "panel")
step("prior", """
SELECT state, avg(CASE WHEN data_year <= 2025 THEN share END) AS state_ev_avg_pct,
       count(CASE WHEN data_year <= 2025 THEN share END) AS history_rows
FROM share GROUP BY state""", "share")
step("lagged", """
SELECT s.*,
  lag(total_sales) OVER (PARTITION BY state, district ORDER BY data_year, source_file, sheet_row, file_id) AS prev_total,
  lag(ev_sales) OVER (PARTITION BY state, district ORDER BY data_year, source_file, sheet_row, file_id) AS prev_ev,
  avg(share) OVER (PARTITION BY unique_district ORDER BY data_year, source_file, sheet_row, file_id
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS earlier
FROM share s""", "share")
step("features", """
SELECT l.*, p.state_ev_avg_pct,
  CASE WHEN prev_total > 0 THEN (total_sales - prev_total) / prev_total * 100 ELSE 0.0 END AS tg,
  CASE WHEN prev_ev > 0 THEN (ev_sales - prev_ev) / prev_ev * 100 ELSE 0.0 END AS eg,
  COALESCE(earlier, p.state_ev_avg_pct) AS district_encoded,
  CASE WHEN share >= CASE data_year WHEN 2021 THEN 2 WHEN 2022 THEN 4 WHEN 2023 THEN 6 WHEN 2024 THEN 8
                                    WHEN 2025 THEN 10 WHEN 2026 THEN 10 END THEN 1 ELSE 0 END AS is_high_adoption
FROM lagged l LEFT JOIN prior p ON p.state = l.state""", "lagged", "prior")
FEATURE_SELECT = f"""file_id, sheet_row, data_year, state, district, unique_district, total_sales, ev_sales,
  {_round2('tg')} AS total_sales_yoy_growth_pct, {_round2('eg')} AS ev_sales_yoy_growth_pct,
  {_round2('share')} AS ev_share_pct, district_encoded, state_ev_avg_pct"""
step("anchor", "SELECT * FROM features WHERE data_year = 2026", "features")
step("city", """
SELECT state, district_v1, city_village, count(*) AS total_charging_stations_built,
       sum(total_connector)::BIGINT AS sum_total_conn
FROM chargers GROUP BY state, district_v1, city_village""", "chargers")
step("district", """
SELECT state, district_v1, sum(total_charging_stations_built)::BIGINT AS total_charging_stations_built_district_level,
       sum(sum_total_conn)::BIGINT AS sum_total_conn_d_level
FROM city GROUP BY state, district_v1""", "city")
step("groups", """
SELECT state AS charger_state, district_v1 AS charger_district,
       total_charging_stations_built_district_level AS stations, sum_total_conn_d_level AS points
FROM district""", "district")
step("keyed_anchor", f"SELECT *, {_office_key('district')} AS office_key FROM anchor", "anchor")
step("matches", """
SELECT a.file_id, a.sheet_row, g.charger_state, g.charger_district, g.stations, g.points
FROM keyed_anchor a JOIN groups g ON contains(a.state, g.charger_state) AND contains(a.office_key, g.charger_district)""",
     "keyed_anchor", "groups")
INFERENCE_SELECT = f"""a.file_id, a.sheet_row, a.data_year, a.state, a.district, a.unique_district, a.total_sales,
  a.ev_sales, {_round2('a.tg')} AS total_sales_yoy_growth_pct, {_round2('a.eg')} AS ev_sales_yoy_growth_pct,
  {_round2('a.share')} AS ev_share_pct, a.district_encoded, a.state_ev_avg_pct, m.charger_state, m.charger_district,
  COALESCE(m.stations, 0)::BIGINT AS total_charging_stations_built_district_level,
  COALESCE(m.points, 0)::BIGINT AS total_operational_charging_points,
  CASE WHEN a.total_sales > 0 THEN COALESCE(m.points, 0) / a.total_sales ELSE 0.0 END AS charger_to_market_ratio"""
step("inference", f"""
SELECT {INFERENCE_SELECT}, a.share AS share_raw, a.eg AS eg_raw
FROM keyed_anchor a LEFT JOIN matches m ON m.file_id = a.file_id AND m.sheet_row = a.sheet_row""",
     "keyed_anchor", "matches")
step("reg_report", """
SELECT i.file_id, i.path, i.kind, i.readable, i.modified_at,
       s.sheet_rows, s.header_cells, s.kept_rows, l.data_year
FROM inventory i
LEFT JOIN (SELECT file_id, count(*) AS sheet_rows,
                  max(CASE WHEN sheet_index = 0 AND sheet_row = 4 THEN len(cells) END) AS header_cells,
                  count(*) FILTER (WHERE sheet_index = 0 AND sheet_row > 4 AND NOT (cells[1] IS NULL AND cells[2] IS NULL)) AS kept_rows
           FROM registration_rows GROUP BY file_id) s ON s.file_id = i.file_id
LEFT JOIN lineage l ON l.file_id = i.file_id
WHERE i.is_workbook AND i.kind = 'registrations'""", "inventory", "lineage")
step("chg_report", """
SELECT i.file_id, i.path, i.kind, i.readable, i.modified_at,
       s.sheet_rows, s.header_cells, s.kept_rows, NULL::INTEGER AS data_year
FROM inventory i
LEFT JOIN (SELECT file_id, count(*) AS sheet_rows,
                  max(CASE WHEN sheet_index = 0 AND sheet_row = 1 THEN len(cells) END) AS header_cells,
                  count(*) FILTER (WHERE sheet_index = 0 AND sheet_row > 1) AS kept_rows
           FROM charger_rows GROUP BY file_id) s ON s.file_id = i.file_id
WHERE i.is_workbook AND i.kind = 'chargers'""", "inventory")
step("ingest_report", """
SELECT file_id, path, kind, status,
       (CASE WHEN status = 'loaded' THEN kept_rows ELSE 0 END)::BIGINT AS data_rows,
       (status = 'loaded' AND kind = 'registrations' AND data_year IS NULL) AS unknown_year
FROM (SELECT *, CASE WHEN NOT readable OR sheet_rows IS NULL THEN 'unreadable'
                     WHEN header_cells IS NULL OR header_cells < (CASE kind WHEN 'registrations' THEN 39 ELSE 15 END)
                     THEN 'too_few_columns' ELSE 'loaded' END AS status
      FROM (SELECT * FROM reg_report UNION ALL SELECT * FROM chg_report))""", "reg_report", "chg_report")


step("key_matches", """
SELECT DISTINCT a.state, a.office_key, g.charger_state, g.charger_district, g.points
FROM (SELECT DISTINCT state, office_key FROM keyed_anchor WHERE office_key IS NOT NULL) a
JOIN groups g ON contains(a.state, g.charger_state) AND contains(a.office_key, g.charger_district)""",
     "keyed_anchor", "groups")
step("group_claims", """
SELECT charger_state, charger_district, count(*) AS claimants FROM key_matches GROUP BY ALL""", "key_matches")
step("key_claims", """
SELECT m.state, m.office_key, count(*) AS matched_groups, count(*) FILTER (WHERE claimants > 1) AS shared_groups,
       sum(points)::BIGINT AS points_claimed,
       sum(CASE WHEN claimants = 1 THEN points ELSE 0 END)::BIGINT AS exclusive_points
FROM key_matches m JOIN group_claims USING (charger_state, charger_district) GROUP BY ALL""",
     "key_matches", "group_claims", "keyed_anchor")


step("unparsable", f"""
SELECT file_id, sheet_row, pos::INTEGER AS position, header[pos + 1] AS header, cells[pos + 1] AS raw
FROM (SELECT file_id, sheet_row, cells, header, unnest(range(2, 39)) AS pos FROM reg_kept)
WHERE pos < len(cells) AND cells[pos + 1] IS NOT NULL AND trim(cells[pos + 1], chr(32)) <> ''
  AND {_num("replace(cells[pos + 1], ',', '')")} IS NULL""", "reg_kept")
step("sheet_sets", """
SELECT r.file_id, list_sort(list({'r': r.sheet_row, 'c': r.cells})) AS content,
       count(*) FILTER (WHERE r.sheet_row > 4) AS data_rows
FROM registration_rows r JOIN reg_loaded f ON f.file_id = r.file_id
WHERE r.sheet_index = 0 GROUP BY r.file_id""", "reg_loaded")
step("delivered", """
SELECT r.*, k.path, k.modified_at FROM registrations r JOIN reg_loaded k ON k.file_id = r.file_id
WHERE r.data_year IS NOT NULL AND r.district IS NOT NULL""", "registrations", "reg_loaded")


def _order(names) -> list[str]:
    seen: list[str] = []

    def visit(n: str) -> None:
        if n in seen:
            return
        for d in DEPENDS[n]:
            visit(d)
        seen.append(n)

    for n in names:
        visit(n)
    return seen


step("latest", """
SELECT r.*, k.modified_at FROM registrations r JOIN reg_loaded k ON k.file_id = r.file_id
WHERE r.data_year IS NOT NULL AND r.district IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY r.state, r.district, r.data_year
                           ORDER BY k.modified_at DESC, k.path DESC, r.sheet_row ASC) = 1""", "registrations", "reg_loaded")
step("latest_ev", """
SELECT state, district, data_year, total_sales, fuel_counts['PURE EV'] + fuel_counts['ELECTRIC(BOV)'] AS ev_sales
FROM latest WHERE district <> 'total'""", "latest")
step("offices_and_totals", """
SELECT file_id, sheet_row, total_sales, fuel_counts, district IS NOT DISTINCT FROM 'total' AS stated FROM registrations""",
     "registrations")
step("total_rows", """
SELECT * FROM offices_and_totals WHERE stated
QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY sheet_row DESC) = 1""", "offices_and_totals")
step("office_fuels", """
SELECT e.file_id, e.h, sum(e.v) AS summed FROM reg_entries e
JOIN offices_and_totals o ON o.file_id = e.file_id AND o.sheet_row = e.sheet_row AND NOT o.stated
GROUP BY e.file_id, e.h""", "reg_entries", "offices_and_totals")
step("fuel_mismatches", """
SELECT t.file_id, count(*) FILTER (WHERE e.v IS DISTINCT FROM COALESCE(f.summed, 0)) AS fuel_mismatches
FROM total_rows t JOIN reg_entries e ON e.file_id = t.file_id AND e.sheet_row = t.sheet_row
LEFT JOIN office_fuels f ON f.file_id = e.file_id AND f.h = e.h GROUP BY t.file_id""", "total_rows", "reg_entries", "office_fuels")
step("office_lines", """
SELECT state, district, count(*) AS years, max(data_year) AS last_year, arg_max(share, data_year) AS last_share_pct,
       regr_slope(share, data_year) AS slope, regr_intercept(share, data_year - 2020) AS at_2020
FROM (SELECT *, ev_sales / total_sales * 100 AS share FROM latest_ev WHERE total_sales > 0 AND ev_sales IS NOT NULL)
GROUP BY state, district HAVING count(*) >= 3""", "latest_ev")
_STATION = ("operators, govt_private, state, district_v1, district_v2, district_code, city_village, lat, long, "
            "chargers_type, charger_rating, conn_rating, total_connector")
step("dated_stations", f"""
SELECT {_STATION}, min(n.commissioned_at) AS started FROM chargers c
LEFT JOIN charger_commissioning n ON n.file_id = c.file_id AND n.sheet_row = c.sheet_row
GROUP BY {_STATION}""", "chargers")
step("state_years", """
SELECT state, data_year, sum(ev_sales)::BIGINT AS ev_registrations FROM latest_ev GROUP BY state, data_year""", "latest_ev")
step("gap_figures", """
SELECT *, connectors * 1000 / NULLIF(ev_registrations, 0) AS figure FROM (
  SELECT y.state, y.data_year, y.ev_registrations,
         COALESCE(sum(s.total_connector) FILTER (WHERE year(s.started) <= y.data_year), 0)::BIGINT AS connectors,
         COALESCE(sum(s.total_connector) FILTER (WHERE s.started IS NULL), 0)::BIGINT AS undated_connectors
  FROM state_years y LEFT JOIN dated_stations s ON contains(y.state, s.state)
  GROUP BY y.state, y.data_year, y.ev_registrations)""", "state_years", "dated_stations")
step("district_needs", """
SELECT state, district, charger_state, charger_district,
       ceil(mean_ratio * total_sales - total_operational_charging_points - 1e-6)::BIGINT AS district_need
FROM (SELECT *, avg(charger_to_market_ratio) OVER (PARTITION BY state) AS mean_ratio FROM inference)
WHERE district IS NOT NULL AND district <> 'total'
QUALIFY row_number() OVER (PARTITION BY state, district ORDER BY total_operational_charging_points DESC,
        total_sales DESC NULLS LAST, charger_state, charger_district) = 1""", "inference")
step("city_shares", """
SELECT n.*, c.city_village AS city, n.district_need * c.sum_total_conn // sum(c.sum_total_conn) OVER w AS whole,
       n.district_need * c.sum_total_conn % sum(c.sum_total_conn) OVER w AS rest
FROM district_needs n LEFT JOIN (SELECT * FROM city WHERE sum_total_conn > 0) c
  ON c.state = n.charger_state AND c.district_v1 = n.charger_district
WHERE n.district_need > 0 WINDOW w AS (PARTITION BY n.state, n.district)""", "district_needs", "city")


def statement(final: str, *needs: str) -> str:
    """``final`` prefixed by the named steps it reads (and theirs)."""
    ctes = ",\n".join(f"{n} AS ({STEPS[n].strip()})" for n in _order(needs))
    return f"WITH {ctes}\n{final.strip()}"


CLEAN_REGISTRATIONS_SQL = statement("SELECT * FROM registrations", "registrations")
CLEAN_CHARGERS_SQL = statement("SELECT * FROM chargers", "chargers")

ORACLES: dict[str, str] = {
    "landing_inventory": statement(
        "SELECT file_id, path, folder, file_name, size_bytes, kind, is_workbook, readable FROM inventory", "inventory"),
    "file_lineage": statement("SELECT * FROM lineage", "lineage"),
    "workbook_scan": statement("""
        SELECT b.file_id, f.path, b.sheet_row, f.header, b.cells
        FROM reg_body b JOIN reg_files f ON f.file_id = b.file_id""", "reg_body", "reg_files"),
    "workbook_ingest_report": statement("SELECT * FROM ingest_report", "ingest_report"),
    "clean_registrations": CLEAN_REGISTRATIONS_SQL,
    "clean_chargers": CLEAN_CHARGERS_SQL,
    "incremental_registration_ingest": CLEAN_REGISTRATIONS_SQL,
    "incremental_charger_ingest": CLEAN_CHARGERS_SQL,
    "registrations_partition_roundtrip": CLEAN_REGISTRATIONS_SQL,
    "ev_sales_panel": statement(
        "SELECT file_id, sheet_row, state, district, data_year, ev_sales, total_sales FROM panel", "panel"),
    "feature_panel": statement(f"SELECT {FEATURE_SELECT}, is_high_adoption FROM features", "features"),
    "training_table": statement(f"SELECT {FEATURE_SELECT} FROM features WHERE data_year < 2026", "features"),
    "state_prior_share": statement("SELECT * FROM prior", "prior"),
    "inference_table": statement(
        "SELECT * EXCLUDE (share_raw, eg_raw) FROM inference", "inference"),
    "city_charger_rollup": statement("SELECT * FROM city", "city"),
    "district_charger_rollup": statement("SELECT * FROM district", "district"),
    "city_allocation": statement(f"""
        SELECT c.state, c.district_v1 AS district, c.city_village AS city,
               c.sum_total_conn AS city_total_charging_points,
               {_round2('CASE WHEN d.sum_total_conn_d_level > 0 THEN c.sum_total_conn / d.sum_total_conn_d_level * 100 ELSE 0.0 END')} AS city_infra_share_pct
        FROM city c JOIN district d ON d.state IS NOT DISTINCT FROM c.state
                                  AND d.district_v1 IS NOT DISTINCT FROM c.district_v1""", "city", "district"),
    "office_match_keys": statement(f"""
        SELECT DISTINCT state, district, {_office_key('district')} AS office_key
        FROM panel WHERE district IS NOT NULL""", "panel"),
    "charger_district_matches": statement("""
        SELECT DISTINCT a.state, a.district, a.office_key, g.charger_state, g.charger_district,
               g.stations, g.points
        FROM keyed_anchor a JOIN groups g ON contains(a.state, g.charger_state)
                                         AND contains(a.office_key, g.charger_district)
        WHERE a.district IS NOT NULL""", "keyed_anchor", "groups"),
    "unmatched_charger_districts": statement("""
        SELECT charger_state AS state, charger_district AS district_v1, stations, points FROM groups g
        WHERE NOT EXISTS (SELECT 1 FROM keyed_anchor a WHERE contains(a.state, g.charger_state)
                                                        AND contains(a.office_key, g.charger_district))""",
        "keyed_anchor", "groups"),
    "charger_match_longest": statement(f"""
        SELECT {INFERENCE_SELECT} FROM keyed_anchor a LEFT JOIN (
            SELECT * FROM matches QUALIFY row_number() OVER (PARTITION BY file_id, sheet_row
                ORDER BY length(charger_district) DESC, charger_district, charger_state) = 1
        ) m ON m.file_id = a.file_id AND m.sheet_row = a.sheet_row""", "keyed_anchor", "matches"),
    "charger_match_normalized": statement(f"""
        SELECT {INFERENCE_SELECT} FROM keyed_anchor a LEFT JOIN (
            SELECT a2.file_id, a2.sheet_row, n.charger_state, n.charger_district, n.stations, n.points
            FROM keyed_anchor a2 JOIN (
                SELECT charger_state, k AS charger_district, sum(stations)::BIGINT AS stations, sum(points)::BIGINT AS points
                FROM (SELECT *, {_office_key('charger_district')} AS k FROM groups)
                WHERE k IS NOT NULL AND k <> '' GROUP BY charger_state, k
            ) n ON contains(a2.state, n.charger_state) AND contains(a2.office_key, n.charger_district)
        ) m ON m.file_id = a.file_id AND m.sheet_row = a.sheet_row""", "keyed_anchor", "groups"),
    "fuel_mix_by_state_year": statement("""
        SELECT state, data_year, header, registrations,
               CASE WHEN sum(registrations) OVER w > 0 THEN registrations / sum(registrations) OVER w * 100 ELSE 0.0 END AS share_pct
        FROM (SELECT state, data_year, e.key AS header, sum(e.value)::BIGINT AS registrations
              FROM (SELECT state, data_year, unnest(map_entries(fuel_counts)) AS e FROM registrations WHERE data_year IS NOT NULL)
              GROUP BY ALL)
        WINDOW w AS (PARTITION BY state, data_year)""", "registrations"),
    "ev_share_by_state_year": statement("""
        SELECT state, data_year, sum(ev_sales)::BIGINT AS ev_sales, sum(total_sales)::BIGINT AS total_sales,
               CASE WHEN sum(total_sales) > 0 THEN sum(ev_sales) / sum(total_sales) * 100 ELSE 0.0 END AS ev_share_pct,
               count(DISTINCT district) AS offices
        FROM panel WHERE ev_sales IS NOT NULL AND total_sales IS NOT NULL GROUP BY state, data_year""", "panel"),
    "top_districts_by_ev_growth": statement(f"""
        SELECT state, rank::INTEGER AS rank, district, file_id, sheet_row, ev_sales, {_round2('eg')} AS ev_sales_yoy_growth_pct
        FROM (SELECT *, row_number() OVER (PARTITION BY state ORDER BY eg DESC, district ASC NULLS LAST, file_id, sheet_row) AS rank
              FROM anchor WHERE ev_sales IS NOT NULL) WHERE rank <= 10""", "anchor"),
    "district_rank_within_state": statement(f"""
        SELECT file_id, sheet_row, state, district, {_round2('share')} AS ev_share_pct,
               (dense_rank() OVER (PARTITION BY state ORDER BY share DESC NULLS LAST))::INTEGER AS share_rank,
               count(*) OVER (PARTITION BY state) AS offices_in_state
        FROM anchor""", "anchor"),
    "high_adoption_rate_by_state": statement("""
        SELECT state, data_year, count(*) AS rows, count(*) FILTER (WHERE is_high_adoption = 1) AS high_rows,
               count(*) FILTER (WHERE is_high_adoption = 1) / count(*) * 100 AS high_pct
        FROM features GROUP BY state, data_year""", "features"),
    "state_infrastructure_summary": statement("""
        SELECT s.state, COALESCE(o.offices_2026, 0) AS offices_2026, COALESCE(o.ev_sales_2026, 0)::BIGINT AS ev_sales_2026,
               COALESCE(g.matched_groups, 0) AS matched_groups, COALESCE(g.stations, 0)::BIGINT AS stations,
               COALESCE(g.points, 0)::BIGINT AS points,
               CASE WHEN COALESCE(o.ev_sales_2026, 0) <> 0 THEN COALESCE(g.points, 0) * 1000 / o.ev_sales_2026 END AS points_per_1000_ev
        FROM (SELECT DISTINCT state FROM anchor) s
        LEFT JOIN (SELECT state, count(DISTINCT district) AS offices_2026, sum(ev_sales) AS ev_sales_2026
                   FROM anchor WHERE district IS NOT NULL GROUP BY state) o ON o.state = s.state
        LEFT JOIN (SELECT state, count(*) AS matched_groups, sum(stations) AS stations, sum(points) AS points
                   FROM (SELECT DISTINCT a.state, m.charger_state, m.charger_district, m.stations, m.points
                         FROM keyed_anchor a JOIN matches m ON m.file_id = a.file_id AND m.sheet_row = a.sheet_row)
                   GROUP BY state) g ON g.state = s.state""", "anchor", "keyed_anchor", "matches"),
    "offices_without_chargers": statement("""
        SELECT state, district, sum(ev_sales)::BIGINT AS ev_sales_2026 FROM inference
        WHERE district IS NOT NULL
          AND state IN (SELECT state FROM inference WHERE charger_district IS NOT NULL)
        GROUP BY state, district HAVING count(charger_district) = 0""", "inference"),
    "operator_footprint": statement("""
        SELECT o.operators, o.stations, o.connectors, o.states, o.districts, t.top_state
        FROM (SELECT operators, count(*) AS stations, sum(total_connector)::BIGINT AS connectors,
                     count(DISTINCT state) AS states,
                     count(DISTINCT CASE WHEN state IS NOT NULL AND district_v1 IS NOT NULL THEN (state, district_v1) END) AS districts
              FROM chargers GROUP BY operators) o
        LEFT JOIN (SELECT operators, arg_min(state, (-n, state)) AS top_state
                   FROM (SELECT operators, state, count(*) AS n FROM chargers WHERE state IS NOT NULL GROUP BY ALL)
                   GROUP BY operators) t ON t.operators IS NOT DISTINCT FROM o.operators""", "chargers"),
    "charger_type_mix": statement("""
        SELECT state, chargers_type, count(*) AS stations, sum(total_connector)::BIGINT AS connectors,
               count(*) / sum(count(*)) OVER (PARTITION BY state) * 100 AS stations_share_pct
        FROM chargers GROUP BY state, chargers_type""", "chargers"),
    "office_year_coverage": statement("""
        SELECT state, district, min(data_year) AS first_year, max(data_year) AS last_year,
               count(DISTINCT data_year) AS years_present,
               list_sort(list_filter(range(min(data_year) + 1, max(data_year)),
                                     lambda y: NOT list_contains(list(data_year), y)))::INTEGER[] AS missing_years,
               count(*) AS row_count
        FROM panel WHERE district IS NOT NULL GROUP BY state, district""", "panel"),
    "duplicate_office_years": statement("""
        SELECT state, district, data_year, count(*) AS row_count, count(DISTINCT file_id) AS distinct_files,
               count(DISTINCT total_sales) AS distinct_totals, sum(total_sales)::BIGINT AS summed_total
        FROM panel WHERE district IS NOT NULL GROUP BY state, district, data_year HAVING count(*) > 1""", "panel"),
    "unparsable_cells": statement("SELECT * FROM unparsable", "unparsable"),
    "registration_quality_report": statement("""
        SELECT f.file_id, f.path, COALESCE(a.data_rows, 0) AS data_rows, COALESCE(a.dropped_blank, 0) AS dropped_blank,
               COALESCE(k.null_total, 0) AS null_total, COALESCE(u.bad, 0) AS unparsable_cells,
               COALESCE(k.kept - k.distinct_lists, 0) AS repeated_rows, COALESCE(k.mismatch, 0) AS total_mismatch,
               NOT (list_contains(f.header[3:38], 'PURE EV') AND list_contains(f.header[3:38], 'ELECTRIC(BOV)'))
                   AS ev_columns_absent
        FROM reg_loaded f
        LEFT JOIN (SELECT file_id, count(*) AS data_rows,
                          count(*) FILTER (WHERE cells[1] IS NULL AND cells[2] IS NULL) AS dropped_blank
                   FROM reg_body GROUP BY file_id) a ON a.file_id = f.file_id
        LEFT JOIN (SELECT k.file_id, count(*) AS kept, count(DISTINCT k.cells) AS distinct_lists,
                          count(*) FILTER (WHERE r.total_sales IS NULL) AS null_total,
                          count(*) FILTER (WHERE r.total_sales IS NOT NULL AND
                                           r.total_sales <> COALESCE(list_sum(map_values(r.fuel_counts)), 0)) AS mismatch
                   FROM reg_kept k JOIN registrations r ON r.file_id = k.file_id AND r.sheet_row = k.sheet_row
                   GROUP BY k.file_id) k ON k.file_id = f.file_id
        LEFT JOIN (SELECT file_id, count(*) AS bad FROM unparsable GROUP BY file_id) u ON u.file_id = f.file_id""",
        "reg_loaded", "reg_body", "reg_kept", "registrations", "unparsable"),
    "duplicate_workbooks": statement("""
        SELECT file_id, path, original_file_id, original_path, data_rows FROM (
            SELECT s.file_id, f.path, s.data_rows,
                   first_value(s.file_id) OVER w AS original_file_id, first_value(f.path) OVER w AS original_path,
                   count(*) OVER (PARTITION BY s.content) AS members
            FROM sheet_sets s JOIN reg_loaded f ON f.file_id = s.file_id
            WINDOW w AS (PARTITION BY s.content ORDER BY f.modified_at, f.path
                         ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING))
        WHERE members > 1 AND file_id <> original_file_id""", "sheet_sets", "reg_loaded"),
    "revision_changes": statement("""
        SELECT state, district, data_year, count(DISTINCT file_id) AS files,
               arg_max({'f': file_id, 't': total_sales}, {'m': modified_at, 'p': path, 's': -sheet_row}).f AS latest_file_id,
               arg_max({'f': file_id, 't': total_sales}, {'m': modified_at, 'p': path, 's': -sheet_row}).t AS latest_total,
               min(total_sales) AS min_total, max(total_sales) AS max_total,
               count(DISTINCT {'t': total_sales, 'm': list_sort(map_entries(fuel_counts))}) > 1 AS changed
        FROM delivered GROUP BY state, district, data_year HAVING count(DISTINCT file_id) >= 2""", "delivered"),
    "charger_coordinate_quarantine": statement(f"""
        SELECT * FROM (
          SELECT file_id, sheet_row, cells[10] AS lat_raw, cells[11] AS long_raw,
                 CASE WHEN cells[10] IS NULL OR trim(cells[10], chr(32)) = '' OR cells[11] IS NULL
                           OR trim(cells[11], chr(32)) = '' THEN 'missing'
                      WHEN {_num('cells[10]')} IS NULL OR {_num('cells[11]')} IS NULL THEN 'unparsable'
                      WHEN abs({_num('cells[10]')}) > 90 OR abs({_num('cells[11]')}) > 180 THEN 'out_of_range' END AS reason
          FROM chg_body) WHERE reason IS NOT NULL""", "chg_body"),
    "header_catalog": statement("""
        SELECT h AS header, count(DISTINCT file_id) AS file_count, min(data_year) AS first_year,
               max(data_year) AS last_year, list_sort(list(DISTINCT pos))::INTEGER[] AS positions
        FROM (SELECT file_id, data_year, pos, header[pos + 1] AS h
              FROM (SELECT file_id, data_year, header, unnest(range(2, 38)) AS pos FROM reg_loaded))
        WHERE h IS NOT NULL GROUP BY h""", "reg_loaded"),
    "workbook_control_totals": statement("""
        SELECT k.file_id, k.path, t.total_sales AS stated_total, COALESCE(o.summed, 0)::BIGINT AS summed_total, m.fuel_mismatches,
               CASE WHEN t.file_id IS NULL THEN 'no total row'
                    WHEN t.total_sales = COALESCE(o.summed, 0) AND m.fuel_mismatches = 0 THEN 'agrees' ELSE 'differs' END AS status
        FROM reg_loaded k LEFT JOIN total_rows t ON t.file_id = k.file_id LEFT JOIN fuel_mismatches m ON m.file_id = k.file_id
        LEFT JOIN (SELECT file_id, sum(total_sales) AS summed FROM offices_and_totals WHERE NOT stated GROUP BY file_id) o
          ON o.file_id = k.file_id""", "reg_loaded", "total_rows", "fuel_mismatches", "offices_and_totals"),
    "target_year_forecast": statement("""
        SELECT state, district, years, last_year, last_share_pct, round(slope, 6) AS yearly_change,
               CASE WHEN last_share_pct >= 10 THEN last_year
                    ELSE (SELECT min(y) FROM range(2021, 2051) t(y) WHERE y > last_year AND at_2020 + slope * (y - 2020) >= 10 - 1e-9)
               END::INTEGER AS target_year
        FROM office_lines""", "office_lines"),
    "charger_gap_trend": statement("""
        SELECT state, data_year, ev_registrations, connectors, undated_connectors, figure AS connectors_per_1000_ev,
               CASE WHEN figure = 0 AND before = 0 THEN NULL ELSE figure >= before END AS keeps_pace
        FROM (SELECT *, last_value(figure IGNORE NULLS) OVER (PARTITION BY state ORDER BY data_year
                        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM gap_figures)""", "gap_figures"),
    "city_buildout_plan": statement("""
        SELECT state, district, charger_state, charger_district, city, district_need,
               COALESCE(whole + (row_number() OVER (w ORDER BY rest DESC, city NULLS LAST) <= district_need - sum(whole) OVER w)::INTEGER,
                        district_need)::BIGINT AS new_connectors
        FROM city_shares WINDOW w AS (PARTITION BY state, district)""", "city_shares"),
    "fuel_column_gaps": statement("""
        SELECT y.data_year, h.h AS header, y.workbooks, count(*) FILTER (WHERE s.file_id IS NULL) AS lacking,
               COALESCE(sum(n.row_count) FILTER (WHERE s.file_id IS NULL), 0)::BIGINT AS null_rows,
               COALESCE(sum(e.registrations), 0)::BIGINT AS registrations
        FROM (SELECT data_year, count(*) AS workbooks FROM reg_loaded GROUP BY data_year) y
        CROSS JOIN (SELECT DISTINCT h FROM reg_slots) h
        JOIN reg_loaded k ON k.data_year IS NOT DISTINCT FROM y.data_year
        LEFT JOIN reg_slots s ON s.file_id = k.file_id AND s.h = h.h
        LEFT JOIN (SELECT file_id, count(*) AS row_count FROM registrations GROUP BY file_id) n ON n.file_id = k.file_id
        LEFT JOIN (SELECT file_id, h, sum(v) AS registrations FROM reg_entries GROUP BY file_id, h) e
          ON e.file_id = k.file_id AND e.h = h.h
        GROUP BY y.data_year, h.h, y.workbooks""", "reg_loaded", "reg_slots", "registrations", "reg_entries"),
    "registration_upsert_log": statement("""
        SELECT delivery_month, count(*) AS delivered, count(*) FILTER (WHERE previous IS NULL) AS inserted,
               count(*) FILTER (WHERE previous <> figures) AS changed, count(*) FILTER (WHERE previous = figures) AS unchanged,
               sum(count(*) FILTER (WHERE previous IS NULL)) OVER (ORDER BY delivery_month)::BIGINT AS stored_rows
        FROM (SELECT *, lag(figures) OVER (PARTITION BY state, district, data_year ORDER BY delivery_month) AS previous FROM (
                SELECT r.state, r.district, r.data_year, date_trunc('month', k.modified_at)::DATE AS delivery_month,
                       {'total': COALESCE(r.total_sales, -1), 'fuels': list_sort(map_entries(r.fuel_counts))}::VARCHAR AS figures
                FROM registrations r JOIN reg_loaded k ON k.file_id = r.file_id
                WHERE r.data_year IS NOT NULL AND r.district IS NOT NULL
                QUALIFY row_number() OVER (PARTITION BY r.state, r.district, r.data_year, date_trunc('month', k.modified_at)
                                           ORDER BY k.modified_at DESC, k.path DESC, r.sheet_row ASC) = 1))
        GROUP BY delivery_month""", "registrations", "reg_loaded"),
    "latest_workbook_registrations": statement("""
        SELECT r.*, k.modified_at FROM registrations r JOIN reg_loaded k ON k.file_id = r.file_id
        WHERE r.data_year IS NOT NULL AND r.district IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY r.state, r.district, r.data_year
                                   ORDER BY k.modified_at DESC, k.path DESC, r.sheet_row ASC) = 1""",
        "registrations", "reg_loaded"),
    "state_mean_ratio": statement("""
        SELECT state, avg(charger_to_market_ratio) AS state_mean_ratio, count(*) AS rows
        FROM inference GROUP BY state""", "inference"),
    "state_total_points": statement("""
        SELECT state, sum(total_operational_charging_points)::BIGINT AS state_total_points
        FROM inference GROUP BY state""", "inference"),
    "state_list": statement("""
        SELECT state_label, (row_number() OVER (ORDER BY state_label))::INTEGER AS list_order
        FROM (SELECT DISTINCT upper(state) AS state_label FROM inference WHERE state IS NOT NULL)""", "inference"),
    "district_list": statement("""
        SELECT state_label, district_label,
               (row_number() OVER (PARTITION BY state_label ORDER BY district_label))::INTEGER AS list_order
        FROM (SELECT DISTINCT upper(state) AS state_label, upper(district) AS district_label
              FROM inference WHERE district IS NOT NULL)""", "inference"),
    "charger_baseline": statement("""
        SELECT COALESCE(avg(total_operational_charging_points), 0.0)::DOUBLE AS baseline,
               count(total_operational_charging_points) AS rows FROM inference""", "inference"),
    "office_match_quality": statement("""
        SELECT o.state, o.district, o.office_key, COALESCE(p.matched_groups, 0) AS matched_groups,
               COALESCE(p.shared_groups, 0) AS shared_groups, COALESCE(p.points_claimed, 0) AS points_claimed,
               COALESCE(p.exclusive_points, 0) AS exclusive_points
        FROM (SELECT DISTINCT state, district, office_key FROM keyed_anchor WHERE district IS NOT NULL) o
        LEFT JOIN key_claims p ON p.state = o.state AND p.office_key = o.office_key""", "key_claims"),
    "state_ev_share_trend": statement("""
        SELECT state, data_year, ev_sales, ev_share_pct,
               lag(ev_share_pct) OVER w AS previous_ev_share_pct,
               ev_share_pct - lag(ev_share_pct) OVER w AS share_change_pts,
               CASE WHEN lag(ev_sales) OVER w > 0 THEN (ev_sales - lag(ev_sales) OVER w) / lag(ev_sales) OVER w * 100 END
                   AS ev_sales_growth_pct
        FROM (SELECT state, data_year, sum(ev_sales)::BIGINT AS ev_sales,
                     CASE WHEN sum(total_sales) > 0 THEN sum(ev_sales) / sum(total_sales) * 100 ELSE 0.0 END AS ev_share_pct
              FROM panel WHERE ev_sales IS NOT NULL AND total_sales IS NOT NULL GROUP BY state, data_year)
        WINDOW w AS (PARTITION BY state ORDER BY data_year)""", "panel"),
    # Copies of stations are counted once: group on every cleaned column but the key.
    "distinct_station_rollup": statement("""
    SELECT state, district_v1, city_village, count(*) AS stations, sum(total_connector)::BIGINT AS connectors,
           sum(copies - 1)::BIGINT AS repeated_rows
    FROM (SELECT operators, govt_private, state, district_v1, district_v2, district_code, city_village, lat, long,
                 chargers_type, charger_rating, conn_rating, total_connector, count(*) AS copies
          FROM chargers GROUP BY ALL)
    GROUP BY state, district_v1, city_village""", "chargers"),
}
