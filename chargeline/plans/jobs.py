"""Jobs: each takes a session and a landing root and returns a DataFrame.

A landing root is a folder holding ``landing_files``, ``registration_rows``,
``charger_rows`` and ``console_requests`` as Parquet.  Jobs that store
datasets write below the session's shared root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators import (analytics, cleaning, features, forecasts, matching, model, planning, quality, rollups, serving,
                         spatial, suggestions)
from ..session import job_location, persisted
from ..sources import inventory as inv
from ..sources import sinks
from ..sources import workbooks as wb
from ..sources.tables import CONSOLE_REQUESTS, LANDING_FILES, Landing, read_commissioning, read_console_requests
from ..streaming import console as console_stream
from ..streaming import ingest
from . import stages, workbook_parts
from .datasets import Datasets, inference_table as _inference_columns
from .registration_store import KEYS, RegistrationStore, withdrawn_figures

REGISTRATIONS_SCHEMA = ("file_id bigint, sheet_row int, serial string, district string, "
                        "fuel_counts map<string,bigint>, total_sales bigint, state string, "
                        "source_file string, data_year int")
CHARGERS_SCHEMA = ("file_id bigint, sheet_row int, operators string, govt_private string, state string, "
                   "district_v1 string, district_v2 string, district_code int, city_village string, "
                   "lat double, long double, chargers_type string, charger_rating int, conn_rating int, "
                   "total_connector int")


# --- landing and cleaning ---------------------------------------------------

def landing_inventory(spark: SparkSession, root: str, only_workbooks: bool = False) -> DataFrame:
    """Every landing file with folder, name, size, kind and readability."""
    return inv.landing_inventory(Datasets(spark, root).landing.files, only_workbooks).drop("modified_at")


def file_lineage(spark: SparkSession, root: str) -> DataFrame:
    """State, source file and data year of every registration file."""
    return Datasets(spark, root).lineage


def workbook_scan(spark: SparkSession, root: str, kind: str = inv.REGISTRATIONS) -> DataFrame:
    """First-sheet rows below the header of every readable workbook of one kind."""
    d = Datasets(spark, root)
    layouts = {inv.REGISTRATIONS: (d.landing.registration_rows, wb.REGISTRATION_LAYOUT),
               inv.CHARGERS: (d.landing.charger_rows, wb.CHARGER_LAYOUT)}
    if kind not in layouts:
        raise ValueError(f"unknown workbook kind {kind!r}")
    rows, layout = layouts[kind]
    return wb.workbook_scan(d.inventory, rows, layout)


def workbook_ingest_report(spark: SparkSession, root: str) -> DataFrame:
    """Per landing workbook: status, data rows given and unknown-year flag."""
    return Datasets(spark, root).ingest_report


def clean_registrations(spark: SparkSession, root: str) -> DataFrame:
    """Typed registration rows with fuel counts keyed by header text."""
    return Datasets(spark, root).registrations


def clean_chargers(spark: SparkSession, root: str) -> DataFrame:
    """Typed charging-station rows."""
    return Datasets(spark, root).chargers


# --- features -----------------------------------------------------------------

def ev_sales_panel(spark: SparkSession, root: str) -> DataFrame:
    """Registration rows with a known year, EV sales and total sales."""
    return Datasets(spark, root).ev_panel.drop("source_file")


def feature_panel(spark: SparkSession, root: str) -> DataFrame:
    """Growth, share, state prior, district encoding and label per office-year row."""
    return features.feature_panel(Datasets(spark, root).features)


def training_table(spark: SparkSession, root: str) -> DataFrame:
    """History rows before the anchor year, without charger columns."""
    d = Datasets(spark, root)
    return features.training_table(d.features, d.anchor_year)


def inference_table(spark: SparkSession, root: str) -> DataFrame:
    """Anchor-year rows with every matching charger district."""
    return _inference_columns(Datasets(spark, root).inference)


def state_prior_share(spark: SparkSession, root: str) -> DataFrame:
    """Per state: mean EV share over history years, the fallback encoding."""
    d = Datasets(spark, root)
    return features.state_prior_share(features.with_share(d.ev_panel), d.anchor_year - 1)


def office_year_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per office: reported years, gaps and row count."""
    return features.office_year_coverage(Datasets(spark, root).ev_panel)


def duplicate_office_years(spark: SparkSession, root: str) -> DataFrame:
    """Office-years that appear in more than one panel row."""
    return features.duplicate_office_years(Datasets(spark, root).ev_panel)


def office_match_keys(spark: SparkSession, root: str) -> DataFrame:
    """Matching key of every registration office name."""
    panel = Datasets(spark, root).ev_panel.filter(F.col("district").isNotNull())
    return matching.with_office_key(panel.select("state", "district").distinct())


# --- chargers -----------------------------------------------------------------

def city_charger_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Station rows and connectors per state, district and city, stored as a dataset
    and read back."""
    path = job_location(spark, "city_chargers")
    sinks.write_snapshot(Datasets(spark, root).city_rollup, path)
    return sinks.read_dataset(spark, path)


def district_charger_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Station rows and connectors per state and charger district."""
    return Datasets(spark, root).district_rollup


def city_allocation(spark: SparkSession, root: str) -> DataFrame:
    """Each city's connectors and its share of its district's connectors."""
    d = Datasets(spark, root)
    return rollups.city_allocation(d.city_rollup, d.district_rollup)


def distinct_station_rollup(spark: SparkSession, root: str) -> DataFrame:
    """City roll-up with stations repeated across exports counted once."""
    return rollups.distinct_station_rollup(Datasets(spark, root).chargers)


def operator_footprint(spark: SparkSession, root: str) -> DataFrame:
    """Per operator: rows, connectors, coverage and main state."""
    return rollups.operator_footprint(Datasets(spark, root).chargers)


def charger_type_mix(spark: SparkSession, root: str) -> DataFrame:
    """Per state and charger type: rows, connectors and share."""
    return rollups.charger_type_mix(Datasets(spark, root).chargers)


def approx_distinct_locations(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct station coordinates per state."""
    return rollups.approx_distinct_locations(Datasets(spark, root).chargers)


def station_isolation(spark: SparkSession, root: str) -> DataFrame:
    """Per charging location, the distance to the nearest other one: where one broken
    station strands drivers."""
    return spatial.nearest_locations(spatial.locations(cleaning.located_stations(Datasets(spark, root).charger_body)))


def charging_hubs(spark: SparkSession, root: str, reach_km: float = spatial.WALKING_KM) -> DataFrame:
    """Charging locations within walking distance joined into hubs, with their connectors
    and choice of operators."""
    return spatial.charging_hubs(cleaning.located_stations(Datasets(spark, root).charger_body), reach_km)


# --- matching -----------------------------------------------------------------

def charger_district_matches(spark: SparkSession, root: str) -> DataFrame:
    """Every anchor-year office paired with every charger district it contains."""
    d = Datasets(spark, root)
    offices = matching.with_office_key(
        d.anchor_features.filter(F.col("district").isNotNull()).select("state", "district").distinct())
    return (offices.join(d.matches, ["state", "office_key"])
            .select("state", "district", "office_key", "charger_state", "charger_district", "stations", "points"))


def charger_match_longest(spark: SparkSession, root: str) -> DataFrame:
    """Inference rows keeping only the longest matching charger district."""
    d = Datasets(spark, root)
    return _inference_columns(matching.attach_chargers(d.anchor_features, matching.longest_matches(d.matches)))


def charger_match_normalized(spark: SparkSession, root: str) -> DataFrame:
    """Inference rows matched after normalising charger districts like office names."""
    d = Datasets(spark, root)
    groups = matching.normalized_groups(d.charger_groups)
    return _inference_columns(matching.attach_chargers(
        d.anchor_features, matching.containment_matches(d.anchor_offices, groups)))


def office_match_quality(spark: SparkSession, root: str) -> DataFrame:
    """Per anchor-year office: matched charger groups, groups shared with other
    offices, and connectors claimed in total versus alone."""
    d = Datasets(spark, root)
    offices = matching.with_office_key(
        d.anchor_features.filter(F.col("district").isNotNull()).select("state", "district").distinct())
    return matching.office_match_quality(offices, d.matches)


def unmatched_charger_districts(spark: SparkSession, root: str) -> DataFrame:
    """Charger districts whose stations reach no anchor-year office."""
    d = Datasets(spark, root)
    matched = d.matches.select("charger_state", "charger_district").distinct()
    groups = d.charger_groups
    cond = ((groups["charger_state"] == matched["charger_state"])
            & (groups["charger_district"] == matched["charger_district"]))
    return (groups.join(matched, cond, "left_anti")
            .select(F.col("charger_state").alias("state"), F.col("charger_district").alias("district_v1"),
                    "stations", "points"))


# --- reports --------------------------------------------------------------------

def fuel_mix_by_state_year(spark: SparkSession, root: str) -> DataFrame:
    """Registrations per state, year and fuel header with the fuel's share."""
    return analytics.fuel_mix_by_state_year(Datasets(spark, root).registrations)


def ev_share_by_state_year(spark: SparkSession, root: str) -> DataFrame:
    """EV and total registrations per state and year."""
    return analytics.ev_share_by_state_year(Datasets(spark, root).ev_panel)


def top_districts_by_ev_growth(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Per state, the anchor-year rows with the fastest EV growth."""
    return analytics.top_districts_by_ev_growth(Datasets(spark, root).anchor_features, k)


def district_rank_within_state(spark: SparkSession, root: str) -> DataFrame:
    """Dense rank of EV share of each anchor-year row within its state."""
    return analytics.district_rank_within_state(Datasets(spark, root).anchor_features)


def state_ev_share_trend(spark: SparkSession, root: str) -> DataFrame:
    """Each state's EV share per year against its previous reported year."""
    return analytics.state_ev_share_trend(analytics.ev_share_by_state_year(Datasets(spark, root).ev_panel))


def high_adoption_rate_by_state(spark: SparkSession, root: str) -> DataFrame:
    """Share of rows meeting the adoption target per state and year."""
    return analytics.high_adoption_rate_by_state(Datasets(spark, root).features)


def state_infrastructure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Anchor-year offices and EV sales against matched charger groups per state."""
    d = Datasets(spark, root)
    return analytics.state_infrastructure_summary(d.anchor_features, d.inference)


def offices_without_chargers(spark: SparkSession, root: str) -> DataFrame:
    """Anchor-year offices without any matching charger group."""
    return analytics.offices_without_chargers(Datasets(spark, root).inference)


# --- looking ahead ------------------------------------------------------------------

def _latest_panel(d: Datasets) -> DataFrame:
    return planning.latest_panel(d.ev_panel, d.registration_files)


def target_year_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Per office, the year in which its EV share reaches the target if its trend goes on."""
    return planning.target_year_forecast(_latest_panel(Datasets(spark, root)))


def charger_gap_trend(spark: SparkSession, root: str) -> DataFrame:
    """Per state and year, connectors in service per 1,000 EV registrations: whether
    charger build-out keeps pace with adoption."""
    d = Datasets(spark, root)
    return planning.charger_gap_trend(_latest_panel(d), d.chargers, read_commissioning(spark, root))


def city_buildout_plan(spark: SparkSession, root: str) -> DataFrame:
    """New connectors per city that bring every district to its state's mean charger
    ratio; stored as a dataset and read back."""
    d = Datasets(spark, root)
    return _write_and_read(spark, planning.city_buildout_plan(d.inference, d.city_rollup), "city_buildout_plan")


# --- data quality and revisions -------------------------------------------------

def _write_and_read(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = job_location(spark, name)
    sinks.write_snapshot(df, path)
    return sinks.read_dataset(spark, path)


def registration_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Per loaded registration workbook: blank, null-total, unreadable, repeated
    and mismatching rows; stored as a dataset and read back."""
    d = Datasets(spark, root)
    files = cleaning.with_fuel_slots(d.registration_files)
    return _write_and_read(spark, quality.registration_quality_report(files, d.registration_body),
                           "registration_quality_report")


def unparsable_cells(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of count cells that are not numbers; stored and read back."""
    return _write_and_read(spark, cleaning.unparsable_cells(Datasets(spark, root).registration_kept),
                           "unparsable_cells")


def charger_coordinate_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Quarantine of station rows with bad coordinates; stored and read back."""
    return _write_and_read(spark, cleaning.coordinate_quarantine(Datasets(spark, root).charger_body),
                           "charger_coordinate_quarantine")


def workbook_control_totals(spark: SparkSession, root: str) -> DataFrame:
    """Registration workbooks checked against their own Total rows, before their figures
    enter state sums."""
    d = Datasets(spark, root)
    return quality.workbook_control_totals(d.registration_files, d.registration_kept)


def header_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Distinct fuel header texts across loaded registration workbooks."""
    return quality.header_catalog(Datasets(spark, root).registration_files)


def duplicate_workbooks(spark: SparkSession, root: str) -> DataFrame:
    """Registration workbooks that copy an earlier one, with the original."""
    d = Datasets(spark, root)
    return quality.duplicate_workbooks(d.registration_files, wb.first_sheet(d.landing.registration_rows),
                                       wb.REGISTRATION_LAYOUT.header_row)


def _registration_store(spark: SparkSession, d: Datasets, store: str | None) -> RegistrationStore:
    """The stored registrations below ``store``, or else those kept for this input."""
    where = store or job_location(spark, "registrations", stages.input_fingerprint(d.landing), fresh=False)
    return RegistrationStore(spark, where)


def latest_workbook_registrations(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Newest delivered row per state, office and year, upserted into the stored registrations
    of ``store``.  Without one they start empty."""
    d = Datasets(spark, root)
    stored = RegistrationStore(spark, store or job_location(spark, "latest_registrations"))
    rows = quality.delivered_rows(d.registrations, d.registration_files)
    stored.deliver(rows, f"landing {stages.input_fingerprint(d.landing)}")
    return stored.table().select(*quality.REGISTRATION_COLUMNS, "modified_at")


def workbook_withdrawal(spark: SparkSession, root: str, path_part: str = "_revised") -> DataFrame:
    """Take workbooks whose path contains ``path_part`` out of the stored registrations and
    show what stands in place of each figure they supplied."""
    d = Datasets(spark, root)
    where = job_location(spark, "withdrawals")
    stored = RegistrationStore(spark, where)
    rows = sinks.write_by_key(quality.delivered_rows(d.registrations, d.registration_files), f"{where}/delivered", KEYS)
    stored.deliver(rows, "all workbooks")
    before = stored.table()
    stored.withdraw(path_part, rows, f"without {path_part}")
    return withdrawn_figures(before, stored.table(), path_part)


def registration_upsert_log(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """What each month of workbook deliveries inserted, changed and confirmed in the stored
    registrations.  Months delivered before are not delivered again, so a stopped run goes on
    where it stopped."""
    d = Datasets(spark, root)
    stored = _registration_store(spark, d, store)
    month = F.date_format(F.to_utc_timestamp("modified_at", F.current_timezone()), "yyyy-MM")
    rows = quality.delivered_rows(d.registrations, d.registration_files).withColumn("month", month)
    staged = job_location(spark, "deliveries")
    sinks.write_partitioned(rows, staged, ["month"])
    deliveries = sinks.read_dataset(spark, staged, rows.schema)
    for row in deliveries.select("month").distinct().orderBy("month").collect():
        stored.deliver(deliveries.filter(F.col("month") == row["month"]), row["month"])
    log = stored.log().filter(F.col("delivery").rlike(r"^\d{4}-\d\d$"))
    so_far = Window.orderBy("sequence")
    return log.select(F.to_date("delivery", "yyyy-MM").alias("delivery_month"), "delivered", "inserted", "changed", "unchanged",
                      F.sum("inserted").over(so_far).alias("stored_rows"))


def fuel_column_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Per year, which fuel columns its workbooks lack and how many rows that leaves empty in
    the table that merges all workbooks."""
    path = job_location(spark, "workbook_parts")
    d = Datasets(workbook_parts.exact_names(spark), root)
    parts = workbook_parts.write_parts(d.registrations, d.registration_files, path)
    merged = None if parts is None else sinks.read_merged(d.spark, parts)
    sinks.write_snapshot(workbook_parts.fuel_column_gaps(d.registration_files, merged), f"{path}/gaps")
    return sinks.read_dataset(spark, f"{path}/gaps")


def revision_changes(spark: SparkSession, root: str) -> DataFrame:
    """Office-years delivered by several workbooks and how their figures differ."""
    d = Datasets(spark, root)
    return quality.revision_changes(d.registrations, d.registration_files)


def registrations_partition_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Clean registrations written partitioned by year and read back."""
    regs = Datasets(spark, root).registrations
    path = job_location(spark, "registrations_by_year")
    sinks.write_partitioned(regs, path, ["data_year"])
    return sinks.read_partitioned(spark, path, REGISTRATIONS_SCHEMA, regs.columns)



# --- model --------------------------------------------------------------------------

def fit_share_model(spark: SparkSession, root: str) -> DataFrame:
    """Coefficients of the EV-share regression fitted on history rows."""
    d = Datasets(spark, root)
    return model.fit_share_model(features.history_rows(d.features, d.anchor_year)).coefficient_table(spark)


def _scored(d: Datasets):
    fitted = model.fit_share_model(features.history_rows(d.features, d.anchor_year))
    return model.score(d.inference, fitted)


def predict_share(spark: SparkSession, root: str) -> DataFrame:
    """Every anchor-year inference row scored by the share model."""
    return _scored(Datasets(spark, root)).select(
        "file_id", "sheet_row", "charger_state", "charger_district", "state", "district",
        "predicted_ev_share_pct", "total_operational_charging_points", "charger_to_market_ratio")


def calibrate_threshold(spark: SparkSession, root: str) -> DataFrame:
    """Best-F1 cut on predicted share for the 10% target on the holdout year."""
    d = Datasets(spark, root)
    with persisted(d.ev_panel):
        return model.calibrate_threshold(d.features_for, spark, d.anchor_year - 1)


def classify_adoption(spark: SparkSession, root: str) -> DataFrame:
    """Scored rows flagged high adoption at the calibrated threshold."""
    d = Datasets(spark, root)
    with persisted(d.ev_panel):
        threshold = float(model.calibrate_threshold(d.features_for, spark, d.anchor_year - 1).first()["threshold"])
    return model.classify(_scored(d), threshold).select(
        "file_id", "sheet_row", "charger_state", "charger_district", "predicted_ev_share_pct",
        "predicted_high_adoption")


def share_model_backtest(spark: SparkSession, root: str) -> DataFrame:
    """Refit per anchor year and measure the error on that year."""
    d = Datasets(spark, root)
    with persisted(d.ev_panel):
        return model.backtest(d.features_for, spark)


def _predictions(spark: SparkSession, d: Datasets, store: str | None = None) -> DataFrame:
    scored, _, _ = stages.predict(spark, d.features_for, features.history_rows(d.features, d.anchor_year),
                                  d.inference, d.anchor_year - 1,
                                  model_path=None if store is None else f"{store}/share_model")
    return scored


def prediction_run(spark: SparkSession, root: str) -> DataFrame:
    """Fit, calibrate, score and flag; the predictions and the fitted model are stored."""
    d = Datasets(spark, root)
    store = job_location(spark, "prediction_run")
    path = f"{store}/predictions"
    with persisted(d.ev_panel, d.features):
        sinks.write_snapshot(_predictions(spark, d, store), path)
    sinks.publish_table(spark, "chargeline_predictions", path)
    return sinks.read_dataset(spark, path)


def forecast_ranges(spark: SparkSession, root: str, coverage: float = forecasts.COVERAGE) -> DataFrame:
    """Anchor-year forecasts with ranges learned from last year's errors."""
    d = Datasets(spark, root)
    with persisted(d.ev_panel):
        return forecasts.forecast_ranges(d.features, d.features_for, coverage, d.anchor_year)


def share_model_selection(spark: SparkSession, root: str) -> DataFrame:
    """Every combination of features compared on years the model has not seen."""
    d = Datasets(spark, root)
    with persisted(d.ev_panel):
        return forecasts.share_model_selection(d.features_for, spark)


# --- serving --------------------------------------------------------------------------

def _release(spark: SparkSession, d: Datasets, name: str = "all") -> stages.StageStore:
    """The stored predictions and scorecard of this input, made when first asked for.
    Lookups read them and neither fit a model nor touch the catalog."""
    store = stages.open_store(spark, d.landing, job_location(spark, "releases", name, fresh=False))
    if not store.committed(stages.RELEASE):
        stages.run_release(store, d)
    return store


def _released(spark: SparkSession, root: str, dataset: str) -> DataFrame:
    return _release(spark, Datasets(spark, root)).read(stages.RELEASE, dataset)


def scorecard_release_changes(spark: SparkSession, root: str, cutoff: str = "2026-11-01T00:00:00Z") -> DataFrame:
    """What changed in the scorecard between the workbooks delivered before ``cutoff`` and all
    of them.  Both releases are stored side by side and the later one is published for lookups."""
    d = Datasets(spark, root)
    before = d.landing.files.filter(F.col("modified_at") < F.lit(cutoff).cast("timestamp"))
    earlier = _release(spark, Datasets(spark, landing=replace(d.landing, files=before)), f"before {cutoff}".replace(":", ""))
    later = _release(spark, d)
    for dataset in ("predictions", "scorecard"):
        sinks.publish_table(spark, f"chargeline_{dataset}", later.path(stages.RELEASE, dataset, later.latest_run(stages.RELEASE)))
    return serving.scorecard_changes(*[store.read(stages.RELEASE, "scorecard") for store in (earlier, later)])


def district_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One verdict row per district; stored and published."""
    card = serving.district_scorecard(prediction_run(spark, root))
    path = job_location(spark, "district_scorecard")
    sinks.write_snapshot(card, path)
    sinks.publish_table(spark, "chargeline_scorecard", path)
    return sinks.read_dataset(spark, path)


def display_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """Scorecard rendered for display."""
    return serving.display_scorecard(_released(spark, root, "scorecard"))


def charger_priority(spark: SparkSession, root: str) -> DataFrame:
    """High-adoption districts short of chargers, ranked within their state."""
    return analytics.charger_priority(_released(spark, root, "scorecard"))


def state_verdict_summary(spark: SparkSession, root: str) -> DataFrame:
    """Districts per state and verdict."""
    return serving.state_verdict_summary(_released(spark, root, "scorecard"))


def charger_baseline(spark: SparkSession, root: str, column: str = "total_operational_charging_points") -> DataFrame:
    """System-wide mean of a charger column over the scored rows."""
    return serving.charger_baseline(inference_table(spark, root), column)


def state_mean_ratio(spark: SparkSession, root: str) -> DataFrame:
    """Mean charger-to-market ratio per state over the scored rows."""
    return serving.state_mean_ratio(Datasets(spark, root).inference)


def state_total_points(spark: SparkSession, root: str) -> DataFrame:
    """Connector sum per state over the scored rows, as displayed."""
    return serving.state_total_points(Datasets(spark, root).inference)


def charger_ratio_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate quartiles of the charger ratio per state."""
    return serving.ratio_quantiles(Datasets(spark, root).inference)


def state_list(spark: SparkSession, root: str) -> DataFrame:
    """States offered for selection."""
    return serving.state_list(Datasets(spark, root).inference)


def district_list(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """Districts offered per state (or for one state)."""
    return serving.district_list(Datasets(spark, root).inference, state)


def _most_requested_district(spark: SparkSession, root: str) -> tuple[str, str]:
    """The (state, district) labels asked for most often by console lookups."""
    row = (read_console_requests(spark, root).filter((F.col("action") == "lookup") & F.col("district_label").isNotNull())
           .groupBy("state_label", "district_label").count()
           .orderBy(F.col("count").desc(), "state_label", "district_label").first())
    return (row["state_label"], row["district_label"]) if row else ("", "")


def district_lookup(spark: SparkSession, root: str, state: str | None = None, district: str | None = None) -> DataFrame:
    """The serving row of one district; defaults to the most requested district."""
    if state is None or district is None:
        state, district = _most_requested_district(spark, root)
    return serving.district_lookup(_released(spark, root, "predictions"), state, district)


def console_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every logged console lookup answered with its scorecard row."""
    return serving.console_lookup(read_console_requests(spark, root), _released(spark, root, "scorecard"))


def lookup_suggestions(spark: SparkSession, root: str, max_edits: int = suggestions.MAX_EDITS) -> DataFrame:
    """For every district looked up in vain, the listed one that was most likely meant."""
    released = _release(spark, Datasets(spark, root))
    return suggestions.lookup_suggestions(read_console_requests(spark, root), released.read(stages.RELEASE, "scorecard"),
                                          released.read(stages.RELEASE, "districts"), max_edits)


# --- stages ---------------------------------------------------------------------------

def _store(spark: SparkSession, d: Datasets, base: str | None) -> stages.StageStore:
    return stages.open_store(spark, d.landing, base or job_location(spark, "refresh"))


def silver_refresh(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Cleaning stage: landing workbooks to stored, published silver datasets."""
    d = Datasets(spark, root)
    return stages.run_silver(_store(spark, d, store), d)


def gold_refresh(spark: SparkSession, root: str, store: str | None = None) -> DataFrame:
    """Feature stage over stored silver datasets (runs silver first when missing)."""
    d = Datasets(spark, root)
    s = _store(spark, d, store)
    if not s.committed(stages.SILVER):
        stages.run_silver(s, d)
    return stages.run_gold(s, d.anchor_year)


def end_to_end_refresh(spark: SparkSession, root: str, store: str | None = None, resume: bool = True) -> DataFrame:
    """Every stage from landing files to the published scorecard; restartable."""
    d = Datasets(spark, root)
    return stages.run_all(_store(spark, d, store), d, resume)


# --- streams ----------------------------------------------------------------------------


def _stream_locations(spark: SparkSession, name: str, landing: Landing, *others: DataFrame) -> ingest.StreamLocations:
    """Output and checkpoint of a stream over this input: always the same, so that a stopped
    stream goes on where it was."""
    return ingest.StreamLocations(job_location(spark, name, stages.input_fingerprint(landing, *others), fresh=False))


def _ingest(spark: SparkSession, root: str, kind: str, schema: str, columns) -> DataFrame:
    landing = Datasets(spark, root).landing
    where = _stream_locations(spark, f"{kind}_stream", landing)
    query = ingest.start_ingest(spark, kind, root, landing.registration_rows, landing.charger_rows, where,
                                file_glob=f"{LANDING_FILES}.parquet")
    ingest.run_to_completion(query)
    return ingest.ingested(spark, where, schema).select(*columns)


def incremental_registration_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Registration workbooks ingested as they land, each row exactly once."""
    cols = ["file_id", "sheet_row", "serial", "district", "fuel_counts", "total_sales", "state", "data_year",
            "source_file"]
    return _ingest(spark, root, inv.REGISTRATIONS, REGISTRATIONS_SCHEMA, cols)


def incremental_charger_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Charging-station workbooks ingested as they land, each row exactly once."""
    cols = [c.split()[0] for c in CHARGERS_SCHEMA.split(", ")]
    return _ingest(spark, root, inv.CHARGERS, CHARGERS_SCHEMA, cols)


def console_request_stream(spark: SparkSession, root: str) -> DataFrame:
    """Console requests answered as they arrive, each exactly once."""
    d = Datasets(spark, root)
    released = _release(spark, d)
    where = _stream_locations(spark, "console_stream", d.landing, read_console_requests(spark, root))
    query = console_stream.start_answering(spark, root, released.read(stages.RELEASE, "scorecard"),
                                    released.read(stages.RELEASE, "districts"), where,
                                    file_glob=f"{CONSOLE_REQUESTS}.parquet")
    ingest.run_to_completion(query)
    return console_stream.answers(spark, where)
