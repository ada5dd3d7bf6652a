"""Adoption features per office-year row: sales, growth, share, priors, labels.

Plan shape: the panel is hash-partitioned once by ``unique_district``; both
windows (previous row per office, expanding encoding per unique district) run
on that one partitioning because (unique_district, state, district) groups are
sub-groups of unique_district groups.  The state prior is a grouped aggregate
joined back after the windows, so a hot state never lands in one task; its
result has one row per state and adaptive execution broadcasts it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.metrics import ADOPTION_TARGETS, adoption_label, growth_pct, round2, share_pct
from ..functions.numbers import count_cell
from ..functions.text import entity_key, lower_trim
from ..sources.workbooks import blank_registration_row
from .cleaning import TOTAL_POSITION, count_at, header_position

EV_HEADERS = ("PURE EV", "ELECTRIC(BOV)")
ANCHOR_YEAR = 2026
# Order of rows within an office; the tail makes it total (file and row are unique).
PANEL_ORDER = ("data_year", "source_file", "sheet_row", "file_id")
ROUNDED = ("total_sales_yoy_growth_pct", "ev_sales_yoy_growth_pct", "ev_share_pct")
FEATURE_COLUMNS = ("file_id", "sheet_row", "data_year", "state", "district", "unique_district",
                   "total_sales", "ev_sales", "total_sales_yoy_growth_pct", "ev_sales_yoy_growth_pct",
                   "ev_share_pct", "district_encoded", "state_ev_avg_pct")


def ev_sales_panel(registrations: DataFrame, ev_headers=EV_HEADERS) -> DataFrame:
    """Rows with a known year; EV sales = sum of the EV fuel columns.

    A header absent from the row's file makes EV sales null (a blank cell is 0)."""
    ev = None
    for header in ev_headers:
        term = F.try_element_at(F.col("fuel_counts"), F.lit(header))
        ev = term if ev is None else ev + term
    return (registrations.filter(F.col("data_year").isNotNull())
            .select("file_id", "sheet_row", "state", "district", "data_year",
                    ev.alias("ev_sales"), "total_sales", "source_file"))


def ev_sales_panel_from_rows(files: DataFrame, body: DataFrame, ev_headers=EV_HEADERS) -> DataFrame:
    """The same panel computed straight from sheet rows: only the EV columns are
    parsed, instead of building every row's full fuel map.  Their positions are found
    once per file, so the rows meet a few numbers per file and not its header."""
    names = [f"position_{i}" for i in range(len(ev_headers))]
    per_file = (files.filter(F.col("data_year").isNotNull())
                .select("file_id", "state", "data_year", "source_file",
                        *[header_position(F.col("header"), h).alias(n) for h, n in zip(ev_headers, names)]))
    cells = F.col("cells")
    ev = None
    for name in names:
        term = count_at(cells, F.col(name))
        ev = term if ev is None else ev + term
    return (body.filter(~blank_registration_row(cells)).join(per_file, "file_id")
            .select("file_id", "sheet_row", "state", lower_trim(F.get(cells, 1)).alias("district"), "data_year",
                    ev.alias("ev_sales"), count_cell(F.get(cells, TOTAL_POSITION), default=None).alias("total_sales"),
                    "source_file"))


def state_prior(panel_with_share: DataFrame, last_year: int) -> DataFrame:
    """Mean unrounded EV share of each state's rows up to ``last_year``."""
    history = F.when(F.col("data_year") <= last_year, F.col("ev_share_raw"))
    return panel_with_share.groupBy("state").agg(
        F.avg(history).alias("state_ev_avg_pct"),
        F.count(history).alias("history_rows"))


def with_share(panel: DataFrame) -> DataFrame:
    return panel.withColumn("ev_share_raw", share_pct(F.col("ev_sales"), F.col("total_sales")))


def panel_features(panel: DataFrame, prior_last_year: int = ANCHOR_YEAR - 1,
                   targets: dict = ADOPTION_TARGETS) -> DataFrame:
    """Unrounded features of every panel row (columns suffixed ``_raw``) plus
    the state prior, the district encoding and the adoption label."""
    p = with_share(panel).withColumn("unique_district", entity_key(F.col("state"), F.col("district")))
    prior = state_prior(p, prior_last_year).select("state", "state_ev_avg_pct")
    order = [F.col(c) for c in PANEL_ORDER]
    office = Window.partitionBy("unique_district", "state", "district").orderBy(*order)
    earlier = (Window.partitionBy("unique_district").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, -1))
    windowed = (p.repartition("unique_district")
                .withColumn("prev_total", F.lag("total_sales").over(office))
                .withColumn("prev_ev", F.lag("ev_sales").over(office))
                .withColumn("earlier_share", F.avg("ev_share_raw").over(earlier)))
    return (windowed.join(prior, "state", "left")
            .withColumn("total_growth_raw", growth_pct(F.col("total_sales"), F.col("prev_total")))
            .withColumn("ev_growth_raw", growth_pct(F.col("ev_sales"), F.col("prev_ev")))
            .withColumn("district_encoded", F.coalesce(F.col("earlier_share"), F.col("state_ev_avg_pct")))
            .withColumn("is_high_adoption", adoption_label(F.col("data_year"), F.col("ev_share_raw"), targets))
            .drop("prev_total", "prev_ev", "earlier_share"))


def rounded_features(features: DataFrame) -> DataFrame:
    """Public feature columns: growth and share rounded, means unrounded."""
    return (features
            .withColumn("total_sales_yoy_growth_pct", round2(F.col("total_growth_raw")))
            .withColumn("ev_sales_yoy_growth_pct", round2(F.col("ev_growth_raw")))
            .withColumn("ev_share_pct", round2(F.col("ev_share_raw"))))


def feature_panel(features: DataFrame) -> DataFrame:
    return rounded_features(features).select(*FEATURE_COLUMNS, "is_high_adoption")


def history_rows(features: DataFrame, anchor_year: int = ANCHOR_YEAR) -> DataFrame:
    """Rows before the anchor year; features were computed over all years first."""
    return features.filter(F.col("data_year") < anchor_year)


def anchor_rows(features: DataFrame, anchor_year: int = ANCHOR_YEAR) -> DataFrame:
    return features.filter(F.col("data_year") == anchor_year)


def training_table(features: DataFrame, anchor_year: int = ANCHOR_YEAR) -> DataFrame:
    return rounded_features(history_rows(features, anchor_year)).select(*FEATURE_COLUMNS)


def state_prior_share(features: DataFrame, last_year: int = ANCHOR_YEAR - 1) -> DataFrame:
    """Per state: the fallback encoding and how many history rows carry it."""
    return state_prior(features, last_year)


def office_year_coverage(panel: DataFrame) -> DataFrame:
    """Per office: first and last year, distinct years, gaps and row count."""
    per_office = (panel.filter(F.col("district").isNotNull())
                  .groupBy("state", "district")
                  .agg(F.min("data_year").alias("first_year"), F.max("data_year").alias("last_year"),
                       F.array_sort(F.collect_set("data_year")).alias("years"),
                       F.count(F.lit(1)).alias("row_count")))
    return per_office.select(
        "state", "district", "first_year", "last_year",
        F.size("years").cast("bigint").alias("years_present"),
        F.array_except(F.sequence("first_year", "last_year"), F.col("years")).alias("missing_years"),
        "row_count")


def duplicate_office_years(panel: DataFrame) -> DataFrame:
    """State, office and year seen in more than one panel row."""
    return (panel.filter(F.col("district").isNotNull())
            .groupBy("state", "district", "data_year")
            .agg(F.count(F.lit(1)).alias("row_count"),
                 F.countDistinct("file_id").alias("distinct_files"),
                 F.countDistinct("total_sales").alias("distinct_totals"),
                 F.sum("total_sales").alias("summed_total"))
            .filter(F.col("row_count") > 1))
