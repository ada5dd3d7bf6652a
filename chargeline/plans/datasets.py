"""All derived datasets of one landing root, built lazily on demand.

Each attribute is a DataFrame plan (nothing is computed until an action runs),
memoised so that a job asking for features twice gets one plan object and
Spark can reuse identical exchanges inside one query.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from ..operators import cleaning, features, matching, rollups
from ..sources import inventory as inv
from ..sources import workbooks as wb
from ..sources.tables import Landing, read_landing


class Datasets:
    """Lazy plans over a landing root (a folder holding the landing tables)."""

    def __init__(self, spark: SparkSession, root: str | None = None, landing: Landing | None = None,
                 anchor_year: int = features.ANCHOR_YEAR):
        self.spark = spark
        self.root = root
        self._landing = landing
        self.anchor_year = anchor_year

    @cached_property
    def landing(self) -> Landing:
        return self._landing if self._landing is not None else read_landing(self.spark, self.root)

    @cached_property
    def inventory(self) -> DataFrame:
        return inv.landing_inventory(self.landing.files)

    @cached_property
    def lineage(self) -> DataFrame:
        return inv.file_lineage(self.inventory)

    # registrations -----------------------------------------------------
    @cached_property
    def registration_files(self) -> DataFrame:
        return wb.loaded_files(self.inventory, self.landing.registration_rows, wb.REGISTRATION_LAYOUT)

    @cached_property
    def registration_body(self) -> DataFrame:
        return wb.body_rows(self.landing.registration_rows, wb.REGISTRATION_LAYOUT)

    @cached_property
    def registration_kept(self) -> DataFrame:
        return cleaning.registration_rows_kept(self.registration_files, self.registration_body)

    @cached_property
    def registrations(self) -> DataFrame:
        return cleaning.clean_registrations(self.registration_kept)

    @cached_property
    def ev_panel(self) -> DataFrame:
        return features.ev_sales_panel_from_rows(self.registration_files, self.registration_body)

    def features_for(self, prior_last_year: int) -> DataFrame:
        return features.panel_features(self.ev_panel, prior_last_year)

    @cached_property
    def features(self) -> DataFrame:
        """Unrounded features with state means over years before the anchor."""
        return self.features_for(self.anchor_year - 1)

    @cached_property
    def anchor_features(self) -> DataFrame:
        return features.anchor_rows(self.features, self.anchor_year)

    # chargers ----------------------------------------------------------
    @cached_property
    def charger_files(self) -> DataFrame:
        files = wb.workbook_files(self.inventory, self.landing.charger_rows, wb.CHARGER_LAYOUT)
        return files.filter(wb.is_loaded(wb.CHARGER_LAYOUT)).select("file_id")

    @cached_property
    def charger_body(self) -> DataFrame:
        body = wb.body_rows(self.landing.charger_rows, wb.CHARGER_LAYOUT)
        return body.join(self.charger_files, "file_id")

    @cached_property
    def chargers(self) -> DataFrame:
        return cleaning.clean_chargers(self.charger_body)

    @cached_property
    def city_rollup(self) -> DataFrame:
        return rollups.city_rollup(self.chargers)

    @cached_property
    def district_rollup(self) -> DataFrame:
        return rollups.district_rollup(self.city_rollup)

    @cached_property
    def charger_groups(self) -> DataFrame:
        return matching.charger_groups(self.district_rollup)

    # matching ----------------------------------------------------------
    @cached_property
    def anchor_offices(self) -> DataFrame:
        """Distinct (state, office_key) of anchor-year rows, taken from the
        panel: features add columns but never drop rows, so the windows are
        not needed to know which offices to match."""
        return matching.office_keys(self.ev_panel.filter(F.col("data_year") == self.anchor_year))

    @cached_property
    def matches(self) -> DataFrame:
        return matching.containment_matches(self.anchor_offices, self.charger_groups)

    @cached_property
    def inference(self) -> DataFrame:
        """Anchor-year rows with every matching charger group (unrounded)."""
        return matching.attach_chargers(self.anchor_features, self.matches)

    @cached_property
    def ingest_report(self) -> DataFrame:
        return wb.ingest_report(self.inventory, self.landing.registration_rows, self.landing.charger_rows)


INFERENCE_CHARGER_COLUMNS = ("charger_state", "charger_district", "total_charging_stations_built_district_level",
                             "total_operational_charging_points", "charger_to_market_ratio")


def inference_table(inference: DataFrame) -> DataFrame:
    """Public inference columns: features rounded as in the training table."""
    return (features.rounded_features(inference)
            .select(*features.FEATURE_COLUMNS, *INFERENCE_CHARGER_COLUMNS))
