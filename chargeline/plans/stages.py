"""The refresh stages: silver (cleaning), gold (features), predictions, scorecard.

Restartability: every attempt of a stage writes its datasets below
``<store>/<input fingerprint>/<stage>/runs/<run id>/`` and, last, a commit
marker ``<stage>/commits/run=<run id>`` with the datasets' row counts.  Later
stages and the catalog only ever see the latest committed run of a stage, so
an attempt that stopped half way is never read.  Rerunning after a stop redoes
the stages without a commit and skips committed ones; a finished run never
mixes output of two attempts or keeps partial rows.  Nothing is deleted or
overwritten: a new run is published by re-pointing the catalog tables, and
old runs stay until the operator's retention removes them.  Different input
gets a different fingerprint and therefore different folders.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import cleaning, features, matching, model, rollups, serving
from ..session import persisted
from ..sources import sinks
from ..sources.tables import Landing
from .datasets import Datasets, inference_table

SILVER, GOLD, PREDICTIONS, SCORECARD = "silver", "gold", "predictions", "scorecard"
#: Predictions and scorecard of one input, kept for comparisons and lookups.
RELEASE = "release"
RUNS, COMMITS = "runs", "commits"


def _digest(rows: DataFrame) -> str:
    row = rows.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*rows.columns))).first()
    return f"{int(row[0]):x}-{(int(row[1] or 0)) & 0xFFFFFFFFFFFFFFFF:016x}"


def input_fingerprint(landing: Landing, *others: DataFrame) -> str:
    """Digest of what the landing tables (and ``others``) are: path, size and modification
    time of their files, without reading them.  Tables that do not come from files count by
    their rows."""
    tables = (landing.files, landing.registration_rows, landing.charger_rows, *others)
    files = [df.inputFiles() for df in tables]
    if not all(files):
        return "_".join(_digest(df) for df in tables)
    listed = landing.files.sparkSession.read.format("binaryFile").load(sorted({unquote(f) for own in files for f in own}))
    return _digest(listed.select("path", "length", "modificationTime"))


#: The stage that each stage reads.
UPSTREAM = {GOLD: SILVER, PREDICTIONS: GOLD, SCORECARD: PREDICTIONS}

#: Datasets that get a catalog entry when their stage commits.
PUBLISHED = {
    SILVER: ("ingest_report", "registrations", "chargers", "city_chargers"),
    GOLD: ("training", "inference", "city_allocation"),
    PREDICTIONS: ("predictions",),
    SCORECARD: ("scorecard",),
}


@dataclass
class StageStore:
    """Where one input's stage outputs live; ``run_id`` names this attempt."""

    spark: SparkSession
    folder: str
    table_prefix: str = "chargeline_"
    run_id: str = field(default_factory=lambda: f"r{uuid.uuid4().hex}")

    def path(self, stage: str, dataset: str, run_id: str | None = None) -> str:
        return f"{self.folder}/{stage}/{RUNS}/{run_id or self.run_id}/{dataset}"

    def commits(self, stage: str) -> str:
        return f"{self.folder}/{stage}/{COMMITS}"

    def latest_run(self, stage: str) -> str | None:
        """Run id of the newest committed attempt of ``stage``, if any."""
        if not sinks.exists(self.spark, self.commits(stage)):
            return None
        row = (sinks.read_dataset(self.spark, self.commits(stage))
               .orderBy(F.col("committed_at").desc(), F.col("run").desc()).select("run").first())
        return None if row is None else row["run"]

    def committed(self, stage: str) -> bool:
        return self.latest_run(stage) is not None

    def current(self, stage: str) -> bool:
        """Whether ``stage`` is committed and was made from the current run of the stage
        before it."""
        run = self.latest_run(stage)
        if run is None or stage not in UPSTREAM:
            return run is not None
        used = (sinks.read_dataset(self.spark, self.commits(stage)).filter(F.col("run") == run)
                .select("upstream_run").first())
        return used["upstream_run"] == self.latest_run(UPSTREAM[stage])

    def publish(self, stage: str) -> None:
        """Point the catalog tables of a stage at its latest committed run."""
        run = self.latest_run(stage)
        for dataset in PUBLISHED.get(stage, ()):
            sinks.publish_table(self.spark, f"{self.table_prefix}{stage}_{dataset}", self.path(stage, dataset, run))

    def commit(self, stage: str, counts: dict) -> None:
        """Record this attempt's datasets, and the upstream run they came from, as the
        stage's current version, then point the catalog tables at them."""
        upstream = self.latest_run(UPSTREAM[stage]) if stage in UPSTREAM else None
        rows = [(name, int(n)) for name, n in counts.items()]
        marker = (self.spark.createDataFrame(rows, "dataset string, row_count bigint")
                  .withColumns({"committed_at": F.current_timestamp(),
                                "upstream_run": F.lit(upstream).cast("string")}))
        sinks.write_snapshot(marker.coalesce(1), f"{self.commits(stage)}/run={self.run_id}")
        self.publish(stage)

    def counts(self, stage: str) -> DataFrame:
        run = self.latest_run(stage)
        return (sinks.read_dataset(self.spark, self.commits(stage))
                .filter(F.col("run") == run).select("dataset", "row_count"))

    def read(self, stage: str, dataset: str) -> DataFrame:
        """A dataset of the latest committed run of ``stage``."""
        run = self.latest_run(stage)
        if run is None:
            raise RuntimeError(f"stage {stage!r} has no committed run under {self.folder}")
        return sinks.read_dataset(self.spark, self.path(stage, dataset, run))

    def write(self, stage: str, dataset: str, df: DataFrame, partition_by=None) -> int:
        """Write one dataset of this attempt and return its stored row count."""
        path = self.path(stage, dataset)
        if partition_by:
            sinks.write_partitioned(df, path, partition_by)
        else:
            sinks.write_snapshot(df, path)
        return sinks.read_dataset(self.spark, path).count()


def open_store(spark: SparkSession, landing: Landing, base: str, table_prefix: str = "chargeline_") -> StageStore:
    return StageStore(spark, f"{base.rstrip('/')}/{input_fingerprint(landing)}", table_prefix)


def spark_case_insensitive(spark: SparkSession) -> bool:
    return spark.conf.get("spark.sql.caseSensitive", "false").lower() != "true"


# --- silver ---------------------------------------------------------------------

def run_silver(store: StageStore, d: Datasets) -> DataFrame:
    """Landing workbooks -> ingest report, registrations (wide, by year),
    chargers and the city roll-up; all stored and published."""
    with persisted(d.chargers):
        headers = cleaning.distinct_fuel_headers(d.registration_files)
        clashes = sorted({h.lower() for h in headers if sum(x.lower() == h.lower() for x in headers) > 1})
        if clashes and spark_case_insensitive(store.spark):
            raise ValueError(f"fuel headers differ only in letter case {clashes}; set spark.sql.caseSensitive=true "
                             "to store them as separate columns")
        counts = {
            "ingest_report": store.write(SILVER, "ingest_report", d.ingest_report),
            "registrations": store.write(SILVER, "registrations",
                                         cleaning.wide_registrations(d.registration_files, d.registration_body,
                                                                     headers),
                                         partition_by=["data_year"]),
            "chargers": store.write(SILVER, "chargers", d.chargers),
            "city_chargers": store.write(SILVER, "city_chargers", d.city_rollup),
        }
    store.commit(SILVER, counts)
    return store.counts(SILVER)


def stored_panel(store: StageStore) -> DataFrame:
    """The EV sales panel from stored (wide) registrations."""
    regs = store.read(SILVER, "registrations")
    ev = None
    for header in features.EV_HEADERS:
        term = F.col(f"`{header}`") if header in regs.columns else F.lit(None).cast("bigint")
        ev = term if ev is None else ev + term
    return (regs.filter(F.col("data_year").isNotNull())
            .select("file_id", "sheet_row", "state", "district", F.col("data_year").cast("int").alias("data_year"),
                    ev.alias("ev_sales"), "total_sales", "source_file"))


# --- gold -----------------------------------------------------------------------

def run_gold(store: StageStore, anchor_year: int = features.ANCHOR_YEAR) -> DataFrame:
    """Stored silver tables -> training, inference and city allocation.

    Features are computed once over all years, then split; the unrounded
    feature rows are kept as an internal dataset for the model stage."""
    city = store.read(SILVER, "city_chargers")
    district = rollups.district_rollup(city)
    with persisted(features.panel_features(stored_panel(store), anchor_year - 1)) as (feats,):
        anchor = features.anchor_rows(feats, anchor_year)
        matches = matching.containment_matches(matching.office_keys(anchor), matching.charger_groups(district))
        with persisted(matching.attach_chargers(anchor, matches)) as (inference_raw,):
            counts = {
                "training": store.write(GOLD, "training", features.training_table(feats, anchor_year)),
                "inference": store.write(GOLD, "inference", inference_table(inference_raw)),
                "city_allocation": store.write(GOLD, "city_allocation", rollups.city_allocation(city, district)),
            }
            store.write(GOLD, "model_features", feats)
            store.write(GOLD, "model_inference", inference_raw)
    store.commit(GOLD, counts)
    return store.counts(GOLD)


# --- predictions ------------------------------------------------------------------

PREDICTION_COLUMNS = ("file_id", "sheet_row", "charger_state", "charger_district", "state", "district",
                      "unique_district", "predicted_ev_share_pct", "predicted_high_adoption",
                      "total_operational_charging_points", "charger_to_market_ratio")


def predict(spark: SparkSession, features_for, history: DataFrame, inference_raw: DataFrame,
            holdout_year: int, model_path: str | None = None) -> tuple[DataFrame, model.ShareModel, float]:
    """Fit on history, calibrate on the holdout year, score and flag inference rows."""
    fitted = model.fit_share_model(history)
    if model_path is not None and fitted.pipeline is not None:
        fitted.pipeline.write().save(model_path)
    threshold = float(model.calibrate_threshold(features_for, spark, holdout_year).first()["threshold"])
    scored = model.classify(model.score(inference_raw, fitted), threshold)
    return scored.select(*PREDICTION_COLUMNS), fitted, threshold


def run_predictions(store: StageStore, anchor_year: int = features.ANCHOR_YEAR) -> DataFrame:
    spark = store.spark
    panel = stored_panel(store)
    feats = store.read(GOLD, "model_features")
    scored, _, _ = predict(spark, lambda last: features.panel_features(panel, last),
                           features.history_rows(feats, anchor_year), store.read(GOLD, "model_inference"),
                           anchor_year - 1, model_path=store.path(PREDICTIONS, "share_model"))
    counts = {"predictions": store.write(PREDICTIONS, "predictions", scored)}
    store.commit(PREDICTIONS, counts)
    return store.counts(PREDICTIONS)


def run_release(store: StageStore, d: Datasets) -> DataFrame:
    """Predictions, scorecard and district list of one input, stored side by side with
    those of other inputs.  Nothing is published."""
    with persisted(d.ev_panel, d.features, d.inference):
        scored, _, _ = predict(store.spark, d.features_for, features.history_rows(d.features, d.anchor_year),
                               d.inference, d.anchor_year - 1, model_path=store.path(RELEASE, "share_model"))
        counts = {"predictions": store.write(RELEASE, "predictions", scored)}
        predictions = sinks.read_dataset(store.spark, store.path(RELEASE, "predictions"))
        counts["scorecard"] = store.write(RELEASE, "scorecard", serving.district_scorecard(predictions))
        counts["districts"] = store.write(RELEASE, "districts", serving.district_list(predictions))
    store.commit(RELEASE, counts)
    return store.counts(RELEASE)


def run_scorecard(store: StageStore) -> DataFrame:
    card = serving.district_scorecard(store.read(PREDICTIONS, "predictions"))
    counts = {"scorecard": store.write(SCORECARD, "scorecard", card)}
    store.commit(SCORECARD, counts)
    return store.counts(SCORECARD)


def run_all(store: StageStore, d: Datasets, resume: bool = True) -> DataFrame:
    """All stages in order.  With ``resume``, stages committed from the current run of
    the stage before are not computed again, only published again.

    A failing stage raises, so later stages never run on stale input."""
    steps = [(SILVER, lambda: run_silver(store, d)), (GOLD, lambda: run_gold(store, d.anchor_year)),
             (PREDICTIONS, lambda: run_predictions(store, d.anchor_year)), (SCORECARD, lambda: run_scorecard(store))]
    for stage, step in steps:
        if resume and store.current(stage):
            store.publish(stage)  # a stop may have come between commit and publication
        else:
            step()
    return store.read(SCORECARD, "scorecard")
