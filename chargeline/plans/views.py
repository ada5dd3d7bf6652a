"""Temporary views over the derived datasets, for querying with ``spark.sql``.

Views are lazy plans: registering them runs nothing, and each SQL query is
optimised together with the view's plan (filters and column pruning reach the
Parquet scans).
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from ..operators import features, rollups
from .datasets import Datasets, inference_table


def register_views(spark: SparkSession, root: str, prefix: str = "") -> list[str]:
    """Register the landing tables and the derived datasets of ``root`` as
    temporary views; returns the view names."""
    d = Datasets(spark, root)
    frames = {
        "landing_files": d.landing.files,
        "registration_rows": d.landing.registration_rows,
        "charger_rows": d.landing.charger_rows,
        "landing_inventory": d.inventory,
        "ingest_report": d.ingest_report,
        "registrations": d.registrations,
        "chargers": d.chargers,
        "city_chargers": d.city_rollup,
        "district_chargers": d.district_rollup,
        "city_allocation": rollups.city_allocation(d.city_rollup, d.district_rollup),
        "feature_panel": features.feature_panel(d.features),
        "training": features.training_table(d.features, d.anchor_year),
        "inference": inference_table(d.inference),
    }
    names = []
    for name, frame in frames.items():
        view = f"{prefix}{name}"
        frame.createOrReplaceTempView(view)
        names.append(view)
    return names
