"""chargeline: regional EV adoption and charging-infrastructure analytics on Spark.

The package turns landing spreadsheets (vehicle-registration workbooks per state
and charging-station registers) into typed tables, derives adoption features per
registering office, matches offices to charger districts, fits an EV-share model
and publishes a per-district scorecard.  Every step is a DataFrame -> DataFrame
function; callers own the SparkSession and the storage paths.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
