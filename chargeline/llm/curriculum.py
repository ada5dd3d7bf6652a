"""Mixing sources to target weights along a time-varying curriculum.

Each source has a weight schedule over training time (0 to 1).  The integral of the
schedule is the source's overall weight and decides how many words the mix takes
from it.  Inverting the cumulative demand for words gives every document copy the
time at which training reads it.  All work is on DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from chargeline.llm.tables import WORD, column, packed, read, stored

#: Rows that one running sum covers.
ROWS_PER_RUN = 50_000

PHASES = "array<struct<time: double, weight: double>>"


def areas(phases: Column) -> Column:
    """The pieces of a piecewise-linear schedule: start, length, weights at both ends
    and the area under the schedule before the piece."""
    pieces = F.transform(F.sequence(F.lit(0), F.size(phases) - 2), lambda i: F.struct(
        phases[i]["time"].alias("start"),
        (phases[i + 1]["time"] - phases[i]["time"]).alias("length"),
        phases[i]["weight"].alias("low"),
        phases[i + 1]["weight"].alias("high")))
    area = lambda p: p["length"] * (p["low"] + p["high"]) / 2
    return F.transform(pieces, lambda p, i: F.struct(
        p["start"].alias("start"), p["length"].alias("length"), p["low"].alias("low"), p["high"].alias("high"),
        area(p).alias("area"),
        F.aggregate(F.slice(pieces, F.lit(1), i), F.lit(0.0), lambda total, q: total + area(q)).alias("before")))


def time_of(pieces: Column, demand: Column) -> Column:
    """The time at which the area under a schedule reaches ``demand``."""
    piece = F.element_at(F.filter(pieces, lambda p: (p["before"] <= demand) & (p["area"] > 0)), -1)
    rest = demand - piece["before"]
    slope = (piece["high"] - piece["low"]) / piece["length"]
    root = F.sqrt(F.greatest(piece["low"] * piece["low"] + 2 * slope * rest, F.lit(0.0)))
    return F.least(piece["start"] + F.coalesce(F.try_divide(2 * rest, piece["low"] + root), F.lit(0.0)),
                   piece["start"] + piece["length"])


def targets(sources: DataFrame, max_repeats: int) -> DataFrame:
    """Add ``target``: the words to take from each source (``weight``, ``source_size``).

    All sources together give as many words as they hold, shared by weight.  A source
    stops at ``max_repeats`` times its size; the others share the excess by weight.
    Sources are visited in the order in which they reach their limit as the common
    level of words per weight rises, so one pass finds the final level."""
    limit = F.col("source_size") * F.lit(max_repeats).cast("double")
    order = Window.orderBy(F.try_divide(limit, F.col("weight")).asc_nulls_last(), "key")
    earlier, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    level = F.try_divide(F.sum("source_size").over(Window.partitionBy())
                         - F.coalesce(F.sum(limit).over(earlier), F.lit(0.0)), F.sum("weight").over(onward))
    return (sources.withColumn("level", level)
            .withColumn("level", F.max(F.when(F.col("level") * F.col("weight") <= limit, F.col("level")))
                        .over(Window.partitionBy()))
            .withColumn("target", F.least(limit, F.coalesce(F.col("level") * F.col("weight"), limit)))
            .drop("level"))


def words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_key(source: Column) -> Column:
    """A key that tells a null source from an empty name."""
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def cycled_schedules(sources: DataFrame) -> DataFrame:
    """Schedules for sources in code-point order, null last.  Their overall weights
    are 1, 2, 3 and so on again: the first kind fades out, the second stays level and
    the third grows towards the end of training."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) % 3
    phases = (F.when(turn == 1, F.expr(f"cast(array((0, 1.5), (1, 0.5)) as {PHASES})"))
              .when(turn == 2, F.expr(f"cast(array((0, 2), (1, 2)) as {PHASES})"))
              .otherwise(F.expr(f"cast(array((0, 1.5), (1, 4.5)) as {PHASES})")))
    return sources.select("source", phases.alias("phases"))


def measured(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             source_column: str = "source") -> DataFrame:
    """The input rows with what planning a mix needs to know of them: the number of
    words, the source and a draw from id and text that decides the reading order."""
    return packed(documents, size=words(column(text_column)), draw=F.xxhash64(column(id_column), column(text_column)),
                  key=source_key(column(source_column)), source=column(source_column))


def mix(rows: DataFrame, schedules=cycled_schedules, max_repeats: int = 3) -> DataFrame:
    """Plan a mix of ``measured`` documents: per input row the struct ``row`` and
    ``size``, ``source_size``, ``target``, ``taken`` (words read, repeats counted) and
    ``positions`` (training time at which each reading of the document starts).

    ``schedules`` turns the table of distinct ``source`` values into (``source``,
    ``phases``), where phases are the times and weights of a piecewise-linear schedule
    from time 0 to 1.  A source's documents are read in an order drawn from their id and
    text.  When its target ends within a document, the last reading stops there.

    Null and empty texts have size 0 and are never read.  Null is a source of its own.
    Repeated rows count as separate documents.  An empty table gives an empty plan.
    """
    totals = stored(rows.groupBy("key", "source").agg(F.count("*").alias("rows"), F.sum("size").alias("source_size")),
                    "source-sizes")
    planned = schedules(totals.select("source")).select(source_key(F.col("source")).alias("key"),
                                                        areas(F.col("phases")).alias("pieces"))
    last = F.element_at("pieces", -1)
    plans = stored(targets(totals.join(planned, "key").withColumn("weight", last["before"] + last["area"]), max_repeats)
                   .withColumn("budget", F.round("target").cast("long")).drop("source"), "source-plans")

    unit = (F.shiftright("draw", 11) + F.lit(2 ** 52)) / F.lit(2.0 ** 53)
    rows = (rows.drop("source").join(plans, "key")
            .withColumn("run", F.floor(unit * F.ceil(F.col("rows") / ROWS_PER_RUN))))
    runs = stored(rows.groupBy("key", "run").agg(F.sum("size").alias("run_size")), "run-sizes")
    before_run = F.coalesce(F.sum("run_size").over(Window.partitionBy("key").orderBy("run")
                                                   .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select("key", "run", before_run.alias("before_run"))
    within = (Window.partitionBy("key", "run").orderBy("draw", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    start = F.col("before_run") + F.coalesce(F.sum("size").over(within), F.lit(0))
    full = F.coalesce(F.expr("budget div nullif(source_size, 0)"), F.lit(0))
    part = F.greatest(F.lit(0), F.least("size", F.col("budget") - full * F.col("source_size") - F.col("start")))
    demand = lambda i: (F.col("start") + i * F.col("source_size")) / F.col("budget") * F.col("weight")
    readings = F.when(F.col("taken") > 0, F.transform(
        F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1),
        lambda i: time_of(F.col("pieces"), demand(i))))
    return (rows.join(runs, ["key", "run"]).withColumn("start", start)
            .withColumn("taken", full * F.col("size") + part)
            .select("row", "size", "source_size", "target", "taken",
                    F.coalesce(readings, F.array().cast("array<double>")).alias("positions")))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How often and when training reads each document of a corpus, so that every
    source gets its share; in reading order, documents left out last."""
    rows = measured(read(spark, folder, "documents").select("doc_id", "source", "text"))
    plan = mix(stored(rows.withColumn("row", F.struct("row.doc_id", "row.source")), "measured-documents"))
    return (plan.select("row.doc_id", "row.source", "size", "source_size", "target", "taken", "positions")
            .orderBy(F.element_at(F.expr("nullif(positions, cast(array() as array<double>))"), 1).asc_nulls_last(), "doc_id"))


def mixed_documents(documents: DataFrame) -> DataFrame:
    """The documents of the mix in reading order, each as often as it is read."""
    return (mix(measured(documents)).select("row", F.explode("positions").alias("position"))
            .orderBy("position").select("row.*"))
