"""How lines reach the stream job: rows too late for their windows, silent collectors, lines delivered again.

A landing stream has the columns ``landed_at`` (the job's clock), ``received_at``
(the collector's clock), ``source`` and ``line``.  Each job reduces every
micro-batch to a small table, written to a folder of its own batch id and
overwritten when the batch is repeated; the report is computed from all folders.
So it does not depend on how rows were dealt into micro-batches or on their order,
and a stop between a write and its commit neither loses nor doubles a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from verdant.streaming.wordstream import SLIDING_LENGTH, SLIDING_OFFSET, SLIDING_SLIDE, start_batches

LANDING_SCHEMA = "landing_id bigint, landed_at timestamp, received_at timestamp, source string, line string"
BATCH_SECONDS = 6
DELAY_SECONDS = 60
GAP_SECONDS = 60


def landing_lines(spark: SparkSession, path: str, max_files_per_trigger: int = 1) -> DataFrame:
    """A replayable landing stream: Parquet files of ``LANDING_SCHEMA`` under ``path``."""
    return spark.readStream.schema(LANDING_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(path)


# -------------------------------------------------------------- late rows


def run_late_rows(landings: DataFrame, sink_path: str, checkpoint_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Count received rows by the 6-second interval in which they landed and by sliding window."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        interval = F.floor(F.unix_micros("landed_at") / (BATCH_SECONDS * 1_000_000)).alias("interval")
        window = F.window("received_at", SLIDING_LENGTH, SLIDING_SLIDE, SLIDING_OFFSET)
        counts = batch.groupBy(interval, window.alias("w")).agg(F.count(F.lit(1)).alias("n"), F.max("received_at").alias("latest"))
        counts.select("interval", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "n", "latest").write.mode("overwrite").parquet(
            f"{sink_path}/batch_id={batch_id}"
        )

    return start_batches(landings.select("landed_at", "received_at"), write_batch, checkpoint_path, trigger)


def late_rows(spark: SparkSession, sink_path: str, delay_seconds: float = DELAY_SECONDS) -> DataFrame:
    """Per window its received rows, those dropped as too late, and the delay that would have kept all.

    The stream's time in an interval is the latest ``received_at`` of all earlier
    ones.  A row is dropped from a window that ended ``delay_seconds`` or more
    before that time.
    """
    counts = spark.read.parquet(sink_path)
    # One row per interval in which anything landed: their number grows with time, not with the rows.
    earlier = Window.orderBy("interval").rowsBetween(Window.unboundedPreceding, -1)
    clock = counts.groupBy("interval").agg(F.max("latest").alias("latest")).select("interval", F.max("latest").over(earlier).alias("stream_time"))
    behind = (F.unix_micros("stream_time") - F.unix_micros("window_end")) / 1_000_000
    return (
        counts.join(clock, "interval")
        .withColumn("behind", behind)
        .groupBy("window_start", "window_end")
        .agg(
            F.sum("n").alias("n_received"),
            F.sum(F.when(F.col("behind") >= delay_seconds, F.col("n")).otherwise(0)).alias("n_dropped"),
            F.greatest(F.coalesce(F.max("behind"), F.lit(0.0)), F.lit(0.0)).alias("needed_delay_s"),
        )
    )


# ---------------------------------------------------------------- outages


def _slot(time: str, gap_seconds: float):
    return F.floor(F.unix_micros(time) / F.lit(int(gap_seconds * 1_000_000)))


def _silences(activity: DataFrame, gap_seconds: float) -> DataFrame:
    """``source, silent_from, silent_until`` between landings more than the gap apart, and up to the first one from NULL.

    ``activity`` holds the first and last landing of each source and slot of time.
    Slots are as long as the gap, so no silence lies within one.
    """
    slots = activity.groupBy("source", "slot").agg(F.min("first").alias("silent_until"), F.max("last").alias("last"))
    found = slots.withColumn("silent_from", F.lag("last").over(Window.partitionBy("source").orderBy("slot")))
    long = F.unix_micros("silent_until") - F.unix_micros("silent_from") > int(gap_seconds * 1_000_000)
    return found.where(F.col("silent_from").isNull() | long).select("source", "silent_from", "silent_until")


def _received_within(rows: DataFrame, silences: DataFrame, gap_seconds: float) -> DataFrame:
    """Rows received during a silence of their source that landed after it, with that silence."""
    after = F.col("silent_from").isNull() | (F.col("received_at") > F.col("silent_from"))
    slotted = rows.withColumn("slot", _slot("received_at", gap_seconds))
    # Silences meet the slots in which rows were received, then only these slots' rows.
    begins = F.coalesce(_slot("silent_from", gap_seconds), F.lit(-(2**62)))
    bounds = silences.select("*", begins.alias("first_slot"), _slot("silent_until", gap_seconds).alias("last_slot"))
    by_slot = slotted.select("source", "slot").distinct().join(bounds, "source").where("slot BETWEEN first_slot AND last_slot")
    joined = slotted.join(F.broadcast(by_slot.drop("first_slot", "last_slot")), ["source", "slot"])
    return joined.where(after & (F.col("received_at") < F.col("silent_until")) & (F.col("landed_at") >= F.col("silent_until"))).drop("slot")


def run_source_outages(
    landings: DataFrame, sink_path: str, checkpoint_path: str, trigger: dict | None = None, gap_seconds: float = GAP_SECONDS
) -> StreamingQuery:
    """Keep each source's times of activity, and the rows received in what may be a silence.

    What is a silence in the rows seen so far can only shrink as others come in, so
    no row that counts in the end is left out.
    """

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        activity = batch.groupBy("source", _slot("landed_at", gap_seconds).alias("slot")).agg(F.min("landed_at").alias("first"), F.max("landed_at").alias("last"))
        activity.write.mode("overwrite").parquet(f"{sink_path}/activity/batch_id={batch_id}")
        known = spark.read.parquet(f"{sink_path}/activity").where(F.col("batch_id") <= batch_id)
        rows = batch.select("source", "received_at", "landed_at").where("received_at < landed_at")
        held = _received_within(rows, _silences(known, gap_seconds), gap_seconds)
        held.groupBy("source", "received_at", "landed_at").agg(F.count(F.lit(1)).alias("n")).write.mode("overwrite").parquet(f"{sink_path}/held/batch_id={batch_id}")

    return start_batches(landings.select("source", "received_at", "landed_at"), write_batch, checkpoint_path, trigger)


def source_outages(spark: SparkSession, sink_path: str, gap_seconds: float = GAP_SECONDS) -> DataFrame:
    """Each source's silences, and how many rows it received meanwhile and delivered later.

    ``gap_seconds`` is that of :func:`run_source_outages`.
    """
    silences = _silences(spark.read.parquet(f"{sink_path}/activity"), gap_seconds).where("silent_from IS NOT NULL")
    held = _received_within(spark.read.parquet(f"{sink_path}/held"), silences, gap_seconds)
    keys = ["source", "silent_from", "silent_until"]
    counts = held.groupBy(*keys).agg(F.sum("n").alias("n_held"))
    return silences.join(counts, keys, "left").select(*keys, F.coalesce("n_held", F.lit(0)).cast("long").alias("n_held"))


# ----------------------------------------------------------- unique lines

LINE_KEYS = ["source", "received_at", "line"]


def run_unique_lines(landings: DataFrame, sink_path: str, checkpoint_path: str, trigger: dict | None = None) -> StreamingQuery:
    """Store each batch's lines once, with their first landing and number of deliveries."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        lines = batch.groupBy(*LINE_KEYS).agg(F.min("landed_at").alias("first_landed_at"), F.count(F.lit(1)).alias("n_deliveries"))
        lines.write.mode("overwrite").parquet(f"{sink_path}/batch_id={batch_id}")

    return start_batches(landings.select("landed_at", *LINE_KEYS), write_batch, checkpoint_path, trigger)


def unique_lines(spark: SparkSession, sink_path: str) -> DataFrame:
    """Every received line once, however often and however far apart it was delivered.

    Deliveries are the same line when source, time of receipt and text are equal.  No
    state has to be kept for lines that may come again: batches meet when they are read.
    """
    stored = spark.read.parquet(sink_path)
    return stored.groupBy(*LINE_KEYS).agg(F.min("first_landed_at").alias("first_landed_at"), F.sum("n_deliveries").alias("n_deliveries"))
