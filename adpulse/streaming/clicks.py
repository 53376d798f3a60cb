"""Click quality while events arrive: clicks without an impression, and users who click too fast.

Both jobs keep what they still need in Spark's state store and resume from their
checkpoint after a stop. Rows may arrive in any order; one that is more than
``LATENESS`` older than the newest may be ignored, which is what lets old state go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from adpulse.config import new_run_dir
from adpulse.functions import identity
from adpulse.functions.kpi import metric_conditions
from adpulse.functions.times import event_second, time_text
from adpulse.schema import AD_EVENTS
from adpulse.streaming.source import read_table_stream
from adpulse.streaming.totals import CHECKPOINT, current_totals, read_updates, start_batches, start_totals

LATENESS = "30 days"
BURST_SECONDS = 60


def _timed(events: DataFrame, name: str) -> DataFrame:
    """``events`` with their time as ``name``, by which the stream tells how far it has come."""
    return events.withColumn(name, F.timestamp_seconds(event_second())).withWatermark(name, LATENESS)


def click_matches(events: DataFrame) -> DataFrame:
    """Streaming: each effective click with every effective impression of its session in the 24 hours up to it.

    A pair appears as soon as both are there. A click alone appears once no impression of
    its own can arrive any more, and at once if it has no time. ``click`` tells clicks apart.
    """
    rules = metric_conditions()
    clicks = events.where(rules["clicks"]).select(F.expr("uuid()").alias("click"), "sessionid", "adplatformproviderid", "requestdate")
    clicks = _timed(clicks, "clicked_at").drop("requestdate")
    shown = _timed(events.where(rules["impressions"]), "shown_at").where("shown_at is not null")
    shown = shown.select(F.col("sessionid").alias("shown_in"), "shown_at")
    near = "sessionid = shown_in and shown_at between clicked_at - interval 24 hours and clicked_at"
    pairs = clicks.where("clicked_at is not null").join(shown, F.expr(near), "left_outer").drop("shown_in")
    untimed = clicks.where("clicked_at is null").withColumn("shown_at", F.lit(None).cast("timestamp"))
    return pairs.unionByName(untimed)


def waiting_clicks(spark: SparkSession, root: str) -> DataFrame:
    """The clicks for which the stream under ``root`` still expects impressions, from its saved state."""
    state = spark.read.format("statestore").option("joinSide", "left").load(f"{root.rstrip('/')}/{CHECKPOINT}")
    return state.select("value.click", "value.sessionid", "value.adplatformproviderid", "value.clicked_at")


def current_matches(spark: SparkSession, root: str) -> DataFrame:
    """One row per click so far, with the latest impression that it matches; waiting clicks are included."""
    waiting = waiting_clicks(spark, root).withColumn("shown_at", F.lit(None).cast("timestamp"))
    clicks = ["click", "sessionid", "adplatformproviderid", "clicked_at"]
    found = read_updates(spark, root).select(*clicks, "shown_at").unionByName(waiting)
    return found.groupBy(*clicks).agg(F.max("shown_at").alias("shown_at")).select(
        "sessionid",
        "adplatformproviderid",
        time_text(F.unix_seconds("clicked_at")).alias("click_time"),
        time_text(F.unix_seconds("shown_at")).alias("impression_time"),
    )


def start_click_matching(events: DataFrame, root: str) -> StreamingQuery:
    """Start pairing the clicks and impressions of a stream of events; results go under ``root``."""
    return start_batches(click_matches(events), root, "append")


def stream_click_matching(spark: SparkSession, data_dir: str, root: str | None = None, **source) -> DataFrame:
    """Every click with the latest impression of its session, paired while both arrive as a stream."""
    root = root or new_run_dir(spark, "stream_click_matching")
    start_click_matching(read_table_stream(spark, data_dir, AD_EVENTS, **source), root).awaitTermination()
    return current_matches(spark, root)


def _fastest(counts: Column) -> Column:
    """(clicks, start) of the fullest 60 seconds that begin with a click in the first minute of ``counts``."""
    starts = F.filter(F.sequence(F.lit(0), F.lit(BURST_SECONDS - 1)), lambda i: F.get(counts, i) > 0)

    def clicks_from(i: Column) -> Column:
        return F.aggregate(F.slice(counts, i + 1, BURST_SECONDS), F.lit(0).cast("long"), lambda total, n: total + n)

    return F.array_max(F.transform(starts, lambda i: F.struct(clicks_from(i).alias("clicks"), (-i).alias("start"))))


def minute_peaks(events: DataFrame) -> DataFrame:
    """Streaming: (user_key, minute, clicks, peak_clicks, peak_second) for every minute in which a user clicks.

    Clicks are counted per second in windows of two minutes, one for each minute, so every
    60 seconds that begin in a minute lie within its window. The state of a window is 120
    counters, however fast a user or a placeholder identifier clicks.
    """
    clicks = events.where(identity.has_device_id() & metric_conditions()["clicks"])
    timed = _timed(clicks.select(identity.user_key().alias("user_key"), "requestdate"), "clicked_at").where("clicked_at is not null")
    in_window = F.unix_seconds("clicked_at") - F.unix_seconds("window.start")
    counters = [F.count_if(F.col("offset") == i).alias(f"s{i}") for i in range(2 * BURST_SECONDS)]
    counted = (
        timed.withColumn("window", F.window("clicked_at", f"{2 * BURST_SECONDS} seconds", f"{BURST_SECONDS} seconds"))
        .withColumn("offset", in_window)
        .groupBy("user_key", "window")
        .agg(*counters)
    )
    minute = F.unix_seconds("window.start")
    counts = F.array(*[f"s{i}" for i in range(2 * BURST_SECONDS)])
    own = F.aggregate(F.slice("counts", 1, BURST_SECONDS), F.lit(0).cast("long"), lambda total, n: total + n)
    return (
        counted.select("user_key", minute.alias("minute"), counts.alias("counts"))
        .select("user_key", "minute", own.alias("clicks"), _fastest(F.col("counts")).alias("peak"))
        .where("clicks > 0")
        .select("user_key", "minute", "clicks", F.col("peak.clicks").alias("peak_clicks"), (F.col("minute") - F.col("peak.start")).alias("peak_second"))
    )


def current_bursts(spark: SparkSession, root: str) -> DataFrame:
    """One row per user so far: all clicks, and the most within any 60 seconds."""
    minutes = current_totals(spark, root, ["user_key", "minute"])
    fastest = F.max(F.struct("peak_clicks", (-F.col("peak_second")).alias("start")))
    return minutes.groupBy("user_key").agg(F.sum("clicks").alias("clicks"), fastest.alias("peak")).select(
        "user_key", "clicks", "peak.peak_clicks", time_text(-F.col("peak.start")).alias("peak_start")
    )


def stream_click_bursts(spark: SparkSession, data_dir: str, root: str | None = None, **source) -> DataFrame:
    """Each user's fastest clicking, kept up to date from a stream of events."""
    root = root or new_run_dir(spark, "stream_click_bursts")
    start_totals(minute_peaks(read_table_stream(spark, data_dir, AD_EVENTS, **source)), root).awaitTermination()
    return current_bursts(spark, root)
