"""Time and count windows: tumbling, sliding, session, event-time with a watermark, count windows.

Tumbling and sliding windows are plain grouped aggregates on Spark's ``window`` column (aligned to
the epoch, half-open, empty windows absent), with map-side partial sums.  Sessions, watermarks
and count windows depend on order, so they use ``ordered_scan`` and never sort a whole key or the
whole stream in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.operators.ordered import Scan, TimeBuckets, ordered_scan

RECORD = ["kafka_partition", "kafka_offset"]
ARRIVAL_COLUMNS = ["arrival_ts", "kafka_partition", "kafka_offset"]


def _arrival() -> list[Column]:
    return [F.col(c) for c in ARRIVAL_COLUMNS]


def _window_sum(df: DataFrame, key: str, win: Column, value: str, out: str) -> DataFrame:
    return (df.groupBy(F.col(key), win.alias("w"))
            .agg(F.sum(F.col(value).cast("bigint")).alias(out))
            .select(key, F.col("w.start").alias("window_start"),
                    F.col("w.end").alias("window_end"), out))


def tumbling_sum(df: DataFrame, size: str = "5 seconds", time: str = "arrival_ts",
                 key: str = "key", value: str = "value", out: str = "total") -> DataFrame:
    """Sum per key over back-to-back windows of ``size``."""
    return _window_sum(df, key, F.window(time, size), value, out)


def sliding_sum(df: DataFrame, size: str = "10 seconds", slide: str = "5 seconds",
                time: str = "arrival_ts", key: str = "key", value: str = "value",
                out: str = "total") -> DataFrame:
    """Sum per key over windows of ``size`` starting every ``slide``."""
    return _window_sum(df, key, F.window(time, size, slide), value, out)


def session_sum(df: DataFrame, bucket: Column | str | TimeBuckets, gap_seconds: int = 10,
                key: str = "key", value: str = "value", out: str = "total",
                dedupe: bool = True) -> DataFrame:
    """Sum per key over sessions of ``arrival_ts`` that end after ``gap_seconds`` of silence.

    Records exactly one gap apart stay in one session; a session spans its first record to its
    last record plus the gap.  Two ordered scans over the same ``(key, bucket)`` partitioning find
    each record's previous time (a session starts after a larger gap) and then its session start.
    """
    gap_us = gap_seconds * 1_000_000
    prev = ordered_scan(df, [key], _arrival(), bucket,
                        [Scan("_prev", "max_before", F.col("arrival_ts"))],
                        dedupe_on=RECORD if dedupe else None)
    starts = prev.withColumn(
        "_start", F.when(F.col("_prev").isNull()
                         | ((F.unix_micros("arrival_ts") - F.unix_micros("_prev")) > gap_us),
                         F.col("arrival_ts")))
    sess = ordered_scan(starts, [key], _arrival(), "_bucket",
                        [Scan("_session", "last", F.col("_start"))], repartition=False)
    return (sess.groupBy(key, "_session")
            .agg(F.max("arrival_ts").alias("_last"),
                 F.sum(F.col(value).cast("bigint")).alias(out))
            .select(key, F.col("_session").alias("window_start"),
                    F.timestamp_micros(F.unix_micros("_last") + F.lit(gap_us))
                    .alias("window_end"), out))


def with_watermark_before(df: DataFrame, bucket: Column | str | TimeBuckets, delay_ms: int = 1000,
                          event_time: str = "event_ts", dedupe: bool = True) -> DataFrame:
    """Each record with ``watermark``: the largest ``event_time`` of all earlier records (arrival
    order, over all keys) minus ``delay_ms``; null for the first record.

    A global running maximum: buckets of arrival time are scanned in parallel and only the
    per-bucket maxima pass through one small window.
    """
    scanned = ordered_scan(df, [], _arrival(), bucket,
                           [Scan("_max_before", "max_before", F.col(event_time))],
                           dedupe_on=RECORD if dedupe else None)
    return scanned.withColumn(
        "watermark", F.timestamp_micros(F.unix_micros("_max_before") - F.lit(delay_ms * 1000)))


def _sliding_bounds(event_time: str, size_ms: int, slide_ms: int) -> Column:
    """The windows (``start``, ``end``) of ``size_ms`` every ``slide_ms`` holding ``event_time``."""
    ms = F.unix_millis(F.col(event_time))
    last_start = ms - F.pmod(ms, F.lit(slide_ms))
    n = size_ms // slide_ms
    return F.transform(
        F.sequence(F.lit(0), F.lit(n - 1)),
        lambda i: F.struct(
            F.timestamp_millis(last_start - i.cast("bigint") * slide_ms).alias("start"),
            F.timestamp_millis(last_start - i.cast("bigint") * slide_ms + size_ms).alias("end")))


def late_windows(with_wm: DataFrame, size_ms: int = 10_000, slide_ms: int = 5_000,
                 event_time: str = "event_ts") -> DataFrame:
    """One row per (record, window holding its event time) with ``on_time``.

    A record is late for a window when the watermark it met is at or after the window's end minus
    1 ms (the window has fired); it may be late for one window and on time for the next.
    """
    w = with_wm.select("*", F.explode(_sliding_bounds(event_time, size_ms, slide_ms)).alias("_w"))
    closed = F.col("watermark").isNotNull() & (
        F.col("watermark") >= F.col("_w.end") - F.expr("INTERVAL 1 MILLISECOND"))
    return w.select("*", F.col("_w.start").alias("window_start"),
                    F.col("_w.end").alias("window_end"),
                    (~closed).alias("on_time")).drop("_w")


def windows_missed(size_ms: int = 10_000, slide_ms: int = 5_000,
                   event_time: str = "event_ts", watermark: str = "watermark") -> Column:
    """How many of the windows holding ``event_time`` had closed for the record's watermark.

    A per-row expression (no explode, no shuffle): 0, 1 or 2 for 10 s windows every 5 s.
    """
    wm = F.col(watermark)
    return F.aggregate(
        _sliding_bounds(event_time, size_ms, slide_ms), F.lit(0),
        lambda acc, w: acc + F.when(
            wm.isNotNull() & (wm >= w["end"] - F.expr("INTERVAL 1 MILLISECOND")), 1).otherwise(0))


def event_window_sum(on_time_rows: DataFrame, key: str = "key", value: str = "value",
                     out: str = "total") -> DataFrame:
    """Sum per key and event-time window of the on-time (record, window) rows."""
    return (on_time_rows.groupBy(key, "window_start", "window_end")
            .agg(F.sum(F.col(value).cast("bigint")).alias(out)))


def window_corrections(rows: DataFrame, key: str = "key", value: str = "value") -> DataFrame:
    """Windows that left out late records: the total ``published`` without them (null if nothing was
    on time), how many ``late_records`` there were, and the ``corrected`` total with them.

    ``rows`` are the (record, window) rows of ``late_windows``.
    """
    total = F.col(value).cast("bigint")
    return (rows.groupBy(key, "window_start", "window_end")
            .agg(F.sum(F.when(F.col("on_time"), total)).alias("published"),
                 F.count(F.when(~F.col("on_time"), 1)).alias("late_records"),
                 F.sum(total).alias("corrected"))
            .where("late_records > 0"))


def tolerance_curve(rows: DataFrame, key: str = "key") -> DataFrame:
    """How many (record, window) pairs, ``late_pairs``, and windows of a key, ``short_totals``, each tolerance leaves out.

    ``rows`` are those of ``late_windows`` for a watermark without delay.  There is a row for
    ``tolerance_s`` 0 and for every larger number of seconds at which fewer pairs are late than at one
    second less; the last has none.  Pairs are first counted by the tolerance that would admit them.
    """
    admitted = F.expr("(unix_millis(watermark) - unix_millis(window_end) + 1) div 1000 + 1")
    pairs = rows.where(~F.col("on_time")).groupBy(key, "window_start", admitted.alias("tolerance_s")).agg(F.count("*").alias("n"))
    last = F.max("tolerance_s").over(Window.partitionBy(key, "window_start")) == F.col("tolerance_s")
    steps = (pairs.withColumn("last", last).groupBy("tolerance_s")
             .agg(F.sum("n").alias("pairs"), F.count_if("last").alias("totals"))
             .unionByName(rows.sparkSession.range(1).selectExpr("id as tolerance_s", "0L as pairs", "0L as totals")))
    # from the largest tolerance down, each leaves out what only larger ones admit
    scanned = ordered_scan(steps, [], [F.col("tolerance_s").desc()], F.expr("-(tolerance_s div 100000)"),
                           [Scan("late_pairs", "sum_before", F.col("pairs")), Scan("short_totals", "sum_before", F.col("totals"))])
    return scanned.select("tolerance_s", "late_pairs", "short_totals")


def silences(measures: DataFrame, raw: DataFrame, bucket: Column | str | TimeBuckets, seconds: int = 10, key: str = "key") -> DataFrame:
    """Each time a key sent nothing for more than ``seconds``: ``key, last_seen, alert_at, back_at, feed_silent``.

    ``back_at`` is null if the key never returned.  ``feed_silent`` tells whether no record of ``raw`` at
    all, of any key or none, arrived after ``last_seen`` up to ``alert_at``.
    """
    after = ordered_scan(measures.select(key, *ARRIVAL_COLUMNS), [key], _arrival(), bucket,
                         [Scan("back_at", "min_after", F.col("arrival_ts"))], dedupe_on=RECORD)
    last, limit = F.unix_micros("arrival_ts"), seconds * 1_000_000
    silent = (after.where(F.col("back_at").isNull() | (F.unix_micros("back_at") - last > limit))
              .select(key, F.col("arrival_ts").alias("last_seen"), F.timestamp_micros(last + limit).alias("alert_at"), "back_at",
                      F.timestamp_micros(last + 1).alias("window_end")))
    return with_next_arrival(silent, raw, bucket).select(
        key, "last_seen", "alert_at", "back_at", F.coalesce(F.col("next_arrival") > F.col("alert_at"), F.lit(True)).alias("feed_silent"))


def with_next_arrival(wins: DataFrame, raw: DataFrame, bucket: Column | str | TimeBuckets) -> DataFrame:
    """``wins`` with ``next_arrival``, the first ``arrival_ts`` of ``raw`` at or after ``window_end``
    (null if there is none), and ``gap_us``, the microseconds between the two.

    Windows and arrivals are merged into one ordered scan over all keys, windows first at equal times.
    """
    arrivals = raw.select("arrival_ts").distinct()
    merged = wins.withColumn("arrival_ts", F.col("window_end")).unionByName(arrivals, allowMissingColumns=True)
    is_arrival = F.col("window_end").isNull()
    scanned = ordered_scan(merged, [], [F.col("arrival_ts"), is_arrival], bucket,
                           [Scan("next_arrival", "min_after", F.when(is_arrival, F.col("arrival_ts")))])
    return scanned.where(~is_arrival).select(
        *wins.columns, "next_arrival",
        (F.unix_micros("next_arrival") - F.unix_micros("window_end")).alias("gap_us"))


def count_window_sum(df: DataFrame, bucket: Column | str | TimeBuckets, size: int = 5, value: str = "value",
                     dedupe: bool = True) -> DataFrame:
    """Sum of every ``size`` consecutive records of the whole stream, in arrival order.

    Global row numbers come from a bucketed scan (per-bucket counts, a prefix over the buckets,
    then numbering inside each bucket); windows then group by ``(row - 1) div size`` and only
    complete windows are kept.
    """
    numbered = ordered_scan(df, [], _arrival(), bucket,
                            [Scan("_rn", "sum", F.lit(1).cast("bigint"))],
                            dedupe_on=RECORD if dedupe else None)
    return (numbered.groupBy(F.floor((F.col("_rn") - 1) / size).cast("bigint").alias("window_id"))
            .agg(F.sum(F.col(value).cast("bigint")).alias("total"),
                 F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") == size).drop("_n"))
