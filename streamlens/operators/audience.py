"""How users meet activities: hourly audiences, the paths between action types, and each user's pace.

``events`` are parsed activity events.  A hot activity is spread over its users and summed up where it
is read; a hot user is cut into time buckets, so nobody's events are sorted in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.functions import span_start
from streamlens.operators.ordered import BUCKET, Scan, TimeBuckets, deal, is_cut, ordered_scan, pieces, place, split_busy
from streamlens.sources.topics import ARRIVAL_ORDER, arrival_order


def hourly_audience(events: DataFrame) -> DataFrame:
    """Per activity and UTC hour: ``events``, distinct ``users``, and ``new_users`` that the activity had not seen before."""
    visits = events.groupBy("aid", "uid", span_start(F.col("arrival_ts"), 3600).alias("hour")).agg(F.count("*").alias("n"))
    is_first = F.row_number().over(Window.partitionBy("aid", "uid").orderBy("hour")) == 1
    return (visits.withColumn("is_first", is_first).groupBy("aid", "hour")
            .agg(F.sum("n").alias("events"), F.count("*").alias("users"), F.count_if("is_first").alias("new_users")))


def action_steps(events: DataFrame, bucket: Column | str | TimeBuckets) -> DataFrame:
    """How often one action type follows another, per activity: ``aid, from_type, to_type, steps, users``.

    A user enters an activity with a step from null and leaves it, after the last event, with one to null.
    ``events`` may hold copies of a record.
    """
    steps = (reduce(DataFrame.unionByName, [_user_steps(part, cut) for part, cut in split_busy(events, "uid", bucket)])
             .groupBy("aid", "from_type", "to_type").agg(F.sum("n").alias("steps"), F.count("*").alias("users")))
    # Who came to an action type and did not go on from it left after it, which each user does once.
    row = lambda start, end, n, users: F.struct(start.alias("from_type"), end.alias("to_type"), n.alias("steps"), users.alias("users"))
    start, end, n, left = F.col("from_type"), F.col("to_type"), F.col("steps"), F.lit(None).cast("int")
    return (steps.select("aid", F.inline(F.array(row(start, end, n, F.col("users")), row(end, left, n, n), row(start, left, -n, -n))))
            .groupBy("aid", "from_type", "to_type").agg(F.sum("steps").alias("steps"), F.sum("users").alias("users")).where("steps > 0"))


def _user_steps(events: DataFrame, bucket: Column | str | TimeBuckets) -> DataFrame:
    """Each user's ``n`` steps to an action type from the one before; users are all cut at ``bucket``, or all left in one piece."""
    event = F.struct(*ARRIVAL_ORDER, "type")
    scanned = ordered_scan(events.select("aid", "uid", "type", *ARRIVAL_ORDER), ["aid", "uid"], arrival_order(), bucket, [Scan("_before", "max_before", event)])
    # A copy of a record comes right after it.  Steps are counted where the scan left them, so that only
    # few rows of a very active user move on.
    counted = (scanned.where(~F.col("_before").eqNullSafe(event))
               .groupBy(*pieces(["aid", "uid"], bucket), F.col("_before.type").alias("from_type"), F.col("type").alias("to_type")).agg(F.count("*").alias("n")))
    if not is_cut(bucket):
        return counted
    tasks = bucket.tasks if isinstance(bucket, TimeBuckets) else None
    return deal(counted, tasks, "aid", "uid").groupBy("aid", "from_type", "to_type", "uid").agg(F.sum("n").alias("n"))


def peak_pace(events: DataFrame, bucket: Column | str | TimeBuckets, seconds: int = 10) -> DataFrame:
    """Each user's most events within any ``seconds``: ``uid, events, activities, peak_events, peak_start``.

    ``peak_start`` is the first event from which so many follow in time.  ``events`` may hold copies of a
    record.  ``bucket`` must keep equal times together.
    """
    return reduce(DataFrame.unionByName, [_paces(part, cut, seconds) for part, cut in split_busy(events, "uid", bucket)])


def _paces(events: DataFrame, bucket: Column | str | TimeBuckets, seconds: int) -> DataFrame:
    """``peak_pace`` of users who are all cut at ``bucket``, or all left in one piece.

    Each event is counted from when it comes until it has been left behind by ``seconds``.  Just before
    that, the count holds all events since it came.  Users in one piece are dealt out once, with all their
    events, and every later step finds them in place.
    """
    placed = place(events.select("uid", "aid", *ARRIVAL_ORDER), ["uid"], bucket)
    # Copies of a record lie next to each other, and so do the events of an activity.
    record = F.struct("aid", *ARRIVAL_ORDER)
    by_activity = Window.partitionBy(*pieces(["uid"], bucket)).orderBy("aid", *ARRIVAL_ORDER)
    records = placed.withColumn("last", F.lag(record).over(by_activity)).where(~F.col("last").eqNullSafe(record))
    new_activity = F.when(F.col("last").isNull() | ~F.col("aid").eqNullSafe(F.col("last.aid")), F.struct("aid"))
    left = F.timestamp_micros(F.unix_micros("arrival_ts") + seconds * 1_000_000)
    mark = lambda time, is_start, new: F.struct(time.alias("arrival_ts"), F.lit(is_start).alias("is_start"), new.alias("new_activity"))
    marks = records.select("uid", F.inline(F.array(mark(F.col("arrival_ts"), True, F.lit(None)), mark(left, False, new_activity))))
    counted = ordered_scan(marks, ["uid"], [F.col("arrival_ts"), F.col("is_start")], bucket,
                           [Scan("held", "sum_before", F.when(F.col("is_start"), 1).otherwise(-1))], repartition=is_cut(bucket))
    activities = F.count_distinct("new_activity") if is_cut(bucket) else F.count("new_activity")  # new in each bucket, or once
    start = F.unix_micros("arrival_ts") - seconds * 1_000_000
    return (counted.where(~F.col("is_start")).groupBy("uid")
            .agg(F.count("*").alias("events"), activities.alias("activities"), F.max(F.struct("held", (-start).alias("back"))).alias("peak"))
            .select("uid", "events", "activities", F.col("peak.held").alias("peak_events"), F.timestamp_micros(-F.col("peak.back")).alias("peak_start")))
