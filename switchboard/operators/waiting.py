"""How many callers wait in each queue at the same time, for staffing."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchboard.functions.dates import epoch_seconds
from switchboard.operators.legs import with_set_id
from switchboard.schema import SET_ID

DAY = 86400


def queue_peak_waiting(legs: DataFrame) -> DataFrame:
    """Per queue and day: the most callers who waited at once, when that was first so, and all seconds waited.

    Returns ``queue_name, day, peak, peak_time, waited_seconds``. A leg waits from the second it joins the queue until
    it leaves it or, if it never does, disconnects. Legs of one call with the same queue and times are one wait. A wait
    past midnight counts on each day for its part. Times that can't be read, or that end no later than they start, are no wait.

    Arrivals and departures are added up by second before a running total finds the peak, so a queue's day is at
    most 86,401 rows, however many callers it has.
    """
    left = F.coalesce("queue_dequeuetimestamp", "disconnecttimestamp")
    waits = with_set_id(legs).where("queue_name is not null").select(
        SET_ID, "queue_name", epoch_seconds("queue_enqueuetimestamp").alias("begin"), epoch_seconds(left).alias("end"))
    waits = waits.where("begin < end").distinct().select(
        "queue_name", "begin", "end", F.explode(F.expr(f"sequence(begin div {DAY}, (end - 1) div {DAY})")).alias("day"))
    midnight = F.col("day") * DAY
    changes = F.explode(F.array(
        F.struct((F.greatest("begin", midnight) - midnight).alias("second"), F.lit(1).alias("callers")),
        F.struct((F.least("end", midnight + DAY) - midnight).alias("second"), F.lit(-1).alias("callers"))))
    seconds = waits.select("queue_name", "day", changes.alias("change")).groupBy("queue_name", "day", "change.second").agg(
        F.sum("change.callers").alias("callers"))
    waiting = F.sum("callers").over(Window.partitionBy("queue_name", "day").orderBy("second"))
    peaks = seconds.withColumn("waiting", waiting).groupBy("queue_name", "day").agg(
        F.max(F.struct("waiting", (-F.col("second")).alias("before"))).alias("top"),
        F.sum(-F.col("callers") * F.col("second")).alias("waited_seconds"))
    at = -F.col("top.before")
    return peaks.select(
        "queue_name", F.date_from_unix_date(F.col("day").cast("int")).alias("day"), F.col("top.waiting").alias("peak"),
        F.format_string("%02d:%02d:%02d", F.floor(at / 3600), F.floor(at / 60) % 60, at % 60).alias("peak_time"), "waited_seconds")
