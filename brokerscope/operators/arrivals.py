"""How late listings arrive in the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from brokerscope.operators.prices import real_time

# The day that a feed file's folder is named after.
FILE_DAY = r"(?:^|/)feed/([0-9]{4}-[0-9]{2}-[0-9]{2})/"


def listing_delays(listings: DataFrame) -> DataFrame:
    """Per file day, how many whole days after their own timestamp listings arrived.

    ``listings`` has ``source_file``, ``received_at`` and ``timestamp``.  Each row of
    the result counts the ``listings`` of one delay; ``share_within`` is the part of
    the day's dated listings that came with that delay or a shorter one.  A
    listing from the future has a negative delay, one without a real timestamp
    a null one.
    """
    arrived, own = F.col("received_at").cast("timestamp_ntz"), real_time()
    # A day is complete only when the time of day has come round again.
    incomplete = F.substring(arrived.cast("string"), 12, 8) < F.substring("timestamp", 12, 8)
    delay = F.date_diff(arrived.cast("date"), own.cast("date")).cast("long") - incomplete.cast("long")
    day = F.nullif(F.regexp_extract("source_file", FILE_DAY, 1), F.lit(""))
    counts = listings.groupBy(day.alias("file_day"), delay.alias("delay_days")).agg(F.count(F.lit(1)).alias("listings"))
    dated = F.when(F.col("delay_days").isNotNull(), F.col("listings"))
    whole = Window.partitionBy("file_day")
    share = F.sum(dated).over(whole.orderBy("delay_days")) / F.sum(dated).over(whole)
    return counts.withColumn("share_within", F.when(F.col("delay_days").isNotNull(), share))
