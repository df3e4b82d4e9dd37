"""Which late rows the streaming insight job drops or still counts.

Messages arrive in publish order and are processed in micro-batches, one
per trigger interval of publish time. The job's watermark at a batch is the
smaller, over the two topics, of (greatest event time seen in earlier
batches - delay). A message's five windows that already ended at or before
that watermark are closed and skip it; the open ones still count it.

The report is computed in batch with the same arithmetic, so it can be run
over a whole history of topic records to size the watermark delay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_WINDOW, WindowSpec
from tidemark.sources import topics
from tidemark.sources.tables import read_table, spread

REPORT_COLUMNS = (
    "msg_id", "topic", "ticker", "timestamp", "publish_ts", "batch", "watermark",
    "late", "windows_closed", "windows_counted", "status",
)


def _interval_us(spark: SparkSession, interval: str) -> int:
    return spark.sql(f"SELECT CAST(unix_micros(TIMESTAMP'1970-01-01 00:00:00' + INTERVAL {interval}) AS BIGINT) AS u").collect()[0]["u"]


def late_row_report(
    quote_messages: DataFrame,
    news_messages: DataFrame,
    batch_interval: str = "1 minute",
    spec: WindowSpec = DEFAULT_WINDOW,
) -> DataFrame:
    """One row per placeable message: its batch, the watermark it met, and
    how many of its windows were closed ('dropped'), partly closed
    ('partly_counted') or all open ('on_time')."""
    spark = quote_messages.sparkSession
    step = _interval_us(spark, batch_interval)
    delay = _interval_us(spark, spec.watermark)
    duration = _interval_us(spark, spec.duration)
    slide = _interval_us(spark, spec.slide)
    n_windows = duration // slide

    def side(df: DataFrame, name: str) -> DataFrame:
        rows = df.filter(F.col("timestamp").isNotNull())
        return rows.select(
            "msg_id", F.lit(name).alias("topic"), "ticker", "timestamp", "publish_ts",
            F.floor(F.unix_micros("publish_ts") / F.lit(step)).cast("long").alias("batch"),
        )

    rows = side(topics.decode_quotes(quote_messages), "quotes").unionByName(
        side(topics.decode_news(news_messages), "news")
    )
    # Per batch the greatest event time of each topic (any row with a
    # timestamp moves the watermark): one row per trigger interval.
    per_batch = rows.groupBy("batch").agg(
        F.max(F.when(F.col("topic") == "quotes", F.unix_micros("timestamp"))).alias("q_max"),
        F.max(F.when(F.col("topic") == "news", F.unix_micros("timestamp"))).alias("n_max"),
    )
    # What the job had seen before a batch: every strictly earlier batch.
    # The table holds one row per trigger interval, not per message.
    earlier = Window.orderBy("batch").rowsBetween(Window.unboundedPreceding, -1)
    marks = per_batch.select(
        "batch",
        F.max("q_max").over(earlier).alias("q"),
        F.max("n_max").over(earlier).alias("n"),
    ).select(
        "batch",
        # A topic that has delivered nothing yet holds the watermark at its start.
        F.when(F.col("q").isNull() | F.col("n").isNull(), F.lit(None).cast("long"))
        .otherwise(F.least("q", "n") - F.lit(delay))
        .alias("wm_us"),
    )
    joined = rows.filter(F.col("ticker").isNotNull()).join(marks, "batch", "left")
    ts = F.unix_micros("timestamp")
    first_start = ts - F.pmod(ts, F.lit(slide))
    # Window j (0 = the latest start) ends at first_start - j*slide + duration.
    closed = F.aggregate(
        F.sequence(F.lit(0), F.lit(n_windows - 1)),
        F.lit(0),
        lambda acc, j: acc
        + F.when(
            F.col("wm_us").isNotNull()
            & (first_start - j.cast("long") * F.lit(slide) + F.lit(duration) <= F.col("wm_us")),
            F.lit(1),
        ).otherwise(F.lit(0)),
    )
    out = joined.select(
        "msg_id", "topic", "ticker", "timestamp", "publish_ts", "batch",
        F.timestamp_micros(F.col("wm_us")).alias("watermark"),
        F.coalesce(ts < F.col("wm_us"), F.lit(False)).alias("late"),
        closed.alias("windows_closed"),
    )
    out = out.withColumn("windows_counted", F.lit(n_windows) - F.col("windows_closed"))
    status = (
        F.when(F.col("windows_closed") == 0, F.lit("on_time"))
        .when(F.col("windows_counted") == 0, F.lit("dropped"))
        .otherwise(F.lit("partly_counted"))
    )
    return out.withColumn("status", status).select(*REPORT_COLUMNS)


def stream_late_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Late-row report for the topic logs, batched by one-minute triggers."""
    q = spread(read_table(spark, folder, "quote_messages"), "msg_id")
    n = spread(read_table(spark, folder, "news_messages"), "msg_id")
    return late_row_report(q, n)
