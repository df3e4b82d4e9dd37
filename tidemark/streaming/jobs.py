"""Structured Streaming jobs of the pipeline.

Every job reads its inputs as streams, keeps its progress and state in a
checkpoint under the shared folder, and writes to sinks that survive a
restart: Spark's file sink (exactly once) or ``foreachBatch`` writers that
are idempotent per batch id. The ``(spark, folder)`` functions replay the
tables of ``folder`` with an ``availableNow`` trigger and return what the
job wrote; ``start_*`` functions start long-running jobs for deployment.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schemas
from tidemark.config import DEFAULT_WINDOW, HISTORY_TRIGGER, STREAM_SHUFFLE_PARTITIONS, WindowSpec
from tidemark.operators import articles, quotes
from tidemark.operators.lexicon import Lexicon
from tidemark.operators.windows import INSIGHT_COLUMNS
from tidemark.plans.signals import SCORED_COLUMNS, lexicon_terms
from tidemark.session import run_dir
from tidemark.sources import sinks
from tidemark.sources.batch_table import BatchTable, Files
from tidemark.sources.tables import read_table, read_table_stream
from tidemark.streaming import dedup, pipeline
from tidemark.streaming.alerts import AlertFeed

AVAILABLE_NOW = {"availableNow": True}
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Unique (or nearly unique) keys to spread each replayed table by.
SPREAD_KEYS = {
    "quote_messages": ("msg_id",),
    "news_messages": ("msg_id",),
    "article_polls": ("fetch_id",),
    "bar_polls": ("ticker", "poll_ts"),
    "events": ("event_id",),
}


@contextmanager
def stateful_settings(spark: SparkSession, shuffle_partitions: int | None = None):
    """Settings that a stateful query takes over when it starts.

    New checkpoints keep operator state in RocksDB (off-heap, spills to local
    disk, changelog commits), in ``shuffle_partitions`` partitions if given.
    """
    wanted = {
        STATE_STORE_CONF: ROCKSDB_PROVIDER,
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    if shuffle_partitions is not None:
        wanted["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    old = {k: spark.conf.get(k, None) for k in wanted}
    for k, v in wanted.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)


def replay_stream(spark: SparkSession, folder: str, name: str, path: str | None = None,
                  max_files: int | None = None) -> DataFrame:
    """A table of ``folder`` read as a stream, spread over the cores.

    A replayed table file arrives as few splits (one per row group), so its
    records are hash-spread by their id before decoding and scoring. A broker
    source gets the same effect without a shuffle from its ``minPartitions``
    option.
    """
    df = read_table_stream(spark, folder, name, max_files, path)
    return df.repartition(spark.sparkContext.defaultParallelism, *SPREAD_KEYS[name])


def replay_partitions(spark: SparkSession) -> int:
    """State partitions of a replay: one for each core. A state store costs about the
    same in every batch however few rows it holds, so more of them only take time."""
    return max(STREAM_SHUFFLE_PARTITIONS, spark.sparkContext.defaultParallelism)


# ---------------------------------------------------------------------------
# Running and guarding queries
# ---------------------------------------------------------------------------


def run_to_end(query) -> None:
    """Wait for a query started with an ``availableNow`` trigger; re-raise its failure."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def guard_partitions(spark: SparkSession, checkpoint: str) -> str:
    """The job id kept with a checkpoint; refuses to resume a checkpoint under a different shuffle partition count.

    Spark silently keeps the checkpointed count for stateful operators; a
    job configured otherwise is stopped here instead, so that a changed
    setting is a visible decision rather than a silent one.
    """
    wanted = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files, folder, name = Files(spark), checkpoint.rstrip("/"), "job.json"
    if name not in files.names(folder):
        files.put(folder, name, json.dumps({"job": uuid.uuid4().hex, "shuffle_partitions": wanted}))
    stored = files.entry(f"{folder}/{name}")
    if stored["shuffle_partitions"] != wanted:
        raise RuntimeError(
            f"checkpoint {checkpoint} was written with {stored['shuffle_partitions']} shuffle "
            f"partitions, the session asks for {wanted}; restore the setting or start a new checkpoint"
        )
    return stored["job"]


def _replay_to_table(df: DataFrame, base: str) -> DataFrame:
    """Append the rows of a replayed stream to a table under ``base``; returns
    the table, which has no rows if the stream gave none."""
    with stateful_settings(df.sparkSession, replay_partitions(df.sparkSession)):
        query = (
            df.writeStream.format("parquet")
            .option("checkpointLocation", f"{base}/checkpoint")
            .outputMode("append")
            .trigger(**AVAILABLE_NOW)
            .start(f"{base}/out")
        )
    run_to_end(query)
    return df.sparkSession.read.schema(df.schema).parquet(f"{base}/out")


@dataclass(frozen=True)
class InsightSinks:
    """Outputs of the insight job: Parquet history, insight topic, console,
    and optionally a table of rejected records and a feed of signal alerts."""

    history: str
    topic: sinks.TopicSink
    console: bool = False
    rejected: str | None = None
    alerts: str | None = None


def print_rows(df: DataFrame) -> None:
    """Print every row untruncated, fetching one partition at a time."""
    print(" | ".join(df.columns))
    for row in df.toLocalIterator():
        print(" | ".join(map(str, row)))


def rejected_messages(path: str) -> BatchTable:
    """The table of topic records that could not be placed in any window."""
    return BatchTable(path, schemas.REJECTED_MESSAGE, "publish_ts")


def fan_out_batch(out: InsightSinks, job: str):
    """``foreachBatch`` writer: one computation per batch, delivered to every sink.

    The tables take each batch once per job (a replayed batch is skipped).
    Topic, alerts and console get the rows that the history holds, so the
    sinks agree also after a crash between two of them; the topic write is at
    least once. An error in a sink fails the query, so none falls behind.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        history = sinks.insight_history(out.history)
        if out.rejected is None:
            history.append(batch, job, batch_id)
        else:
            # Both outputs come from one run of the batch.
            batch.persist()
            try:
                rejected = batch.filter(F.col("rejected").isNotNull()).select("rejected.*")
                rejected_messages(out.rejected).append(rejected, job, batch_id)
                history.append(batch.filter(F.col("insight").isNotNull()).select("insight.*"), job, batch_id)
            finally:
                batch.unpersist()
        written = history.read_batch(spark, job, batch_id)
        out.topic.write_batch(sinks.encode_insights(written))
        if out.alerts is not None:
            AlertFeed(out.alerts).write_batch(written, job, batch_id)
        if out.console:
            print_rows(written)

    return write


def start_insights_job(
    news_messages: DataFrame,
    quote_messages: DataFrame,
    lexicon: Lexicon,
    out: InsightSinks,
    checkpoint: str,
    trigger: dict | None = None,
    spec: WindowSpec = DEFAULT_WINDOW,
    shuffle_partitions: int = STREAM_SHUFFLE_PARTITIONS,
):
    """Start the insight job: final rows to history, topic and console.

    ``shuffle_partitions`` is fixed with the checkpoint; size it for the
    busiest trigger before the first start.
    """
    spark = news_messages.sparkSession
    rows = pipeline.final_insights(news_messages, quote_messages, lexicon, spec)
    if out.rejected is not None:
        rows = pipeline.with_rejected(rows, news_messages, quote_messages)
    with stateful_settings(spark, shuffle_partitions):
        job = guard_partitions(spark, checkpoint)
        return (
            rows.writeStream.foreachBatch(fan_out_batch(out, job))
            .option("checkpointLocation", checkpoint)
            .outputMode("append")
            .trigger(**(trigger or {"processingTime": HISTORY_TRIGGER}))
            .start()
        )


# ---------------------------------------------------------------------------
# Replays of a folder of tables
# ---------------------------------------------------------------------------


def _streams(spark: SparkSession, folder: str):
    return replay_stream(spark, folder, "news_messages"), replay_stream(spark, folder, "quote_messages")


def _run_insights_job(spark: SparkSession, folder: str, base: str, **outputs) -> InsightSinks:
    news, quotes_ = _streams(spark, folder)
    out = InsightSinks(f"{base}/history", sinks.TopicSink("parquet", f"{base}/topic"), **outputs)
    run_to_end(start_insights_job(news, quotes_, lexicon_terms(spark, folder), out, f"{base}/checkpoint", AVAILABLE_NOW))
    return out


def insights_job(spark: SparkSession, folder: str) -> DataFrame:
    """Run the whole insight job over both topic logs; returns the Parquet history."""
    out = _run_insights_job(spark, folder, run_dir(spark, "insights-job"), console=True)
    return sinks.insight_history(out.history).read(spark)


def stream_quarantine_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Run the insight job with a table of rejected records; returns that table."""
    base = run_dir(spark, "stream-quarantine")
    out = _run_insights_job(spark, folder, base, rejected=f"{base}/rejected")
    return rejected_messages(out.rejected).read(spark)


def stream_signal_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Run the insight job with its alert feed; returns every change of a ticker's signal."""
    base = run_dir(spark, "stream-alerts")
    out = _run_insights_job(spark, folder, base, alerts=f"{base}/alerts")
    return AlertFeed(out.alerts).alerts.read(spark)


def stream_insights(spark: SparkSession, folder: str) -> DataFrame:
    """Final insight rows of both topics read as streams (append mode, file sink)."""
    base = run_dir(spark, "stream-insights")
    news, quotes_ = _streams(spark, folder)
    final = pipeline.final_insights(news, quotes_, lexicon_terms(spark, folder))
    return _replay_to_table(final, base).select(*INSIGHT_COLUMNS)


def stream_window_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    """Closed windows of mean headline sentiment from the news topic alone."""
    base = run_dir(spark, "stream-window-sentiment")
    news = replay_stream(spark, folder, "news_messages")
    final = pipeline.final_sentiment_windows(news, lexicon_terms(spark, folder))
    return _replay_to_table(final, base).select("ticker", "window_start", "window_end", "avg_sentiment")


def stream_window_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Closed windows of last close and mean momentum from the quote topic alone."""
    base = run_dir(spark, "stream-window-prices")
    final = pipeline.final_price_windows(replay_stream(spark, folder, "quote_messages"))
    return _replay_to_table(final, base).select(
        "ticker", "window_start", "window_end", "last_close", "avg_momentum_pct"
    )


def stream_score_headlines(spark: SparkSession, folder: str) -> DataFrame:
    """Every news record scored as it arrives and appended to a table (no state)."""
    base = run_dir(spark, "stream-score-headlines")
    news = replay_stream(spark, folder, "news_messages")
    scored = pipeline.scored_news_stream(news, lexicon_terms(spark, folder)).select(*SCORED_COLUMNS)
    return _replay_to_table(scored, base)


def insight_revisions(path: str) -> BatchTable:
    """Live revisions of insight rows; ``revision`` counts up per ticker and window."""
    schema = T.StructType([*schemas.INSIGHT.fields, T.StructField("revision", T.LongType())])
    return BatchTable(path, schema, "window_start")


def _last_revisions(revisions: DataFrame) -> DataFrame:
    rest = [c for c in revisions.columns if c not in ("ticker", "window_start")]
    last = revisions.groupBy("ticker", "window_start").agg(F.max_by(F.struct(*rest), F.col("revision")).alias("_r"))
    return last.select("ticker", "window_start", *[F.col(f"_r.{c}").alias(c) for c in rest])


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """The last revision of each (ticker, window_start) among live revisions."""
    return _last_revisions(revisions).select(*INSIGHT_COLUMNS)


def revisions_writer(revisions_path: str, topic: sinks.TopicSink, job: str):
    """``foreachBatch`` writer of live revisions, published to the insight topic.

    Spark gives every window that received a row; only those whose values
    differ from the last revision are written. That one is looked up among the
    folders that reach the batch's oldest window. ``job`` is the id kept with
    the checkpoint, so another checkpoint may go on with the same folder.
    """
    table = insight_revisions(revisions_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            oldest = batch.agg(F.min(F.unix_micros("window_start"))).first()[0]
            if oldest is None:
                return
            since = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=oldest)
            known = _last_revisions(table.read(spark, since))
            known = known.select(*[F.col(c).alias(f"known_{c}") for c in known.columns])
            window = (F.col("ticker") == F.col("known_ticker")) & (F.col("window_start") == F.col("known_window_start"))
            same = reduce(and_, [F.col(c).eqNullSafe(F.col(f"known_{c}")) for c in INSIGHT_COLUMNS])
            revision = (F.coalesce(F.col("known_revision"), F.lit(0)) + F.lit(1)).alias("revision")
            changed = batch.join(known, window, "left").filter(~same).select(*INSIGHT_COLUMNS, revision)
            table.append(changed, job, batch_id)
            topic.write_batch(sinks.encode_insights(table.read_batch(spark, job, batch_id)))
        finally:
            batch.unpersist()

    return write


def stream_insights_live(spark: SparkSession, folder: str) -> DataFrame:
    """Live revisions of every fused window; returns the last revision per window."""
    base = run_dir(spark, "stream-insights-live")
    news, quotes_ = _streams(spark, folder)
    live = pipeline.live_insights(news, quotes_, lexicon_terms(spark, folder))
    topic = sinks.TopicSink("parquet", f"{base}/topic")
    with stateful_settings(spark):
        job = guard_partitions(spark, f"{base}/checkpoint")
        query = (
            live.writeStream.foreachBatch(revisions_writer(f"{base}/revisions", topic, job))
            .option("checkpointLocation", f"{base}/checkpoint")
            .outputMode("update")
            .trigger(**AVAILABLE_NOW)
            .start()
        )
    run_to_end(query)
    return latest_revisions(insight_revisions(f"{base}/revisions").read(spark))


def stream_quote_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Bar polls read as a stream become keyed quote records, poll by poll."""
    base = run_dir(spark, "stream-quote-ingest")
    topic = sinks.TopicSink("parquet", f"{base}/topic")
    topic.write_batch(spark.createDataFrame([], schemas.RECORD))  # a topic is there before its first record
    query = start_quote_ingest(
        replay_stream(spark, folder, "bar_polls"), lambda: read_table(spark, folder, "prev_closes"), topic,
        f"{base}/checkpoint", AVAILABLE_NOW,
    )
    run_to_end(query)
    return topic.read(spark)


def start_quote_ingest(bar_polls: DataFrame, prev_closes: Callable[[], DataFrame], topic: sinks.TopicSink,
                       checkpoint: str, trigger: dict | None = None):
    """Start the quote publishing job; every micro-batch holds whole polls.

    ``prev_closes`` opens the table of previous closes. It is called for every
    micro-batch, since an open table does not see the files of later trading days.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        topic.write_batch(sinks.encode_quotes(quotes.quote_snapshots(batch, prev_closes())))

    return (
        bar_polls.writeStream.foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "15 seconds"}))
        .start()
    )


def start_article_dedup(article_polls: DataFrame, kept: str, checkpoint: str, trigger: dict | None = None,
                        horizon: str = dedup.DEFAULT_HORIZON):
    """Start the job that appends each article of the polls to the table ``kept`` once per horizon."""
    job = guard_partitions(article_polls.sparkSession, checkpoint)
    return (
        articles.normalize_articles(article_polls)
        .writeStream.foreachBatch(dedup.dedup_writer(dedup.kept_articles(kept), job, horizon))
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": HISTORY_TRIGGER}))
        .start()
    )


def stream_dedup_articles(spark: SparkSession, folder: str, horizon: str = dedup.DEFAULT_HORIZON) -> DataFrame:
    """Articles deduplicated on a stream; one is forgotten a horizon after it was kept."""
    base = run_dir(spark, "stream-dedup-articles")
    polls = replay_stream(spark, folder, "article_polls")
    run_to_end(start_article_dedup(polls, f"{base}/kept", f"{base}/checkpoint", AVAILABLE_NOW, horizon))
    return dedup.kept_articles(f"{base}/kept").read(spark)


# ---------------------------------------------------------------------------
# Restarts
# ---------------------------------------------------------------------------


def time_parts(df: DataFrame, time_col: str, parts: int, bounds: tuple | None = None) -> tuple[DataFrame, tuple]:
    """Tag rows with ``_part``: ``parts`` consecutive equal ranges of ``time_col``.

    Returns the tagged rows and the (min, max) bounds used, so several tables
    can be cut at the same instants.
    """
    if bounds is None:
        row = df.agg(F.min(time_col).alias("lo"), F.max(time_col).alias("hi")).collect()[0]
        bounds = (row["lo"], row["hi"])
    lo, hi = bounds
    lo_us = F.unix_micros(F.lit(lo).cast("timestamp"))
    span = F.lit(max(1, int((hi - lo).total_seconds() * 1e6) + 1))
    bucket = F.least(F.floor((F.unix_micros(F.col(time_col)) - lo_us) * F.lit(parts) / span), F.lit(parts - 1))
    return df.withColumn("_part", F.greatest(bucket, F.lit(0)).cast("int")), bounds


def run_in_parts(spark: SparkSession, folder: str, parts: int = 3, stop_after: int | None = None) -> InsightSinks:
    """Run the insight job over both topics arriving in ``parts`` publish-time ranges.

    Each range is written to the input folders while the job runs and then
    processed. Right after range ``stop_after`` is written the job is stopped
    (possibly in the middle of a batch) and restarted on the same checkpoint
    before the next range arrives, so every micro-batch holds the same rows as
    in an uninterrupted run.
    """
    base, cores = run_dir(spark, "stream-restart"), spark.sparkContext.defaultParallelism
    quote_t, bounds = time_parts(read_table(spark, folder, "quote_messages"), "publish_ts", parts)
    news_t, _ = time_parts(read_table(spark, folder, "news_messages"), "publish_ts", parts, bounds)
    lex = lexicon_terms(spark, folder)
    out = InsightSinks(f"{base}/history", sinks.TopicSink("parquet", f"{base}/topic"))

    def read(path: str) -> DataFrame:
        return spark.readStream.schema(schemas.MESSAGE).option("recursiveFileLookup", "true").parquet(path)

    def start():
        return start_insights_job(
            read(f"{base}/in/news"), read(f"{base}/in/quotes"), lex, out, f"{base}/checkpoint",
            {"processingTime": "0 seconds"}, shuffle_partitions=replay_partitions(spark),
        )

    def arrive(p: int) -> None:
        for name, table in (("news", news_t), ("quotes", quote_t)):
            # Logs are stored by time, so a range lies in a few files; spread, every core reads a share.
            rows = table.filter(F.col("_part") == p).drop("_part").repartition(cores, "msg_id")
            rows.write.mode("errorifexists").parquet(f"{base}/in/{name}/part-{p:04d}")

    arrive(0)
    query = start()
    try:
        for p in range(parts):
            if p:
                arrive(p)
            if p == stop_after:
                query.stop()
                query = start()
            query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return out


def stream_restart(spark: SparkSession, folder: str, parts: int = 3, stop_after: int | None = 1) -> DataFrame:
    """Stop the insight job mid-input and resume it from its checkpoint; returns
    the history, which equals that of an uninterrupted run."""
    out = run_in_parts(spark, folder, parts, stop_after)
    return sinks.insight_history(out.history).read(spark)
