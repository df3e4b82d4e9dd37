"""Keyed JSON encoding, the topic sink and the insight history.

Records are ``(key, value)`` pairs: the ticker as UTF-8 bytes (NULL when
empty) and the row as a UTF-8 JSON object. Every field is written, NULL as
``null``; timestamps carry six fraction digits and a ``+00:00`` offset, and
NaN or infinite doubles are written as bare JSON tokens so the decoders
read them back unchanged.

The transport is a parameter: Kafka in deployment, or a folder of Parquet
files with the same ``key``/``value`` columns (for replays and tests).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark import schemas
from tidemark.functions.timestamps import ISO_WRITE_FORMAT
from tidemark.sources.batch_table import BatchTable


def encode_records(df: DataFrame, schema: T.StructType, key: str = "ticker") -> DataFrame:
    """``key``, ``value`` records of ``df`` projected onto ``schema``'s fields."""
    names = [f.name for f in schema.fields]
    doubles = [f.name for f in schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    text = F.to_json(
        F.struct(*[F.col(n) for n in names]),
        {"timestampFormat": ISO_WRITE_FORMAT, "ignoreNullFields": "false", "timeZone": "UTC"},
    )
    if doubles:
        # to_json quotes non-finite doubles; write them as bare tokens.
        alternation = "|".join(doubles)
        text = F.regexp_replace(text, f'"({alternation})":"(NaN|Infinity|-Infinity)"', '"$1":$2')
    k = F.col(key)
    return df.select(
        F.when(k.isNotNull() & (k != F.lit("")), k.cast("binary")).alias("key"),
        text.cast("binary").alias("value"),
    )


def encode_quotes(quotes: DataFrame) -> DataFrame:
    return encode_records(quotes, schemas.QUOTE)


def encode_news(news: DataFrame) -> DataFrame:
    return encode_records(news, schemas.NEWS)


def encode_insights(insights: DataFrame) -> DataFrame:
    return encode_records(insights, schemas.INSIGHT)


@dataclass(frozen=True)
class TopicSink:
    """Where keyed records go: a broker topic, or a folder of the same shape.

    ``format`` is ``"kafka"`` (``options`` carry ``kafka.bootstrap.servers``
    and friends, ``topic`` the topic name) or a file format such as
    ``"parquet"`` with ``path`` the folder.
    """

    format: str = "parquet"
    path: str | None = None
    topic: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def _opts(self) -> dict[str, str]:
        opts = dict(self.options)
        if self.format == "kafka" and self.topic:
            opts["topic"] = self.topic
        return opts

    def write_batch(self, records: DataFrame) -> None:
        """Append one batch of records (at-least-once on retries)."""
        writer = records.write.format(self.format).options(**self._opts())
        if self.format == "kafka":
            writer.save()
        else:
            writer.mode("append").save(self.path)

    def start_stream(self, records: DataFrame, checkpoint: str, trigger: dict | None = None, mode: str = "append"):
        """Start a streaming query writing ``records`` to this sink."""
        writer = (
            records.writeStream.format(self.format)
            .options(**self._opts())
            .option("checkpointLocation", checkpoint)
            .outputMode(mode)
        )
        if trigger:
            writer = writer.trigger(**trigger)
        if self.format == "kafka":
            return writer.start()
        return writer.start(self.path)

    def read(self, spark: SparkSession) -> DataFrame:
        """Read back everything written so far (file transports only)."""
        if self.format == "kafka":
            return (
                spark.read.format("kafka")
                .options(**self.options)
                .option("subscribe", self.topic)
                .option("startingOffsets", "earliest")
                .load()
                .select("key", "value")
            )
        return spark.read.schema(schemas.RECORD).format(self.format).load(self.path)


def read_records(spark: SparkSession, source: TopicSink, schema: T.StructType = schemas.MESSAGE, stream: bool = True):
    """Subscribe to a topic (from the latest offset, tolerating lost offsets)
    or read a folder of records, as a stream by default."""
    if source.format == "kafka":
        reader = spark.readStream if stream else spark.read
        reader = reader.format("kafka").options(**source.options).option("subscribe", source.topic)
        if stream:
            reader = reader.option("startingOffsets", "latest").option("failOnDataLoss", "false")
        # The log position (partition, offset) becomes msg_id; the broker's
        # append time is publish_ts.
        return reader.load().select(
            (F.col("partition").cast("long") * F.lit(1 << 40) + F.col("offset")).alias("msg_id"),
            "key",
            "value",
            F.col("timestamp").alias("publish_ts"),
        )
    # Folders written by a sink hold key and value only; their records have no log position.
    reader = (spark.readStream if stream else spark.read).schema(schema).format(source.format)
    return reader.load(source.path).withColumn("msg_id", F.coalesce("msg_id", F.lit(0)))


def insight_history(path: str) -> BatchTable:
    """The Parquet history of insight rows under ``path``."""
    return BatchTable(path.rstrip("/"), schemas.INSIGHT, "window_start")
