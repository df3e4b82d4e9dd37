"""Article deduplication on a stream, without state that grows for ever.

The table of kept articles is the memory. Each micro-batch is reduced to the
first sighting of every article and compared with the articles kept within
the horizon before the newest one; older folders of the table are not opened.
A sighting is left out only because of an article that was kept no more than
the horizon away from it, so every article is kept at least once, however late
it arrives.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.operators.articles import dedup_articles
from tidemark.sources.batch_table import BatchTable

DEFAULT_HORIZON = "24 hours"


def kept_articles(path: str) -> BatchTable:
    """The table of kept articles under ``path``."""
    return BatchTable(path, schemas.KEPT_ARTICLE, "timestamp")


def new_articles(normalized: DataFrame, kept: DataFrame, horizon: str = DEFAULT_HORIZON) -> DataFrame:
    """The first sighting of each article that ``kept`` does not hold within the horizon."""
    first = dedup_articles(normalized)
    known = kept.select(F.col("uid").alias("_uid"), F.unix_micros("timestamp").alias("_kept"))
    near = F.abs(F.unix_micros("timestamp") - F.col("_kept")) <= F.lit(_micros(horizon))
    return first.join(known, (F.col("uid") == F.col("_uid")) & near, "left_anti")


def dedup_writer(table: BatchTable, job: str, horizon: str = DEFAULT_HORIZON):
    """``foreachBatch`` writer that appends a micro-batch's new articles to ``table``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        newest = max((p.last for p in table.snapshot(spark).parts if p.last is not None), default=None)
        since = None
        if newest is not None:
            # A folder's bounds may lie up to a day beyond its rows.
            since = dt.datetime(1970, 1, 1) + dt.timedelta(microseconds=newest - _micros(horizon)) - dt.timedelta(days=1)
        table.append(new_articles(batch, table.read(spark, since), horizon), job, batch_id)

    return write


def _micros(horizon: str) -> int:
    return int(pd.Timedelta(horizon).value // 1000)
