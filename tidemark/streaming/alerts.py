"""Alerts when a ticker's signal changes, from the final rows of the insight job.

Windows close in time order, so a batch continues each ticker's row of
windows where the last one ended. All that has to be remembered is the last
signal of every ticker: one small table, written anew by each batch.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark import schemas
from tidemark.sources.batch_table import BatchTable


@dataclass(frozen=True)
class AlertFeed:
    """Alerts under ``path``/alerts and the last signals under ``path``/last."""

    path: str

    @property
    def alerts(self) -> BatchTable:
        return BatchTable(f"{self.path}/alerts", schemas.SIGNAL_ALERT, "window_start")

    @property
    def last(self) -> BatchTable:
        return BatchTable(f"{self.path}/last", schemas.INSIGHT, "window_start")

    def write_batch(self, final: DataFrame, job: str, batch_id: int) -> None:
        """Append the alerts of a batch of final rows, then the new last signals.

        A batch that is repeated after a stop adds nothing twice: the signals
        it starts from are replaced only after its alerts are written.
        """
        spark = final.sparkSession
        if self.last.snapshot(spark).last_batch(job)[0] >= batch_id:
            return
        known = self.last.read_batch(spark, job)
        self.alerts.append(signal_changes(final, known), job, batch_id)
        self.last.append(last_signals(final, known), job, batch_id)


def signal_changes(final: DataFrame, known: DataFrame) -> DataFrame:
    """One row for each final row whose signal differs from the ticker's row before.

    ``known`` holds the last row of each ticker before ``final``; a ticker
    without one gives an alert for its first row.
    """
    rows = known.withColumn("_new", F.lit(False)).unionByName(final.withColumn("_new", F.lit(True)))
    before = Window.partitionBy("ticker").orderBy("window_start")
    rows = rows.withColumn("previous_signal", F.lag("signal").over(before))
    changed = F.col("_new") & ~F.col("signal").eqNullSafe(F.col("previous_signal"))
    return rows.filter(changed).select(*schemas.SIGNAL_ALERT.names)


def last_signals(final: DataFrame, known: DataFrame) -> DataFrame:
    """The latest row of each ticker, new or known."""
    rest = [c for c in schemas.INSIGHT.names if c != "ticker"]
    last = known.unionByName(final).groupBy("ticker").agg(F.max_by(F.struct(*rest), "window_start").alias("_r"))
    return last.select("ticker", *[F.col(f"_r.{c}").alias(c) for c in rest])
