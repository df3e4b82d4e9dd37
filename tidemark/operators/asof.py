"""As-of join: the latest row at or before a moment, looked for in bounded steps back.

Time is cut into steps as long as the look-back. A moment's match lies in its
own step or is the last row of the step before, so each step of a key is
sorted on its own together with that one row: no pairs are formed, and a key
that holds most of the rows is spread over as many tasks as it has steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_before(
    moments: DataFrame, rows: DataFrame, key: str, at: Column, time: str, tie: str, value: str, within: int, name: str
) -> DataFrame:
    """``moments`` with ``name``: the ``value`` of the latest row of the same ``key``.

    A row counts if its ``time`` is at or before ``at`` and less than
    ``within`` microseconds earlier. Of rows with one time the greatest ``tie``
    wins. Moments without such a row get NULL; NULL keys match nothing.
    """
    micros, step = F.col("_at"), F.floor(F.col("_at") / F.lit(within)).cast("long").alias("_step")
    found = rows.filter(F.col(key).isNotNull() & F.col(time).isNotNull()).select(
        F.col(key).alias("_key"), F.unix_micros(time).alias("_at"), F.col(tie).cast("long").alias("_tie"), F.col(value).alias("_value")
    ).select("_key", "_at", "_tie", "_value", step)
    last = found.groupBy("_key", "_step").agg(F.max(F.struct("_at", "_tie", "_value")).alias("_l"))
    carried = last.select("_key", "_l._at", "_l._tie", "_l._value", (F.col("_step") + 1).alias("_step"))
    sought = moments.select(F.struct("*").alias("_moment"), F.col(key).alias("_key"), F.unix_micros(at).alias("_at"))
    nothing = sought.schema["_moment"].dataType
    both = (
        found.unionByName(carried)
        .select("_key", "_step", "_at", "_tie", F.struct("_at", "_value").alias("_row"), F.lit(None).cast(nothing).alias("_moment"))
        .unionByName(sought.select("_key", step, "_at", F.lit(None).cast("long").alias("_tie"), "_moment"), allowMissingColumns=True)
    )
    # Rows come before moments of the same time.
    order = Window.partitionBy("_key", "_step").orderBy("_at", F.col("_moment").isNotNull(), "_tie")
    latest = F.last("_row", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    matched = both.withColumn("_row", latest).filter(F.col("_moment").isNotNull())
    near = F.col("_key").isNotNull() & (F.col("_row._at") > micros - F.lit(within))
    return matched.select("_moment.*", F.when(near, F.col("_row._value")).alias(name))
