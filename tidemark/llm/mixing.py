"""Mix sources to target weights along a time-varying curriculum.

Every source has a total weight, which fixes how many words the mix takes from
it, and a schedule, which says when in training they come. Integrating the
schedule gives the source's cumulative demand over training time; a document
whose words start at some share of its source's stream is placed where the
demand reaches that share. Sorting by position gives the training order, in
which every use of a document gets its place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.text import stored, word_count

WEIGHTS = (1.0, 2.0, 3.0)
#: Relative intensity of a source in equal phases of training, by its weight:
#: light sources come early, heavy ones late.
SCHEDULES = ((1.4, 1.2, 0.8, 0.6), (1.0, 1.0, 1.0, 1.0), (0.8, 0.9, 1.1, 1.2))
MAX_REPEATS = 3
#: Hash ranges that a source is cut into, and spans of training time, so that
#: running sums over a large source or the whole mix are shared out over tasks.
SLICES = 1024


def source_targets(
    sizes: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    schedules: Sequence[Sequence[float]] = SCHEDULES,
    max_repeats: int = MAX_REPEATS,
) -> DataFrame:
    """Words to take from each source: ``source, source_size, target,
    schedule`` from one row per source with ``source, source_size``.

    Sources in code-point order, null last, get the weights in turn and share
    the size of all sources. A target stops at ``max_repeats`` times its
    source's size and the others share the excess by weight. The level at
    which the remaining sources end up is found in one pass over the sources
    in the order in which they reach their limit. A source without words gets
    0.
    """
    total = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_limit = Window.orderBy("limit_level", F.col("source").asc_nulls_last())
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    limit = F.lit(float(max_repeats)) * F.col("source_size")
    capped_before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_left = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(total) - capped_before) / weight_left
    return (
        sizes.withColumn("turn", turn)
        .withColumn("weight", F.get(F.array(*map(F.lit, weights)), F.col("turn")))
        .withColumn("schedule", F.get(F.array(*(F.array(*map(F.lit, s)) for s in schedules)), F.col("turn") % len(schedules)))
        .withColumn("limit", limit)
        .withColumn("limit_level", F.col("limit") / F.col("weight"))
        .withColumn("level", level)
        # The level of the first source that does not reach its limit.
        .withColumn("place", F.row_number().over(by_limit))
        .withColumn("first", F.min(F.when(F.col("level") <= F.col("limit_level"), F.struct("place", "level"))).over(total))
        .withColumn("level", F.col("first")["level"])
        .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))))
        .select("source", "source_size", "target", "schedule")
    )


def training_time(share: Column, schedule: Column) -> Column:
    """The time in [0, 1] at which a source's cumulative demand reaches
    ``share`` of its total, for intensities over equal phases of training."""
    phases = F.size(schedule)
    whole = F.aggregate(schedule, F.lit(0.0), lambda a, x: a + x)
    start = F.struct((share * whole).alias("left"), F.lit(0.0).alias("time"))
    walk = F.aggregate(
        schedule,
        start,
        lambda a, x: F.struct(
            F.greatest(a["left"] - x, F.lit(0.0)).alias("left"),
            (a["time"] + F.when(x > 0, F.least(a["left"] / x, F.lit(1.0))).otherwise(1.0)).alias("time"),
        ),
    )
    return F.least(walk["time"] / phases, F.lit(1.0))


def plan_mix(docs: DataFrame, seed: int = 7, max_repeats: int = MAX_REPEATS, **mix) -> DataFrame:
    """Plan the mix of ``docs`` (``doc_id, source, text``).

    Returns ``doc_id, source, size, source_size, target, copies, taken,
    positions, starts``: the words of the document and of its source, the
    source's target, how often the document is used (whole, never cut), the
    words that makes, the training position in [0, 1] of each use, and how many
    words of the mix come before it in training order. A source's stream
    runs over its documents in an order drawn by ``seed`` and starts anew when
    they are used up; a document is used when the middle of its words lies
    before the target, so a source misses its target by half a document at
    most. Null texts have no words and are not used. Rows that repeat a
    ``doc_id`` count each. The plan depends on the rows alone.
    """
    return _in_training_order(stored(_positions(docs, seed, max_repeats, **mix), "mix-positions"))


def _positions(docs: DataFrame, seed: int = 7, max_repeats: int = MAX_REPEATS, **mix) -> DataFrame:
    """The plan without ``starts``, and with ``start``, the words of the source
    that come before the document."""
    order = F.xxhash64(F.lit(seed), F.col("doc_id"))
    sized = stored(
        docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), order.alias("draw")).withColumn(
            "slice", F.pmod(F.shiftrightunsigned("draw", 20), F.lit(SLICES)).cast("int")
        ),
        "document-sizes",
    )
    slices = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    sources = slices.groupBy("source").agg(F.sum("slice_size").alias("source_size"))
    targets = source_targets(sources, max_repeats=max_repeats, **mix)
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = slices.withColumn("slice_start", F.coalesce(F.sum("slice_size").over(before), F.lit(0)))
    # One row for each slice of a source, written so that its size is known
    # when Spark chooses how to join it.
    frame = stored(
        starts.withColumnRenamed("source", "s")
        .join(targets, F.col("s").eqNullSafe(F.col("source")))
        .select("source", "slice", "slice_start", "source_size", "target", "schedule"),
        "source-slices",
    )
    within = Window.partitionBy("source", "slice").orderBy("draw", "doc_id", "size")
    placed = (
        sized.withColumn("end", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)))
        .alias("d")
        .join(
            frame.alias("f"),
            F.col("d.source").eqNullSafe(F.col("f.source")) & (F.col("d.slice") == F.col("f.slice")),
        )
        .select("doc_id", "d.source", "size", "source_size", "target", "schedule", (F.col("slice_start") + F.col("end") - F.col("size")).alias("start"))
    )
    offsets = F.transform(F.sequence(F.lit(0), F.lit(max_repeats - 1)), lambda k: k * F.col("source_size") + F.col("start"))
    used = F.filter(offsets, lambda o: (F.col("size") > 0) & (o + F.col("size") / 2 <= F.col("target")))
    return placed.withColumn("offsets", used).select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        F.size("offsets").alias("copies"),
        (F.size("offsets") * F.col("size")).alias("taken"),
        F.transform("offsets", lambda o: training_time(o / F.col("target"), F.col("schedule"))).alias("positions"),
        "start",
    )


def _in_training_order(plan: DataFrame) -> DataFrame:
    """``plan`` with ``starts`` in place of ``start``: all uses of all documents
    are sorted by position, and each starts after the words of those before it."""
    columns = [c for c in plan.columns if c != "start"]
    # A used document has words, so no other one of its source has the same start.
    uses = plan.filter("copies > 0").select("*", F.posexplode("positions").alias("use", "position"))
    uses = uses.withColumn("span", F.least(F.floor(F.col("position") * SLICES), F.lit(SLICES - 1)).cast("int"))
    before = Window.orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = uses.groupBy("span").agg(F.sum("size").alias("words"))
    spans = spans.select("span", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("span_start"))
    within = Window.partitionBy("span").orderBy("position", "doc_id", "source", "start", "use")
    end = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0))
    begun = uses.withColumn("end", end).join(F.broadcast(spans), "span")
    begun = begun.withColumn("begin", F.struct("use", (F.col("span_start") + F.col("end") - F.col("size")).alias("word")))
    ordered = begun.groupBy(*columns, "start").agg(F.array_sort(F.collect_list("begin"))["word"].alias("starts"))
    unused = plan.filter("copies = 0").select(*columns, F.array().cast("array<bigint>").alias("starts"))
    return ordered.select(*columns, "starts").union(unused)


def mix_documents(docs: DataFrame, **mix) -> DataFrame:
    """``docs`` as the mix uses them, in training order: rows sorted by
    position over the partitions, a document as often as the plan says. Rows
    that repeat a ``doc_id`` share their positions."""
    plan = _positions(docs, **mix).filter("copies > 0").select("doc_id", "positions")
    uses = plan.groupBy("doc_id").agg(F.max("positions").alias("positions"))
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("key"))
    return (
        rows.join(uses, F.col("key").eqNullSafe(uses["doc_id"]))
        .select("row", F.explode("positions").alias("position"))
        .sort("position", "row.doc_id")
        .select("row.*")
    )
