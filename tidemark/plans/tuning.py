"""Learning from the topic logs: the blend behind the signal, and a headline scorer."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.config import DEFAULT_SIGNAL, SignalSpec
from tidemark.functions.signals import composite_score, sentiment_label
from tidemark.operators import headline_model
from tidemark.plans import analysis, signals
from tidemark.session import run_dir
from tidemark.sources.batch_table import utc_day

#: Values that vary by less than this count as constant, and fits this close as equal.
TOLERANCE = 1e-9
# Of score x and return y on some rows: number, means, sums of squared deviations and of products, ranges.
MOMENTS = ("n", "x", "y", "xx", "yy", "xy", "x_min", "x_max", "y_min", "y_max")


def _fit(m: Column) -> Column:
    """Pearson correlation from moments; NULL for under two rows or a constant side."""
    varies = (m.n >= 2) & (m.x_max - m.x_min >= TOLERANCE) & (m.y_max - m.y_min >= TOLERANCE)
    return F.when(varies, m.xy / F.sqrt(m.xx) / F.sqrt(m.yy))


def _with_combined(df: DataFrame, name: str) -> DataFrame:
    """Replace ``name``, an array of several days' moments, by the moments of all their rows together.

    Deviations are taken from the common mean, so nothing is lost to cancellation.
    """
    days = F.col(name)

    def total(value) -> Column:
        return F.aggregate(days, F.lit(0.0), lambda sum_, d: sum_ + value(d))

    # The means are columns of their own, worked out once a row and not again for each day.
    df = df.withColumn("_n", F.nullif(total(lambda d: d.n), F.lit(0.0)))
    df = df.withColumns({f"_{v}": total(lambda d: d.n * d[v]) / F.col("_n") for v in "xy"})
    n, x, y = F.col("_n"), F.col("_x"), F.col("_y")
    sums = {
        "n": n, "x": x, "y": y,
        "xx": total(lambda d: d.xx + d.n * (d.x - x) * (d.x - x)),
        "yy": total(lambda d: d.yy + d.n * (d.y - y) * (d.y - y)),
        "xy": total(lambda d: d.xy + d.n * (d.x - x) * (d.y - y)),
    }
    # A field of an array of structs is the array of that field's values.
    ends = {f"{v}_{end}": f(days[f"{v}_{end}"]) for v in "xy" for end, f in (("min", F.array_min), ("max", F.array_max))}
    return df.withColumn(name, F.struct(*[c.alias(field) for field, c in {**sums, **ends}.items()])).drop("_n", "_x", "_y")


def tune_weights(priced: DataFrame, spec: SignalSpec = DEFAULT_SIGNAL) -> DataFrame:
    """For each day, the sentiment weight that fitted all earlier days best, and how it did on that day.

    ``priced`` has window_start, avg_sentiment, avg_momentum_pct and
    return_pct. Weights go from 0 to 1 in tenths. The fit of a weight is the
    correlation of score and return. Among equal fits the weight nearest to
    that of ``spec`` wins, which also stands while there is nothing to learn from.
    """
    inputs = ("avg_sentiment", "avg_momentum_pct", "return_pct")
    finite = reduce(and_, [F.abs(F.col(c)) < F.lit(float("inf")) for c in inputs])
    scores = []
    for tenths in range(11):
        blend = replace(spec, sentiment_weight=tenths / 10, momentum_weight=1 - tenths / 10)
        scores.append(F.struct(F.lit(tenths).alias("tenths"), composite_score(*inputs[:2], blend).alias("x")))
    rows = priced.filter(finite).select(utc_day("window_start").alias("day"), F.col("return_pct").alias("y"), F.inline(F.array(*scores)))

    # Rows are reduced to one set of moments a day and weight; what follows grows with the calendar only.
    n = F.count(F.lit(1)).cast("double")
    moments = (n, F.avg("x"), F.avg("y"), F.var_pop("x") * n, F.var_pop("y") * n, F.covar_pop("x", "y") * n,
               F.min("x"), F.max("x"), F.min("y"), F.max("y"))
    days = rows.groupBy("day", "tenths").agg(*[m.alias(name) for m, name in zip(moments, MOMENTS)])
    earlier = Window.partitionBy("tenths").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select("day", "tenths", F.struct(*MOMENTS).alias("test"))
    days = _with_combined(days.withColumn("train", F.collect_list("test").over(earlier)), "train")

    away = F.abs(F.col("tenths") - F.lit(round(spec.sentiment_weight * 10))).alias("away")
    days = days.withColumns({"fit": _fit(F.col("train")), "test_fit": _fit(F.col("test"))})
    choices = days.groupBy("day").agg(
        F.max("train.n").alias("train_rows"), F.max("test.n").alias("test_rows"), F.max("fit").alias("best"),
        F.collect_list(F.struct(away, "tenths", "fit", "test_fit")).alias("all"),
    )
    tied = F.filter("all", lambda c: F.col("best").isNull() | (c.fit >= F.col("best") - TOLERANCE))
    chosen = choices.withColumn("chosen", F.array_min(tied)).withColumn("default", F.array_min("all"))
    return chosen.select(
        "day", F.coalesce("train_rows", F.lit(0)).cast("long").alias("train_rows"), (F.col("chosen.tenths") / F.lit(10.0)).alias("weight"),
        F.col("test_rows").cast("long").alias("test_rows"), F.col("chosen.test_fit").alias("tuned_fit"), F.col("default.test_fit").alias("default_fit"),
    )


def tune_signal_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Choose the blend of sentiment and momentum on past days and judge it on the next day."""
    return tune_weights(analysis.with_return(signals.insights(spark, folder), signals.window_prices(spark, folder)))


def train_headline_scorer(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Train a headline scorer on the rules' labels, save it under ``path`` and judge every headline with it.

    Each headline is scored as if the scorer had not learned from it. To use the saved scorer in place
    of the rules, pass ``headline_model.load_model(spark, path).scorer`` to ``score_with`` or ``score_with_scorer``.
    """
    base = run_dir(spark, "headline-scorer")
    path = path or f"{base}/model"
    headline_model.labelled_headlines(signals.score_headlines(spark, folder)).write.parquet(f"{base}/headlines")
    headlines = spark.read.parquet(f"{base}/headlines")
    headline_model.train(headlines).write.parquet(path)
    judged = headline_model.judge(headlines, headline_model.load_model(spark, path))
    return judged.select("headline", "rule_label", "compound", sentiment_label("compound").alias("label"))
