"""Hard negatives for contrastive training, found by a vertical scan.

For each anchor, its positives are the best-scoring rows of its own label, and
the hard negatives of a positive are rows of other labels that score nearly as
high as it does. Scores are exact integer inner products.

Vectors lie in columns, one for each dimension. An anchor reads the dimensions
in descending order of its own components, so most of every score is known
early. What the dimensions left can still add at least and at most follows from
the smallest and largest value of each column. With these bounds the set of
candidates shrinks from step to step, until the last ones are settled exactly.

Rows and anchors are dealt out in tiles by a hash of their ids. Each tile of
rows meets each tile of anchors and returns its own best few, so neither labels
nor equal vectors that many rows share gather in one task, and no scores of
all pairs are ever kept.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Components become whole numbers of 1 / SCALE.
SCALE = 256
#: A hard negative scores between 4/5 of its positive and all of it.
LEAST = (4, 5)
#: Dimensions read between two looks at the bounds.
STEP = 16
TILE_ROWS = 32_768
TILE_ANCHORS = 4_096
#: Components beyond this would give scores that don't fit in 64 bits.
LARGEST = float(2**17)
_NO_BAR = -(2**62)

POSITIVES = "anchor_id long, positive_id long, positive_score long"
NEGATIVES = POSITIVES + ", negative_id long, negative_score long"


def _bar(scores: np.ndarray, k: int) -> float:
    """The k-th highest of the scores; below all of them if there are fewer."""
    return np.partition(scores, -k)[-k] if len(scores) >= k else _NO_BAR


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, smaller ids first among equals."""
    return np.lexsort((ids, -scores))[:k]


def _settle(anchor: np.ndarray, columns: np.ndarray, rows: np.ndarray, possible: Callable) -> tuple[np.ndarray, np.ndarray]:
    """The candidates among ``rows`` that ``possible`` leaves, with exact scores.
    ``possible`` gets the least and the greatest score that each can still have."""
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = anchor[order] * np.stack([columns.min(1), columns.max(1)])[:, order]
    least, most = ends.min(0), ends.max(0)
    scores = np.zeros(len(rows), columns.dtype)
    for at in range(0, len(order), STEP):
        read = order[at : at + STEP]
        scores = scores + anchor[read] @ columns[np.ix_(read, rows)]
        left = possible(scores + least[at + STEP :].sum(), scores + most[at + STEP :].sum())
        rows, scores = rows[left], scores[left]
    return rows, scores


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row for each dimension; short vectors end in zeros."""
    lists = vectors.combine_chunks()
    sizes = np.diff(lists.offsets.to_numpy())
    row = np.repeat(np.arange(len(sizes)), sizes)
    out = np.zeros((width, len(sizes)), np.int64)
    out[np.arange(len(row)) - np.repeat(np.cumsum(sizes) - sizes, sizes), row] = lists.flatten().to_numpy()
    return out


def _tile(rows: pa.Table, anchors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Columns of the rows and of the anchors, as doubles where these are exact."""
    width = max(max((len(v) for v in t["vector"]), default=0) for t in (rows, anchors))
    both = [_matrix(t["vector"], width) for t in (rows, anchors)]
    largest = [int(np.abs(m).max(initial=0)) for m in both]
    kind = np.float64 if largest[0] * largest[1] * max(width, 1) * max(LEAST) < 2**53 else np.int64
    return both[0].astype(kind), both[1].astype(kind)


def _find_positives(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and anchors.num_rows:
            columns, wanted = _tile(rows, anchors)
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            for i, (anchor, label) in enumerate(zip(anchors["vec_id"].to_pylist(), anchors["label"].to_pylist())):
                same = np.flatnonzero((labels == label) & (ids != anchor))
                if len(same):
                    at, scores = _settle(wanted[:, i], columns, same, lambda low, high: high >= _bar(low, k))
                    found += [(anchor, int(ids[at[j]]), int(scores[j])) for j in _best(ids[at], scores, k)]
        return _table(found, POSITIVES)

    return find


def _find_negatives(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    least, whole = LEAST

    def possible(bars: list[int]) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
        def left(low: np.ndarray, high: np.ndarray) -> np.ndarray:
            out = np.zeros(len(low), bool)
            for top in bars:
                sure = (whole * low >= least * top) & (high <= top)
                out |= (whole * high >= least * top) & (low <= top) & (high >= _bar(low[sure], k))
            return out

        return left

    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        found = []
        if rows.num_rows and anchors.num_rows:
            columns, wanted = _tile(rows, anchors)
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            for i, anchor in enumerate(anchors.drop_columns(["vector"]).to_pylist()):
                other = np.flatnonzero(labels != anchor["label"])
                bars = sorted({p["positive_score"] for p in anchor["positives"]})
                if not len(other):
                    continue
                at, scores = _settle(wanted[:, i], columns, other, possible(bars))
                for p in anchor["positives"]:
                    top = p["positive_score"]
                    inside = np.flatnonzero((whole * scores >= least * top) & (scores <= top))
                    best = inside[_best(ids[at[inside]], scores[inside], k)]
                    found += [(anchor["vec_id"], p["positive_id"], top, int(ids[at[j]]), int(scores[j])) for j in best]
        return _table(found, NEGATIVES)

    return find


def _table(rows: list[tuple], schema: str) -> pa.Table:
    names = [field.split()[0] for field in schema.split(", ")]
    columns = zip(*rows) if rows else [[] for _ in names]
    return pa.table([pa.array(c, pa.int64()) for c in columns], names)


def _usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, label, vector`` of the rows that take part, one for each id."""
    x = F.col("embedding")
    fine = F.forall(x, lambda c: F.coalesce(F.abs(c) <= LARGEST, F.lit(False)))
    scaled = F.transform(x, lambda c: F.floor(SCALE * c.cast("double")).cast("int"))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & fine)
    once = rows.groupBy("vec_id").agg(F.min(F.struct(F.col("label").cast("long").alias("label"), scaled.alias("vector"))).alias("r"))
    return once.select("vec_id", "r.label", "r.vector")


def _meet(rows: DataFrame, anchors: DataFrame, tiles: int, batches: int, find: Callable, schema: str) -> DataFrame:
    """``find`` on every tile of rows with every batch of anchors."""
    by_id = F.xxhash64("vec_id")
    dealt = rows.withColumn("tile", F.pmod(by_id, F.lit(tiles)).cast("int")).withColumn("batch", F.explode(F.sequence(F.lit(0), F.lit(batches - 1))))
    asked = anchors.withColumn("batch", F.pmod(by_id, F.lit(batches)).cast("int")).withColumn("tile", F.explode(F.sequence(F.lit(0), F.lit(tiles - 1))))
    # Anchors are rows too; columns of their own tell the two sides apart.
    asked = asked.select(*[F.col(c).alias(c) for c in asked.columns])
    plain = lambda t: t.drop_columns(["tile", "batch"])
    return (
        dealt.groupBy("tile", "batch").cogroup(asked.groupBy("tile", "batch"))
        .applyInArrow(lambda a, b: find(plain(a), plain(b)), schema)
    )


def _first(rows: DataFrame, k: int, score: str, row_id: str, *keys: str) -> DataFrame:
    """The ``k`` best rows of each key, with their rank."""
    order = Window.partitionBy(*keys).orderBy(F.desc(score), row_id)
    return rows.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def mine(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5) -> DataFrame:
    """The first ``negatives`` hard negatives of each anchor and positive.

    ``vectors`` has ``vec_id``, ``embedding`` and an integer ``label``;
    ``is_anchor`` is a condition on ``vec_id`` and ``label``. Returns
    ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``, ranked from 1 by descending score, equal scores by
    ``vec_id``. An anchor with fewer positives or negatives has fewer rows.

    Rows take no part if their id, label or vector is null or if a component is
    null, not finite or beyond ``LARGEST``. Of rows that repeat an id the one
    with the smallest label, then vector, counts. Vectors shorter than others
    end in zeros. Other columns are ignored.
    """
    rows = _usable(vectors)
    n, asked = rows.agg(F.count("*"), F.count_if(is_anchor)).first()
    tiles = max(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-n // TILE_ROWS))
    batches = max(1, -(-asked // TILE_ANCHORS))
    anchors = rows.filter(is_anchor)
    alike = _first(_meet(rows, anchors, tiles, batches, _find_positives(positives), POSITIVES), positives, "positive_score", "positive_id", "anchor_id")
    known = alike.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    found = _meet(rows, anchors.join(known, "vec_id"), tiles, batches, _find_negatives(negatives), NEGATIVES)
    return _first(found, negatives, "negative_score", "negative_id", "anchor_id", "positive_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
