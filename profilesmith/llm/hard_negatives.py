"""Hard negatives: rows of another label that score almost as high as an anchor's own matches."""

from __future__ import annotations

from collections.abc import Callable
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from profilesmith.llm.common import stored
from profilesmith.llm.vectors import matrix

# Rows and anchors that meet in one task, and the fewest parts that the rows are dealt over.
ROWS, ANCHORS, PARTS = 32_768, 4_096, 12
# Dimensions read between two looks at the candidates.
STEP = 8


def vertical_scan(
    columns: np.ndarray, anchor: np.ndarray, rows: np.ndarray, limits: Callable[[np.ndarray, np.ndarray], tuple[float, float]]
) -> tuple[np.ndarray, np.ndarray]:
    """The ``rows`` whose inner product with ``anchor`` may lie within ``limits``, and these products.

    ``columns`` holds one dimension after the other. Those where the anchor is
    largest are read first. What the others can still add lies between the sums
    of their smallest and largest contributions; ``limits`` sees the resulting
    bounds of all candidates, and those that cannot reach its range are dropped.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = anchor[:, None] * np.column_stack([columns.min(1), columns.max(1)])
    rest = np.sort(ends, 1)[order]
    left = np.concatenate([rest[::-1].cumsum(0)[::-1], np.zeros((1, 2), rest.dtype)])
    score = np.zeros(len(rows), columns.dtype)
    for at in range(0, len(order), STEP):
        dims = order[at : at + STEP]
        score = score + anchor[dims] @ (columns[dims] if len(rows) == columns.shape[1] else columns[dims[:, None], rows])
        least, most = left[min(at + STEP, len(order))]
        low, high = limits(score + least, score + most)
        near = (score + most >= low) & (score + least <= high)
        if not near.all():
            rows, score = rows[near], score[near]
        if not len(rows):
            break
    return rows, score


def best(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """The places of the ``k`` highest scores, ties by smaller id."""
    if len(scores) > k:
        near = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
        return near[np.lexsort((ids[near], -scores[near]))][:k]
    return np.lexsort((ids, -scores))


def columnar(vectors: pa.ChunkedArray, anchors: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The dimensions of ``vectors`` one after the other, and the anchors, in numbers that keep scores exact."""
    x, a = matrix(vectors.combine_chunks()), matrix(anchors.combine_chunks())
    largest = float(np.abs(x).max(initial=1)) * float(np.abs(a).max(initial=1)) * max(1, x.shape[1])
    if largest >= 2.0**63:
        raise OverflowError("scores of these vectors pass 64 bits")
    kind = np.float64 if largest < 2.0**53 else np.int64
    return np.ascontiguousarray(x.T, kind), a.astype(kind)


def search(rows: DataFrame, anchors: DataFrame, find: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """``find(rows, anchors)`` for all blocks of rows and anchors, each two in a task of their own."""
    parts = max(PARTS, ceil(rows.count() / ROWS))
    groups = max(1, ceil(anchors.count() / ANCHORS))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id", F.lit(7)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = rows.withColumn("_part", dealt(parts)).withColumn("_group", every(groups))
    apart = anchors.toDF(*anchors.columns)  # columns of their own, also where anchors are some of the rows
    right = apart.withColumn("_group", dealt(groups)).withColumn("_part", every(parts))

    def meet(own: pa.Table, asking: pa.Table) -> pa.Table:
        return find(own, asking) if own.num_rows and asking.num_rows else pa.table(empty)

    empty = {f.split()[0]: pa.array([], pa.int64()) for f in schema.split(", ")}
    return left.groupBy("_part", "_group").cogroup(right.groupBy("_part", "_group")).applyInArrow(meet, schema)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80
) -> DataFrame:
    """For each anchor and each of its best matches, the rows of other labels just below that match.

    ``vectors`` has ``vec_id, label, vector`` with whole-number components, and
    ``is_anchor`` picks the anchors by these columns. A row's score is its inner
    product with the anchor; ties go to the smaller id. An anchor's positives are
    the ``positives`` best other rows of its label. Each positive's negatives are
    the ``negatives`` best rows of other labels that score at most as high as it
    and at least ``least_percent`` of that.

    Columns: ``anchor_id, positive_id, rank, negative_id, positive_score,
    negative_score``. Rows with a NULL in any of the three columns take no part;
    of rows that repeat an id, the one with the smallest label and vector counts.
    Vectors must have one length; scores beyond 64 bits raise an error.
    """
    complete = vectors.where("vec_id is not null and label is not null and vector is not null")
    one = complete.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("_row"))
    rows = stored(one.select(F.col("vec_id").cast("long"), F.col("_row.label").cast("long").alias("label"),
                             F.col("_row.vector").cast("array<long>").alias("vector")))
    anchors = rows.where(is_anchor)

    def closest(own: pa.Table, asking: pa.Table) -> pa.Table:
        columns, wanted = columnar(own["vector"], asking["vector"])
        ids, labels, found = own["vec_id"].to_numpy(), own["label"].to_numpy(), []
        of_label = {label: np.flatnonzero(labels == label) for label in np.unique(labels)}
        kth = lambda low, high: (np.partition(low, len(low) - positives)[len(low) - positives] if len(low) > positives else -np.inf, np.inf)
        for anchor_id, label, anchor in zip(asking["vec_id"].to_pylist(), asking["label"].to_pylist(), wanted):
            same = of_label.get(label, np.empty(0, np.int64))
            near, scores = vertical_scan(columns, anchor, same[ids[same] != anchor_id], kth)
            found += [(anchor_id, int(ids[near[i]]), int(scores[i])) for i in best(ids[near], scores, positives)]
        return pa.table(dict(zip(("anchor_id", "positive_id", "positive_score"), columns_of(found, 3))))

    order = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    matches = stored(
        search(rows, anchors, closest, "anchor_id long, positive_id long, positive_score long")
        .withColumn("_place", F.row_number().over(order)).where(F.col("_place") <= positives).drop("_place")
    )

    def just_below(own: pa.Table, asking: pa.Table) -> pa.Table:
        columns, wanted = columnar(own["vector"], asking["vector"])
        ids, labels, found = own["vec_id"].to_numpy(), own["label"].to_numpy(), []
        others = {label: np.flatnonzero(labels != label) for label in set(asking["label"].to_pylist())}
        for anchor_id, label, tops, anchor in zip(
            asking["vec_id"].to_pylist(), asking["label"].to_pylist(), asking["tops"].to_pylist(), wanted
        ):
            windows = [(-(-top * least_percent // 100), top) for top in tops]
            span = min(low for low, _ in windows), max(tops)
            near, scores = vertical_scan(columns, anchor, others[label], lambda low, high: span)
            for low, top in windows:
                inside = np.flatnonzero((scores >= low) & (scores <= top))
                chosen = inside[best(ids[near[inside]], scores[inside], negatives)]
                found += [(anchor_id, top, int(ids[near[i]]), int(scores[i])) for i in chosen]
        return pa.table(dict(zip(("anchor_id", "positive_score", "negative_id", "negative_score"), columns_of(found, 4))))

    # A match with a negative score has no row between it and a share of itself.
    tops = matches.where("positive_score >= 0").groupBy("anchor_id").agg(F.collect_set("positive_score").alias("tops"))
    asking = anchors.join(tops, F.col("vec_id") == F.col("anchor_id")).drop("anchor_id")
    order = Window.partitionBy("anchor_id", "positive_score").orderBy(F.desc("negative_score"), "negative_id")
    below = (
        search(rows, asking, just_below, "anchor_id long, positive_score long, negative_id long, negative_score long")
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives)
    )
    return matches.join(below, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )


def columns_of(found: list[tuple[int, ...]], width: int) -> list[pa.Array]:
    """Rows of whole numbers as ``width`` Arrow columns."""
    return [pa.array(c, pa.int64()) for c in (zip(*found) if found else [()] * width)]
