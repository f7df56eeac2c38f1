"""Find hard negatives: rows of other labels that score close to an anchor's positives.

Vectors are packed into the pages of an R-tree by sort-tile-recursive: Spark cuts them into tiles by
the first two coordinates, and each tile is cut further by the next ones. Every page has a minimum
bounding box, which gives the lowest and highest inner product that its rows can have with an anchor.
A search takes an anchor's pages best first, and skips those outside its score window or strictly
below its k-th best score so far.

Anchors meet the tiles in blocks, so a task holds one tile and one block however many rows there are.
The work grows with anchors times rows, as for any exact search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopflow.llm.common import saved
from shopflow.llm.vectors import matrix, scaled, usable

SCALE = 256
TILE_ROWS = 16384
BLOCK_ANCHORS = 4096
PAGE_ROWS = 64
#: Coordinates after the first two that a tile is cut by.
CUTS = 4
#: Pages that every anchor of a block takes in the first step; each later step takes twice as many.
FIRST_PAGES = 4

FOUND = "anchor_id long, of long, of_score long, id long, score long"


def _tiles(rows: DataFrame) -> DataFrame:
    """Rows with `tile`: slabs by the first coordinate, cut by the second.

    Row ids settle ties, so copies of one vector spread over several tiles.
    """
    count = max(1, -(-rows.count() // TILE_ROWS))
    slabs = round(count ** 0.5)
    first, second = F.col("vector")[0], F.get("vector", F.lit(1))
    cuts = rows.select(first.alias("x")).approxQuantile("x", [i / slabs for i in range(1, slabs)], 0.1 / slabs) \
        if slabs > 1 else []
    slab = F.size(F.filter(F.array(*map(F.lit, cuts)).cast("array<double>"), lambda c: c <= first))
    return (rows.withColumns({"_slab": slab, "_second": second})
            .repartitionByRange(count, "_slab", "_second", "id").drop("_slab", "_second")
            .withColumn("tile", F.spark_partition_id()))


def _pages(vectors: np.ndarray) -> list[np.ndarray]:
    """Rows of each page: the tile cut by one coordinate after another."""
    parts = [np.arange(len(vectors))]
    for axis in range(2, min(2 + CUTS, vectors.shape[1])):
        wanted = -(-max(map(len, parts)) // PAGE_ROWS)
        slabs = max(1, round(wanted ** (1 / (2 + CUTS - axis))))
        parts = [piece for p in parts
                 for piece in np.array_split(p[np.argsort(vectors[p, axis], kind="stable")], slabs) if len(piece)]
    return [p[at:at + PAGE_ROWS] for p in parts for at in range(0, len(p), PAGE_ROWS)]


def _best(of: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Places of each search's k best hits: greater scores first, then smaller ids."""
    order = np.lexsort((ids, -scores, of))
    sorted_of = of[order]
    starts = np.flatnonzero(np.r_[True, sorted_of[1:] != sorted_of[:-1]])
    rank = np.arange(len(order)) - np.repeat(starts, np.diff(np.r_[starts, len(order)]))
    return order[rank < k]


def search(vectors: np.ndarray, ids: np.ndarray, labels: np.ndarray, anchors: np.ndarray,
           anchor_ids: np.ndarray, anchor_labels: np.ndarray, low: np.ndarray, high: np.ndarray,
           same_label: bool, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(anchor number, row number, score) of each anchor's k best rows with scores from low to high."""
    pages = _pages(vectors)
    floor = np.array([vectors[p].min(axis=0) for p in pages])
    ceiling = np.array([vectors[p].max(axis=0) for p in pages])
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    most = up @ ceiling.T + down @ floor.T
    least = up @ floor.T + down @ ceiling.T
    most[(least > high[:, None]) | (most < low[:, None])] = -np.inf
    queue = np.argsort(-most, axis=1, kind="stable")
    most = np.take_along_axis(most, queue, axis=1)
    worst = low.astype(float)
    of, row = np.empty(0, np.int64), np.empty(0, np.int64)
    score = np.empty(0)
    at, width = 0, FIRST_PAGES
    while at < len(pages):
        part = most[:, at:at + width]
        who, which = np.nonzero((part >= worst[:, None]) & (part > -np.inf))
        if not len(who):
            break
        page = queue[who, which + at]
        order = np.argsort(page, kind="stable")
        for group in np.split(order, np.flatnonzero(np.diff(page[order])) + 1):
            rows, mine = pages[page[group[0]]], who[group]
            scores = anchors[mine] @ vectors[rows].T
            fits = (scores >= worst[mine, None]) & (scores <= high[mine, None])
            fits &= (labels[rows] == anchor_labels[mine, None]) == same_label
            fits &= ids[rows] != anchor_ids[mine, None]
            i, j = np.nonzero(fits)
            of, row, score = np.r_[of, mine[i]], np.r_[row, rows[j]], np.r_[score, scores[i, j]]
        if len(of):
            keep = _best(of, ids[row], score, k)
            of, row, score = of[keep], row[keep], score[keep]
            last = np.flatnonzero(np.r_[of[1:] != of[:-1], True])
            full = last[np.bincount(of, minlength=len(anchors))[of[last]] == k]
            worst[of[full]] = np.maximum(worst[of[full]], score[full])
        at, width = at + width, 2 * width
    return of, row, score


def _nearest(tiles: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """Each anchor's k best rows within its windows, from every tile.

    `anchors` has id, label, vector and `windows`, an array of (of, of_score, low, high).
    """
    n_tiles = 1 + (tiles.agg(F.max("tile")).first()[0] or 0)
    n_blocks = max(1, -(-anchors.count() // BLOCK_ANCHORS))
    rows = tiles.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    asked = anchors.withColumns({
        "block": F.pmod(F.xxhash64("id"), F.lit(n_blocks)).cast("int"),
        "tile": F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1)))})

    def meet(rows: pa.Table, asked: pa.Table) -> pa.Table:
        found = [np.empty(0, np.int64)] * 5
        if len(rows) and len(asked):
            windows = asked.column("windows").combine_chunks()
            who = windows.value_parent_indices().to_numpy(zero_copy_only=False)
            window = windows.flatten()
            of, of_score, low, high = (window.field(f).to_numpy(zero_copy_only=False) for f in
                                       ("of", "of_score", "low", "high"))
            ids, labels = rows.column("id").to_numpy(), rows.column("label").to_numpy()
            anchor_ids = asked.column("id").to_numpy()[who]
            i, j, score = search(matrix(rows.column("vector")), ids, labels, matrix(asked.column("vector"))[who],
                                 anchor_ids, asked.column("label").to_numpy()[who], low, high, same_label, k)
            found = [anchor_ids[i], of[i], of_score[i], ids[j], score]
        return pa.table({name: pa.array(np.asarray(v, np.int64)) for name, v in zip(
            ("anchor_id", "of", "of_score", "id", "score"), found)})

    # Both sides come from one table; columns that are named anew can be told apart from the rows'.
    asked = asked.select(*(F.col(c).alias(c) for c in asked.columns))
    met = rows.groupBy("tile", "block").cogroup(asked.groupBy("tile", "block")).applyInArrow(meet, FOUND)
    best = Window.partitionBy("anchor_id", "of").orderBy(F.desc("score"), "id")
    return met.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def mine(rows: DataFrame, is_anchor: Column, vector: str = "embedding", positives: int = 5, negatives: int = 3,
         low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for each anchor.

    `rows` has vec_id, label and the vector; `is_anchor` is a condition on them. Entries become whole
    numbers floor(256 * entry) and a score is their inner product with the anchor, exact below 2**53.
    An anchor's positives are its best other rows of the same label, and a positive's negatives the
    best rows of other labels that score from `low_percent` to `high_percent` of it; ties go to the
    smaller vec_id. Rows without a vec_id, a label or a whole vector take no part. Of rows that share
    a vec_id, the one with the smallest label and vector does. An empty table gives an empty result.
    """
    named = rows.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"),
                        F.col(vector).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    whole = usable(named.where("id is not null and label is not null"), "vector")
    once = whole.groupBy("id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("r")).select(
        "id", "r.label", scaled(F.col("r.vector"), SCALE).alias("vector"), "r.is_anchor")
    tiles = saved(_tiles(saved(once)))
    anchors, rows = tiles.where("is_anchor").select("id", "label", "vector"), tiles.drop("is_anchor")

    everything = F.array(F.struct(F.lit(0).cast("long").alias("of"), F.lit(0).cast("long").alias("of_score"),
                                  F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    best = _nearest(rows, anchors.withColumn("windows", everything), True, positives)
    score = F.col("score")
    windows = saved(best.groupBy("anchor_id").agg(F.collect_list(F.struct(
        F.col("id").alias("of"), score.alias("of_score"),
        F.ceil(score * low_percent / 100).cast("double").alias("low"),
        F.floor(score * high_percent / 100).cast("double").alias("high"))).alias("windows")))
    near = _nearest(rows, anchors.join(windows, anchors.id == windows.anchor_id).drop("anchor_id"), False, negatives)
    return near.select("anchor_id", F.col("of").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
                       F.col("of_score").alias("positive_score"), F.col("score").alias("negative_score"))
