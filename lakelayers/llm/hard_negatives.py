"""Hard negatives for contrastive training, found exactly with bounds along a spanning tree of anchors.

Scores are inner products of quantised vectors, so they are whole numbers and ties
are real. Anchors are searched in groups of bounded size, each against all rows.
Within a group a spanning tree links close anchors: a row's score at an anchor is
its score at the parent anchor plus or minus edge length times the row's norm. Only
rows whose bounds meet a score window that is still open are scored again.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelayers.llm.stored import store

#: Limits of a long, where scores beyond it are held.
_LEAST, _MOST = -(2**63) + 1, 2**63 - 1
_FOUND = "anchor long, win int, score long, id long"


def spanning_tree(points: np.ndarray) -> list[tuple[int, int, float]]:
    """(point, parent, edge length) of a minimum spanning tree, parents first; the first point's parent is -1."""
    tree, parent = [], np.full(len(points), -1)
    length, open_ = np.full(len(points), np.inf), np.ones(len(points), bool)
    for _ in range(len(points)):
        at = int(np.argmin(np.where(open_, length, np.inf))) if tree else 0
        tree.append((at, int(parent[at]), float(length[at])))
        open_[at] = False
        reach = np.linalg.norm(points - points[at], axis=1)
        closer = open_ & (reach < length)
        length[closer], parent[closer] = reach[closer], at
    return tree


def inner_products(rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors, held at the limits of a long."""
    if rows.shape[1] * np.abs(rows).max(initial=0) * np.abs(anchor).max(initial=0) < 2**53:
        return (rows @ anchor).astype(np.int64)
    whole = np.vectorize(int, otypes=[object])
    return np.array([min(max(s, _LEAST), _MOST) for s in whole(rows) @ whole(anchor)], np.int64)


class Group:
    """Anchors to search for together, and the best rows found so far in each anchor's score windows."""

    def __init__(self, anchors: list[tuple], same_label: bool, most: int, tree_size: int = 1024) -> None:
        """`anchors` holds (id, label, vector, [(low, high), ...]) tuples."""
        self.anchors, self.same_label, self.most = anchors, same_label, most
        width = max(len(a[2]) for a in anchors)
        self.points = np.array([[*a[2], *[0.0] * (width - len(a[2]))] for a in anchors]).reshape(len(anchors), width)
        self.trees = [
            [(at + i, up + i if up >= 0 else -1, length) for at, up, length in spanning_tree(self.points[i : i + tree_size])]
            for i in range(0, len(anchors), tree_size)
        ]

    def search(self, blocks: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> dict[tuple[int, int], tuple[np.ndarray, np.ndarray]]:
        """The first rows in every (anchor, window) over blocks of (ids, labels, vectors): scores and ids."""
        none = np.empty(0, np.int64)
        best = {(a, w): (none, none) for a in range(len(self.anchors)) for w in range(len(self.anchors[a][3]))}
        for ids, labels, vectors in blocks:
            width = max(vectors.shape[1], self.points.shape[1])
            rows, points = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (vectors, self.points))
            norms = np.linalg.norm(rows, axis=1)
            for tree in self.trees:
                self._walk(tree, points, ids, labels, rows, norms, best)
        return best

    def _walk(self, tree, points, ids, labels, rows, norms, best) -> None:
        waiting = Counter(up for _, up, _ in tree)
        bounds: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        for at, up, length in tree:
            name, label, _, windows = self.anchors[at]
            if up < 0:
                exact = inner_products(rows, points[at])
                low, high = exact.astype(float), exact.astype(float)
            else:
                # The small share added covers rounding.
                reach = (length + 1e-9 * np.linalg.norm(points[at])) * norms + 1
                low, high = bounds[up][0] - reach, bounds[up][1] + reach
                waiting[up] -= 1
                if not waiting[up]:
                    del bounds[up]
            allowed = ((labels == label) == self.same_label) & (ids != name)
            floors = [self._floor(best[at, w], window) for w, window in enumerate(windows)]
            if up >= 0:
                near = np.flatnonzero(allowed & (high >= min(floors, default=np.inf)) & (low <= max((h for _, h in windows), default=-np.inf)))
                exact = inner_products(rows[near], points[at])
                low[near] = high[near] = exact
            else:
                near = np.flatnonzero(allowed)
                exact = exact[near]
            if waiting[at]:
                bounds[at] = low, high
            for w, (_, top) in enumerate(windows):
                inside = (exact >= floors[w]) & (exact <= top)
                if inside.any():
                    scores, names = (np.concatenate(x) for x in zip(best[at, w], (exact[inside], ids[near[inside]])))
                    first = np.lexsort((names, -scores))[: self.most]
                    best[at, w] = scores[first], names[first]

    def _floor(self, found: tuple[np.ndarray, np.ndarray], window: tuple[int, int]) -> int:
        """The lowest score that can still enter a window."""
        return int(found[0][-1]) if len(found[0]) == self.most else window[0]


def _searcher(group: Group) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for part in (batch.slice(i, 4096) for i in range(0, batch.num_rows, 4096)):
                vectors = part.column("vector")
                sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
                rows = np.zeros((len(sizes), sizes.max()))
                rows[np.arange(sizes.max()) < sizes[:, None]] = vectors.flatten().to_numpy(zero_copy_only=False)
                yield part.column("id").to_numpy(), part.column("label").to_numpy(zero_copy_only=False), rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = [(group.anchors[a][0], w, s, i) for (a, w), pair in group.search(blocks(batches)).items() for s, i in zip(*pair)]
        yield pa.RecordBatch.from_arrays(
            [pa.array([f[c] for f in found], t) for c, t in enumerate((pa.int64(), pa.int32(), pa.int64(), pa.int64()))], ["anchor", "win", "score", "id"]
        )

    return run


def _first_rows(rows: DataFrame, group: Group) -> DataFrame:
    """The first rows of every (anchor, win), with their rank: the best of each partition, ranked together."""
    order = Window.partitionBy("anchor", "win").orderBy(F.desc("score"), "id")
    return rows.mapInArrow(_searcher(group), _FOUND).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= group.most)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
    scale: int = 256, positives: int = 5, negatives: int = 5, least_percent: int = 80, group_size: int = 8192,
) -> DataFrame:
    """For each anchor and each of its positives, the best rows of other labels that score nearly as high.

    Vector components are multiplied by `scale` and rounded down. An anchor's
    positives are its first `positives` other rows of its label, by score and then
    by smaller id. Negatives score at most as high as the positive and at least
    `least_percent` of that; a positive below zero has none.

    Returns anchor_id, positive_id, rank (from 1), negative_id, positive_score and
    negative_score; extra columns of `rows` are ignored. Rows with a null id, label
    or vector, or with a null or non-finite component, take no part. Shorter vectors
    count as padded with zeros. Repeated ids are separate rows, but none is a
    positive of an anchor with its id, and of repeated anchors the smallest by label
    and vector is searched for. Scores beyond a long are held at its limits.

    Each group of about `group_size` anchors is one pass over the rows; only its
    anchors and their positives reach the driver.
    """
    spark = rows.sparkSession
    finite = F.forall(vector_col, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("double"))
    used = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
    used = store(used.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("string").alias("label"), whole.alias("vector"), is_anchor.alias("anchor")), "vectors")
    anchors = store(used.where("anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("of")), "anchors")
    groups = -(-anchors.count() // group_size)
    schema = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    out = spark.createDataFrame([], schema)
    for i in range(groups):
        members = anchors.where(F.pmod(F.xxhash64("id"), F.lit(groups)) == i).orderBy("of.label", "id").collect()
        if not members:
            continue
        near = store(_first_rows(used, Group([(m.id, m.of.label, m.of.vector, [(_LEAST, _MOST)]) for m in members], True, positives)), "positives")
        windows: dict[int, list[tuple[int, int]]] = {}
        for p in near.orderBy("anchor", "rank").collect():
            windows.setdefault(p.anchor, []).append((-(-least_percent * p.score // 100), p.score))
        hard = _first_rows(used, Group([(m.id, m.of.label, m.of.vector, windows.get(m.id, [])) for m in members], False, negatives))
        positive = near.select("anchor", (F.col("rank") - 1).alias("win"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
        hard = hard.join(positive, ["anchor", "win"]).select(
            F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
        )
        out = out.unionByName(store(hard, "hard-negatives"))
    return out
