"""Gradient-boosted trees over all examples of a table.

Examples that are equal are counted instead of repeated. At each level of a tree, Spark
adds up the histograms of gradients over all parts of the examples, and the best splits
follow from the sums.
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import partial
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEPTH, TREES, RATE, BINS, SMOOTHING = 3, 60, 0.2, 32, 1.0
QUANTILES = np.linspace(0, 1, BINS + 1)[1:-1]
#: Gradients are whole multiples of its inverse, so their sums do not depend on the order.
STEPS = 1 << 20
#: Different examples in a part.
PART = 100_000


@dataclass
class BoostedTrees:
    """Complete binary trees: at each inner node a feature and the bin it must exceed to go right."""
    cuts: np.ndarray
    features: list[np.ndarray] = field(default_factory=list)
    bins: list[np.ndarray] = field(default_factory=list)
    leaves: list[np.ndarray] = field(default_factory=list)

    def _binned(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(c, v, "left") for c, v in zip(self.cuts, x.T)], axis=1)

    def probability(self, x: np.ndarray) -> np.ndarray:
        return self._chance(self._binned(x))

    def _chance(self, binned: np.ndarray) -> np.ndarray:
        score = np.zeros(len(binned))
        for feature, cut, leaf in zip(self.features, self.bins, self.leaves):
            score += leaf[self._leaf(binned, feature, cut)]
        return 1 / (1 + np.exp(-score))

    @staticmethod
    def _leaf(binned: np.ndarray, feature: np.ndarray, cut: np.ndarray, depth: int = DEPTH) -> np.ndarray:
        """The place of each example among the nodes at ``depth``."""
        node = np.zeros(len(binned), int)
        for _ in range(depth):
            node = 2 * node + 1 + (binned[np.arange(len(binned)), feature[node]] > cut[node])
        return node - (2 ** depth - 1)


Part = tuple[np.ndarray, np.ndarray, np.ndarray]


def fit_trees(x: np.ndarray, y: np.ndarray) -> BoostedTrees:
    """Trees for examples at hand."""
    model = BoostedTrees(np.quantile(x, QUANTILES, axis=0).T)
    part = model._binned(x), y, np.ones(len(x))
    return _grown(model, lambda histograms: histograms(part))


def fit_counted_trees(examples: DataFrame) -> BoostedTrees:
    """Trees for all rows of a stored table: features ``x``, label ``y`` and how often both occur, ``n``."""
    count, width = examples.agg(F.count("*"), F.max(F.size("x"))).first()
    shares = F.array(*map(F.lit, QUANTILES.tolist()))
    cuts = examples.agg(*[F.percentile(F.col("x")[i], shares, F.col("n")) for i in range(width)]).first()
    model = BoostedTrees(np.array(cuts, float))

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(-1, width)
            part = model._binned(x).astype(np.uint8), batch.column("y").to_numpy(), batch.column("n").to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(part)], pa.binary())], ["part"])

    parts = (examples.repartition(-(-count // PART)).mapInArrow(binned, "part binary")
             .rdd.map(lambda row: pickle.loads(row.part)).persist())
    try:
        return _grown(model, lambda histograms: parts.map(histograms).treeReduce(add))
    finally:
        parts.unpersist()


def _histograms(part: Part, model: BoostedTrees, feature: np.ndarray, cut: np.ndarray, level: int) -> np.ndarray:
    """Sums of gradients and of their weights by feature, node of the level and bin."""
    binned, y, n = part
    p, node = model._chance(binned), model._leaf(binned, feature, cut, level)
    sums, size = [np.rint(v * STEPS) * n for v in (y - p, p * (1 - p))], 2 ** level * BINS
    return np.array([[np.bincount(node * BINS + column, v, size).reshape(-1, BINS) for column in binned.T] for v in sums])


def _grown(model: BoostedTrees, total: Callable[[Callable[[Part], np.ndarray]], np.ndarray]) -> BoostedTrees:
    """Logistic loss, second-order leaf values, splits by histogram gain. ``total`` adds
    up a function of each part of the examples."""
    for _ in range(TREES):
        feature, cut = np.zeros(2 ** DEPTH - 1, int), np.full(2 ** DEPTH - 1, BINS)
        for level in range(DEPTH):
            first, nodes = 2 ** level - 1, np.arange(2 ** level)
            sums = total(partial(_histograms, model=model, feature=feature, cut=cut, level=level))
            g, h = sums.cumsum(axis=3) / STEPS
            sum_g, sum_h = g[..., -1:], h[..., -1:]
            gain = (g ** 2 / (h + SMOOTHING) + (sum_g - g) ** 2 / (sum_h - h + SMOOTHING)
                    - sum_g ** 2 / (sum_h + SMOOTHING)).transpose(1, 0, 2).reshape(len(nodes), -1)
            top = gain.argmax(axis=1)
            better = gain[nodes, top] > 1e-6
            feature[first + nodes[better]], cut[first + nodes[better]] = top[better] // BINS, top[better] % BINS
        chosen = feature[first:], nodes, np.minimum(cut[first:], BINS - 1)
        g, h = (np.stack([v[chosen], v[chosen[0], nodes, -1] - v[chosen]], axis=1).ravel() for v in (g, h))
        model.features.append(feature)
        model.bins.append(cut)
        model.leaves.append(RATE * g / (h + SMOOTHING))
    return model
