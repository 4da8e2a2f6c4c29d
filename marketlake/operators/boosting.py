"""Gradient-boosted regression trees fitted from sums over cells.

Features are binned. Rows that fall into the same bins form a cell, and a tree
cannot tell them apart: for least squares it only needs their number and sums.
Spark adds these up for all series, folds and samples at once, so a fit works on
cells, whose number depends on the bins and not on the length of the history.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NODE_COLUMNS = ["tree", "node", "feature", "threshold", "left", "right", "value", "gain"]
BINS = 16
# Rows are dealt to slices at random: two are held out to stop in time, trees sample among the others.
SLICES, HELD_OUT, PATIENCE = 20, 2, 10


@dataclass
class Ensemble:
    """Trees that correct a linear start: ``init`` plus ``slopes`` times the features."""
    init: float
    nodes: list[tuple] = field(default_factory=list)   # rows of NODE_COLUMNS
    slopes: np.ndarray | None = None

    def predict(self, X: np.ndarray) -> np.ndarray:
        out = np.full(len(X), self.init) if self.slopes is None else self.init + X @ self.slopes
        trees = pd.DataFrame(self.nodes, columns=NODE_COLUMNS).sort_values(["tree", "node"])
        for _, tree in trees.groupby("tree"):
            out += tree["value"].to_numpy()[_leaves(tree, lambda rows, feature, at: X[rows, feature] <= at, len(X))]
        return out


def _leaves(tree: pd.DataFrame, goes_left, count: int) -> np.ndarray:
    """The leaf that each of ``count`` rows ends in; ``goes_left`` decides at a node's feature and threshold."""
    feature, threshold, left, right = (tree[c].to_numpy() for c in ("feature", "threshold", "left", "right"))
    at = np.zeros(count, dtype=int)
    while len(rows := np.flatnonzero(feature[at] >= 0)):
        here = at[rows]
        at[rows] = np.where(goes_left(rows, feature[here], threshold[here]), left[here], right[here])
    return at


def _bin(edges: Column, value: Column) -> Column:
    return F.size(F.filter(edges, lambda edge: edge < value))


def sum_cells(rows: DataFrame, features: list[str], target: str, keys: list[str], order: str) -> DataFrame:
    """Cells of ``rows``: bins of all features, number of rows, and sums of the values and their products.

    Returns one row per ``keys``, slice and cell; the first key names the
    series that bins belong to. Values are taken relative to the series' mean
    target (``_offset``), which keeps their squares small. ``_edges`` holds the
    upper end of every bin per feature. The sums start before the shuffle.
    """
    series, values = keys[0], [*features, target]
    shares = [i / BINS for i in range(1, BINS + 1)]
    bins = rows.groupBy(series).agg(F.avg(target).alias("_offset"), F.array(
        *(F.percentile_approx(name, shares, 10_000) for name in features)).alias("_edges"))
    shifted = rows.join(bins, series).select(
        *keys, "_offset", "_edges", F.pmod(F.xxhash64(series, order), F.lit(SLICES)).cast("int").alias("_slice"),
        *((F.col(name) - F.col("_offset")).cast("double").alias(f"_x{i}") for i, name in enumerate(values)),
        *(_bin(F.col("_edges")[i], F.col(name)).alias(f"_bin{i}") for i, name in enumerate(features)))
    sums = [F.sum(f"_x{i}").alias(f"_sum{i}") for i in range(len(values))]
    products = [F.sum(F.col(f"_x{i}") * F.col(f"_x{j}")).alias(f"_product{i}_{j}")
                for i in range(len(values)) for j in range(i, len(values))]
    cells = shifted.groupBy(*keys, "_slice", *(f"_bin{i}" for i in range(len(features)))).agg(
        F.count("*").alias("_n"), *sums, *products)
    return cells.join(bins, series)


class Cells:
    """Cells of one series as arrays; thresholds of a model also need ``_edges``."""

    def __init__(self, frame: pd.DataFrame):
        self.sums = frame.filter(regex=r"^_sum\d+$").to_numpy(dtype="float64")
        width = self.sums.shape[1]
        self.products = np.zeros((len(frame), width, width))
        for i, j in zip(*np.triu_indices(width)):
            self.products[:, i, j] = self.products[:, j, i] = frame[f"_product{i}_{j}"]
        self.bins = frame[[f"_bin{i}" for i in range(width - 1)]].to_numpy()
        self.n, self.slices = frame["_n"].to_numpy(dtype="float64"), frame["_slice"].to_numpy()
        self.edges = np.array([list(edge) for edge in frame["_edges"].iloc[0]]) if "_edges" in frame else None
        self.offset = float(frame["_offset"].iloc[0])

    def scaler(self, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Mean and population deviation of all values in the cells ``rows``."""
        n = self.n[rows].sum()
        mean = self.sums[rows].sum(axis=0) / n
        variance = np.diagonal(self.products[rows].sum(axis=0)) / n - mean ** 2
        return mean, np.where(variance > 1e-18 * (1 + mean ** 2), np.sqrt(np.maximum(variance, 0)), 1.0)

    def linear_fit(self, rows: np.ndarray) -> tuple[float, np.ndarray]:
        """Least-squares start and slopes."""
        n = self.n[rows].sum()
        mean, scale = self.scaler(rows)
        spread = (self.products[rows].sum(axis=0) / n - np.outer(mean, mean)) / np.outer(scale, scale)
        slopes = np.linalg.lstsq(spread[:-1, :-1], spread[:-1, -1], rcond=1e-9)[0] * scale[-1] / scale[:-1]
        return float(mean[-1] - slopes @ mean[:-1]), slopes

    def left_over(self, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per cell the sum, and sum of squares, of what the slopes leave of the target."""
        weights = np.append(-slopes, 1.0)
        return self.sums @ weights, np.einsum("i,nij,j->n", weights, self.products, weights)


def _grow(bins: np.ndarray, n: np.ndarray, rest: np.ndarray, max_depth: int, rate: float) -> pd.DataFrame:
    """One tree over cells with ``n`` rows that together miss ``rest``; thresholds are bins."""
    nodes, waiting = [], [(np.flatnonzero(n), 0)]
    while len(nodes) < len(waiting):
        rows, depth = waiting[len(nodes)]
        count, total = n[rows].sum(), rest[rows].sum()
        node, best = [-1, -1, -1, -1, rate * total / max(count, 1), 0.0], 1e-12
        if depth < max_depth and count >= 2:
            for feature in range(bins.shape[1]):
                left_n, left = (np.cumsum(np.bincount(bins[rows, feature], weights=w[rows], minlength=BINS))[:-1]
                                for w in (n, rest))
                right_n = count - left_n
                gain = left ** 2 / np.maximum(left_n, 1) + (total - left) ** 2 / np.maximum(right_n, 1) - total ** 2 / count
                gain[(left_n < 1) | (right_n < 1)] = 0
                if gain.max() > best:
                    best = gain.max()
                    node[:4], node[5] = [feature, int(gain.argmax()), len(waiting), len(waiting) + 1], best
        if node[0] >= 0:
            goes_left = bins[rows, node[0]] <= node[1]
            waiting += [(rows[goes_left], depth + 1), (rows[~goes_left], depth + 1)]
        nodes.append(node)
    return pd.DataFrame(nodes, columns=NODE_COLUMNS[2:])


def fit_cells(cells: Cells, trained: np.ndarray, n_trees: int, learning_rate: float, max_depth: int, subsample: float,
              seed: int) -> tuple[float, np.ndarray, list[pd.DataFrame], np.ndarray]:
    """Fit trees to the cells where ``trained``: start, slopes, trees and every cell's correction.

    Trees start from a linear fit, because they cannot leave the range of the
    training values. Each tree sees a share ``subsample`` of the slices. Rounds
    stop once the loss on held-out slices has not fallen for PATIENCE rounds.
    Cells of equal bins get equal corrections, so they are added up per slice
    before the first tree; a tree's work does not grow with slices or segments.
    """
    rng = np.random.default_rng(seed)
    learns = trained & (cells.slices >= HELD_OUT)
    held_out = trained & ~learns
    if not learns.any():
        learns = trained
    init, slopes = cells.linear_fit(np.flatnonzero(learns))
    left, squares = cells.left_over(slopes)
    place = pd.DataFrame(cells.bins).groupby(list(range(cells.bins.shape[1]))).ngroup().to_numpy()
    bins = np.zeros((place.max() + 1, cells.bins.shape[1]), dtype=int)
    bins[place] = cells.bins

    def summed(values: np.ndarray, rows: np.ndarray) -> np.ndarray:
        """Values of the cells ``rows`` by bins and slice."""
        at = place[rows] * SLICES + cells.slices[rows]
        return np.bincount(at, weights=values[rows], minlength=len(bins) * SLICES).reshape(-1, SLICES)

    counts, rests = summed(cells.n, learns), summed(left, learns)
    kept = [summed(values, held_out).sum(axis=1) for values in (cells.n, left, squares)]
    added, trees, best, stale = np.zeros(len(bins)), [], np.inf, 0
    sampled = max(1, round(subsample * (SLICES - HELD_OUT)))
    for _ in range(n_trees):
        seen = HELD_OUT + rng.choice(SLICES - HELD_OUT, sampled, replace=False)
        n = counts[:, seen].sum(axis=1)
        tree = _grow(bins, n, rests[:, seen].sum(axis=1) - (init + added) * n, max_depth, learning_rate)
        trees.append(tree)
        added += tree["value"].to_numpy()[_leaves(tree, lambda rows, f, at: bins[rows, f] <= at, len(bins))]
        if held_out.any():
            loss = squared_error(*kept, init + added).sum()
            best, stale = (loss, 0) if loss < best else (best, stale + 1)
            if stale >= PATIENCE:
                break
    return init, slopes, trees, added[place]


def squared_error(n: np.ndarray, left: np.ndarray, squares: np.ndarray, constant: np.ndarray) -> np.ndarray:
    """Per cell the summed squared error of predicting ``constant`` beside the slopes."""
    return np.maximum(squares - 2 * constant * left + constant ** 2 * n, 0)


def scaled_model(cells: Cells, trained: np.ndarray, params: dict) -> tuple[np.ndarray, np.ndarray, Ensemble]:
    """Fit and return feature means, deviations and an ensemble for standardised features."""
    init, slopes, trees, _ = fit_cells(cells, trained, **params)
    mean, scale = (part[:-1] for part in cells.scaler(np.flatnonzero(trained)))
    init, mean, nodes = init + float(slopes @ mean) + cells.offset, mean + cells.offset, []
    for number, tree in enumerate(trees):
        for node, (feature, at, left, right, value, gain) in enumerate(tree.itertuples(index=False)):
            # Worked out like a row's value, so that rows at the end of a bin stay on its side.
            threshold = (cells.edges[feature, at] - mean[feature]) / scale[feature] if feature >= 0 else 0.0
            nodes.append((number, node, feature, threshold, left, right, value, gain))
    return mean, scale, Ensemble(init, nodes, slopes * scale)
