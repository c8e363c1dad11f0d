"""Isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate."""

import math
from dataclasses import dataclass

import numpy as np


def average_path_length(num_points: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``num_points``."""
    if num_points <= 2:
        return max(num_points - 1, 0)
    return (
        2 * (math.log(num_points - 1) + np.euler_gamma)
        - 2 * (num_points - 1) / num_points
    )


@dataclass(frozen=True)
class IsolationForest:
    """A forest with one array row per tree. Node 1 is the root; node i has children 2i and 2i + 1.

    A leaf above the last level has an infinite split threshold, so traversal continues to the left.
    """

    features: np.ndarray
    cuts: np.ndarray
    # Per node of the last level: its path length divided by the average path length.
    lengths: np.ndarray
    height: int

    @classmethod
    def grow(
        cls, points: np.ndarray, num_trees: int, max_samples: int, seed: int
    ) -> "IsolationForest":
        """Fit each tree on up to ``max_samples`` points. Fewer than two points yield no splits."""
        rng = np.random.default_rng(seed)
        sample_size = min(max_samples, len(points))
        height = math.ceil(math.log2(max(sample_size, 1)))
        shape = (num_trees, 2**height)
        forest = cls(
            np.zeros(shape, np.intp), np.full(shape, np.inf), np.ones(shape), height
        )

        def split_node(tree: int, node: int, samples: np.ndarray) -> None:
            depth = node.bit_length() - 1
            varying_features = np.flatnonzero((samples != samples[:1]).any(axis=0))
            if depth == height or not len(varying_features):
                path_length = (
                    depth + average_path_length(len(samples))
                ) / average_path_length(sample_size)
                forest.lengths[tree, (node << (height - depth)) - 2**height] = (
                    path_length
                )
                return
            feature = varying_features[rng.integers(len(varying_features))]
            values = samples[:, feature]
            threshold = rng.uniform(values.min(), values.max())
            forest.features[tree, node], forest.cuts[tree, node] = feature, threshold
            split_node(tree, 2 * node, samples[values <= threshold])
            split_node(tree, 2 * node + 1, samples[values > threshold])

        if sample_size > 1:
            for tree in range(num_trees):
                split_node(
                    tree, 1, points[rng.choice(len(points), sample_size, replace=False)]
                )
        return forest

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return each point's anomaly score: near 1 for outliers, 0.5 or less for inliers."""
        rows = np.arange(len(points))
        total_length = np.zeros(len(points))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.lengths
        ):
            nodes = np.ones(len(points), np.intp)
            for _ in range(self.height):
                nodes = 2 * nodes + (points[rows, features[nodes]] > thresholds[nodes])
            total_length += path_lengths[nodes - 2**self.height]
        return 2 ** (-total_length / len(self.lengths))
