"""Reduce the links found by a single task to a spanning forest."""

import numpy as np


class UnionFind:
    """Union-find over one task's rows. ``roots`` maps each row to the minimum index in its tree."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        while (roots_differ := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[roots_differ]]
            right = self.roots[right[roots_differ]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while ((compressed := self.roots[self.roots]) != self.roots).any():
                self.roots = compressed
