"""MinHash band keys of sets, and exact links between the sets that collide."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from countyscope.llm.wordhash import mix


@dataclass(frozen=True)
class Banding:
    """``bands`` groups of ``rows`` hash minima each.

    Sets of similarity s share the key of at least one band with probability
    1 - (1 - s**rows)**bands.
    """

    bands: int
    rows: int

    def recall(self, similarity: float) -> float:
        return 1 - (1 - similarity**self.rows) ** self.bands

    def keys(self, values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Band keys of each non-empty set, as an array of sets by bands.

        Every minimum is over one function of the universal family
        x -> a * x + b modulo 2**64 with odd a.
        """
        rng = np.random.default_rng(7)
        factors = rng.integers(0, 2**63, (self.bands, self.rows), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
        terms = rng.integers(0, 2**63, (self.bands, self.rows), dtype=np.uint64)
        values, starts = mix(values), bounds[:-1]
        out = np.empty((len(starts), self.bands), dtype=np.uint64)
        for band in range(self.bands):
            key = np.full(len(starts), band + 1, dtype=np.uint64)
            for a, b in zip(factors[band], terms[band]):
                key = mix(key * np.uint64(0xD6E8FEB86659FD93) + np.minimum.reduceat(values * a + b, starts))
            out[:, band] = key
        return out.view(np.int64)


def set_digest(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit number for each non-empty sorted set; equal for equal sets."""
    parts = mix(values) * np.uint64(0x9FB21C651E98DF25)
    return mix(np.add.reduceat(parts ^ (parts >> np.uint64(32)), bounds[:-1])).view(np.int64)


def similar_pairs(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray] | None, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of sets whose exact Jaccard similarity reaches ``percent``.

    Sets are given as (values, bounds); without ``right``, pairs are within
    ``left``.  Values that occur in one set only can't be shared and are left
    out; the others become columns of 0/1 matrices, a slice at a time, whose
    products count the shared values of every pair.
    """
    values, bounds = left
    other_values, other_bounds = right if right is not None else left
    every = values if right is None else np.concatenate([values, other_values])
    terms, codes, counts = np.unique(every, return_inverse=True, return_counts=True)
    column = np.full(len(terms), -1, dtype=np.int64)
    column[counts > 1] = np.arange((counts > 1).sum())
    codes = column[codes]
    sizes, other_sizes = np.diff(bounds), np.diff(other_bounds)
    row, other_row = np.repeat(np.arange(len(sizes)), sizes), np.repeat(np.arange(len(other_sizes)), other_sizes)
    code, other_code = codes[: len(values)], codes[len(codes) - len(other_values) :]
    shared = np.zeros((len(sizes), len(other_sizes)), dtype=np.float32)
    total, width = int((counts > 1).sum()), 4096
    order, other_order = np.argsort(code, kind="stable"), np.argsort(other_code, kind="stable")
    cuts = np.arange(0, total + width, width)
    at, other_at = np.searchsorted(code[order], cuts), np.searchsorted(other_code[other_order], cuts)
    for k in range(len(cuts) - 1):
        pick, other_pick = order[at[k] : at[k + 1]], other_order[other_at[k] : other_at[k + 1]]
        rows, at_row = np.unique(row[pick], return_inverse=True)
        columns, at_column = np.unique(other_row[other_pick], return_inverse=True)
        if not len(rows) or not len(columns):
            continue
        x = np.zeros((len(rows), width), dtype=np.float32)
        y = np.zeros((len(columns), width), dtype=np.float32)
        x[at_row, code[pick] - cuts[k]] = 1
        y[at_column, other_code[other_pick] - cuts[k]] = 1
        shared[np.ix_(rows, columns)] += x @ y.T
    union = sizes[:, None] + other_sizes[None, :] - shared
    i, j = np.nonzero((100 * shared.astype(np.float64) >= percent * union.astype(np.float64)) & (shared > 0))
    if right is None:
        keep = i > j
        i, j = i[keep], j[keep]
    return i, j


def spanning_links(i: np.ndarray, j: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """A star per connected component of the pairs, over positions below ``size``."""
    label = np.arange(size)
    while len(i):
        least = np.minimum(label[i], label[j])
        before = label.copy()
        np.minimum.at(label, i, least)
        np.minimum.at(label, j, least)
        label = label[label]
        if (label == before).all():
            break
    node = np.flatnonzero(label != np.arange(size))
    return node, label[node]


def similar_in_groups(
    group: np.ndarray, values: np.ndarray, bounds: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the similar pairs within many small groups of sets at once.

    Sorting puts equal values of a group side by side; each two of them count
    one shared value for their pair.
    """
    sizes = np.diff(bounds)
    member = np.repeat(np.arange(len(sizes)), sizes)
    keys = mix(values ^ (group[member].astype(np.uint64) * np.uint64(0x9FB21C651E98DF25)))
    order = np.argsort(keys, kind="stable")
    keys, member = keys[order], member[order]
    at, found, step = np.arange(len(keys)), [], 1
    while len(at := at[at + step < len(keys)]) and len(at := at[keys[at] == keys[at + step]]):
        found.append(member[at + step] * len(sizes) + member[at])
        step += 1
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    pairs, shared = np.unique(np.concatenate(found), return_counts=True)
    i, j = pairs // len(sizes), pairs % len(sizes)
    keep = 100 * shared >= percent * (sizes[i] + sizes[j] - shared)
    return i[keep], j[keep]
