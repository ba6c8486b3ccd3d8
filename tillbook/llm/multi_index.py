"""Build and search one shard of an inverted multi-index (Babenko and Lempitsky) within a task.

Each half of a vector is assigned to its nearest codeword, and the pair identifies its cell. Every
half lies within its codeword's radius, so an anchor's inner product with it is within
``|anchor half| * radius`` of the product with the codeword. Summing the per-half bounds gives
bounds for a whole cell. A heap yields cells by descending upper bound, and a search stops once that
bound is below the threshold of all its score windows, which guarantees an exact result.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import islice

import numpy as np

# Exclusive bound on the absolute value of any score.
SCORE_BOUND = 2**62

_FIT_ROUNDS = 10
_FIRST_PROBE_SIZE = 4
_SCORES_PER_BATCH = 2**20

# Widens the bounds by far more than floating-point rounding can narrow them.
_ROUNDING_TOLERANCE = 1e-9

Arrays = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Codebooks:
    """Two codebooks of equal size, one for each half of the dimensions."""

    halves: tuple[np.ndarray, np.ndarray]

    @staticmethod
    def fit(sample: np.ndarray, size: int) -> "Codebooks":
        """Run k-means on each half of a shuffled sample, initialized from its first rows."""
        halves = []
        for points in np.array_split(sample.astype(np.float64), 2, axis=1):
            codebook = points[:size].copy()
            for _ in range(_FIT_ROUNDS):
                members = (
                    _nearest_codewords(points, codebook)
                    == np.arange(len(codebook))[:, None]
                )
                used = members.any(axis=1)
                codebook[used] = (
                    members[used] @ points / members[used].sum(axis=1, keepdims=True)
                )
            halves.append(codebook)
        return Codebooks(tuple(halves))

    @property
    def size(self) -> int:
        return len(self.halves[0])

    def shard(self, rows: Arrays) -> dict[str, np.ndarray]:
        """Build a shard: rows sorted by cell, cell offsets (``starts``) and codeword ``radii``."""
        codes, radii = [], np.zeros((2, self.size))
        for half, (points, codebook) in enumerate(self._paired(rows["vectors"])):
            codes.append(_nearest_codewords(points, codebook))
            distances = np.linalg.norm(points - codebook[codes[half]], axis=1)
            np.maximum.at(radii[half], codes[half], distances)
        cells = codes[0] * self.size + codes[1]
        order = np.argsort(cells, kind="stable")
        starts = np.searchsorted(cells[order], np.arange(self.size**2 + 1))
        return {name: rows[name][order] for name in rows} | {
            "starts": starts,
            "radii": radii,
        }

    def bounds(
        self, vectors: np.ndarray, radii: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper score bounds, indexed by half, vector and codeword."""
        centres, margins = [], []
        for radius, (points, codebook) in zip(radii, self._paired(vectors)):
            safe_radius = radius + _ROUNDING_TOLERANCE * (
                radius + np.linalg.norm(codebook, axis=1)
            )
            centres.append(points @ codebook.T)
            margins.append(np.outer(np.linalg.norm(points, axis=1), safe_radius))
        return np.subtract(centres, margins), np.add(centres, margins)

    def _paired(self, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        return zip(np.array_split(vectors.astype(np.float64), 2, axis=1), self.halves)


def multi_sequence(
    first: np.ndarray, second: np.ndarray
) -> Iterator[tuple[float, int]]:
    """Lazily yield ``(bound, cell)`` in descending order of the summed per-half bounds."""
    rows = np.argsort(-first)
    columns = np.argsort(-second)
    row_costs = (-first[rows]).tolist()
    column_costs = (-second[columns]).tolist()
    rows = (rows * len(second)).tolist()
    columns = columns.tolist()
    heap = [(row_costs[0] + column_costs[0], 0, 0)]
    while heap:
        cost, row, column = heappop(heap)
        yield -cost, rows[row] + columns[column]
        if column + 1 < len(column_costs):
            heappush(heap, (row_costs[row] + column_costs[column + 1], row, column + 1))
        if column == 0 and row + 1 < len(row_costs):
            heappush(heap, (row_costs[row + 1] + column_costs[0], row + 1, 0))


class WindowSearch:
    """Tracks the top ``count`` rows per anchor and score window across successive shards.

    ``anchors`` has ``ids``, ``labels`` and ``vectors``, plus one row of ``lows`` and ``highs`` per
    anchor. ``same_label`` selects whether a candidate's label must match or differ from the
    anchor's. The anchor itself is excluded, and ties go to the smaller id.
    """

    def __init__(
        self, codebooks: Codebooks, anchors: Arrays, count: int, same_label: bool
    ):
        self._codebooks = codebooks
        self._anchors = anchors
        self._same_label = same_label
        self.scores = np.full((*anchors["lows"].shape, count), -SCORE_BOUND)
        self.ids = np.zeros_like(self.scores)
        self.scored = 0

    def scan(self, shard: Arrays) -> None:
        """Probe cells in rounds of doubling size, batching the work on each cell across anchors."""
        lower, upper = self._codebooks.bounds(self._anchors["vectors"], shard["radii"])
        cell_lower = (lower[0][:, :, None] + lower[1][:, None, :]).reshape(
            len(lower[0]), -1
        )
        eligible = (cell_lower <= self._anchors["highs"].max(axis=1, keepdims=True)).T
        eligible &= np.diff(shard["starts"])[:, None] > 0
        cell_iters = dict(enumerate(map(multi_sequence, *upper)))
        probe_size = _FIRST_PROBE_SIZE
        while cell_iters:
            probes = np.zeros_like(eligible)
            thresholds = self._needed().min(axis=1).tolist()
            for anchor, cell_iter in list(cell_iters.items()):
                cells = []
                for bound, cell in islice(cell_iter, probe_size):
                    if bound < thresholds[anchor]:
                        break
                    cells.append(cell)
                probes[cells, anchor] = True
                if len(cells) < probe_size:
                    del cell_iters[anchor]
            self._visit(shard, probes & eligible)
            probe_size *= 2

    def _needed(self) -> np.ndarray:
        """Return the minimum score a candidate needs to enter each window's top results."""
        lows = self._anchors["lows"]
        highs = self._anchors["highs"]
        return np.where(
            lows > highs, SCORE_BOUND, np.maximum(lows, self.scores[:, :, -1])
        )

    def _visit(self, shard: Arrays, probes: np.ndarray) -> None:
        anchors = self._anchors["vectors"]
        vectors = shard["vectors"]
        # float64 multiplication is fastest, and is exact for 16-bit components.
        dtype = np.float64 if max(anchors.itemsize, vectors.itemsize) <= 2 else np.int64
        anchors = anchors.astype(dtype)
        thresholds = self._needed().min(axis=1).astype(dtype)
        candidates, pending = [], 0
        for cell in np.flatnonzero(probes.any(axis=1)):
            active, (start, end) = (
                np.flatnonzero(probes[cell]),
                shard["starts"][cell : cell + 2],
            )
            step = max(_SCORES_PER_BATCH // len(active), 1)
            for first in range(start, end, step):
                scores = (
                    anchors[active]
                    @ vectors[first : min(first + step, end)].astype(dtype).T
                )
                active_idx, rows = np.nonzero(scores >= thresholds[active, None])
                candidates.append(
                    (active[active_idx], first + rows, scores[active_idx, rows])
                )
                self.scored, pending = self.scored + scores.size, pending + len(rows)
                if pending >= _SCORES_PER_BATCH:
                    self._admit(shard, candidates)
                    candidates, pending = [], 0
        if candidates:
            self._admit(shard, candidates)

    def _admit(self, shard: Arrays, candidates: list[tuple[np.ndarray, ...]]) -> None:
        """Merge scored candidates into the top results of their matching windows."""
        anchors, rows, scores = map(np.concatenate, zip(*candidates))
        ids = shard["ids"][rows]
        matches = shard["labels"][rows] == self._anchors["labels"][anchors]
        valid = (matches == self._same_label) & (ids != self._anchors["ids"][anchors])
        anchors = anchors[valid]
        ids = ids[valid]
        scores = scores[valid].astype(np.int64)
        for window, thresholds in enumerate(self._needed().T):
            mask = (scores >= thresholds[anchors]) & (
                scores <= self._anchors["highs"][anchors, window]
            )
            best_scores = self.scores[:, window]
            best_ids = self.ids[:, window]
            best_anchors = np.repeat(np.arange(len(thresholds)), best_ids.shape[1])
            all_anchors = np.concatenate([best_anchors, anchors[mask]])
            all_scores = np.concatenate([best_scores.ravel(), scores[mask]])
            all_ids = np.concatenate([best_ids.ravel(), ids[mask]])
            order = np.lexsort([all_ids, -all_scores, all_anchors])
            starts = np.searchsorted(all_anchors[order], np.arange(len(thresholds)))
            top_k = order[starts[:, None] + np.arange(best_ids.shape[1])]
            best_scores[:], best_ids[:] = all_scores[top_k], all_ids[top_k]


def _nearest_codewords(points: np.ndarray, codebook: np.ndarray) -> np.ndarray:
    return (np.square(codebook).sum(axis=1) - 2 * points @ codebook.T).argmin(axis=1)
