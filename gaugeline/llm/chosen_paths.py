"""Chosen-path trees: tree parameters, the node split heuristic, and candidate pair search within a single task."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

TOKEN_DTYPE = np.dtype("u2")
MEMBER_SAMPLE_SIZE = 32

_CLEAR_MARGIN = 3
_BRANCH_NUMBERS, _SCRAMBLER = 2**31 - 1, 65_537


@dataclass(frozen=True)
class ChosenPaths:
    """Settings for matching documents by the Jaccard similarity of their ``shingle_words``-word shingles.

    ``percent`` is the inclusive similarity threshold. Enough trees are used to keep the false negative rate
    at the threshold to about ``miss_rate`` or less at any depth; more similar pairs are missed far less often.
    Each branch in the first ``depth`` levels has its own MinHash token, and deeper branches reuse those.
    The other settings only affect performance: a task processes nodes of up to ``task_size`` documents,
    and never splits nodes of up to ``leaf_size``.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6
    depth: int = 4
    leaf_size: int = 256
    task_size: int = 4096
    seed: int = 1

    def __post_init__(self):
        if not (0 < self.percent <= 100 and 0 < self.miss_rate < 1):
            raise ValueError("need 0 < percent <= 100 and 0 < miss_rate < 1")
        if min(self.shingle_words, self.depth, self.leaf_size, self.task_size) < 1:
            raise ValueError(
                "shingle_words, depth, leaf_size and task_size must be positive"
            )

    @property
    def fan_out(self) -> int:
        """The number of children per node, chosen so that a matching pair shares more than one on average."""
        return 100 // self.percent + 1

    @property
    def n_trees(self) -> int:
        """The number of trees, derived from the probability that a tree of any depth misses a pair at the threshold."""
        miss_prob = 0.0
        while (
            next_miss_prob := (1 - self.percent / 100 * (1 - miss_prob)) ** self.fan_out
        ) > miss_prob:
            miss_prob = next_miss_prob
        return math.ceil(math.log(self.miss_rate, miss_prob)) if miss_prob else 1

    @property
    def n_roots(self) -> int:
        """The number of top-level branches across all trees."""
        return self.n_trees * self.fan_out

    @property
    def n_tokens(self) -> int:
        """The number of MinHash tokens for non-root branches."""
        return self.n_roots * sum(self.fan_out**level for level in range(1, self.depth))

    def first_child(self, branch: int | Column) -> int | Column:
        """Return the id of a branch's first child. Branches are numbered in level order."""
        return self.n_roots + branch * self.fan_out % _BRANCH_NUMBERS

    def token_of(self, branch: int | Column) -> int | Column:
        """Return a non-root branch's token index. Each later cycle through the tokens has a pseudorandom offset."""
        index = branch - self.n_roots
        n_tokens = self.n_tokens
        cycle_start = index - index % n_tokens
        return (index + cycle_start * cycle_start % _SCRAMBLER) % n_tokens

    def saved_by_splitting(self, sample: list[bytes]) -> float:
        """Estimate the fraction of comparisons saved by splitting a node, from a sample of its members' tokens.

        Likely matches contribute no savings, since connected members are not compared anyway.
        """
        if len(sample) < 2 or not sample[0]:
            return 0.0
        tokens = _to_token_matrix(sample)
        similarity = (tokens[1:] == tokens[:-1]).mean(axis=1)
        return float(
            np.mean((1 - self.fan_out * similarity) * (100 * similarity < self.percent))
        )


def should_split(
    size: int | Column, saved_fraction: float | Column, target_size: int
) -> bool | Column:
    """Return whether the comparisons saved per member by splitting exceed a quarter of ``target_size``."""
    return size * saved_fraction > target_size / 4


class Subtree:
    """Generates candidate pairs among a node's members that are not yet connected.

    With ``spanning``, only a spanning forest of the candidates is generated. The fields of ``members``
    are each set's size, id, component, tokens and parity bitmap.
    """

    def __init__(self, members: pa.StructArray, paths: ChosenPaths, spanning: bool):
        *numeric_columns, tokens, bitmaps = members.flatten()
        self.sizes, self.ids, self.components = (
            column.to_numpy().copy() for column in numeric_columns
        )
        self.tokens = tokens.to_pylist()
        self.bitmaps = bitmaps.to_pylist()
        self.paths, self.spanning = paths, spanning
        self.by_width: dict[int, np.ndarray] = {}

    def pairs(self, branch: int | None) -> Iterator[tuple[int, int]]:
        """Return an iterator of candidate id pairs. The node is a leaf if ``branch`` is None."""
        rows = np.lexsort((self.ids, self.sizes))
        return (
            self._in_leaf(rows)
            if branch is None
            else self._below(rows, branch, _to_token_matrix(self.tokens))
        )

    def _below(
        self, rows: np.ndarray, branch: int, tokens: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        if not self._should_split(rows):
            yield from self._in_leaf(rows)
            return
        first_child = self.paths.first_child(branch)
        for child in range(first_child, first_child + self.paths.fan_out):
            bucket_keys = tokens[rows, self.paths.token_of(child)]
            order = np.argsort(bucket_keys, kind="stable")
            _, starts, counts = np.unique(
                bucket_keys[order], return_index=True, return_counts=True
            )
            for start, count in zip(starts[counts > 1], counts[counts > 1]):
                yield from self._below(
                    rows[order[start : start + count]], child, tokens
                )

    def _should_split(self, rows: np.ndarray) -> bool:
        if len(rows) <= self.paths.leaf_size or self._are_connected(rows):
            return False
        sample = [
            self.tokens[row] for row in rows[:: len(rows) // MEMBER_SAMPLE_SIZE + 1]
        ]
        return should_split(
            len(rows), self.paths.saved_by_splitting(sample), self.paths.leaf_size
        )

    def _in_leaf(self, rows: np.ndarray) -> Iterator[tuple[int, int]]:
        """Yield the candidate pairs in a leaf.

        ``rows`` is sorted by set size, so each set is only compared with larger ones that could reach the threshold.
        High-confidence pairs come first, so that few spanning forest edges fail verification.
        """
        sizes = self.sizes[rows]
        percent = self.paths.percent
        ends = np.searchsorted(percent * sizes, 100 * sizes, side="right")
        pending = np.flatnonzero(ends > np.arange(1, len(rows) + 1)).tolist()
        for threshold in (
            (min(percent + _CLEAR_MARGIN, 100), percent)
            if self.spanning
            else (percent,)
        ):
            next_pending = []
            for i in pending:
                row, candidates = rows[i], rows[i + 1 : ends[i]]
                if not len(
                    candidates := candidates[
                        self.components[candidates] != self.components[row]
                    ]
                ):
                    continue
                min_diff = self._least_difference(row, candidates)
                total = sizes[i] + self.sizes[candidates]
                if not (min_diff * (100 + percent) <= (100 - percent) * total).any():
                    continue
                next_pending.append(i)
                yield from self._propose(
                    row,
                    candidates[
                        min_diff * (100 + threshold) <= (100 - threshold) * total
                    ],
                )
                if self._are_connected(rows):
                    return
            pending = next_pending

    def _propose(self, row: int, candidates: np.ndarray) -> Iterator[tuple[int, int]]:
        for candidate in candidates.tolist():
            if (component := self.components[candidate]) != self.components[row]:
                yield self.ids[row], self.ids[candidate]
                if self.spanning:
                    self.components[self.components == component] = self.components[row]

    def _least_difference(self, probe_row: int, larger_rows: np.ndarray) -> np.ndarray:
        """Return lower bounds on symmetric difference size, from bitmaps XOR-folded to the narrower width."""
        width = len(self.bitmaps[probe_row])
        if width not in self.by_width:
            self.by_width[width] = np.zeros((len(self.bitmaps), width), np.uint8).view(
                f"u{min(width, 8)}"
            )
            for row, bitmap in zip(self.by_width[width], self.bitmaps):
                if len(bitmap) >= width:
                    np.bitwise_xor.reduce(
                        np.frombuffer(bitmap, row.dtype).reshape(-1, len(row)), out=row
                    )
        folded = self.by_width[width]
        return np.bitwise_count(folded[larger_rows] ^ folded[probe_row]).sum(
            axis=1, dtype=np.int64
        )

    def _are_connected(self, rows: np.ndarray) -> bool:
        return (self.components[rows] == self.components[rows[0]]).all()


def _to_token_matrix(tokens: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(tokens), TOKEN_DTYPE).reshape(len(tokens), -1)
