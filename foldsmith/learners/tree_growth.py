"""Level-wise tree growth in three steps: build histograms, choose splits from their sums, and add child nodes.

Forests and boosting share one split criterion. Each sampled row contributes a target vector and a weight.
A node's value is the ratio of their sums, and a split's gain is the increase in (sum of targets)^2 / (sum of weights).
With class counts this is the decrease in Gini impurity; with gradients and Hessians it is the gain
of second-order boosting (Chen and Guestrin, 2016).

Targets and weights are fixed-point integers, so their sums are exact in any order. A node's random
choices are seeded by its path from the root. Trees are therefore independent of how rows are partitioned.

Matrices have one row per feature (or per target, followed by the weight) and one column per data row or node.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

import numpy as np

from foldsmith.functions.draws import splitmix64_mix

LEAF = -1

# Node states: finished, waiting for histograms, or deferred to be grown separately from its own rows.
CLOSED, OPEN, SET_ASIDE = range(3)

# Gains below this are treated as rounding error.
MIN_GAIN = 1e-6

# Batch size for building histograms, measured in samples times candidate features.
VALUES_PER_STEP = 2**21

# Rows traverse a tree in batches that fit in the CPU cache. Rows that have reached a leaf are
# dropped from the batch every few levels.
ROWS_PER_DESCENT, LEVELS_PER_STRIDE = 2**15, 3

_CHILD_SALTS = splitmix64_mix(np.array([1, 2], np.uint64))


class Tree(NamedTuple):
    """A tree as per-node arrays, root first. Values <= ``threshold`` go to ``left_no``, others to ``left_no + 1``."""

    feature: np.ndarray
    threshold: np.ndarray
    left_no: np.ndarray
    weight: np.ndarray
    gain: np.ndarray
    value: np.ndarray

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return each row's leaf value, as a matrix with one row per data row."""
        rows = np.arange(features.shape[1])
        return self.value.take(
            _traverse_trees(self, features, rows, np.zeros_like(rows)), axis=0
        )


@dataclass(frozen=True)
class PackedTrees:
    """Fitted trees packed into one set of arrays, so they can be sent to tasks and evaluated together."""

    nodes: Tree | None = None
    roots: tuple[int, ...] = ()

    def with_tree(self, tree: Tree) -> PackedTrees:
        if not self.roots:
            return PackedTrees(tree, (0,))
        root = len(self.nodes.feature)
        reindexed = tree._replace(
            left_no=np.where(tree.feature == LEAF, LEAF, tree.left_no + root)
        )
        return PackedTrees(
            Tree(*map(np.concatenate, zip(self.nodes, reindexed))), (*self.roots, root)
        )

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the :meth:`Tree.predict` output of each tree. Leaves point to themselves, so finished rows stay in place."""
        n_rows = features.shape[1]
        if not self.roots:
            return np.zeros((0, n_rows, 1))
        is_leaf = self.nodes.feature == LEAF
        values = features.ravel()
        rows = np.arange(n_rows)
        offsets = np.where(is_leaf, 0, self.nodes.feature * n_rows)
        threshold = np.where(is_leaf, np.inf, self.nodes.threshold)
        left_no = np.where(is_leaf, np.arange(len(is_leaf)), self.nodes.left_no)
        level = np.array(self.roots)
        node_ids = level[:, None]
        while len(level := level[~is_leaf[level]]):
            node_ids = left_no.take(node_ids) + (
                values.take(offsets.take(node_ids) + rows) > threshold.take(node_ids)
            )
            level = (left_no[level, None] + [0, 1]).ravel()
        return self.nodes.value.take(
            np.broadcast_to(node_ids, (len(self), n_rows)), axis=0
        )

    def __len__(self) -> int:
        return len(self.roots)


class Nodes(NamedTuple):
    """Like :class:`Tree`, but during training, with bins as thresholds. ``n_seen`` counts the features evaluated per node."""

    feature: np.ndarray
    threshold: np.ndarray
    left_no: np.ndarray
    gain: np.ndarray
    n_seen: np.ndarray
    key: np.ndarray
    depth: np.ndarray
    sums: np.ndarray
    state: np.ndarray

    @classmethod
    def leaves(
        cls, key: np.ndarray, depth: np.ndarray, sums: np.ndarray, state: np.ndarray
    ) -> Nodes:
        n = len(key)
        return cls(
            *(np.full(n, default) for default in (LEAF, 0, LEAF, 0.0, 0)),
            key,
            depth,
            sums,
            state,
        )


class RowSamples(NamedTuple):
    """Rows sampled for one or more trees, each with its current ``node`` and the ``stats`` it contributes."""

    rows: np.ndarray
    node: np.ndarray
    stats: np.ndarray


class Histograms(NamedTuple):
    """The ``sums`` of non-empty ``cells``, indexed by (open node, candidate feature, bin) and sorted within each node."""

    cells: np.ndarray
    sums: np.ndarray

    @classmethod
    def total(cls, parts: Sequence[Histograms]) -> Histograms:
        if len(parts) == 1:
            return parts[0]
        combined = join(parts)
        cells, sums = take(combined, np.argsort(combined.cells, kind="stable"))
        run_starts = np.flatnonzero(np.diff(cells, prepend=-1))
        return cls(cells[run_starts], np.add.reduceat(sums, run_starts, axis=1))


class Splits(NamedTuple):
    """The best split of each open node indexed by ``place``. ``slot`` is -1 if all candidate features are constant."""

    place: np.ndarray
    totals: np.ndarray
    slot: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    left: np.ndarray


def take(table: NamedTuple, columns: np.ndarray) -> NamedTuple:
    """Select ``columns`` along the last axis of every array in a named tuple."""
    return table._make(array.take(columns, axis=-1) for array in table)


def join(tables: Sequence[NamedTuple]) -> NamedTuple:
    return tables[0]._make(np.concatenate(arrays, axis=-1) for arrays in zip(*tables))


@dataclass(frozen=True)
class GrowthSettings:
    """Tree hyperparameters. A split needs node weight >= ``min_split``, child weights >= ``min_leaf`` and gain >= ``min_gain``.

    Each node evaluates ``n_tried`` of the ``n_features`` at random, and draws more while all of those are constant.
    ``ridge`` is added to every weight, and absolute values are capped at ``max_value``. Sums are in multiples of ``unit``.
    """

    n_features: int
    n_bins: int
    max_depth: int
    n_tried: int
    min_split: float = 0
    min_leaf: float = 0
    min_gain: float = 0
    ridge: float = 0
    max_value: float = np.inf
    unit: float = 1

    def best_splits(self, histograms: Histograms) -> Splits:
        """Find each node's best split from fully aggregated histograms. Ties go to the first candidate and lowest threshold."""
        cells, sums = histograms
        histogram_ids = cells // self.n_bins
        last_cells = _find_run_ends(histogram_ids)
        node_ends = last_cells[self.n_tried - 1 :: self.n_tried] + 1
        lengths = _invert_cumsum(node_ends)
        node_starts = node_ends - lengths
        left = sums.cumsum(axis=1)
        running_totals = left.take(last_cells, axis=1)
        histogram_totals = _invert_cumsum(running_totals)
        left -= (running_totals - histogram_totals).repeat(
            _invert_cumsum(last_cells + 1), axis=1
        )
        totals = histogram_totals[:, :: self.n_tried]
        right = totals.repeat(lengths, axis=1)
        right -= left
        # A split after a histogram's last cell is invalid because the right child would be empty.
        with np.errstate(invalid="ignore"):
            gain = self._worth(left)
            gain += self._worth(right)
        gain -= self._worth(totals).repeat(lengths)
        np.putmask(
            gain,
            np.minimum(left[-1], right[-1]) < math.ceil(self.min_leaf / self.unit),
            -1,
        )
        gain[last_cells] = -np.inf

        max_gain = np.maximum.reduceat(gain, node_starts)
        best = np.flatnonzero(gain == max_gain.repeat(lengths))
        best = best[best.searchsorted(node_starts)]
        open_index, slot = np.divmod(histogram_ids[best], self.n_tried)
        split_bin = (
            (cells[best] + cells.take(best + 1, mode="clip") - 1) // 2 % self.n_bins
        )
        return Splits(
            open_index,
            totals,
            np.where(max_gain > -np.inf, slot, -1),
            split_bin,
            max_gain,
            left.take(best, axis=1),
        )

    def may_split(self, sums: np.ndarray, depth: np.ndarray) -> np.ndarray:
        return (self.unit * sums[-1] >= max(self.min_split, 2 * self.min_leaf)) & (
            depth < self.max_depth
        )

    def value(self, sums: np.ndarray) -> np.ndarray:
        weight = np.maximum(sums[-1] + self.ridge / self.unit, 1)
        return np.clip(sums[:-1] / weight, -self.max_value, self.max_value)

    def _worth(self, sums: np.ndarray) -> np.ndarray:
        scaled = sums.astype(np.float64)
        scaled *= self.unit
        targets, weight = scaled[:-1], scaled[-1]
        weight += self.ridge
        if self.max_value == np.inf:
            return np.divide(
                reduce(np.add, np.square(targets, out=targets)), weight, out=weight
            )
        value = np.clip(targets / weight, -self.max_value, self.max_value)
        targets *= 2
        targets -= weight * value
        return reduce(np.add, np.multiply(value, targets, out=value))


@dataclass
class TreeGrower:
    """Grows several trees together, level by level. The first ``n_trees`` nodes are the roots."""

    growth: GrowthSettings
    n_trees: int
    nodes: Nodes

    @classmethod
    def sow(
        cls, settings: GrowthSettings, seeds: np.ndarray, n_targets: int
    ) -> TreeGrower:
        n = len(seeds)
        return cls(
            settings,
            n,
            Nodes.leaves(
                seeds, np.full(n, 0), np.full((n_targets + 1, n), 0), np.full(n, OPEN)
            ),
        )

    def nodes_that_are(self, state: int) -> np.ndarray:
        return np.flatnonzero(self.nodes.state == state)

    def roots(self) -> np.ndarray:
        """Return the root of each node's tree."""
        roots = np.arange(len(self))
        level = np.arange(self.n_trees)
        while len(level := level[self.nodes.feature[level] != LEAF]):
            children = self.nodes.left_no[level, None] + [0, 1]
            roots[children], level = roots[level, None], children.ravel()
        return roots

    def route(
        self, codes: np.ndarray, samples: RowSamples, state: int = OPEN
    ) -> RowSamples:
        """Route samples through the existing splits and keep those that reach a node in the given state."""
        return self._within(
            samples._replace(
                node=_traverse_trees(
                    self.nodes, codes, samples.rows, samples.node.copy()
                )
            ),
            state,
        )

    def histograms(self, codes: np.ndarray, samples: RowSamples) -> Histograms:
        """Build histograms from samples, which must all be in open nodes."""
        if len(samples.rows) > max(1, VALUES_PER_STEP // self.growth.n_tried):
            halves = np.array_split(np.arange(len(samples.rows)), 2)
            return Histograms.total(
                [self.histograms(codes, take(samples, half)) for half in halves]
            )
        n_tried = self.growth.n_tried
        n_bins = self.growth.n_bins
        open_nodes = self.nodes_that_are(OPEN)
        open_index = (np.cumsum(self.nodes.state == OPEN) - 1).take(samples.node)
        if n_tried == len(codes):
            bins = codes.take(samples.rows, axis=1)
        else:
            bins = codes.take(
                (self._tried(open_nodes) * codes.shape[1]).take(open_index, axis=1)
                + samples.rows
            )
        cells = self._cell_numbers(open_index, bins)
        stats = samples.stats.astype(np.int64, copy=False)
        n_cells = len(open_nodes) * n_tried * n_bins
        # Histograms are dense near the root. At deeper levels, sort to find the few non-empty cells.
        return (
            _build_histograms_dense(cells, stats, n_cells)
            if n_cells <= 2 * cells.size
            else _build_histograms_by_sorting(cells, stats)
        )

    def split(self, splits: Splits) -> None:
        """Split, close or retry each open node. Nodes missing from ``splits`` have no rows."""
        settings = self.growth
        nodes = self.nodes
        open_nodes = self.nodes_that_are(OPEN)
        node_ids = open_nodes[splits.place]
        may_split = settings.may_split(splits.totals, nodes.depth[node_ids])
        accepted = take(
            splits,
            np.flatnonzero(
                may_split & (splits.gain >= max(settings.min_gain, MIN_GAIN))
            ),
        )
        parents = open_nodes[accepted.place]
        split_ids = np.arange(len(accepted.place))
        nodes.feature[parents], nodes.left_no[parents] = (
            self._tried(parents)[accepted.slot, split_ids],
            len(self) + 2 * split_ids,
        )
        nodes.threshold[parents], nodes.gain[parents], nodes.sums[:, node_ids] = (
            accepted.cut,
            accepted.gain,
            splits.totals,
        )
        nodes.n_seen[node_ids] += settings.n_tried
        nodes.state[open_nodes] = CLOSED
        nodes.state[
            node_ids[
                may_split
                & (splits.slot < 0)
                & (nodes.n_seen[node_ids] < settings.n_features)
            ]
        ] = OPEN

        sums = np.stack(
            [accepted.left, accepted.totals - accepted.left], axis=2
        ).reshape(len(accepted.left), -1)
        key = splitmix64_mix((nodes.key[parents, None] ^ _CHILD_SALTS).ravel())
        depth = np.repeat(nodes.depth[parents] + 1, 2)
        state = np.where(settings.may_split(sums, depth), OPEN, CLOSED)
        self.nodes = join([nodes, Nodes.leaves(key, depth, sums, state)])

    def finish(self, codes: np.ndarray, samples: RowSamples) -> None:
        """Grow every open node to completion. ``samples`` must include all samples of those nodes."""
        samples = self.route(
            codes, samples._replace(stats=samples.stats.astype(np.int64, copy=False))
        )
        # Histogram subtraction needs the same candidate features in all nodes, and non-zero weights to detect non-empty cells.
        settings, histograms = self.growth, None
        may_subtract = (
            settings.n_tried == settings.n_features and samples.stats[-1].all()
        )
        while len(parents := self.nodes_that_are(OPEN)):
            if (
                histograms is None
                or 4 * self.nodes.sums[-1, parents].sum() < 3 * samples.stats[-1].sum()
            ):
                samples = self._within(samples, OPEN)
            histograms = histograms or self.histograms(codes, samples)
            self.split(settings.best_splits(histograms))
            if not (self.nodes.state == OPEN).any():
                return
            samples = samples._replace(
                node=_TraversalRules.of(self.nodes, codes).down(
                    samples.rows, samples.node
                )
            )
            is_small = (
                max(len(parents) * settings.n_bins, len(samples.rows))
                * settings.n_tried
                <= 2 * VALUES_PER_STEP
            )
            histograms = (
                self._of_children(codes, samples, parents, histograms)
                if may_subtract and is_small
                else None
            )

    def set_aside(self, max_weight: int) -> None:
        """Defer open nodes with a known weight of at most ``max_weight``, excluding them from the distributed passes."""
        nodes = self.nodes
        nodes.state[
            (nodes.state == OPEN) & (nodes.depth > 0) & (nodes.sums[-1] <= max_weight)
        ] = SET_ASIDE

    def reopened(self, subtree_roots: np.ndarray) -> TreeGrower:
        """Return a copy with the given deferred nodes reopened."""
        copy = replace(self, nodes=join([self.nodes]))
        copy.nodes.state[subtree_roots] = OPEN
        return copy

    def grafted(self, subtrees: Iterable[Nodes]) -> TreeGrower:
        """Return the complete trees by merging the nodes of :meth:`reopened` copies that finished all deferred nodes."""
        base_nodes = join([self.nodes])
        new_nodes = []
        offset = 0
        for subtree in subtrees:
            subtree = subtree._replace(left_no=subtree.left_no + offset)
            subtree_roots = np.flatnonzero(
                subtree.state[: len(self)] != self.nodes.state
            )
            for target, source in zip(base_nodes, subtree):
                target[..., subtree_roots] = source[..., subtree_roots]
            new_nodes.append(take(subtree, np.arange(len(self), len(subtree.key))))
            offset += len(subtree.key) - len(self)
        return replace(self, nodes=join([base_nodes, *new_nodes]))

    def trees(self) -> list[Tree]:
        """Return each tree with its nodes numbered breadth-first, regardless of the order they were grown in."""
        levels = [(np.arange(self.n_trees), np.arange(self.n_trees))]
        while (is_split := self.nodes.feature[levels[-1][0]] != LEAF).any():
            node_ids, tree_ids = (ids[is_split] for ids in levels[-1])
            levels.append(
                (
                    (self.nodes.left_no[node_ids, None] + [0, 1]).ravel(),
                    np.repeat(tree_ids, 2),
                )
            )
        node_ids, tree_ids = map(np.concatenate, zip(*levels))
        return [
            self._tree(node_ids[tree_ids == tree_no]) for tree_no in range(self.n_trees)
        ]

    def __len__(self) -> int:
        return len(self.nodes.key)

    def _within(self, samples: RowSamples, state: int) -> RowSamples:
        in_state = (self.nodes.state == state).take(samples.node)
        return samples if in_state.all() else take(samples, np.flatnonzero(in_state))

    def _of_children(
        self,
        codes: np.ndarray,
        samples: RowSamples,
        parents: np.ndarray,
        parent_histograms: Histograms,
    ) -> Histograms:
        """Derive the open nodes' histograms from those of their parents. Node order is not guaranteed.

        Only the lower-weight child's histogram is built from samples; its sibling's is computed by subtraction.
        """
        nodes = self.nodes
        cells_per_node = self.growth.n_tried * self.growth.n_bins
        split_indices = np.flatnonzero(nodes.feature[parents] != LEAF)
        left = nodes.left_no[parents[split_indices]]
        is_right_smaller = nodes.sums[-1, left + 1] < nodes.sums[-1, left]
        smaller = left + is_right_smaller
        larger = left + ~is_right_smaller
        parent_index = np.full(len(self), -1)
        parent_index[smaller] = split_indices
        smaller_samples = take(
            samples, np.flatnonzero((parent_index >= 0).take(samples.node))
        )
        cell_to_index = np.empty(len(parents) * cells_per_node, np.intp)
        cell_to_index[parent_histograms.cells] = np.arange(len(parent_histograms.cells))
        cells = self._cell_numbers(
            parent_index.take(smaller_samples.node),
            codes.take(smaller_samples.rows, axis=1),
        )
        smaller_sums = _sum_by_cell(
            cell_to_index.take(cells),
            smaller_samples.stats,
            len(parent_histograms.cells),
        )

        cell_parent = parent_histograms.cells // cells_per_node
        open_index = np.cumsum(nodes.state == OPEN) - 1
        parts = []
        for child, sums in (smaller, smaller_sums), (
            larger,
            parent_histograms.sums - smaller_sums,
        ):
            is_open = np.zeros(len(parents), bool)
            offsets = np.zeros(len(parents), np.int64)
            is_open[split_indices], offsets[split_indices] = (
                nodes.state[child] == OPEN,
                (open_index[child] - split_indices) * cells_per_node,
            )
            nonempty = np.flatnonzero((sums[-1] > 0) & is_open.take(cell_parent))
            parts.append(
                take(
                    Histograms(
                        parent_histograms.cells + offsets.take(cell_parent), sums
                    ),
                    nonempty,
                )
            )
        return join(parts)

    def _cell_numbers(self, place: np.ndarray, bins: np.ndarray) -> np.ndarray:
        cells = bins.astype(np.int64)
        cells += place * (len(bins) * self.growth.n_bins)
        cells += np.arange(len(bins))[:, None] * self.growth.n_bins
        return cells

    def _tree(self, order: np.ndarray) -> Tree:
        tree_nodes = take(self.nodes, order)
        new_ids = np.zeros(len(self), np.int64)
        new_ids[order] = np.arange(len(order))
        left_no = np.where(
            tree_nodes.feature == LEAF, LEAF, new_ids[tree_nodes.left_no]
        )
        weight = float(self.growth.unit) * tree_nodes.sums[-1]
        value = self.growth.value(tree_nodes.sums).T
        return Tree(
            tree_nodes.feature,
            tree_nodes.threshold,
            left_no,
            weight,
            tree_nodes.gain,
            value,
        )

    def _tried(self, nodes: np.ndarray) -> np.ndarray:
        """Return the next candidate features from each node's random feature permutation."""
        n_features = self.growth.n_features
        slots = np.arange(self.growth.n_tried)[:, None]
        if len(slots) == n_features:
            return np.broadcast_to(slots, (n_features, len(nodes)))
        order = np.argsort(
            splitmix64_mix(
                self.nodes.key[nodes] + np.arange(n_features, dtype=np.uint64)[:, None]
            ),
            axis=0,
        )
        return np.take_along_axis(
            order, (self.nodes.n_seen[nodes] + slots) % n_features, axis=0
        )


class _TraversalRules(NamedTuple):
    """Split rules laid out for one feature matrix. Leaves point to themselves, so finished rows stay in place."""

    values: np.ndarray
    start: np.ndarray
    threshold: np.ndarray
    left_no: np.ndarray

    @classmethod
    def of(cls, nodes: Tree | Nodes, features: np.ndarray) -> _TraversalRules:
        leaves = np.flatnonzero(nodes.feature == LEAF)
        is_binned = features.dtype.kind == "u"
        threshold = nodes.threshold.astype(features.dtype if is_binned else np.float64)
        threshold[leaves] = np.iinfo(features.dtype).max if is_binned else np.inf
        offsets = np.maximum(nodes.feature, 0) * features.shape[1]
        left_no = nodes.left_no.copy()
        left_no[leaves] = leaves
        return cls(features.ravel(), offsets, threshold, left_no)

    def down(self, rows: np.ndarray, node: np.ndarray) -> np.ndarray:
        """Return each row's node one level down. All indices are valid; ``mode="wrap"`` is used only for speed."""
        indices = self.start.take(node, mode="wrap")
        child = self.left_no.take(node, mode="wrap")
        indices += rows
        child += self.values.take(indices, mode="wrap") > self.threshold.take(
            node, mode="wrap"
        )
        return child


def _traverse_trees(
    nodes: Tree | Nodes, features: np.ndarray, rows: np.ndarray, node_ids: np.ndarray
) -> np.ndarray:
    traversal = _TraversalRules.of(nodes, features)
    is_split = nodes.feature != LEAF
    for start in range(0, len(rows), ROWS_PER_DESCENT):
        active = start + np.flatnonzero(
            is_split.take(node_ids[start : start + ROWS_PER_DESCENT])
        )
        while len(active):
            active_rows = rows.take(active)
            node = node_ids.take(active)
            for _ in range(LEVELS_PER_STRIDE):
                node = traversal.down(active_rows, node)
            node_ids[active] = node
            active = active.compress(is_split.take(node))
    return node_ids


def _find_run_ends(values: np.ndarray) -> np.ndarray:
    is_last = np.ones(len(values), bool)
    np.not_equal(values[:-1], values[1:], out=is_last[:-1])
    return np.flatnonzero(is_last)


def _invert_cumsum(through: np.ndarray) -> np.ndarray:
    """Invert a cumulative sum along the last axis."""
    diffs = through.copy()
    diffs[..., 1:] -= through[..., :-1]
    return diffs


def _sum_by_cell(cells: np.ndarray, stats: np.ndarray, n_cells: int) -> np.ndarray:
    """Sum ``stats`` by cell. ``cells`` has one row per candidate feature; both arrays have one column per sample."""
    sums = np.zeros((len(stats), n_cells), np.int64)
    for feature_cells in cells:
        for total, stat in zip(sums, stats):
            np.add.at(total, feature_cells, stat)
    return sums


def _build_histograms_dense(
    cells: np.ndarray, stats: np.ndarray, n_cells: int
) -> Histograms:
    sums = _sum_by_cell(cells, stats, n_cells)
    is_nonempty = sums[-1] > 0
    is_nonempty[cells.compress(stats[-1] == 0, axis=1)] = True
    nonempty = np.flatnonzero(is_nonempty)
    return Histograms(nonempty, sums.take(nonempty, axis=1))


def _build_histograms_by_sorting(cells: np.ndarray, stats: np.ndarray) -> Histograms:
    """Build sparse histograms, packing the sample index into each cell's low bits since sort is much faster than argsort."""
    n_bits = cells.shape[1].bit_length()
    cells <<= n_bits
    cells |= np.arange(cells.shape[1])
    cells = cells.ravel()
    cells.sort()
    sorted_stats = stats.take(cells & (2**n_bits - 1), axis=1)
    cells >>= n_bits
    run_ends = _find_run_ends(cells)
    return Histograms(
        cells.take(run_ends),
        _invert_cumsum(
            sorted_stats.cumsum(axis=1, out=sorted_stats).take(run_ends, axis=1)
        ),
    )
