"""Isolation Forest (Liu, Ting and Zhou, 2008), trained per window and used to score DataFrames.

Anomalies are isolated in fewer random splits. Each tree samples at most 256 rows, so model size
is bounded regardless of data volume: at most 120 trees of 511 nodes.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vesselflow.models.features import MODEL_INPUTS

N_TREES = 120
ROWS_PER_TREE = 256
SEED = 42

_MAX_DEPTH = math.ceil(math.log2(ROWS_PER_TREE))
_NODES_PER_TREE = 2 ** (_MAX_DEPTH + 1)
_NODE_COLUMNS = "tree_no int, node_no int, n_samples int, feature_no int, split_value double, path_length double"


def sample_row_indices(train_rows: int) -> np.ndarray:
    """Sample row indices for each tree, without replacement, from the full training set."""
    rng = np.random.default_rng([SEED, train_rows])
    sample_size = min(ROWS_PER_TREE, train_rows)
    return np.stack(
        [rng.choice(train_rows, sample_size, replace=False) for _ in range(N_TREES)]
    )


def train_forests(sampled_df: DataFrame, train_sizes: Mapping[str, int]) -> DataFrame:
    """Train one forest per ``model_version`` and return one row per tree node.

    ``sampled_df`` contains the rows selected by ``sample_row_indices``, indexed by ``row_no``.
    ``train_sizes`` maps each version to the row count of its full training set.
    """
    input_names = [f"input_{i}" for i in range(len(MODEL_INPUTS))]

    def fit_forest(key: tuple, group: pa.Table) -> pa.Table:
        sorted_rows = group.sort_by("row_no")
        feature_matrix = np.column_stack(
            [sorted_rows[name].to_numpy() for name in input_names]
        )
        indices = np.searchsorted(
            sorted_rows["row_no"].to_numpy(),
            sample_row_indices(train_sizes[key[0].as_py()]),
        )
        nodes = pa.concat_tables(_grow_levels(feature_matrix[indices]))
        return nodes.append_column("model_version", pa.repeat(key[0], len(nodes)))

    input_cols = [
        F.expr(expr).alias(name) for name, expr in zip(input_names, MODEL_INPUTS)
    ]
    return (
        sampled_df.select("model_version", "row_no", *input_cols)
        .repartition(len(train_sizes), "model_version")
        .groupBy("model_version")
        .applyInArrow(fit_forest, f"{_NODE_COLUMNS}, model_version string")
    )


class Forests:
    """Stored forests for a small set of model versions, broadcast for scoring."""

    def __init__(self, trees: DataFrame, versions: Sequence[str]):
        self.versions = list(versions)
        indexed_trees = trees.filter(
            F.col("model_version").isin(self.versions)
        ).withColumn("model_version", self._model_no())
        arrays = tuple(_flatten_forests(indexed_trees.toArrow(), len(versions)))
        self._arrays = trees.sparkSession.sparkContext.broadcast(arrays)

    def anomaly_score(self) -> Column:
        """Return each row's anomaly score, from 0 to 1, using the forest for its ``model_version``."""
        arrays_bc = self._arrays

        @F.arrow_udf("double")
        def path_length_udf(model_idx: pa.Array, *inputs: pa.Array) -> pa.Array:
            matrix = np.column_stack([values.to_numpy() for values in inputs])
            return pa.array(
                _normalized_path_length(
                    _FlatForests(*arrays_bc.value), model_idx.to_numpy(), matrix
                )
            )

        return F.pow(
            2.0, -path_length_udf(self._model_no(), *map(F.expr, MODEL_INPUTS))
        )

    def release(self) -> None:
        """Unpersist the broadcast. Executors fetch it again if a plan still references it."""
        self._arrays.unpersist()

    def _model_no(self) -> Column:
        return F.array_position(F.lit(self.versions), F.col("model_version")) - 1


class _FlatForests(NamedTuple):
    """Tree nodes as flat arrays. Each leaf is its own left child and has an infinite split value."""

    roots: np.ndarray
    left: np.ndarray
    feature: np.ndarray
    split: np.ndarray
    path_length: np.ndarray
    typical_total: np.ndarray


def _expected_path_length(n_rows: np.ndarray) -> np.ndarray:
    """Return the expected path length in a random isolation tree built from ``n_rows`` rows."""
    n = np.maximum(n_rows, 2)
    return np.where(
        n_rows > 2, 2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n, n_rows - 1.0
    )


def _grow_levels(samples: np.ndarray) -> Iterator[pa.Table]:
    """Grow all trees breadth-first from their samples, yielding one table of nodes per depth."""
    rng = np.random.default_rng(SEED)
    sample_size = samples.shape[1]
    values = np.concatenate(samples)
    row_nodes = np.repeat(np.arange(N_TREES) * _NODES_PER_TREE + 1, sample_size)
    depth_limit = math.ceil(math.log2(sample_size))
    for depth in range(depth_limit + 1):
        order = np.argsort(row_nodes, kind="stable")
        row_nodes = row_nodes[order]
        values = values[order]
        node_ids, starts, counts = np.unique(
            row_nodes, return_index=True, return_counts=True
        )
        low, high = np.minimum.reduceat(values, starts), np.maximum.reduceat(
            values, starts
        )
        is_leaf = (low == high).all(axis=1) | (depth == depth_limit)
        feature = np.argmax((1 + rng.random(low.shape)) * (low < high), axis=1)
        low, high = (np.choose(feature, bounds.T) for bounds in (low, high))
        split = np.minimum(rng.uniform(low, high), np.nextafter(high, low))
        yield pa.table(
            {
                "tree_no": pa.array(node_ids // _NODES_PER_TREE, pa.int32()),
                "node_no": pa.array(node_ids % _NODES_PER_TREE, pa.int32()),
                "n_samples": pa.array(counts, pa.int32()),
                "feature_no": pa.array(feature, pa.int32(), mask=is_leaf),
                "split_value": pa.array(split, mask=is_leaf),
                "path_length": pa.array(
                    depth + _expected_path_length(counts), mask=~is_leaf
                ),
            }
        )
        if is_leaf.all():
            return
        goes_right = np.choose(feature.repeat(counts), values.T) > split.repeat(counts)
        is_active = ~is_leaf.repeat(counts)
        row_nodes = (row_nodes + row_nodes % _NODES_PER_TREE + goes_right)[is_active]
        values = values[is_active]


def _flatten_forests(nodes: pa.Table, n_models: int) -> _FlatForests:
    nodes = nodes.sort_by(
        [(name, "ascending") for name in ("model_version", "tree_no", "node_no")]
    )
    model_idx, tree_no, node_no = (
        nodes[name].to_numpy() for name in ("model_version", "tree_no", "node_no")
    )
    if np.count_nonzero(node_no == 1) != n_models * N_TREES:
        raise LookupError("the trees of a requested model version are not stored")
    node_ids = (model_idx * N_TREES + tree_no) * _NODES_PER_TREE + node_no
    is_leaf = nodes["feature_no"].is_null().to_numpy()
    roots = np.flatnonzero(node_no == 1).reshape(n_models, N_TREES)
    return _FlatForests(
        roots=roots,
        left=np.searchsorted(node_ids, np.where(is_leaf, node_ids, node_ids + node_no)),
        feature=nodes["feature_no"].fill_null(0).to_numpy().astype(np.intp),
        split=nodes["split_value"].fill_null(np.inf).to_numpy(),
        path_length=nodes["path_length"].fill_null(0.0).to_numpy(),
        typical_total=_expected_path_length(nodes["n_samples"].to_numpy()[roots]).sum(
            axis=1
        ),
    )


def _normalized_path_length(
    forests: _FlatForests, model_idx: np.ndarray, inputs: np.ndarray
) -> np.ndarray:
    """Return each row's mean path length in its model's trees, divided by the expected path length."""
    flat_inputs = inputs.ravel()
    row_offsets = np.arange(len(inputs)) * inputs.shape[1]
    total = np.zeros(len(inputs))
    for roots in forests.roots.T:
        node = roots[model_idx]
        for _ in range(_MAX_DEPTH):
            node = forests.left[node] + (
                flat_inputs[row_offsets + forests.feature[node]] > forests.split[node]
            )
        total += forests.path_length[node]
    return total / forests.typical_total[model_idx]
