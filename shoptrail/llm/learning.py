"""Sparse feature matrices and the optimiser shared by the text classifiers."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shoptrail.llm.blocks import to_list_array, map_blocks, places


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix that stores its non-zero entries in row-major order."""

    columns: np.ndarray
    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def counting(
        cls, rows: np.ndarray, columns: np.ndarray, n_rows: int
    ) -> "SparseRows":
        """Build a matrix counting the occurrences of each (row, column) index pair."""
        cells, counts = np.unique(
            rows.astype(np.int64) << 32 | columns, return_counts=True
        )
        return cls(
            cells & 0xFFFFFFFF, counts, np.bincount(cells >> 32, minlength=n_rows)
        )

    @cached_property
    def rows(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    @cached_property
    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths

    def row_sums(self, entries: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, entries, len(self.lengths))

    def prepend(self, columns: np.ndarray, values: np.ndarray) -> "SparseRows":
        """Prepend each row of the dense matrix ``values`` to the corresponding sparse row."""
        insert_indices = np.repeat(self.starts, values.shape[1])
        return SparseRows(
            np.insert(
                self.columns,
                insert_indices,
                np.broadcast_to(columns, values.shape).ravel(),
            ),
            np.insert(self.values.astype(np.float32), insert_indices, values.ravel()),
            self.lengths + values.shape[1],
        )

    def take(self, rows: np.ndarray) -> "SparseRows":
        lengths = self.lengths[rows]
        entry_indices = np.repeat(self.starts[rows], lengths) + places(lengths)
        return SparseRows(
            self.columns[entry_indices], self.values[entry_indices], lengths
        )


def collect_examples(
    sample: DataFrame, featurise: Callable[[pa.RecordBatch], SparseRows]
) -> tuple[SparseRows, np.ndarray]:
    """Collect a bounded sample's features and labels, sorted by id. Texts stay on the executors."""

    def encode(block: pa.RecordBatch) -> pa.RecordBatch:
        features = featurise(block)
        return (
            block.select(["doc_id", "label"])
            .append_column(
                "columns",
                to_list_array(features.columns.astype(np.int32), features.lengths),
            )
            .append_column(
                "values",
                to_list_array(features.values.astype(np.float32), features.lengths),
            )
        )

    sample = sample.withColumn("label", sample["label"].cast("long"))
    schema = "doc_id long, label long, columns array<int>, values array<float>"
    table = map_blocks(sample, encode, schema).toArrow().sort_by("doc_id")
    columns, values = (
        pc.list_flatten(table[name]).to_numpy() for name in ("columns", "values")
    )
    lengths = pc.list_value_length(table["columns"]).to_numpy()
    return SparseRows(columns, values, lengths), table["label"].to_numpy()


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -np.asarray(margins, np.float64)))


def minimise(
    parameters: Sequence[np.ndarray],
    compute_gradients: Callable[[], Sequence[np.ndarray]],
    n_steps: int,
    rate: float,
) -> None:
    """Optimise ``parameters`` in place with Adam, decaying the learning rate linearly to zero."""
    first_moments = [np.zeros_like(parameter) for parameter in parameters]
    second_moments = [np.zeros_like(parameter) for parameter in parameters]
    for step in range(1, n_steps + 1):
        step_size = (
            rate
            * (1 - (step - 1) / n_steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for parameter, gradient, m, v in zip(
            parameters, compute_gradients(), first_moments, second_moments
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            parameter -= step_size * m / (np.sqrt(v) + 1e-8)
