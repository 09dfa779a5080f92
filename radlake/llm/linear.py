"""Linear classifiers over hashed text features, trained on a bounded sample."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from radlake.llm import arrays

FEATURE_BITS = 17
FEATURE_SCHEMA = "columns array<int>, values array<float>"

_BATCH_ROWS = 64
_STEP_SIZE = 4.0
_EPOCHS, _LEAST_STEPS = 4, 400


class Features(NamedTuple):
    """A sparse feature matrix in CSR format, with one row per text."""

    offsets: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    @classmethod
    def hashed(
        cls, word_counts: np.ndarray, feature_hashes: Sequence[np.ndarray]
    ) -> Features:
        """Build hashed features whose values are the square root of the relative term frequency.

        ``feature_hashes`` has one array per feature type, each with one hash per word.
        """
        rows = arrays.segment_ids(word_counts) << FEATURE_BITS
        flat_indices = np.concatenate(
            [
                rows | (hashes >> np.uint64(64 - FEATURE_BITS)).view(np.int64)
                for hashes in feature_hashes
            ]
        )
        flat_indices.sort()
        starts = np.flatnonzero(arrays.run_start_mask(flat_indices))
        rows, columns = (
            flat_indices[starts] >> FEATURE_BITS,
            flat_indices[starts] & (1 << FEATURE_BITS) - 1,
        )
        values = np.sqrt(
            np.diff(starts, append=len(flat_indices)) / word_counts[rows]
        ).astype(np.float32)
        return cls(
            np.searchsorted(rows, np.arange(len(word_counts) + 1)), columns, values
        )

    @classmethod
    def from_arrow(cls, table: pa.Table) -> Features:
        """Build the matrix from the ``FEATURE_SCHEMA`` columns of an Arrow table."""
        lengths = pc.list_value_length(table["columns"]).to_numpy()
        return cls(
            arrays.lengths_to_offsets(lengths),
            *(pc.list_flatten(table[n]).to_numpy() for n in ("columns", "values")),
        )

    def to_arrow(self) -> list[pa.Array]:
        """Return the two ``FEATURE_SCHEMA`` columns as Arrow arrays."""
        return [
            pa.ListArray.from_arrays(self.offsets, data)
            for data in (self.columns.astype(np.int32), self.values)
        ]

    def rows(self, indices: np.ndarray) -> Features:
        """Return the submatrix of the rows at ``indices``."""
        lengths = self.offsets[indices + 1] - self.offsets[indices]
        entries = arrays.concat_ranges(self.offsets[indices], lengths)
        return Features(
            arrays.lengths_to_offsets(lengths),
            self.columns[entries],
            self.values[entries],
        )


@dataclass(frozen=True)
class LinearModel:
    """Multinomial logistic regression with a fixed size of 512 KiB per class."""

    weights: np.ndarray
    bias: np.ndarray

    @classmethod
    def fit(cls, features: Features, labels: np.ndarray) -> LinearModel:
        """Fit the model by stochastic gradient descent. ``labels`` has one row of class probabilities per text.

        The bias is fixed to match the class priors, so a text with no known features gets those priors.
        With no training rows, all classes are equally likely.
        """
        num_samples, num_classes = labels.shape
        model = cls(
            np.zeros((num_classes, 1 << FEATURE_BITS), np.float32),
            np.log(labels.sum(axis=0) + 1),
        )
        num_steps = (
            max(_LEAST_STEPS, _EPOCHS * num_samples // _BATCH_ROWS)
            if num_samples
            else 0
        )
        rng = np.random.default_rng(0)
        for step in range(num_steps):
            batch = features.rows(
                batch_indices := rng.integers(num_samples, size=_BATCH_ROWS)
            )
            errors = (labels[batch_indices] - model.posteriors(batch)) * (
                _STEP_SIZE * (1 - step / num_steps) / _BATCH_ROWS
            )
            for weights, error in zip(model.weights, errors.T.astype(np.float32)):
                np.add.at(
                    weights,
                    batch.columns,
                    np.repeat(error, np.diff(batch.offsets)) * batch.values,
                )
        return model

    def posteriors(self, features: Features) -> np.ndarray:
        """Return one row of class probabilities per text."""
        logits = np.tile(self.bias, (len(features.offsets) - 1, 1))
        nonempty_rows = np.flatnonzero(np.diff(features.offsets))
        for class_index, weights in enumerate(self.weights):
            terms = weights.take(features.columns) * features.values
            logits[nonempty_rows, class_index] += np.add.reduceat(
                terms, features.offsets[nonempty_rows], dtype=np.float64
            )
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return exp_logits / exp_logits.sum(axis=1, keepdims=True)


def bounded_sample(df: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows in ascending hash order, stopping once their text reaches ``max_bytes``.

    Adds the hash as a ``draw`` column, which provides a sort order independent of partitioning.
    """
    hashed_df = df.withColumn("draw", F.xxhash64(*df.columns))
    sizes_df = hashed_df.select(
        "draw", F.coalesce(F.octet_length("text"), F.lit(0)).alias("size")
    ).distinct()
    candidates = sizes_df.orderBy("draw").limit(max_rows).toArrow()
    sampled_hashes = candidates["draw"].to_numpy()[
        arrays.lengths_to_offsets(candidates["size"].to_numpy())[:-1] < max_bytes
    ]
    return hashed_df.filter(
        F.col("draw") <= int(sampled_hashes.max(initial=-(2**63)))
    ).dropDuplicates(["draw"])
