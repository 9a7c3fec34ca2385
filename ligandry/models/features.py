"""Model features for a compound: descriptor columns or fingerprint bits."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ligandry.arrays import offsets
from ligandry.functions.descriptors import DESCRIPTORS
from ligandry.functions.sql import all_finite, is_present

# MLlib's trees store a dense row per compound, so unfolded fingerprints are too large to train on.
MAX_BIT_FEATURES = 1 << 16

VECTOR_COLUMN = "feature_vector"


def zero_filled_values_sql(names: Sequence[str] = DESCRIPTORS) -> str:
    """Build SQL for the descriptors as an array of doubles, filling missing values with 0."""
    return f"array({', '.join(f'IF({is_present(name)}, double({name}), 0D)' for name in names)})"


def missing_count_sql(names: Sequence[str] = DESCRIPTORS) -> str:
    return " + ".join(f"int(NOT {is_present(name)})" for name in names)


def filter_complete_rows(
    df: DataFrame, names: Sequence[str] = DESCRIPTORS
) -> DataFrame:
    """Keep rows usable for training: those whose activity and descriptors are all finite."""
    return df.where(all_finite([*names, "activity"]))


@dataclass(frozen=True)
class Features:
    """Feature names in model order: column names, or ``<fp_spec>:<bit>`` if ``are_bits``."""

    names: Sequence[str] = DESCRIPTORS
    are_bits: bool = False

    @classmethod
    def bits_of(cls, fingerprints_df: DataFrame) -> "Features":
        bits_df = fingerprints_df.selectExpr(
            "fp_spec", "explode(on_bits) AS bit"
        ).distinct()
        distinct_bits = bits_df.take(MAX_BIT_FEATURES + 1)
        if len(distinct_bits) > MAX_BIT_FEATURES:
            raise ValueError(
                f"Fold the fingerprints to at most {MAX_BIT_FEATURES} bits in all"
            )
        return cls(
            [f"{spec}:{bit}" for spec, bit in sorted(distinct_bits)], are_bits=True
        )

    def values(self) -> Column:
        """Return an array column of descriptor values in model order, or of on-bit names."""
        if self.are_bits:
            return F.expr("transform(on_bits, bit -> concat(fp_spec, ':', bit))")
        return F.expr(zero_filled_values_sql(self.names))

    def assemble(self, df: DataFrame) -> DataFrame:
        """Add the ``feature_vector`` column."""
        if not self.are_bits:
            return df.withColumn(VECTOR_COLUMN, array_to_vector(self.values()))
        bit_names_df = df.withColumn("bit_names", self.values())
        return self._bit_encoder.transform(bit_names_df).drop("bit_names")

    @cached_property
    def _bit_encoder(self) -> CountVectorizerModel:
        return CountVectorizerModel.from_vocabulary(
            self.names, "bit_names", VECTOR_COLUMN, binary=True
        )


def to_feature_matrix(values: pa.ListArray, names: Sequence[str]) -> np.ndarray:
    """Convert a batch of ``Features.values`` to a dense matrix with one column per feature.

    Unknown bits go to an extra trailing column that the model ignores.
    """
    if pa.types.is_floating(values.type.value_type):
        return values.flatten().to_numpy().reshape(len(values), len(names))
    bits = values.flatten()
    column_indices = pc.index_in(bits, pa.array(names, bits.type)).fill_null(len(names))
    matrix = np.zeros((len(values), len(names) + 1), np.uint8)
    matrix[
        np.arange(len(values)).repeat(values.value_lengths().fill_null(0)),
        column_indices,
    ] = 1
    return matrix


def to_feature_indices(values: pa.ListArray, names: Sequence[str]) -> pa.ListArray:
    """Map each row of ``Features.values`` to unique indices in ``names``, dropping unknown bits."""
    bits = values.flatten()
    feature_idx = pc.index_in(bits, pa.array(names, bits.type)).fill_null(-1).to_numpy()
    row_idx = np.arange(len(values)).repeat(values.value_lengths().fill_null(0))
    flat_idx = np.sort((row_idx * len(names) + feature_idx)[feature_idx >= 0])
    row_idx, feature_idx = np.divmod(
        flat_idx[np.diff(flat_idx, prepend=-1) > 0], len(names)
    )
    downcast_idx = feature_idx.astype(np.min_scalar_type(len(names) - 1))
    return pa.ListArray.from_arrays(
        offsets(row_idx, len(values)).astype(np.int32), downcast_idx
    )
