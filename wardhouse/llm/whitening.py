"""PCA whitening of embeddings using an incremental eigendecomposition of their covariance.

Each partition maintains a spectrum through centred rank-one updates, and the spectra are tree-reduced
with further updates. A final pass projects the covariance onto the leading directions, and the
eigenvectors of that small matrix (Rayleigh-Ritz) correct the accumulated rounding error.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.llm.frames import working_tables
from wardhouse.llm.spectra import Spectrum
from wardhouse.llm.tasks import limit_arrow_batch_size, broadcast_model

_SPECTRUM_SCHEMA = (
    "count long, mean array<double>, values array<double>, vectors array<double>"
)
_BLOCK_VALUES = 2**21
# Maximum number of spectra merged by one task, or by the driver in the final step.
_FAN_IN = 16
# Components included in the refinement step in addition to those requested.
_EXTRA_COMPONENTS = 8
# Variances below this fraction of the largest are treated as rounding noise.
_RELATIVE_NOISE_FLOOR = 1e-12


@dataclass(frozen=True)
class Whitening:
    """Whitening model fitted on `count` vectors: leading unit `components` as columns, with descending `variances`.

    The mean is `origin + offset`. The origin is an input vector, which avoids precision loss when the mean is large.
    """

    count: int
    origin: np.ndarray
    offset: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def dimensions(self) -> int:
        """The dimensionality of the input vectors."""
        return len(self.origin)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / self.total_variance

    @property
    def projection(self) -> np.ndarray:
        """The matrix that maps centred vectors to unit-variance coordinates."""
        return self.components / np.sqrt(self.variances)


def is_finite_vector(vector: Column) -> Column:
    """Return whether a vector is non-empty and all its entries are finite. The result is never null."""
    return F.coalesce(
        (F.size(vector) > 0) & F.forall(vector, lambda entry: F.abs(entry) < math.inf),
        F.lit(False),
    )


def fit_whitening(
    vectors: DataFrame, components: int = 16, column: str = "embedding"
) -> Whitening:
    """Fit a whitening model from the leading eigenvectors of a vector column's population covariance.

    Vectors are excluded if they are null or empty, contain a null or non-finite entry, or differ from the most
    common length (ties go to the longer). Duplicate rows all count, and other columns are ignored. Zero-variance
    directions are dropped, so small inputs may yield fewer components, and zero or one vector yields none. Each
    component's largest-magnitude entry is positive; the basis is arbitrary for equal eigenvalues. The input is
    scanned three times. Each task holds a few d x d matrices for vectors of length d, regardless of row count.
    """
    vector = _as_doubles(column)
    by_length = (
        vectors.filter(is_finite_vector(vector))
        .select(vector.alias("vector"))
        .groupBy(F.size("vector"))
    )
    length_stats = by_length.agg(F.count("*"), F.min("vector")).toDF(
        "length", "rows", "origin"
    )
    length_stats = length_stats.orderBy(F.desc("rows"), F.desc("length")).first()
    if length_stats is None:
        return Whitening(
            0, np.zeros(0), np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0
        )
    origin = np.array(length_stats.origin)
    valid_vectors = _select_valid_vectors(vectors, column, len(origin))
    spectrum = _tree_merge_spectra(
        _compute_partition_spectra(valid_vectors, origin), len(origin)
    )
    basis = spectrum.vectors[:, ::-1][:, : components + _EXTRA_COMPONENTS]
    variances, rotation = np.linalg.eigh(
        _projected_covariance(valid_vectors, origin, spectrum.mean, basis)
    )
    top_indices = np.flatnonzero(variances > _RELATIVE_NOISE_FLOOR * variances[-1])[
        ::-1
    ][:components]
    refined_basis = basis @ rotation[:, top_indices]
    refined_basis *= np.sign(
        refined_basis[np.abs(refined_basis).argmax(axis=0), np.arange(len(top_indices))]
    )
    total_variance = spectrum.values.sum() / spectrum.count
    return Whitening(
        spectrum.count,
        origin,
        spectrum.mean,
        refined_basis,
        variances[top_indices],
        total_variance,
    )


def whiten(
    vectors: DataFrame,
    model: Whitening,
    column: str = "embedding",
    output: str = "whitened",
) -> DataFrame:
    """Add a column with each vector centred, projected onto the components and scaled to unit variance.

    The result is null for vectors that fitting would exclude. Does not shuffle, and identical vectors get
    identical results. Other columns are preserved, but an existing `output` column is overwritten. Empty
    input produces empty output.
    """
    model_bc = broadcast_model(vectors.sparkSession, model)

    def whiten_batch(batch: pa.Array) -> pa.Array:
        fitted = model_bc.value
        coordinates = (
            _to_shifted_matrix(batch.drop_null(), fitted.origin) - fitted.offset
        ) @ fitted.projection
        is_valid = batch.is_valid().to_numpy(zero_copy_only=False)
        offsets = np.append(0, np.cumsum(is_valid) * len(fitted.variances)).astype(
            np.int32
        )
        return pa.ListArray.from_arrays(
            offsets, coordinates.ravel(), mask=pa.array(~is_valid)
        )

    limit_arrow_batch_size(vectors.sparkSession)
    valid_vector = F.when(
        _is_valid_vector(_as_doubles(column), model.dimensions), _as_doubles(column)
    )
    # Marked nondeterministic only to stop the optimizer from inlining the UDF into a later filter and running it twice.
    return vectors.withColumn(
        output,
        F.arrow_udf(whiten_batch, "array<double>").asNondeterministic()(valid_vector),
    )


def identity_error(
    vectors: DataFrame, model: Whitening, column: str = "embedding"
) -> float:
    """Return the maximum absolute difference between the whitened covariance and the identity matrix.

    Measures fit quality on the training vectors and drift on other vectors. Returns 0 if there are no components.
    """
    if not len(model.variances):
        return 0.0
    valid_vectors = _select_valid_vectors(vectors, column, model.dimensions)
    covariance = _projected_covariance(
        valid_vectors, model.origin, model.offset, model.projection
    )
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def _as_doubles(column: str) -> Column:
    return F.col(column).cast("array<double>")


def _is_valid_vector(vector: Column, dimensions: int) -> Column:
    return is_finite_vector(vector) & (F.size(vector) == dimensions)


def _select_valid_vectors(
    vectors: DataFrame, column: str, dimensions: int
) -> DataFrame:
    limit_arrow_batch_size(vectors.sparkSession)
    return vectors.select(_as_doubles(column).alias("vector")).filter(
        _is_valid_vector(F.col("vector"), dimensions)
    )


def _to_shifted_matrix(vectors: pa.Array, origin: np.ndarray) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), len(origin)) - origin


def _spectrum_to_row(spectrum: Spectrum) -> pa.Table:
    arrays = {
        name: [getattr(spectrum, name).ravel()]
        for name in ("mean", "values", "vectors")
    }
    return pa.table({"count": [spectrum.count], **arrays})


def _merge_spectrum_rows(spectra: pa.Table, dimensions: int) -> Spectrum:
    """Merge the spectra in a table in `part` order, so that retries give the same floating-point result."""

    def read_spectrum(row: int) -> Spectrum:
        mean, values, vectors = (
            spectra[name][row].values.to_numpy()
            for name in ("mean", "values", "vectors")
        )
        return Spectrum(
            spectra["count"][row].as_py(),
            mean,
            values,
            vectors.reshape(dimensions, dimensions),
        )

    return reduce(
        Spectrum.merged,
        map(read_spectrum, spectra["part"].to_numpy().argsort()),
        Spectrum.empty(dimensions),
    )


def _compute_partition_spectra(vectors: DataFrame, origin: np.ndarray) -> DataFrame:
    def compute_spectrum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spectrum, buffer = Spectrum.empty(len(origin)), []
        for batch in batches:
            buffer.append(_to_shifted_matrix(batch["vector"], origin))
            if sum(matrix.size for matrix in buffer) >= _BLOCK_VALUES:
                spectrum, buffer = spectrum.with_rows(np.concatenate(buffer)), []
        if sum(map(len, buffer)):
            spectrum = spectrum.with_rows(np.concatenate(buffer))
        if spectrum.count:
            yield from _spectrum_to_row(spectrum).to_batches()

    return vectors.mapInArrow(compute_spectrum, _SPECTRUM_SCHEMA).withColumn(
        "part", F.spark_partition_id()
    )


def _tree_merge_spectra(spectra: DataFrame, dimensions: int) -> Spectrum:
    def merge_group(group: pa.Table) -> pa.Table:
        part = pa.array([group["part"][0].as_py() // _FAN_IN], pa.int32())
        return _spectrum_to_row(_merge_spectrum_rows(group, dimensions)).append_column(
            "part", part
        )

    with working_tables() as materialize:
        spectra = materialize(spectra)
        n_partitions = 1 + spectra.agg(F.max("part")).first()[0]
        while n_partitions > _FAN_IN:
            n_partitions, group = math.ceil(n_partitions / _FAN_IN), F.floor(
                F.col("part") / _FAN_IN
            )
            # Set the partition count to prevent size-based coalescing: the rows are few but expensive to merge.
            repartitioned = spectra.withColumn("group", group).repartition(
                n_partitions, "group"
            )
            spectra = repartitioned.groupBy("group").applyInArrow(
                merge_group, f"{_SPECTRUM_SCHEMA}, part int"
            )
        return _merge_spectrum_rows(spectra.toArrow(), dimensions)


def _projected_covariance(
    vectors: DataFrame, origin: np.ndarray, offset: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute the covariance of the centred vectors projected onto `basis` by summing per-partition moments."""
    basis_bc = broadcast_model(vectors.sparkSession, basis)
    size = basis.shape[1] + 1

    def sum_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((size, size))
        for batch in batches:
            coords = np.insert(
                (_to_shifted_matrix(batch["vector"], origin) - offset) @ basis_bc.value,
                0,
                1.0,
                axis=1,
            )
            sums += coords.T @ coords
        yield pa.record_batch({"entry": np.arange(sums.size), "value": sums.ravel()})

    entries = (
        vectors.mapInArrow(sum_moments, "entry long, value double")
        .groupBy("entry")
        .sum("value")
        .toArrow()
    )
    sums = np.zeros((size, size))
    sums.flat[entries[0].to_numpy()] = entries[1].to_numpy()
    moments = sums / max(sums[0, 0], 1)
    return moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
