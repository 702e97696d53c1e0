"""PCA whitening of embeddings using a frequency-weighted covariance.

Vectors are deduplicated first. The mean and covariance are weighted sums over the distinct vectors, which each task
computes as matrix products of centred batches. Each distinct vector is whitened once and joined back to its rows.
The driver holds one dimensions x dimensions matrix, regardless of the row count.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import asdict, dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clausegrid.llm.common.columns import unique_column_name
from clausegrid.llm.common.frames import lookup, save
from clausegrid.session import apply_runtime_defaults

# Components with less than this fraction of the largest variance are treated as rounding error.
RANK_TOLERANCE = 1e-11
# Sums of products of larger entries could overflow, and a single such vector would corrupt the whole fit.
MAX_ENTRY = 1e140
# Results for the most frequent vectors are broadcast, up to this many values in total.
_BROADCAST_VALUES = 1 << 20


@dataclass(frozen=True)
class Moments:
    """The total `weight`, weighted sum of `offsets` from a reference vector (`origin`), and covariance of a vector set.

    Offsets stay small even when the vectors are far from zero, and are exact for integer-valued vectors.
    """

    weight: int
    origin: np.ndarray
    offsets: np.ndarray
    covariance: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return vectors - self.origin - self.offsets / max(self.weight, 1)

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two vector sets without rescanning them (Chan, Golub and LeVeque, 1979)."""
        if not (self.weight and other.weight):
            return self if self.weight else other
        if len(self.origin) != len(other.origin):
            raise ValueError("The vectors of both lots must have the same length.")
        weight = self.weight + other.weight
        offsets = other.offsets + other.weight * (other.origin - self.origin)
        fraction = other.weight / weight
        mean_delta = offsets / other.weight - self.offsets / self.weight
        within = (1 - fraction) * self.covariance + fraction * other.covariance
        between = (1 - fraction) * fraction * np.outer(mean_delta, mean_delta)
        return Moments(weight, self.origin, self.offsets + offsets, within + between)


@dataclass(frozen=True)
class WhiteningModel:
    """Unit principal `axes`, one per column, by descending variance. Each one's largest-magnitude entry is positive."""

    moments: Moments
    axes: np.ndarray
    variances: np.ndarray

    @classmethod
    def of(cls, moments: Moments, components: int | None) -> "WhiteningModel":
        variances, axes = np.linalg.eigh(moments.covariance)
        top_indices = np.flatnonzero(
            variances > RANK_TOLERANCE * variances.max(initial=0)
        )[::-1][:components]
        signs = [np.sign(axis[abs(axis).argmax()]) for axis in axes.T[top_indices]]
        return cls(moments, axes[:, top_indices] * signs, variances[top_indices])

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.variances / np.trace(self.moments.covariance)

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return self.moments.centred(vectors) @ self.axes / np.sqrt(self.variances)

    def to_json(self) -> str:
        """Serialize the model, including the axes, which can differ between machines when variances are tied."""
        return json.dumps(asdict(self), default=np.ndarray.tolist)

    @classmethod
    def from_json(cls, text: str) -> "WhiteningModel":
        fields = json.loads(text)
        stored = fields["moments"]
        variances = np.array(fields["variances"])
        origin = np.array(stored["origin"])
        offsets = np.array(stored["offsets"])
        size = len(stored["origin"])
        moments = Moments(
            stored["weight"],
            origin,
            offsets,
            np.reshape(stored["covariance"], (size, size)),
        )
        return cls(
            moments, np.reshape(fields["axes"], (size, len(variances))), variances
        )


class Whitening:
    """Whitens an array `column` onto its top `components` principal axes (all by default).

    With `count_copies`, each vector is weighted by its row count. Otherwise it counts once, so that duplicates do not
    bias the axes. A previously fitted `model` is applied without refitting.

    A vector is excluded and gets a null result if it is null or empty, has an entry that is null, NaN or at least
    MAX_ENTRY in magnitude, or differs from the most common length (ties go to the longest). Zero-variance directions
    are dropped, so input with only identical vectors yields empty arrays. For tied variances the orthogonal axes are
    arbitrary but the same for all rows. Duplicate rows are kept, no id is needed, and empty input gives empty output.
    """

    def __init__(
        self,
        rows: DataFrame,
        column: str = "embedding",
        components: int | None = None,
        count_copies: bool = True,
        model: WhiteningModel | None = None,
    ):
        apply_runtime_defaults(rows.sparkSession)
        self._rows = rows
        self._vector = rows[column].cast("array<double>")
        self._weight = (F.col("uses") if count_copies else F.lit(1)).alias("weight")
        vector_counts = rows.groupBy(self._vector.alias("vector")).agg(
            F.count("*").alias("uses")
        )
        valid_vector = F.when(
            is_finite_vector(F.col("vector"), MAX_ENTRY), F.col("vector")
        ).alias("vector")
        distinct = save(
            vector_counts.select(
                _digest(F.col("vector")).alias("key"), "uses", valid_vector
            )
        )

        origin = model.moments.origin if model else _select_reference_vector(distinct)
        self._distinct = distinct.withColumn(
            "vector", F.when(F.size("vector") == len(origin), F.col("vector"))
        )
        self.model = model or WhiteningModel.of(
            self._moments(self._distinct, "vector", origin), components
        )

    def rows(self) -> DataFrame:
        """Return all input rows with a `whitened` column (one value per component), replacing any existing one."""
        key = unique_column_name(self._rows, "_key")
        keyed = self._rows.withColumn(key, _digest(self._vector)).drop("whitened")
        max_hot_keys = _BROADCAST_VALUES // (len(self.model.variances) + 2)
        return lookup(
            keyed, self._whitened.withColumnRenamed("key", key), key, max_hot_keys
        ).drop(key)

    def identity_error(self) -> float:
        """Return the maximum absolute difference between the output's empirical covariance and the identity matrix."""
        size = len(self.model.variances)
        covariance = self._moments(
            self._whitened, "whitened", np.zeros(size)
        ).covariance
        return float(abs(covariance - np.eye(size)).max(initial=0))

    @cached_property
    def _whitened(self) -> DataFrame:
        model = self.model

        def whiten(vectors: pa.Array) -> pa.Array:
            is_valid = vectors.is_valid().to_numpy(zero_copy_only=False)
            results = model.whiten(_to_matrix(vectors.drop_null(), len(model.axes)))
            bounds = np.append(0, np.cumsum(is_valid)) * results.shape[1]
            return pa.ListArray.from_arrays(
                bounds, results.ravel(), mask=pa.array(~is_valid)
            )

        whitened = F.arrow_udf(whiten, "array<double>")("vector").alias("whitened")
        return save(self._distinct.select("key", "uses", whitened))

    def _moments(self, distinct: DataFrame, column: str, origin: np.ndarray) -> Moments:
        """Compute the moments in two passes, so that vectors are centred before they are multiplied."""
        weighted = distinct.select(F.col(column).alias("vector"), self._weight).dropna()
        size = len(origin)
        sums = _sum_over_blocks(
            weighted,
            size,
            size + 1,
            lambda x, weights: np.append(weights @ (x - origin), weights.sum()),
        )
        moments = Moments(int(sums[-1]), origin, sums[:-1], np.empty((0, 0)))

        def compute_scatter(vectors: np.ndarray, weights: np.ndarray) -> np.ndarray:
            centred = moments.centred(vectors)
            return ((centred.T * weights) @ centred)[np.tril_indices(size)]

        lower = np.zeros((size, size))
        lower[np.tril_indices(size)] = _sum_over_blocks(
            weighted, size, size * (size + 1) // 2, compute_scatter
        ) / max(moments.weight, 1)
        return Moments(
            moments.weight, origin, moments.offsets, lower + np.tril(lower, -1).T
        )


def is_finite_vector(vector: Column, limit: float = np.inf) -> Column:
    """Check that an array is non-empty, null-free and below `limit` in magnitude. Spark orders NaN above infinity."""
    no_nulls = F.size(F.array_compact(vector)) == F.size(vector)
    return (
        no_nulls & (F.array_min(vector) > -limit) & (F.array_max(vector) < limit)
    ).eqNullSafe(True)


def _digest(vector: Column) -> Column:
    """Hash a vector to a 128-bit join key. Spark's hash functions skip nulls, so the null count is included."""
    null_count = F.coalesce(
        F.array_size(vector) - F.array_size(F.array_compact(vector)), F.lit(-1)
    )
    return F.struct(
        F.xxhash64(null_count, vector).alias("high"),
        F.xxhash64(F.reverse(vector), null_count).alias("low"),
    )


def _select_reference_vector(distinct: DataFrame) -> np.ndarray:
    """Return the lexicographically smallest vector of the most common length."""
    by_length = distinct.dropna().groupBy(F.size("vector").alias("length"))
    length_stats = by_length.agg(
        F.sum("uses").alias("uses"), F.min("vector").alias("vector")
    )
    return np.array(
        length_stats.agg(F.max_by("vector", F.struct("uses", "length"))).first()[0]
        or []
    )


def _to_matrix(vectors: pa.Array, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dimensions)


def _sum_over_blocks(
    weighted: DataFrame,
    dimensions: int,
    size: int,
    block_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum the `size` values `block_fn` returns per (vector, weight) batch. A shuffle merges partial sums by element."""

    def sum_partition(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(size)
        for block in blocks:
            sums += block_fn(
                _to_matrix(block["vector"], dimensions),
                block["weight"].to_numpy().astype(np.float64),
            )
        yield pa.record_batch({"cell": np.flatnonzero(sums), "value": sums[sums != 0]})

    cells = (
        weighted.mapInArrow(sum_partition, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    totals = np.zeros(size)
    totals[cells[0].to_numpy()] = cells[1].to_numpy()
    return totals
