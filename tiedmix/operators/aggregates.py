"""Individual EM steps as DataFrame aggregations over caller-supplied memberships.

A row is valid only if its vector has exactly ``d`` finite values and its memberships exactly ``k``;
other rows are ignored. Memberships are used as given, without normalization. Every aggregate is
combined map-side before the shuffle, so groups can be arbitrarily large.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    coalesce,
    col,
    count,
    get,
    lit,
    posexplode,
    try_divide,
)
from pyspark.sql.types import StructType

from tiedmix.errors import ArgumentError, TrainingError
from tiedmix.functions.matrices import array_literal, collect_ordered
from tiedmix.functions.vectors import as_vector, is_valid_vector
from tiedmix.mixture import Formulas, Mixture, normalize_log_scores
from tiedmix.moments import Sums, add_sums, compute_component_sums
from tiedmix.plans.arrow import (
    coalesce_batches,
    group_indices_by_key,
    to_arrow,
    to_points,
)
from tiedmix.plans.frames import arrow_schema

SUM_COLUMNS = ("n_rows", "mass", "shift_i", "shift_j", "spread")
_CELL_SCHEMA = (
    "component int, i int, j int, n_rows bigint, mass double, shift_i double, shift_j double, "
    "spread double"
)
_CHUNK_BYTES = 4 << 20
# Maximum number of values a task buffers before flushing its partial sums.
_HELD_NUMBERS = 1_000_000


def compute_group_means(rows: DataFrame, column: str, key: str, d: int) -> DataFrame:
    """Return ``(key, dim, n_rows, mean)``: each group's mean vector, one row per dimension."""
    return (
        rows.where(is_valid_vector(column, d))
        .select(key, posexplode(column).alias("dim", "element"))
        .groupBy(key, "dim")
        .agg(
            count("*").alias("n_rows"), avg(col("element").cast("double")).alias("mean")
        )
    )


def compute_mean_vectors(rows: DataFrame, column: str, key: str, d: int) -> DataFrame:
    """Return ``(key, mean)``: each group's mean vector as an array."""
    means_df = compute_group_means(rows, column, key, d)
    return means_df.groupBy(key).agg(collect_ordered("mean", "dim").alias("mean"))


def _filter_valid_rows(
    rows: DataFrame, column: str, memberships: str, k: int, d: int
) -> DataFrame:
    return rows.where(is_valid_vector(column, d) & is_valid_vector(memberships, k))


def update_weight(
    rows: DataFrame,
    column: str,
    memberships: str,
    k: int,
    d: int,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return ``(*by, component, dim, weight, mean, n_rows)``: mixing weights and weighted means.

    The mean of a component whose memberships sum to 0 is null.
    """
    membership = col("share")
    weighted_sums = array(
        *(F.sum(membership * col("point")[dim]) for dim in range(d))
    ).alias("totals")
    exploded_memberships = posexplode(as_vector(memberships)).alias(
        "component", "share"
    )
    return (
        _filter_valid_rows(rows, column, memberships, k, d)
        .select(*by, col(column).alias("point"), exploded_memberships)
        .groupBy(*by, "component")
        .agg(count("*").alias("n_rows"), F.sum(membership).alias("mass"), weighted_sums)
        .select("*", posexplode("totals").alias("dim", "total"))
        .select(
            *by,
            "component",
            "dim",
            (col("mass") / col("n_rows")).alias("weight"),
            try_divide("total", "mass").alias("mean"),
            "n_rows",
        )
    )


class Components:
    """Component weights (not necessarily normalized) and means, without a covariance."""

    def __init__(self, weights: Sequence, means: Sequence):
        self.weights = np.array(weights, float)
        self.means = np.array(means, float)
        if self.means.ndim != 2 or self.weights.shape != self.means.shape[:1]:
            raise ArgumentError("there must be one weight for each row of the means")
        self.k, self.d = self.means.shape

    @classmethod
    def from_cells(cls, cells: DataFrame) -> "Components":
        """Collect the ungrouped result of `update_weight`. Every weight must be positive."""
        table = cells.toArrow().sort_by(
            [("component", "ascending"), ("dim", "ascending")]
        )
        if not len(table):
            raise TrainingError(
                "no usable rows: no point and membership are both complete and finite"
            )
        d = table["dim"][-1].as_py() + 1
        weights = table["weight"].to_numpy()[::d]
        if weights.min() <= 0:
            raise TrainingError(
                f"empty component: component {weights.argmin()} has no weight"
            )
        return cls(weights, table["mean"].to_numpy().reshape(-1, d))


class GroupAccumulator:
    """Accumulates `compute_component_sums` per group within a task, about a model's means."""

    def __init__(self, model: Mixture | Components):
        self._model = model
        self._totals = {}

    def add(self, keys, vectors, memberships=None) -> Iterator[tuple[object, Sums]]:
        """Accumulate valid rows, yielding partial sums whenever the buffer limit is exceeded.

        Memberships default to the model's posteriors.
        """
        model = self._model
        points = to_points(vectors, model.d)
        if memberships is None:
            membership_matrix = model.memberships(model.fast_distances(points))
        else:
            membership_matrix = to_points(memberships, model.k)
        for key, idx in group_indices_by_key(keys):
            sums = compute_component_sums(
                points.take(idx, axis=1),
                membership_matrix.take(idx, axis=1),
                model.means,
            )
            self._totals[key] = add_sums(self._totals.get(key), sums)
            if len(self._totals) * sums["spread"].size > _HELD_NUMBERS:
                yield from self.drain()

    def drain(self) -> Iterator[tuple[object, Sums]]:
        """Yield the buffered partial sums and clear the buffer."""
        while self._totals:
            yield self._totals.popitem()


def _sums_to_cell_batch(key, sums: Sums, schema: pa.Schema) -> pa.RecordBatch:
    component, i, j = np.indices(sums["spread"].shape, np.int32).reshape(3, -1)
    columns = [
        pa.repeat(pa.scalar(key, schema[0].type), len(i)),
        component,
        i,
        j,
        np.full(len(i), int(sums["n_rows"])),
        sums["mass"][component],
        sums["shift"][component, i],
        sums["shift"][component, j],
        sums["spread"].ravel(),
    ]
    return pa.record_batch(columns, schema=schema)


def merge_group_sums(cells: DataFrame, key: str) -> DataFrame:
    """Merge `compute_group_sums` rows by summing within each ``(key, component, i, j)``."""
    sum_exprs = (F.sum(name).alias(name) for name in SUM_COLUMNS)
    return cells.groupBy(key, "component", "i", "j").agg(*sum_exprs)


def compute_group_sums(
    rows: DataFrame,
    key: str,
    column: str,
    model: Mixture | Components,
    memberships: str | None = None,
) -> DataFrame:
    """Return each group's sufficient statistics, one row per ``(key, component, i, j)``.

    With ``r`` a point's deviation from the component's mean in ``model``, and ``z`` its membership
    (by default its posterior), ``mass``, ``shift_i``, ``shift_j`` and ``spread`` are the sums of
    ``z``, ``z r_i``, ``z r_j`` and ``z r_i r_j``. These columns and ``n_rows`` are additive.
    """
    vector_lengths = (
        {column: model.d, memberships: model.k} if memberships else {column: model.d}
    )
    for name, length in vector_lengths.items():
        rows = rows.where(is_valid_vector(name, length))
    rows = rows.select(key, *(as_vector(name).alias(name) for name in vector_lengths))
    schema = StructType([rows.schema[0], *StructType.fromDDL(_CELL_SCHEMA)])
    cell_schema = arrow_schema(schema)

    def compute_partial_sums(batches):
        acc = GroupAccumulator(model)
        for chunk in coalesce_batches(batches, _CHUNK_BYTES):
            yield from (
                _sums_to_cell_batch(*group, cell_schema)
                for group in acc.add(*chunk.columns)
            )
        yield from (_sums_to_cell_batch(*group, cell_schema) for group in acc.drain())

    return merge_group_sums(rows.mapInArrow(compute_partial_sums, schema), key)


def update_covariance(
    rows: DataFrame,
    column: str,
    memberships: str,
    model: Mixture | Components,
    formulas: Formulas = Formulas.STANDARD,
    by: str | None = None,
) -> DataFrame:
    """Return ``([by,] i, j, covariance, n_rows)``: the shared covariance about a model's means.

    Only weights and means are needed, so ``model`` can be the `Components` from `update_weight`.
    `LITERAL` mode divides each component's scatter by ``k`` times its weight.
    """
    scatter = col("spread")
    if Formulas(formulas) is Formulas.LITERAL:
        scatter /= get(array_literal(model.k * model.weights), "component")
    key = by or "whole_table"
    keyed_df = rows if by else rows.withColumn(key, lit(True))
    return (
        compute_group_sums(keyed_df, key, column, model, memberships)
        .groupBy(*([by] if by else []), "i", "j")
        .agg(
            F.sum(scatter / col("n_rows")).alias("covariance"),
            F.max("n_rows").alias("n_rows"),
        )
    )


def log_likelihood(
    rows: DataFrame,
    column: str,
    memberships: str,
    model: Mixture,
    formulas: Formulas = Formulas.STANDARD,
    by: Sequence[str] = (),
    weight_sum: float = 1.0,
) -> DataFrame:
    """Return ``(*by, n_rows, expected_log_likelihood, log_likelihood)``; zeros for empty input.

    The first total weights each ``ln(weight * density)`` by the supplied membership, with the
    normalizing constant that ``formulas`` selects. The second is the data's log-likelihood. For
    weights that do not sum to 1, pass `Mixture.rescaled` and their ``weight_sum``.
    """
    log_scale = np.log(weight_sum)
    offset = model.log_constant(formulas) - model.log_constant()

    def compute_log_likelihoods(
        vectors: pa.Array, membership_vectors: pa.Array
    ) -> pa.Array:
        log_joint = (
            model.log_joint(model.fast_distances(to_points(vectors, model.d)))
            + log_scale
        )
        expected = np.einsum(
            "kn,kn->n", to_points(membership_vectors, model.k), log_joint + offset
        )
        return to_arrow(
            {
                "expected": expected,
                "observed": normalize_log_scores(log_joint).log_density,
            }
        )

    row_likelihoods = arrow_udf(
        compute_log_likelihoods, "expected double, observed double"
    )(column, memberships)
    return (
        _filter_valid_rows(rows, column, memberships, model.k, model.d)
        .select(*by, row_likelihoods.alias("row"))
        .groupBy(*by)
        .agg(
            count("*").alias("n_rows"),
            coalesce(F.sum("row.expected"), lit(0.0)).alias("expected_log_likelihood"),
            coalesce(F.sum("row.observed"), lit(0.0)).alias("log_likelihood"),
        )
    )


class MStepResult(NamedTuple):
    """The parameters and statistics that an M-step computes from points and memberships."""

    components: Components
    covariance: np.ndarray
    n_rows: int
    expected_log_likelihood: float


def m_step(
    rows: DataFrame,
    column: str,
    memberships: str,
    k: int,
    d: int,
    formulas: Formulas = Formulas.STANDARD,
) -> MStepResult:
    """Run an M-step by chaining `update_weight`, `update_covariance` and `log_likelihood`."""
    components = Components.from_cells(update_weight(rows, column, memberships, k, d))
    cells = update_covariance(rows, column, memberships, components, formulas).toArrow()
    covariance = np.empty((d, d))
    covariance[cells["i"], cells["j"]] = cells["covariance"]
    model = Mixture.rescaled(components.weights, components.means, covariance)
    totals = log_likelihood(
        rows, column, memberships, model, formulas, weight_sum=components.weights.sum()
    ).first()
    return MStepResult(
        components, covariance, totals.n_rows, totals.expected_log_likelihood
    )
