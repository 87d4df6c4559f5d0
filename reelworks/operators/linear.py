"""Sparse linear system solver that keeps both the matrix and the solution in DataFrames."""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from reelworks.operators.joins import join_lookup
from reelworks.operators.ranking import top_k
from reelworks.sources.scratch import cut_lineage, materialize

MAX_ITERATIONS = 500

# Each iteration broadcasts five values for at most this many unknowns: the hubs, which have the most matrix entries.
MAX_BROADCAST_UNKNOWNS = 10_000

# Fewer matrix entries than this do not justify the overhead of a separate task.
_ENTRIES_PER_TASK = 20_000

# Terms summed over all unknowns in each iteration: r is the residual, d the search direction and p = A d.
_DOT_PRODUCT_TERMS = {
    "dp": "d * p",
    "rr": "r * r",
    "rp": "r * p",
    "pp": "p * p",
    "scaled_rr": "r * r / diagonal",
    "scaled_rp": "r * p / diagonal",
    "scaled_pp": "p * p / diagonal",
}


class NotConvergedError(RuntimeError):
    """Raised when the solver hits the iteration limit before reaching the tolerance."""


class _PartitionedMatrix(NamedTuple):
    """The matrix in ``tasks`` partitions: the ``hubs`` columns partitioned ``by_row``, any others ``by_column``."""

    tasks: int
    by_row: DataFrame
    hubs: DataFrame | None = None
    by_column: DataFrame | None = None


def solve(
    unknowns: DataFrame,
    off_diagonal: DataFrame,
    tolerance: float,
    max_steps: int = MAX_ITERATIONS,
) -> DataFrame:
    """Solve ``A x = b`` for a symmetric, positive semi-definite ``A`` and return ``unknowns`` with an ``x`` column.

    ``unknowns`` has each equation's ``id``, its ``diagonal`` entry of ``A`` and its ``target`` in ``b``.
    ``off_diagonal`` has one row per symmetric pair of entries, with the ids ``a`` and ``b`` and their ``value``.
    Iteration stops once the Euclidean norm of the residual is at most ``tolerance``.

    Uses the conjugate gradient method with a Jacobi (diagonal) preconditioner, which needs several times fewer
    iterations than fixed-point iteration. The matrix is partitioned once, and at any system size only a few sums
    and the hubs' state pass through the driver. If all unknowns are hubs, an iteration needs no shuffle.
    """
    unknowns = materialize(unknowns.withColumn("row", F.monotonically_increasing_id()))
    num_unknowns, squared_norm = unknowns.agg(
        F.count(F.lit(1)), F.coalesce(F.sum(F.pow("target", 2)), F.lit(0.0))
    ).first()
    can_broadcast = num_unknowns <= MAX_BROADCAST_UNKNOWNS
    # Force a sort-merge join: materialized unknowns compress so well that Spark would broadcast millions of them.
    indexed_unknowns = unknowns if can_broadcast else unknowns.hint("merge")
    state = unknowns.selectExpr(
        "row", "double(diagonal) AS diagonal", "0d AS x", "double(target) AS r"
    )
    state = state.withColumn("d", F.col("r") / F.col("diagonal"))
    sum_exprs = [
        F.expr(f"sum({term}) AS {name}") for name, term in _DOT_PRODUCT_TERMS.items()
    ]

    with _partition_and_cache(
        _build_indexed_matrix(indexed_unknowns, off_diagonal), can_broadcast
    ) as matrix:
        steps = 0
        while not squared_norm <= tolerance**2:
            if steps == max_steps:
                raise NotConvergedError(
                    f"residual {squared_norm**0.5:.3g} is above {tolerance:.3g} at step {steps}"
                )
            state, dot_products = _checkpoint_and_sum(
                _with_matrix_product(state, matrix), sum_exprs
            )
            state, squared_norm = _update_solution(state, dot_products)
            steps += 1
    return indexed_unknowns.join(state.select("row", "x"), "row").drop("row")


def _update_solution(
    state: DataFrame, dots: dict[str, float]
) -> tuple[DataFrame, float]:
    """Take one step along the search direction and return the new state and its squared residual norm."""
    # The next residual is r - step_size * p, so its norms follow from the dot products without another pass.
    step_size = dots["scaled_rr"] / dots["dp"]
    squared_norm = dots["rr"] - 2 * step_size * dots["rp"] + step_size**2 * dots["pp"]
    beta = (
        1
        + (step_size**2 * dots["scaled_pp"] - 2 * step_size * dots["scaled_rp"])
        / dots["scaled_rr"]
    )
    next_state = state.selectExpr(
        "row",
        "diagonal",
        f"x + {step_size!r}d * d AS x",
        f"r - {step_size!r}d * p AS r",
        f"(r - {step_size!r}d * p) / diagonal + {beta!r}d * d AS d",
    )
    return next_state, squared_norm


def _build_indexed_matrix(unknowns: DataFrame, off_diagonal: DataFrame) -> DataFrame:
    """Return the diagonal and both triangles of the matrix as (row, column, value) entries."""
    for id_col, index_col in (("a", "row"), ("b", "column")):
        off_diagonal = join_lookup(
            off_diagonal,
            unknowns.select(F.col("id").alias(id_col), F.col("row").alias(index_col)),
            [id_col],
        )
    symmetric_entries = off_diagonal.selectExpr(
        "stack(2, row, column, column, row) AS (row, column)", "double(value) AS value"
    )
    return symmetric_entries.union(
        unknowns.selectExpr("row", "row AS column", "double(diagonal) AS value")
    )


@contextmanager
def _partition_and_cache(
    matrix: DataFrame, can_broadcast: bool
) -> Iterator[_PartitionedMatrix]:
    """Partition and cache the matrix so that each task's products aggregate into few rows.

    A row has at most one entry per hub, and no non-hub column has more entries than the smallest hub column,
    so neither needs splitting across tasks. Lost partitions are recomputed from the materialized matrix.
    """
    materialized = materialize(matrix)
    max_partitions = int(matrix.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_partitions = min(materialized.count() // _ENTRIES_PER_TASK + 1, max_partitions)
    if can_broadcast:
        partitioned = _PartitionedMatrix(
            num_partitions, materialized.repartition(num_partitions, "row").persist()
        )
    else:
        densest_columns = top_k(
            materialized.groupBy("column").count(),
            [F.desc("count"), "column"],
            MAX_BROADCAST_UNKNOWNS,
        )
        hubs = F.broadcast(materialize(densest_columns.select("column")))
        by_row = (
            materialized.join(hubs, "column", "left_semi")
            .repartition(num_partitions, "row")
            .persist()
        )
        by_column = (
            materialized.join(hubs, "column", "left_anti")
            .repartition(num_partitions, "column")
            .persist()
        )
        partitioned = _PartitionedMatrix(num_partitions, by_row, hubs, by_column)
    try:
        yield partitioned
    finally:
        partitioned.by_row.unpersist()
        if partitioned.by_column is not None:
            partitioned.by_column.unpersist()


def _with_matrix_product(state: DataFrame, matrix: _PartitionedMatrix) -> DataFrame:
    """Add ``p = A d`` to the state. Each unknown's existing state is carried through on its diagonal entry."""
    column_state = state.withColumnRenamed("row", "column")
    if matrix.hubs is None:
        entries = matrix.by_row.join(F.broadcast(column_state), "column")
    else:
        hub_entries = matrix.by_row.join(
            F.broadcast(column_state.join(matrix.hubs, "column", "left_semi")), "column"
        )
        partitioned_state = column_state.repartition(matrix.tasks, "column").hint(
            "shuffle_hash"
        )
        entries = hub_entries.unionByName(
            matrix.by_column.join(partitioned_state, "column")
        )
    state_exprs = [
        F.expr(f"max(if(row = column, {name}, NULL)) AS {name}")
        for name in ("diagonal", "x", "r", "d")
    ]
    return entries.groupBy("row").agg(*state_exprs, F.expr("sum(value * d) AS p"))


def _checkpoint_and_sum(
    state: DataFrame, sum_exprs: list[Column]
) -> tuple[DataFrame, dict[str, float]]:
    observation = Observation()
    return cut_lineage(state.observe(observation, *sum_exprs)), observation.get
