"""Joint estimation of agent skill and process difficulty.

The model is `score = overall mean + agent effect + process effect`, fitted by least squares with a ridge
penalty that shrinks agents and processes with few observations towards the mean. The normal equation for
each agent and process is

    (evaluations + penalty) * effect + sum(shared evaluations * counterpart effect) = excess

where `excess` is the sum of its mean-centred scores. The equations need only totals per agent and process.

There are usually few processes, so the agent effects can be eliminated in one pass, leaving a small dense system.
If there are too many processes, the full system is solved by conjugate gradients on DataFrames.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_distinct, lit, struct

from gradewell.errors import ConvergenceError
from gradewell.functions import exact
from gradewell.functions.measures import (
    build_measure_aggs_from_totals,
    build_total_aggs,
)
from gradewell.operators.filters import filter_non_null
from gradewell.operators.reshape import stack_rows, union_all
from gradewell.operators.skew import lookup_join
from gradewell.storage.scratch import checkpoint

PENALTY = 30.0
MAX_DENSE_PROCESSES = 500

_MEMBER_COLUMNS = ("member_type", "member_name")
_OTHER_MEMBER_COLUMNS = ("other_type", "other_name")
_RELATIVE_TOLERANCE = 1e-11
_MAX_ITERATIONS = 1000


def fit_agent_and_process_effects(
    evaluations: DataFrame, penalty: float = PENALTY
) -> DataFrame:
    """Return each agent and process with its `adjusted_score`: the overall mean plus its fitted effect."""
    scored = filter_non_null(evaluations, "evaluation_score")
    totals = checkpoint(
        scored.groupBy("agent", "process").agg(
            *build_total_aggs("n_evaluations", "avg_qa_score")
        )
    )
    mean, n_processes = totals.agg(
        *build_measure_aggs_from_totals("avg_qa_score"), count_distinct("process")
    ).first()
    excess = col("score_micros") / exact.MICROS - col("n_evaluations") * mean
    cells = totals.select("agent", "process", "n_evaluations", excess.alias("excess"))

    solve = (
        _solve_by_elimination
        if n_processes <= MAX_DENSE_PROCESSES
        else _solve_by_conjugate_gradients
    )
    return solve(cells, penalty).select(
        *_MEMBER_COLUMNS,
        "n_evaluations",
        (col("effect") + mean).alias("adjusted_score"),
    )


def _aggregate_cells(cells: DataFrame, *keys: str) -> DataFrame:
    return cells.groupBy(*keys).agg(
        F.sum("n_evaluations").alias("n_evaluations"), F.sum("excess").alias("excess")
    )


def _solve_by_elimination(cells: DataFrame, penalty: float) -> DataFrame:
    spark = cells.sparkSession
    processes = _aggregate_cells(cells, "process").toArrow().sort_by("process")
    size = processes.num_rows
    process_indexes = spark.createDataFrame(
        pa.table({"process": processes["process"], "index": np.arange(size)})
    )

    schur_correction = _sum_agent_outer_products(
        lookup_join(cells, process_indexes, ["process"]), size, penalty
    )
    schur_complement = (
        np.diag(processes["n_evaluations"].to_numpy() + penalty)
        - schur_correction[:size, :size]
    )
    solution = np.linalg.solve(
        schur_complement, processes["excess"].to_numpy() - schur_correction[:size, size]
    )
    process_effects = spark.createDataFrame(
        processes.append_column("effect", pa.array(solution))
    )

    residual = col("excess") - col("n_evaluations") * col("effect")
    residuals = lookup_join(
        cells, process_effects.select("process", "effect"), ["process"]
    ).withColumn("excess", residual)
    agent_effects = _aggregate_cells(residuals, "agent").withColumn(
        "effect", col("excess") / (col("n_evaluations") + penalty)
    )
    return union_all(
        members.withColumn("member_type", lit(member_type)).withColumnRenamed(
            member_type, "member_name"
        )
        for member_type, members in (
            ("agent", agent_effects),
            ("process", process_effects),
        )
    )


def _sum_agent_outer_products(
    cells: DataFrame, n_processes: int, penalty: float
) -> np.ndarray:
    """Sum `outer(v, v) / (evaluations + penalty)` over agents; `v` holds the per-process counts, then the excess."""
    width = n_processes + 1
    agents = cells.groupBy("agent").agg(
        collect_list(struct("index", "n_evaluations")).alias("mix"),
        F.sum("excess").alias("excess"),
        (F.sum("n_evaluations") + penalty).alias("weight"),
    )

    def sum_outer_products(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            agent_indexes = batch["mix"].value_parent_indices().to_numpy()
            process_indexes, counts = (
                field.to_numpy() for field in batch["mix"].flatten().flatten()
            )
            vectors = np.zeros((batch.num_rows, width))
            vectors[agent_indexes, process_indexes] = counts
            vectors[:, -1] = batch["excess"].to_numpy()
            total += vectors.T @ (vectors / batch["weight"].to_numpy()[:, None])
        yield pa.record_batch(
            {"position": np.arange(total.size), "value": total.ravel()}
        )

    partial_sums = agents.mapInArrow(sum_outer_products, "position long, value double")
    sums = partial_sums.groupBy("position").agg(F.sum("value").alias("value")).toArrow()
    flat_matrix = np.zeros(width * width)
    flat_matrix[sums["position"].to_numpy()] = sums["value"].to_numpy()
    return flat_matrix.reshape(width, width)


def _solve_by_conjugate_gradients(cells: DataFrame, penalty: float) -> DataFrame:
    """Solve by Jacobi-preconditioned conjugate gradients, collecting only two scalars to the driver per iteration."""
    agent = ("agent", col("agent"))
    process = ("process", col("process"))
    symmetric_pairs = stack_rows(
        [*_MEMBER_COLUMNS, *_OTHER_MEMBER_COLUMNS],
        [(*agent, *process), (*process, *agent)],
    )
    edges = cells.select(symmetric_pairs, "n_evaluations", "excess")

    diagonal = col("n_evaluations") + penalty
    residual = col("residual")
    direction = col("direction")
    residual_norm_sq = F.sum(residual * residual / diagonal)
    initial_state = {"effect": lit(0.0), "direction": residual / diagonal}
    members = checkpoint(
        _aggregate_cells(edges, *_MEMBER_COLUMNS)
        .withColumnRenamed("excess", "residual")
        .withColumns(initial_state)
    )
    error = initial_error = members.agg(residual_norm_sq).first()[0]

    for _ in range(_MAX_ITERATIONS):
        if error <= initial_error * _RELATIVE_TOLERANCE**2:
            return members
        neighbours = members.select(*_MEMBER_COLUMNS, direction).toDF(
            *_OTHER_MEMBER_COLUMNS, "direction"
        )
        off_diagonal_sum = F.sum(col("n_evaluations") * direction).alias("pull")
        members = checkpoint(
            members.join(
                lookup_join(edges, neighbours, _OTHER_MEMBER_COLUMNS)
                .groupBy(*_MEMBER_COLUMNS)
                .agg(off_diagonal_sum),
                list(_MEMBER_COLUMNS),
            )
        )

        matvec = diagonal * direction + col("pull")
        step_size = error / members.agg(F.sum(direction * matvec)).first()[0]
        updates = {
            "effect": col("effect") + step_size * direction,
            "residual": residual - step_size * matvec,
        }
        members = members.withColumns(updates).drop("pull")
        previous_error = error
        error = members.agg(residual_norm_sq).first()[0]
        members = members.withColumn(
            "direction", residual / diagonal + (error / previous_error) * direction
        )
    raise ConvergenceError(
        f"the agent and process effects did not settle in {_MAX_ITERATIONS} steps"
    )
