"""Least-squares models of customer satisfaction (CSAT)."""

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    covar_pop,
    lit,
    regr_slope,
    when,
)

from gradewell.analysis.correlation import (
    select_numeric_variables,
    pearson,
    is_non_constant,
)
from gradewell.operators.filters import filter_non_null
from gradewell.operators.reshape import stack_rows
from gradewell.storage.scratch import checkpoint

PREDICTORS = (
    "evaluation_score",
    "errors",
    "resolution_time_min",
    "critical_error_flag",
)

_CSAT = "customer_satisfaction"
_VARIABLES = (*PREDICTORS, _CSAT)


def fit_trend_line(evaluations: DataFrame) -> DataFrame:
    """Regress CSAT on score and return one row with the coefficients, correlation and fitted endpoints."""
    score = col("evaluation_score")
    csat = col(_CSAT)
    slope = when(
        is_non_constant(score),
        when(is_non_constant(csat), regr_slope(csat, score)).otherwise(0.0),
    )
    trend_line = filter_non_null(evaluations, "evaluation_score", _CSAT).agg(
        count("*").alias("n_evaluations"),
        slope.alias("slope"),
        (avg(csat) - slope * avg(score)).alias("intercept"),
        pearson(score, csat).alias("pearson_r"),
        F.min(score).alias("min_score"),
        F.max(score).alias("max_score"),
    )
    endpoints = {
        f"csat_at_{bound}": col("intercept") + col("slope") * col(f"{bound}_score")
        for bound in ("min", "max")
    }
    return trend_line.withColumns(endpoints)


def fit_satisfaction_model(evaluations: DataFrame) -> DataFrame:
    """Fit a fixed-effects model of CSAT: one intercept per process and a shared slope for each of the `PREDICTORS`.

    The slopes depend only on within-process covariances, so the linear system is 4x4 regardless of the
    number of processes. Each intercept is then derived from its process's means.
    """
    complete_cases = filter_non_null(
        select_numeric_variables(evaluations, "process"), *_VARIABLES
    )
    pairs = combinations_with_replacement(_VARIABLES, 2)
    scatter_aggs = {
        f"{a}_by_{b}": when(
            is_non_constant(col(a)) & is_non_constant(col(b)),
            count("*") * covar_pop(a, b),
        ).otherwise(0.0)
        for a, b in pairs
    }
    process_stats = checkpoint(
        complete_cases.groupBy("process").agg(
            count("*").alias("n_evaluations"),
            *(avg(variable).alias(variable) for variable in _VARIABLES),
            *(agg.alias(name) for name, agg in scatter_aggs.items()),
        )
    )
    pooled_scatter = process_stats.agg(
        *(coalesce(F.sum(name), lit(0.0)) for name in scatter_aggs)
    ).first()
    slopes = dict(zip(PREDICTORS, _solve_slopes(list(pooled_scatter))))

    intercept = col(_CSAT) - sum(
        col(predictor) * slope for predictor, slope in slopes.items()
    )
    intercepts = process_stats.select(
        lit("intercept"), "process", intercept, "n_evaluations"
    )
    overall = filter_non_null(
        process_stats.agg(F.sum("n_evaluations").alias("n_evaluations")),
        "n_evaluations",
    )
    slope_rows = stack_rows(
        ["term_type", "term", "coefficient"],
        [("slope", *term) for term in slopes.items()],
    )
    return overall.select(slope_rows, "n_evaluations").union(intercepts)


def _solve_slopes(upper_triangle: list[float]) -> list[float]:
    """Solve the normal equations. A constant predictor gets slope 0 and collinear predictors share their effect."""
    scatter = np.zeros((len(_VARIABLES), len(_VARIABLES)))
    scatter[np.triu_indices(len(_VARIABLES))] = upper_triangle
    scatter += np.triu(scatter, 1).T
    # Standardise the predictors so that collinearity detection does not depend on their units.
    scale = np.sqrt(np.diag(scatter)[:-1])
    scale[scale == 0] = 1.0
    solution, *_ = np.linalg.lstsq(
        scatter[:-1, :-1] / np.outer(scale, scale),
        scatter[:-1, -1] / scale,
        rcond=1e-12,
    )
    return (solution / scale).tolist()
