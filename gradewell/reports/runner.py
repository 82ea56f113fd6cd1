"""Run SQL statements against an evaluations table.

Each statement must be a single query. It can reference:

* the `evaluations` table, and the views that `reports.views` defines over its valid rows;
* the parameters `:score_target`, `:critical_rate_limit`, `:min_evaluations` and `:list_length`;
* the functions in `sql/functions.sql`, which compute means and percentages with exact rounding.
"""

import re
import threading
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from gradewell import policy
from gradewell.reports.views import VIEWS, Views

STANDARD_REPORTS = (
    "kpi_overview",
    "team_dashboard",
    "process_risk",
    "agent_ranking",
    "top_bottom_agents",
    "monthly_trend",
    "agents_repeatedly_below_target",
    "supervisor_accountability",
    "score_histogram",
    "critical_errors_by_team_process",
    "weekday_pattern",
    "resolution_time_tiles",
    "csat_by_score_band",
    "cumulative_pass_rate",
    "agent_monthly_change",
)

_PARAMETERS = {
    "score_target": policy.SCORE_TARGET,
    "critical_rate_limit": policy.CRITICAL_RATE_LIMIT,
    "min_evaluations": policy.MIN_EVALUATIONS,
    "list_length": policy.LIST_LENGTH,
}

_QUOTED_OR_COMMENT = (
    r"""'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--.*|/\*(?s:.*?)\*/"""
)
_function_definition_lock = threading.Lock()


def read_sql_file(name: str) -> str:
    """Return the contents of a packaged SQL file."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def run_report(name: str, evaluations: DataFrame | Views) -> DataFrame:
    """Run one of the `STANDARD_REPORTS`."""
    return run_sql(read_sql_file(name), evaluations)


def run_sql(statement: str, evaluations: DataFrame | Views) -> DataFrame:
    """Run a query with `evaluations` bound to the given DataFrame, or to the source table of a shared `Views`.

    Table names are bound as CTEs scoped to this statement, so they do not shadow session tables elsewhere and
    statements can run concurrently. As a result, anything other than a query is a syntax error. A view is
    computed only if the statement references it as a table.
    """
    views = evaluations if isinstance(evaluations, Views) else Views(evaluations)
    spark = views.evaluations.sparkSession
    _define_functions(spark)
    without_semicolon = re.sub(
        f"({_QUOTED_OR_COMMENT})|;", lambda match: match[1] or " ", statement
    )
    referenced_tables = _find_referenced_tables(spark, without_semicolon)
    tables = {"evaluations": views.evaluations} | {
        name: views[name] for name in VIEWS if name in referenced_tables
    }
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    query = without_semicolon.replace("{", "{{").replace("}", "}}")
    tokens = set(re.findall(r"\w+", re.sub(_QUOTED_OR_COMMENT, " ", statement).lower()))
    parameters = {name: value for name, value in _PARAMETERS.items() if name in tokens}
    return spark.sql(f"WITH {ctes} ({query}\n)", args=parameters, **tables)


def _find_referenced_tables(spark: SparkSession, statement: str) -> set[str]:
    """Return the table names in the parsed logical plan, excluding the statement's own CTEs."""
    plan = (
        spark._jsparkSession.sessionState()
        .sqlParser()
        .parsePlan(statement)
        .toString()
        .lower()
    )
    cte_match = re.match(r"cte \[(.*?)\]", plan)
    return set(re.findall(r"'unresolvedrelation \[(\w+)\]", plan)) - set(
        cte_match[1].split(", ") if cte_match else ()
    )


def _define_functions(spark: SparkSession) -> None:
    with _function_definition_lock:
        for definition in read_sql_file("functions").split(";"):
            name_match = re.search(r"FUNCTION (\w+)", definition)
            if name_match and not spark.catalog.functionExists(name_match[1]):
                spark.sql(definition)
