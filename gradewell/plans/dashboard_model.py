"""Jobs that publish the dashboard data model as flat tables or a star schema."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gradewell.cleaning.steps import derived_columns
from gradewell.dashboard import calendar, measures, star
from gradewell.dashboard.agents import agent_matrix
from gradewell.errors import ReconciliationError
from gradewell.operators.filters import filter_non_null
from gradewell.operators.reshape import union_all
from gradewell.schema import NAME_COLUMNS, STORED_COLUMNS, verify_schema
from gradewell.session import run_concurrently
from gradewell.storage.releases import Release, publish
from gradewell.storage.scratch import checkpoint


def refresh_dashboard(evaluations: DataFrame, output: str) -> Release:
    """Publish the `facts`, `calendar`, `daily_series`, `cards`, `page_measures` and `agent_matrix` tables.

    Nothing is published if a column has the wrong type or a dated row does not match exactly one calendar row.
    """
    verify_schema(evaluations, "evaluations")
    daily_measures = checkpoint(calendar.compute_daily_measures(evaluations))
    with publish(evaluations.sparkSession, output) as draft:
        dim_calendar = draft.write(
            "calendar", calendar.build_calendar_dimension(daily_measures)
        )
        check_referential_integrity(
            daily_measures.select("eval_date"),
            dim_calendar.select("calendar_date"),
            "calendar",
        )
        draft.write_all(
            {
                "facts": lambda: evaluations.select(
                    *STORED_COLUMNS, *derived_columns()
                ),
                "daily_series": lambda: calendar.build_daily_series(
                    dim_calendar, daily_measures
                ),
                "cards": lambda: measures.build_kpi_cards(evaluations),
                "page_measures": lambda: measures.compute_page_measures(evaluations),
                "agent_matrix": lambda: agent_matrix(evaluations),
            }
        )
    return draft


def build_star_schema(evaluations: DataFrame, output: str) -> Release:
    """Publish `fact_evaluations`, `dim_calendar` and a `dim_*` table for agent, team, supervisor and process.

    `member_usage` summarises the fact rows for each dimension member. Nothing is published unless every
    foreign key in the written fact table matches exactly one row in its written dimension table.
    """
    members = star.assign_surrogate_keys(evaluations)
    dimension_builders = {
        f"dim_{name}": partial(star.dimension_table, members, name)
        for name in NAME_COLUMNS
    }
    with publish(evaluations.sparkSession, output) as draft:
        draft.write_all(
            {
                "fact_evaluations": lambda: star.build_fact_table(evaluations, members),
                "dim_calendar": lambda: calendar.build_calendar_dimension(evaluations),
                **dimension_builders,
            }
        )
        fact_dates = filter_non_null(
            draft.read("fact_evaluations"), "eval_date"
        ).select("eval_date")
        run_concurrently(
            draft.spark,
            lambda: check_referential_integrity(
                fact_dates,
                draft.read("dim_calendar").select("calendar_date"),
                "calendar",
            ),
            lambda: draft.write("member_usage", _validate_member_usage(draft)),
        )
    return draft


def _validate_member_usage(release: Release) -> DataFrame:
    usage = checkpoint(star.summarize_key_usage(release.read("fact_evaluations")))
    members = union_all(
        release.read(f"dim_{name}")
        .select(lit(name), "*")
        .toDF(*star.MEMBER_KEY_COLUMNS, "member_name")
        for name in NAME_COLUMNS
    )
    check_referential_integrity(
        usage.select(*star.MEMBER_KEY_COLUMNS),
        members.select(*star.MEMBER_KEY_COLUMNS),
        "dimensions",
    )
    return members.join(usage, list(star.MEMBER_KEY_COLUMNS)).select(
        "dimension", "member_name", *usage.drop("dimension").columns
    )


def check_referential_integrity(
    fact_keys: DataFrame, dimension_keys: DataFrame, dimension_name: str
) -> None:
    """Raise `ReconciliationError` unless every key in `fact_keys` occurs exactly once in `dimension_keys`."""
    tagged_keys = fact_keys.withColumn("matches", lit(0)).union(
        dimension_keys.withColumn("matches", lit(1))
    )
    match_counts = tagged_keys.groupBy(*fact_keys.columns).agg(
        F.sum("matches").alias("matches")
    )
    if violation := match_counts.filter(col("matches") != 1).first():
        raise ReconciliationError(
            f"a fact does not have exactly one row in the {dimension_name}: {violation.asDict()}"
        )
