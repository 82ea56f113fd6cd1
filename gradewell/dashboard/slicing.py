"""Match evaluations against all slicers (saved sets of filters) at once.

A slicer can filter on a date range, a list of teams, a supervisor and a process; null or empty fields are ignored.
Testing every evaluation against every slicer would require a cross join. Instead, evaluations are pre-aggregated
to the grain the slicers need, and identical slicer settings are deduplicated. Each setting is then exploded into
one filter per selected team, with null as a wildcard, and each aggregated row into every filter key it could
match. This allows an equi-join, with the date range as the only residual predicate.
"""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_sort,
    col,
    date_from_unix_date,
    explode_outer,
    expr,
    isnotnull,
    lit,
    size,
    unix_date,
    when,
)

from gradewell.functions.measures import build_total_aggs
from gradewell.operators.reshape import stack_rows
from gradewell.operators.skew import lookup_join
from gradewell.storage.scratch import checkpoint

# Pre-aggregation falls back to a finer grain if the number of filter values, or their date span in days, exceeds this.
MAX_MENTIONS = 20_000

# `shape` is a bitmask of the columns a filter sets, so that a null in the data is not mistaken for a wildcard.
_NAME_BITS = {"team": 1, "supervisor": 2, "process": 4}
_FILTER_KEY = ("shape", *_NAME_BITS)

SLICER_COLUMNS = (*_NAME_BITS, "eval_date")


class SlicerSettings:
    """Deduplicated slicer settings, keyed by `setting_id`: the lowest `slicer_id` with those settings."""

    def __init__(self, slicers: DataFrame):
        # An all-null list compacts to an empty list, which from this point on matches no rows.
        teams = when(
            size("teams") > 0, array_sort(array_distinct(array_compact("teams")))
        )
        settings_window = Window.partitionBy(
            "date_from", "date_to", "teams", "supervisor", "process"
        )
        with_setting_id = slicers.withColumn("teams", teams).withColumn(
            "setting_id", F.min("slicer_id").over(settings_window)
        )
        self._slicers = checkpoint(with_setting_id)

        settings = self._slicers.filter(
            "slicer_id = setting_id AND (teams IS NULL OR size(teams) > 0)"
        )
        bitmask = sum(
            isnotnull(name).cast("int") * bit for name, bit in _NAME_BITS.items()
        )
        filters = settings.withColumn("team", explode_outer("teams")).drop(
            "teams", "slicer_id"
        )
        self._filters = filters.withColumn("shape", bitmask)

    def reduce(
        self,
        evaluations: DataFrame,
        measure_names: Sequence[str],
        *group_by: Column | str,
    ) -> DataFrame:
        """Pre-aggregate the totals that the measures need, by the coarsened `SLICER_COLUMNS` and `group_by`."""
        return evaluations.groupBy(*self._coarse_keys(), *group_by).agg(
            *build_total_aggs(*measure_names)
        )

    def match(self, preaggregated: DataFrame) -> DataFrame:
        """Join rows to the filters, returning each row once per matching `setting_id`."""
        join_keys = [
            (
                bitmask,
                *(
                    col(name) if bitmask & bit else None
                    for name, bit in _NAME_BITS.items()
                ),
            )
            for bitmask in range(2 ** len(_NAME_BITS))
        ]
        candidates = preaggregated.select(
            *preaggregated.drop(*_NAME_BITS).columns, stack_rows(_FILTER_KEY, join_keys)
        )
        in_date_range = "(date_from IS NULL OR eval_date >= date_from) AND (date_to IS NULL OR eval_date <= date_to)"
        return lookup_join(candidates, self._filters, _FILTER_KEY, "inner").filter(
            in_date_range
        )

    def for_each_slicer(self, results: DataFrame, how: str = "inner") -> DataFrame:
        """Map results from `setting_id` back to `slicer_id`. A 'left' join keeps slicers with no results."""
        return (
            self._slicers.select("slicer_id", "setting_id")
            .join(results, "setting_id", how)
            .drop("setting_id")
        )

    def _coarse_keys(self) -> list[Column]:
        """Build grouping keys from `SLICER_COLUMNS`, nulling unreferenced names and bucketing dates by filter range."""
        date_boundaries = [
            ("eval_date", unix_date("date_from")),
            ("eval_date", unix_date("date_to") + 1),
        ]
        pairs = [
            (key, value.cast("string"))
            for key, value in [
                *((name, col(name)) for name in _NAME_BITS),
                *date_boundaries,
            ]
        ]
        filter_values = (
            self._filters.select(stack_rows(["key", "value"], pairs))
            .dropna()
            .limit(MAX_MENTIONS + 1)
            .collect()
        )
        if len(filter_values) > MAX_MENTIONS:
            return list(map(col, SLICER_COLUMNS))
        values_by_column = {
            key: {row.value for row in filter_values if row.key == key}
            for key in SLICER_COLUMNS
        }
        name_keys = [
            when(col(name).isin(values_by_column[name]), col(name)).alias(name)
            for name in _NAME_BITS
        ]
        return [
            *name_keys,
            _get_date_bucket_start(
                sorted(map(int, values_by_column["eval_date"]))
            ).alias("eval_date"),
        ]


def _get_date_bucket_start(boundaries: list[int]) -> Column:
    """Map `eval_date` to the start of its bucket, given sorted `boundaries` in days since the Unix epoch.

    All dates before the first boundary map to the day before it.
    """
    if not boundaries:
        return lit(None).cast("date")
    first, last = boundaries[0] - 1, boundaries[-1]
    if last - first > MAX_MENTIONS:
        return col("eval_date")
    starts = ", ".join(
        str(start)
        for start, end in pairwise([first, *boundaries, last + 1])
        for _ in range(start, end)
    )
    start = expr(
        f"array({starts})[least(greatest(unix_date(eval_date), {first}), {last}) - ({first})]"
    )
    return when(isnotnull("eval_date"), date_from_unix_date(start))
