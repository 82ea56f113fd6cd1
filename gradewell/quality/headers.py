"""Header validation for CSV exports. Fields are read by position, so swapped columns would otherwise go undetected."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    arrays_overlap,
    coalesce,
    col,
    get,
    isnotnull,
    isnull,
    lead,
    lit,
    size,
    struct,
    transform,
    when,
)

from gradewell.operators.ordering import with_running_totals
from gradewell.operators.reshape import union_all
from gradewell.schema import CSV_HEADER
from gradewell.sources import csv_exports

_ORDER = ("file_name", "line_no", "line_id")


def check_headers(lines: DataFrame) -> DataFrame:
    """Validate every header, and the first line of every file, against the expected header.

    `header_state` is 'ok', 'reordered', 'different', or 'missing' if the first line is not a header. Each row reports
    the missing and moved columns, the number of extra fields, and the number of `data_lines` before the next header
    or the end of the file. Lines are counted over range partitions, so this scales to files of any size.
    """
    counted = with_running_totals(
        _with_header_names(lines), _ORDER, {"data_so_far": "is_data"}
    )
    counted = counted.withColumn("data_before", col("data_so_far") - col("is_data"))
    position_columns = ["line_no", "line_id", "data_before"]
    file_bounds = counted.groupBy("file_name").agg(
        F.min(struct(*position_columns)).alias("first"),
        F.max("data_so_far").alias("end"),
    )
    headers = counted.filter("names IS NOT NULL").select(
        "file_name", *position_columns, "names"
    )
    section_starts = union_all(
        [headers, file_bounds.select("file_name", "first.*", "end")]
    ).groupBy("file_name", *position_columns)

    names = col("names")
    expected = lit(list(CSV_HEADER))
    missing = array_except(expected, names)
    moved = F.filter(
        expected,
        lambda name, i: array_contains(names, name) & ~get(names, i).eqNullSafe(name),
    )
    n_extra = size(names) - size(array_intersect(expected, names))
    header_state = (
        when(names.isNull(), "missing")
        .when(names == expected, "ok")
        .when((size(missing) == 0) & (n_extra == 0), "reordered")
        .otherwise("different")
    )
    file_window = Window.partitionBy("file_name").orderBy("line_no", "line_id")
    data_end = coalesce(
        lead("data_before").over(file_window), F.max("end").over(file_window)
    )
    return section_starts.agg(
        F.max("names").alias("names"), F.max("end").alias("end")
    ).select(
        "line_id",
        "file_name",
        "line_no",
        header_state.alias("header_state"),
        _when_header(array_join(missing, ",")).alias("absent_columns"),
        _when_header(array_join(moved, ",")).alias("moved_columns"),
        _when_header(n_extra).alias("extra_fields"),
        (data_end - col("data_before")).alias("data_lines"),
    )


def _with_header_names(lines: DataFrame) -> DataFrame:
    """Return each line's position, its `names` if it is a header (empty if misquoted) and a 0/1 `is_data` flag.

    A line is a header if it starts with the first expected column name or has at least two expected names as fields.
    """
    fields, kind = col("fields"), col("kind")
    names = transform(fields, csv_exports.unquote)
    # Check the raw fields for an expected column name first, so nearly all lines skip unquoting.
    is_header_candidate = arrays_overlap(
        fields, lit([*CSV_HEADER, *(f'"{name}"' for name in CSV_HEADER)])
    )
    has_column_names = is_header_candidate & (
        size(array_intersect(names, lit(list(CSV_HEADER)))) >= 2
    )
    header_names = when(
        (kind == csv_exports.HEADER) | has_column_names, coalesce(names, array())
    )
    classified = csv_exports.classify_lines(lines).select(
        *_ORDER, kind, header_names.alias("names")
    )
    return classified.withColumn(
        "is_data", (isnull("names") & (kind != csv_exports.EMPTY)).cast("long")
    ).drop("kind")


def _when_header(value: Column) -> Column:
    return when(isnotnull("names"), value)
