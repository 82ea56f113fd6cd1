"""Line-by-line reader for the grading tool's CSV exports.

Spark's CSV reader tolerates malformed quoting, supports only one null marker and does not report which
lines it dropped. Every input line must be auditable, so files are read as text and each line is validated
against RFC 4180 and split independently. Multiline records are not supported.
"""

import logging
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    get,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    replace,
    split,
    substr,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.types import DataType, LongType, StringType

from gradewell.errors import MissingInputError
from gradewell.operators.ordering import with_running_totals
from gradewell.operators.skew import lookup_join
from gradewell.schema import CSV_SCHEMA
from gradewell.sources.tables import read_table, table_paths
from gradewell.storage import files
from gradewell.storage.releases import MANIFEST_FOLDER, RUN_FOLDER
from gradewell.storage.scratch import checkpoint, stage

logger = logging.getLogger(__name__)

# Strings that spreadsheets and statistics tools write for a missing value.
NULL_MARKERS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#NA",
    "#N/A",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

HEADER = "header"
EMPTY = "empty"
RECORD = "record"
BROKEN_QUOTING = "broken_quoting"
TOO_MANY_FIELDS = "too_many_fields"
SKIPPED_KINDS = (HEADER, EMPTY)
REJECTED_KINDS = (BROKEN_QUOTING, TOO_MANY_FIELDS)

# Reasons for skipping an input file. Spark ignores files and directories whose names start with _ or a dot.
NOT_CSV = "not_csv"
HIDDEN_NAME = "hidden_name"
EMPTY_FILE = "empty_file"

_EXPORT_GLOB = "*.[cC][sS][vV]{,.gz,.bz2}"
_EXPORT_NAME = re.compile(r"\.[cC][sS][vV](\.gz|\.bz2)?\Z")
_HIDDEN_NAME = re.compile(r"(\A|/)(\.|_[^=/]*(/|\Z))")
_MAX_FILES_TO_LOG = 20

_HEADER_PREFIX = "Evaluation_ID,"
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Possessive quantifiers keep matching linear and avoid stack overflows on very long lines.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_VALID_QUOTING_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A *+[+-]?[0-9]++ *+\z"
_DECIMAL_PATTERN = (
    r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
)


def read_export_lines(
    spark: SparkSession, location: str, own_output: str | None = None
) -> DataFrame:
    """Read input lines from the `export_lines` table, falling back to a CSV file or a directory of CSV files."""
    try:
        return read_table(spark, location, "export_lines")
    except MissingInputError:
        return read_csv_files(spark, str(location), own_output)


def read_csv_files(
    spark: SparkSession, location: str, own_output: str | None = None
) -> DataFrame:
    """Read CSV files as lines, with a per-file `line_no` and a global `line_id` in file name order.

    Reads recursively, excluding anything the calling job has published under `own_output`.
    Skipped files are logged and can be listed with `unread_files`.
    Large files are read in parallel splits. Only the per-split line counts are sorted.
    """
    input_files = _list_input_files(spark, location, own_output)
    if skipped := [
        f"{name} ({reason})" for name, reason in input_files.items() if reason
    ]:
        logger.warning(
            "%d files at %s are not read: %s",
            len(skipped),
            location,
            ", ".join(skipped[:_MAX_FILES_TO_LOG]),
        )
    text_df = spark.read.text(
        location, lineSep="\n", pathGlobFilter=_EXPORT_GLOB, recursiveFileLookup=True
    )
    if own_output:
        text_df = text_df.filter(
            ~_decode_path("_metadata.file_path").rlike(
                _published_path_pattern(spark, own_output)
            )
        )

    split_keys = ["file_path", "file_block_start"]
    monotonic_id = monotonically_increasing_id().alias("serial")
    lines_df = stage(
        text_df.select(
            "_metadata.file_path", "_metadata.file_block_start", monotonic_id, "value"
        )
    )
    counts_df = lines_df.groupBy(*split_keys).agg(
        count("*").alias("n_lines"), F.max("serial").alias("last_serial")
    )
    file_window = Window.partitionBy("file_path").orderBy("file_block_start")
    end_offsets_df = with_running_totals(
        counts_df, split_keys, {"last_id": "n_lines"}
    ).withColumns(
        {
            "last_no": F.sum("n_lines").over(file_window),
            "file_name": _relative_file_name(files.qualify_path(spark, location)),
        }
    )

    offset_from_end = col("last_serial") - col("serial")
    return lookup_join(lines_df, checkpoint(end_offsets_df), split_keys).select(
        (col("last_id") - offset_from_end).alias("line_id"),
        "file_name",
        (col("last_no") - offset_from_end).alias("line_no"),
        col("value").alias("line_text"),
    )


def unread_files(
    spark: SparkSession, location: str, own_output: str | None = None
) -> DataFrame:
    """Return the `file_name` and `reason` for each input file that `read_export_lines` skips."""
    try:
        table_paths(spark, location, "export_lines")
        input_files = {}
    except MissingInputError:
        input_files = _list_input_files(spark, str(location), own_output)
    skipped = [
        {"file_name": name, "reason": reason}
        for name, reason in input_files.items()
        if reason
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(
            skipped, pa.schema({"file_name": "string", "reason": "string"})
        )
    )


def _list_input_files(
    spark: SparkSession, location: str, own_output: str | None
) -> dict[str, str | None]:
    """Map each input file name to its skip reason, or to None if the file will be read."""
    if not files.exists(spark, location):
        raise MissingInputError(f"{location} does not exist")
    base_dir = f"{files.qualify_path(spark, location)}/"
    published_pattern = own_output and re.compile(
        _published_path_pattern(spark, own_output)
    )
    input_files = {}
    for path, size in files.list_files(spark, location).items():
        if not (published_pattern and published_pattern.match(path)):
            name = (
                path.removeprefix(base_dir)
                if path.startswith(base_dir)
                else path.rpartition("/")[2]
            )
            input_files[name] = _reason_to_skip(name, size)
    if set(input_files.values()) <= {NOT_CSV}:
        raise MissingInputError(f"there are no CSV exports at {location}")
    return input_files


def _reason_to_skip(name: str, size: int) -> str | None:
    if not _EXPORT_NAME.search(name):
        return NOT_CSV
    if _HIDDEN_NAME.search(name):
        return HIDDEN_NAME
    return None if size else EMPTY_FILE


def _published_path_pattern(spark: SparkSession, output_dir: str) -> str:
    return rf"\A{re.escape(files.qualify_path(spark, output_dir))}/(?:{RUN_FOLDER.pattern}|{MANIFEST_FOLDER})/"


def _decode_path(column: str) -> Column:
    """Decode the URL-encoded file path that Spark reports."""
    return url_decode(replace(column, lit("+"), lit("%2B")))


def _relative_file_name(base_dir: str) -> Column:
    path = _decode_path("file_path")
    is_subpath = path.startswith(f"{base_dir}/")
    return when(is_subpath, substr(path, lit(len(base_dir) + 2))).otherwise(
        substring_index(path, "/", -1)
    )


def classify_lines(lines_df: DataFrame) -> DataFrame:
    """Add each line's `fields` (still quoted) and `kind` (a record, or the reason it is skipped or rejected)."""
    raw_text = col("line_text")
    text = col("text")
    fields = col("fields")
    without_bom = when(
        raw_text.startswith(_BYTE_ORDER_MARK), substr(raw_text, lit(2))
    ).otherwise(raw_text)
    without_trailing_cr = when(
        text.endswith("\r"), left(text, length(text) - 1)
    ).otherwise(text)
    quoted_fields = regexp_extract_all(
        concat(text, lit(",")), lit(f"({_FIELD_PATTERN}),")
    )
    split_expr = when(~text.contains('"'), split(text, ",")).when(
        text.rlike(_VALID_QUOTING_PATTERN), quoted_fields
    )
    kind = (
        when(text == "", EMPTY)
        .when(text.startswith(_HEADER_PREFIX), HEADER)
        .when(fields.isNull(), BROKEN_QUOTING)
        .when(F.size(fields) > len(CSV_SCHEMA), TOO_MANY_FIELDS)
        .otherwise(RECORD)
    )
    return (
        lines_df.withColumn("text", without_bom)
        .withColumn("text", without_trailing_cr)
        # Wrap in a generator (explode) so that Spark does not inline the expression into every downstream filter.
        .withColumn("fields", explode(array(split_expr)))
        .withColumn("kind", kind)
        .drop("text")
    )


def parse_records(lines_df: DataFrame) -> DataFrame:
    """Parse each accepted line into `line_id`, `file_name` and the twelve typed evaluation columns.

    Null markers, missing trailing fields and unparseable numbers become null. Other strings are left unchanged.
    """
    records_df = classify_lines(lines_df).filter(col("kind") == RECORD)
    string_cols = [
        unquote(get("fields", index)).alias(name)
        for index, name in enumerate(CSV_SCHEMA.names)
    ]
    typed_cols = [
        _cast_field(col(field.name), field.dataType).alias(field.name)
        for field in CSV_SCHEMA
    ]
    return records_df.select("line_id", "file_name", *string_cols).select(
        "line_id", "file_name", *typed_cols
    )


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return malformed lines with their original text and rejection reason."""
    text = col("line_text")
    # Only lines with a quote or at least twelve commas can be malformed. Prefiltering is far cheaper than splitting.
    may_be_malformed = text.contains('"') | (
        substring_index(text, ",", len(CSV_SCHEMA)) != text
    )
    rejected_df = classify_lines(lines_df.filter(may_be_malformed)).filter(
        col("kind").isin(*REJECTED_KINDS)
    )
    return rejected_df.select(
        "line_id", "file_name", "line_no", col("kind").alias("reason"), "line_text"
    )


def unquote(field: Column) -> Column:
    """Strip enclosing quotes and unescape doubled quotes in one of the `fields` from `classify_lines`."""
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def _cast_field(field: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType):
        return when(~field.isin(*NULL_MARKERS), field)
    number = field.try_cast(data_type)
    if isinstance(data_type, LongType):
        return when(field.rlike(_INTEGER_PATTERN), number)
    return when(field.rlike(_DECIMAL_PATTERN) & (F.abs(number) < float("inf")), number)
