"""Declared schemas of the input tables."""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from gradewell.errors import SchemaError


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_SOURCE_TYPES = {
    "evaluation_id": LongType(),
    "eval_date": StringType(),
    "agent": StringType(),
    "team": StringType(),
    "supervisor": StringType(),
    "process": StringType(),
    "evaluation_score": DoubleType(),
    "errors": LongType(),
    "critical_error": StringType(),
    "customer_satisfaction": DoubleType(),
    "resolution_time_min": DoubleType(),
    "status": StringType(),
}
_STORED_TYPES = _SOURCE_TYPES | {"eval_date": DateType(), "data_valid": BooleanType()}

EVALUATION_COLUMNS = tuple(_SOURCE_TYPES)
STORED_COLUMNS = tuple(_STORED_TYPES)
DERIVED_COLUMNS = (
    "eval_week",
    "eval_month",
    "month_name",
    "eval_year",
    "day_of_week",
    "qa_category",
    "critical_error_flag",
    "pass_flag",
)
NAME_COLUMNS = ("agent", "team", "supervisor", "process")
LABEL_COLUMNS = (*NAME_COLUMNS, "critical_error", "status")

# There are no employee IDs and names are not unique, so rankings identify agents by this composite key.
AGENT_GROUP = ("agent", "team", "supervisor")

CSV_SCHEMA = _build_schema(**_SOURCE_TYPES)

# CSV header names for the twelve source columns and the nine columns added during cleaning.
CSV_HEADER = (
    "Evaluation_ID",
    "Date",
    "Agent",
    "Team",
    "Supervisor",
    "Process",
    "Evaluation_Score",
    "Errors",
    "Critical_Error",
    "Customer_Satisfaction",
    "Resolution_Time_Min",
    "Status",
)
CLEAN_CSV_HEADER = (
    *CSV_HEADER,
    "data_valid",
    "Week",
    "Month",
    "Month_Name",
    "Year",
    "Day_of_Week",
    "QA_Category",
    "Critical_Error_Flag",
    "Pass_Flag",
)

TABLE_SCHEMAS = {
    "export_lines": _build_schema(
        line_id=LongType(),
        file_name=StringType(),
        line_no=IntegerType(),
        line_text=StringType(),
    ),
    "evaluations_raw": _build_schema(
        ingest_seq=LongType(),
        batch_id=LongType(),
        received_at=TimestampType(),
        **_SOURCE_TYPES,
    ),
    "evaluations": _build_schema(**_STORED_TYPES),
    "evaluation_updates": _build_schema(
        update_id=LongType(), changed_at=TimestampType(), **_STORED_TYPES
    ),
    "dashboard_slicers": _build_schema(
        slicer_id=LongType(),
        date_from=DateType(),
        date_to=DateType(),
        teams=ArrayType(StringType()),
        supervisor=StringType(),
        process=StringType(),
    ),
}


def verify_schema(df: DataFrame, table: str) -> None:
    """Raise `SchemaError` unless `df` has every declared column of `table` with its declared type."""
    actual_types = dict(df.dtypes)
    expected_types = {
        field.name: field.dataType.simpleString() for field in TABLE_SCHEMAS[table]
    }
    mismatches = [
        f"{name} should be {data_type} but is {actual_types.get(name, 'missing')}"
        for name, data_type in expected_types.items()
        if actual_types.get(name) != data_type
    ]
    if mismatches:
        raise SchemaError(f"{table}: {'; '.join(mismatches)}")
