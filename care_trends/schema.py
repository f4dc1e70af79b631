"""Schemas and column names for the release files and all tables."""

from pyspark.sql.types import (
    DataType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Emergency department types. Most measures are reported once per type.
DEPARTMENTS = ("type1", "type2", "other")

# Measure columns, in the order they appear in a release file.
MEASURES = (
    "att_type1",
    "att_type2",
    "att_other",
    "att_booked_type1",
    "att_booked_type2",
    "att_booked_other",
    "att_over4_type1",
    "att_over4_type2",
    "att_over4_other",
    "att_over4_booked_type1",
    "att_over4_booked_type2",
    "att_over4_booked_other",
    "four_to_twelve",
    "twelve_plus",
    "emergency_type1",
    "emergency_type2",
    "emergency_other",
    "other_admissions",
)

# Fields are read by position because header names change between releases.
LABEL_FIELDS = ("period_raw", "org_code", "parent_org", "org_name")
RELEASE_FIELDS = LABEL_FIELDS + MEASURES

MONTHLY_KEY = ("period", "org_code")

_TEXT = StringType()
_LONG = LongType()


def _build_schema(**column_types: DataType) -> StructType:
    return StructType(
        [StructField(name, dtype) for name, dtype in column_types.items()]
    )


ORGANISATION = _build_schema(org_code=_TEXT, parent_org=_TEXT, org_name=_TEXT)
MONTHLY_DATA = _build_schema(
    period=_TEXT, org_code=_TEXT, **dict.fromkeys(MEASURES, _LONG)
)

RELEASE_FILES = _build_schema(
    file_id=_LONG,
    file_path=_TEXT,
    http_status=IntegerType(),
    landed_at=TimestampNTZType(),
)
RELEASE_LINES = _build_schema(file_id=_LONG, line_no=_LONG, line_text=_TEXT)
TREND_REQUESTS = _build_schema(
    request_id=_LONG, requested_at=TimestampNTZType(), menu_option=_TEXT, org_code=_TEXT
)

QUARANTINE = _build_schema(
    file_id=_LONG,
    file_path=_TEXT,
    line_no=_LONG,
    line_text=_TEXT,
    reason=_TEXT,
    bad_measure=_TEXT,
)
LOADED_RELEASES = _build_schema(file_id=_LONG, file_path=_TEXT, release_month=_TEXT)
LOAD_HISTORY = _build_schema(
    period=_TEXT,
    org_code=_TEXT,
    run_date=DateType(),
    file_id=_LONG,
    line_no=_LONG,
    twelve_plus=_LONG,
    emergency_sum=_LONG,
)
