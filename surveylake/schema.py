"""The survey's fixed schema and the fact table's column names.

Every stage of the pipeline uses these names, in this order: the CSV load binds fields to
them by position, the raw table stores them (plus ``event_date``), and the fact table
renames them.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 17 survey columns, in load order.
RAW_COLUMNS: tuple[str, ...] = (
    "Timestamp",
    "Gender",
    "Country",
    "Occupation",
    "self_employed",
    "family_history",
    "treatment",
    "Days_Indoors",
    "Growing_Stress",
    "Changes_Habits",
    "Mental_Health_History",
    "Mood_Swings",
    "Coping_Struggles",
    "Work_Interest",
    "Social_Weakness",
    "mental_health_interview",
    "care_options",
)

# The 16 answer columns (all but the timestamp), all strings.
STRING_COLUMNS: tuple[str, ...] = RAW_COLUMNS[1:]

TIMESTAMP_COLUMN = "Timestamp"
EVENT_DATE = "event_date"

RAW_SCHEMA = T.StructType(
    [T.StructField(TIMESTAMP_COLUMN, T.TimestampType(), True)]
    + [T.StructField(c, T.StringType(), True) for c in STRING_COLUMNS]
)

# Raw name -> fact name. Timestamp becomes created_at, eleven columns are lower-cased,
# the other five keep their names.
FACT_RENAMES: dict[str, str] = {
    "Timestamp": "created_at",
    "Gender": "gender",
    "Country": "country",
    "Occupation": "occupation",
    "self_employed": "self_employed",
    "family_history": "family_history",
    "treatment": "treatment",
    "Days_Indoors": "days_indoors",
    "Growing_Stress": "growing_stress",
    "Changes_Habits": "changes_habits",
    "Mental_Health_History": "mental_health_history",
    "Mood_Swings": "mood_swings",
    "Coping_Struggles": "coping_struggles",
    "Work_Interest": "work_interest",
    "Social_Weakness": "social_weakness",
    "mental_health_interview": "mental_health_interview",
    "care_options": "care_options",
}
FACT_COLUMNS: tuple[str, ...] = tuple(FACT_RENAMES[c] for c in RAW_COLUMNS)

# The arriving feed: which uploaded file a row came in, when it landed, then the survey row.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("file_name", T.StringType(), False),
        T.StructField("arrived_at", T.TimestampType(), False),
    ]
    + list(RAW_SCHEMA.fields)
)

RAW_TABLE_SCHEMA = T.StructType(list(RAW_SCHEMA.fields) + [T.StructField(EVENT_DATE, T.DateType(), True)])


def simple_type_name(dt: T.DataType) -> str:
    """Spark's short SQL name for a type (``timestamp``, ``string``, ``bigint`` ...)."""
    return dt.simpleString()
