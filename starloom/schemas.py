"""Column lists and types of the job-postings star: feed, staging, exceptions, fact, dimensions.

Only this module and the plans know about job postings; operators take column
names as arguments.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Upstream feed columns that are never loaded. All twelve must be present.
UNWANTED_FEED_COLUMNS = (
    "thumbnail",
    "index",
    "salary",
    "salary_pay",
    "search_term",
    "commute_time",
    "search_location",
    "salary_avg",
    "salary_min",
    "salary_max",
    "salary_hourly",
    "salary_yearly",
)

# Feed columns whose name marks a leftover export index (pandas writes
# "Unnamed: N", Spark "_cN", the landed tables "unnamed_N").
UNNAMED_PATTERN = r"(?i)^(unnamed|_c\d+$)"

# Names the 14 kept feed columns take, by position in file order.
KEPT_NAMES_BY_POSITION = (
    "title",
    "company_name",
    "location",
    "via",
    "description",
    "extensions",
    "job_id",
    "posted_at",
    "schedule_type",
    "wfh",
    "timestamp",
    "salary_type",
    "salary",
    "skills",
)

# Staged column order (staging table, exception log, cleaned rows before the split).
STAGED_COLUMNS = (
    "job_id",
    "title",
    "company_name",
    "location",
    "via",
    "description",
    "extensions",
    "posted_at",
    "schedule_type",
    "wfh",
    "timestamp",
    "salary_type",
    "salary",
    "skills",
)

# A row missing any of these is quarantined.
REQUIRED_COLUMNS = ("job_id", "company_name", "title", "via", "location")

# Column order of the stored exception log (all text).
EXCEPTION_COLUMNS = (
    "job_id",
    "company_name",
    "via",
    "location",
    "title",
    "description",
    "extensions",
    "posted_at",
    "schedule_type",
    "wfh",
    "timestamp",
    "salary_type",
    "salary",
    "skills",
)

# Cleaned rows: staged columns without location, then the split city and state.
CLEANED_COLUMNS = tuple(c for c in STAGED_COLUMNS if c != "location") + ("city", "state")

FACT_COLUMNS = (
    "job_id",
    "company_id",
    "via_id",
    "city_id",
    "state_id",
    "title",
    "description",
    "extensions",
    "posted_at",
    "schedule_type",
    "wfh",
    "timestamp",
    "salary_type",
    "salary",
    "skills",
)

# Dimension table -> (value column in the cleaned rows and the dimension, fact key column).
DIMENSIONS = {
    "dim_company": ("company_name", "company_id"),
    "dim_via": ("via", "via_id"),
    "dim_city": ("city", "city_id"),
    "dim_state": ("state", "state_id"),
}

# Short dimension names used in reports.
DIMENSION_NAMES = {"dim_company": "company", "dim_via": "via", "dim_city": "city", "dim_state": "state"}

# Pay period words and the period names the star stores.
SALARY_PERIODS = {"a year": "yearly", "an hour": "hourly", "a month": "monthly"}

STRING_COLUMNS_STAGED = tuple(c for c in STAGED_COLUMNS if c not in ("timestamp", "salary"))

STAGED_TYPES = {c: "string" for c in STAGED_COLUMNS} | {"timestamp": "timestamp_ntz", "salary": "double"}

DETECTED_EXTENSIONS = T.StructType(
    [
        T.StructField("posted_at", T.StringType()),
        T.StructField("schedule_type", T.StringType()),
        T.StructField("work_from_home", T.BooleanType()),
        T.StructField("salary", T.StringType()),
    ]
)

JOB_RESULT = T.StructType(
    [
        T.StructField("title", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("via", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("extensions", T.ArrayType(T.StringType())),
        T.StructField("detected_extensions", DETECTED_EXTENSIONS),
        T.StructField("job_id", T.StringType()),
        T.StructField("thumbnail", T.StringType()),
    ]
)

# Fields of a stored posting document other than its key and timestamp.
DOCUMENT_FIELDS = (
    "title",
    "company_name",
    "location",
    "via",
    "description",
    "extensions",
    "detected_extensions",
    "thumbnail",
)

STORE_COLUMNS = ("_id",) + DOCUMENT_FIELDS + ("timestamp",)
