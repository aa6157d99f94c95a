"""Schemas and readers for a review site's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nearkin.sources.files import file_size

# Spark's default minimum file split size.
MIN_SPLIT_BYTES = 4 << 20
# Source record fields. All are stored as strings, exactly as received.
REVIEW_FIELDS = (
    "review_id",
    "user_id",
    "business_id",
    "stars",
    "date",
    "text",
    "useful",
    "funny",
    "cool",
)
BUSINESS_FIELDS = ("business_id", "stars", "city", "state", "review_count")
USER_FIELDS = ("user_id", "name", "review_count")


def _string_schema(fields: tuple[str, ...]) -> str:
    return ", ".join(f"{field} string" for field in fields)


SCHEMAS = {
    "reviews": _string_schema(REVIEW_FIELDS),
    "businesses": _string_schema(BUSINESS_FIELDS),
    "reviewers": _string_schema(USER_FIELDS),
    "review_lines": "line_id bigint, received_at timestamp, line string",
    "later_review_lines": "line_id bigint, received_at timestamp, line string",
    "business_lines": "line_id bigint, received_at timestamp, line string",
    "rec_requests": "request_id bigint, requested_at timestamp, user_id string, state string, business_id string",
    "searches": "search_id bigint, searched_at timestamp, user_id string, state string, phrase string",
    "stop_lines": "line_no bigint, line string",
    "stem_lines": "line_no bigint, line string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, inferring the schema unless it is defined in `SCHEMAS`."""
    reader = spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    return reader.parquet(f"{data_dir}/{name}.parquet")


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a scan to one partition per core only if its input files are too few and small to use all cores."""
    spark, files = df.sparkSession, df.inputFiles()
    cores = spark.sparkContext.defaultParallelism
    is_small_scan = (
        0 < len(files) < cores
        and sum(file_size(spark, file) for file in files) < cores * MIN_SPLIT_BYTES
    )
    return df.repartition(cores) if is_small_scan else df
