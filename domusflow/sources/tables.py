"""Table access: the listing tables, their schemas and typed reads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RAW_LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("title_raw", T.StringType()),
        T.StructField("price_raw", T.StringType()),
        T.StructField("description_raw", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("scraped_at", T.TimestampType()),
    ]
)

RESULT_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("page_id", T.LongType()),
        T.StructField("crawl_id", T.LongType()),
        T.StructField("page_no", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

DETAIL_PAGES_SCHEMA = T.StructType(
    [
        T.StructField("url", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("html", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

STAGING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("url", T.StringType()),
        T.StructField("scraped_at", T.TimestampType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("area", T.DoubleType()),
        T.StructField("rooms", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("year_built", T.IntegerType()),
        T.StructField("age_band", T.StringType()),
        T.StructField("locality", T.StringType()),
        T.StructField("zone", T.StringType()),
        T.StructField("tier", T.StringType()),
    ]
)

ANALYSIS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("price", T.DoubleType()),
        T.StructField("area", T.DoubleType()),
        T.StructField("rooms", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("zone", T.StringType()),
        T.StructField("age_band", T.StringType()),
        T.StructField("layout", T.StringType()),
        T.StructField("tier", T.StringType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder of tables (`<dir>/<name>.parquet`)."""
    return spark.read.parquet(table_path(tables_dir, name))


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns in order, cast to its types."""
    return df.select([df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def sql_over_frame(df: DataFrame, query: str, name: str = "listings") -> DataFrame:
    """Run any Spark SQL text over a DataFrame, which the text calls `{listings}`
    (or whatever `name` says). No view stays behind."""
    return df.sparkSession.sql(query, **{name: df})
