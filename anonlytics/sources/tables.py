"""Declared schemas and readers of the person tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COORDINATES = T.StructType(
    [T.StructField("latitude", T.DoubleType()), T.StructField("longitude", T.DoubleType())]
)

ADDRESS = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("street", T.StringType()),
        T.StructField("streetName", T.StringType()),
        T.StructField("buildingNumber", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("zipcode", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("country_code", T.StringType()),
        T.StructField("coordinates", COORDINATES),
    ]
)

# A person as the persons API sends it.
PERSON = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("firstname", T.StringType()),
        T.StructField("lastname", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone", T.StringType()),
        T.StructField("birthday", T.StringType()),
        T.StructField("gender", T.StringType()),
        T.StructField("address", ADDRESS),
        T.StructField("website", T.StringType()),
        T.StructField("image", T.StringType()),
    ]
)

# Columns a landing batch adds to each person.
LANDING_COLUMNS = [
    T.StructField("batch_id", T.LongType()),
    T.StructField("extracted_ts", T.TimestampType()),
    T.StructField("loaded_ts", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
]

PERSON_LANDING = T.StructType(PERSON.fields + LANDING_COLUMNS)

# The response envelope of the persons API.
ENVELOPE = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField("code", T.LongType()),
        T.StructField("locale", T.StringType()),
        T.StructField("seed", T.StringType()),
        T.StructField("total", T.LongType()),
        T.StructField("data", T.ArrayType(PERSON)),
    ]
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A Parquet table ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed person records (``person_landing``)."""
    return read_table(spark, data_dir, "person_landing")


def read_person_json(spark: SparkSession, path: str, multi_line: bool = False,
                     schema: T.StructType | None = PERSON) -> DataFrame:
    """Person records from JSON files: one object per line, or pretty-printed with ``multi_line``.

    With ``schema=None`` the schema is inferred (Spark sorts inferred fields by name).
    """
    reader = spark.read.option("multiLine", multi_line)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)
