"""Validate incoming Parquet files against a declared schema before any row is used."""

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, least, lit, replace, url_decode
from pyspark.sql.types import StructType


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from an input file or has a different type."""


def read_validated_parquet(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read the declared columns at `path`, raising `SchemaMismatchError` if any file differs."""
    _validate_schema(_read_merged_schema(spark, path), schema, path)
    df = spark.read.schema(schema).parquet(path)

    # A column missing from only some files is still in the merged schema and reads as null there.
    min_non_null_count = least(count("*"), *(count(name) for name in schema.names))
    files_with_null_column = (
        df.groupBy(col("_metadata.file_path").alias("file"))
        .agg(min_non_null_count.alias("n_values"))
        .where("n_values = 0")
        .select(url_decode(replace("file", lit("+"), lit("%2B"))))
    )
    for (file,) in files_with_null_column.toLocalIterator():
        non_partition_schema = StructType(
            [field for field in schema if f"/{field.name}=" not in file]
        )
        _validate_schema(spark.read.parquet(file).schema, non_partition_schema, file)
    return df


def _read_merged_schema(spark: SparkSession, path: str) -> StructType:
    try:
        return spark.read.option("mergeSchema", True).parquet(path).schema
    except (Py4JJavaError, PySparkException) as error:
        if "CANNOT_MERGE" in str(error):
            raise SchemaMismatchError(
                f"The files at {path} disagree on a column's type."
            ) from error
        raise


def _validate_schema(
    actual_schema: StructType, expected_schema: StructType, path: str
) -> None:
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    mismatches = [
        f"{field.name} is {actual_types.get(field.name, 'missing')}, not {expected_type}"
        for field in expected_schema
        if actual_types.get(field.name)
        != (expected_type := field.dataType.simpleString())
    ]
    if mismatches:
        raise SchemaMismatchError(f"{path}: {'; '.join(mismatches)}.")
