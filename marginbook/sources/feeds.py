"""Readers for the input tables at ``<data_dir>/<name>.parquet``, each a file or a folder."""

from functools import cache, partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    ByteType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    ShortType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from marginbook.schemas import TABLE_SCHEMAS, to_ddl
from marginbook.session import run_concurrently

_INTEGER_TYPES = [ByteType(), ShortType(), IntegerType(), LongType()]


class SchemaError(ValueError):
    """Raised when a required column of an input table is missing or has an incompatible type."""


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{name}.parquet"


@cache
def declared_schema(name: str) -> StructType:
    """Return the required schema of an input table."""
    return StructType.fromDDL(to_ddl(TABLE_SCHEMAS[name]))


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    """Return whether values stored as ``actual`` can be read losslessly as ``expected``."""
    if isinstance(actual, StructType) and isinstance(expected, StructType):
        return not _find_schema_mismatches(actual, expected)
    if isinstance(actual, ArrayType) and isinstance(expected, ArrayType):
        return _is_compatible_type(actual.elementType, expected.elementType)
    if isinstance(actual, DecimalType) and isinstance(expected, DecimalType):
        return (
            0 <= expected.scale - actual.scale <= expected.precision - actual.precision
        )
    if actual in _INTEGER_TYPES and expected in _INTEGER_TYPES:
        return _INTEGER_TYPES.index(actual) <= _INTEGER_TYPES.index(expected)
    return actual == expected or (actual, expected) == (
        TimestampType(),
        TimestampNTZType(),
    )


def _find_schema_mismatches(actual: StructType, expected: StructType) -> list[str]:
    mismatches = []
    for field in expected:
        if field.name not in actual.names:
            mismatches.append(f"column {field.name} is missing")
        elif not _is_compatible_type(
            actual_type := actual[field.name].dataType, field.dataType
        ):
            expected_type = field.dataType.simpleString()
            mismatches.append(
                f"column {field.name} is {actual_type.simpleString()}, not {expected_type}"
            )
    return mismatches


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Validate an input table against its declared schema and read it with that schema.

    Narrower numeric types are widened, timezone-aware timestamps are read as UTC, and extra columns
    are ignored. Any other mismatch raises :class:`SchemaError` before data is processed. A folder
    with no data files yet is read as an empty table.
    """
    path = get_table_path(data_dir, name)
    expected_schema = declared_schema(name)
    try:
        df = spark.read.parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        df = spark.read.schema(expected_schema).parquet(path)
    if mismatches := _find_schema_mismatches(df.schema, expected_schema):
        raise SchemaError(f"{name}: {'; '.join(mismatches)}")
    return (
        df
        if df.schema == expected_schema
        else spark.read.schema(expected_schema).parquet(path)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read and validate several input tables concurrently."""
    return run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in names)
    )
