"""Validation of source values against the production database's column types."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    octet_length,
    struct,
    when,
)
from pyspark.sql.types import DataType, IntegralType

from caretrail.functions.columns import alias_columns
from caretrail.functions.dates import parse_day
from caretrail.operators.reshape import union_by_name
from caretrail.sources.dataset import Source, read_raw_table
from caretrail.sources.schema import CORE_TABLES, PRODUCTION_NAMES, TEXT, TIME, Table

# Maximum length, in characters, of each text column in the production schema.
MAX_COLUMN_LENGTHS = {
    "gender": 1,
    "state": 2,
    "zip_code": 10,
    "phone_number": 20,
    "status": 20,
    "result": 20,
    "facility_type": 80,
    "specialty": 80,
    "plan_name": 100,
    "email": 100,
    "screening_name": 100,
    "city": 100,
    "provider_name": 100,
    "action_taken": 100,
    "hospital_name": 150,
    "address": 150,
    "description": 255,
}
DEFAULT_MAX_LENGTH = 50
MAX_NOTES_BYTES = 65_535
INTEGER_RANGE = (-(2**31), 2**31 - 1)


def source_schema_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the values in each core table column that the production schema would reject.

    Integers must fit in 32 bits, dates must be valid and strings must be within the length limit.
    Tables and columns are reported under their production names. Each table is read once, and a
    missing column raises an error.
    """
    return union_by_name(
        _audit_table(table, read_raw_table(spark, source, table.name))
        for table in CORE_TABLES
    )


def _audit_table(table: Table, df: DataFrame) -> DataFrame:
    columns = [name for name, data_type in table.columns.items() if data_type != TIME]
    table.require(columns, df.columns)
    row_id = col(table.key).try_cast("long")
    check_exprs = {}
    findings = []
    for name in columns:
        length, is_valid = _get_length_and_validity(
            table, name, df.schema[name].dataType
        )
        check_exprs |= {
            f"{name}_length": length,
            f"{name}_is_misfit": isnotnull(name) & ~is_valid,
        }
        is_invalid = col(f"{name}_is_misfit")
        findings.append(
            struct(
                lit(PRODUCTION_NAMES.get(table.name, table.name)).alias("table_name"),
                lit(PRODUCTION_NAMES.get(name, name)).alias("column_name"),
                count(name).alias("n_values"),
                count_if(is_invalid).alias("n_misfits"),
                F.max(f"{name}_length").alias("max_length"),
                F.min(when(is_invalid, row_id)).alias("first_misfit_id"),
            )
        )
    # Project the checks first so each is evaluated once per value, not once per aggregate using it.
    checked_df = df.select(*columns, *alias_columns(check_exprs))
    return checked_df.agg(array(findings).alias("findings")).select(inline("findings"))


def _get_length_and_validity(
    table: Table, name: str, source_type: DataType
) -> tuple[Column, Column]:
    text = col(name).cast("string")
    null_length = lit(None).cast("int")
    if name == table.date_column:
        return null_length, parse_day(text).isNotNull()
    if table.columns[name] != TEXT:
        # Use a range check: try_cast throws and catches an exception for each overflowing value.
        if isinstance(source_type, IntegralType):
            return null_length, col(name).between(*INTEGER_RANGE)
        return null_length, col(name).try_cast("int").isNotNull()
    if name == "notes":
        return octet_length(text), octet_length(text) <= MAX_NOTES_BYTES
    return F.length(text), F.length(text) <= MAX_COLUMN_LENGTHS.get(
        name, DEFAULT_MAX_LENGTH
    )
