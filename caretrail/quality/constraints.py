"""Audits of schema constraints, which file-based storage cannot enforce."""

from collections import defaultdict
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_distinct,
    count_if,
    desc,
    explode,
    expr,
    inline,
    isnull,
    lit,
    map_from_arrays,
    struct,
    when,
)

from caretrail.functions.columns import any_of, alias_columns, coalesce_zero
from caretrail.functions.numbers import percent
from caretrail.operators.reshape import union_by_name
from caretrail.sources.dataset import Dataset, Source, open_dataset
from caretrail.sources.schema import CORE_TABLES, FUNNEL_TABLES, Table


class Relationship(NamedTuple):
    """A foreign key from ``child`` to ``parent``, with the same column names in both tables."""

    child: str
    parent: str
    columns: Sequence[str]


def missingness_report(spark: SparkSession, source: Source) -> DataFrame:
    """Report null counts for core table columns that contain nulls, highest percentage first."""
    data = open_dataset(spark, source)
    return (
        union_by_name(
            _count_nulls_per_column(table.name, data.raw(table.name))
            for table in CORE_TABLES
        )
        .select(
            "table_name", explode("nulls").alias("column_name", "n_missing"), "n_rows"
        )
        .where("n_missing > 0")
        .withColumn("pct_missing", percent("n_missing", "n_rows", half_even=True))
        .drop("n_rows")
        .orderBy(desc("pct_missing"), "table_name", "column_name")
    )


def referential_integrity(spark: SparkSession, source: Source) -> DataFrame:
    """Count distinct orphan keys for each relationship in the patient-to-follow-up funnel."""
    relationships = [
        Relationship(child.name, parent.name, [parent.key])
        for parent, child in zip(FUNNEL_TABLES, FUNNEL_TABLES[1:])
    ]
    keys = _resolve_keys(open_dataset(spark, source), relationships)
    findings = [
        struct(
            *_build_relationship_labels(child, parent),
            lit(column).alias("key_column"),
            count_if(keys.is_orphan & (keys.link == index)).alias("orphan_keys"),
        )
        for index, (child, parent, [column]) in enumerate(relationships)
    ]
    return keys.agg(array(findings).alias("findings")).select(inline("findings"))


def key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count the rows that violate each primary key, unique and not-null constraint."""
    data = open_dataset(spark, source)
    return union_by_name(
        count_key_violations(table, data.raw(table.name)) for table in CORE_TABLES
    )


def foreign_key_audit(spark: SparkSession, source: Source) -> DataFrame:
    """Count null-key rows and orphan rows for each declared foreign key."""
    data = open_dataset(spark, source)
    return union_by_name(
        count_orphan_rows(data, [Relationship(table.name, key.parent, key.columns)])
        for table in CORE_TABLES
        for key in table.foreign_keys
    )


def count_key_violations(table: Table, df: DataFrame) -> DataFrame:
    """Count violations per key or required column of ``table`` in a single scan of ``df``."""
    row_count = F.count("*")
    counts = {
        ("primary_key", table.key): row_count - count_distinct(table.key),
        **{("unique_key", c): F.count(c) - count_distinct(c) for c in table.unique},
        **{("required", c): row_count - F.count(c) for c in table.required},
    }
    findings = [
        struct(
            lit(rule).alias("rule_name"),
            lit(column).alias("column_name"),
            count.alias("n_violations"),
        )
        for (rule, column), count in counts.items()
    ]
    audit_df = df.agg(array(*findings).alias("findings"))
    return audit_df.select(lit(table.name).alias("table_name"), inline("findings"))


def count_orphan_rows(
    data: Dataset, relationships: Sequence[Relationship]
) -> DataFrame:
    """Count the total, null-key and orphan child rows for each relationship."""
    keys = _resolve_keys(data, relationships)
    conditions = {
        "n_rows": lit(True),
        "null_key_rows": keys.has_null,
        "orphan_rows": keys.is_orphan,
    }
    findings = []
    for index, (child, parent, _) in enumerate(relationships):
        counts = {
            name: coalesce_zero(
                F.sum(when((keys.link == index) & condition, col("count")))
            )
            for name, condition in conditions.items()
        }
        findings.append(
            struct(*_build_relationship_labels(child, parent), *alias_columns(counts))
        )
    return keys.agg(array(findings).alias("findings")).select(inline("findings"))


def _resolve_keys(data: Dataset, relationships: Sequence[Relationship]) -> DataFrame:
    """Return each distinct key per relationship index (``link``), with its child row ``count``.

    Each table is scanned once for all its relationships. Child and parent keys are matched in a
    single ``groupBy``, so hot keys are partially aggregated before the shuffle.
    """
    keys = [_align_key_columns(data, relationship) for relationship in relationships]
    null_defaults = {column: lit(None) for key in keys for column in key}
    structs_by_table = defaultdict(list)
    for index, (relationship, key) in enumerate(zip(relationships, keys)):
        for table, is_parent in (
            (relationship.child, False),
            (relationship.parent, True),
        ):
            fields = {
                "link": lit(index),
                "is_parent": lit(is_parent),
                **null_defaults,
                **key,
            }
            structs_by_table[table].append(struct(alias_columns(fields)))
    has_null = any_of(
        (col("link") == index) & isnull(column)
        for index, key in enumerate(keys)
        for column in key
    )
    return (
        union_by_name(
            data.raw(table).select(inline(array(structs)))
            for table, structs in structs_by_table.items()
        )
        .groupBy(*null_defaults, "link")
        .agg(
            expr("count_if(NOT is_parent) AS count"),
            bool_or("is_parent").alias("is_known"),
        )
        .withColumn("has_null", has_null)
        .withColumn("is_orphan", expr("NOT is_known AND NOT has_null"))
    )


def _align_key_columns(data: Dataset, relationship: Relationship) -> dict[str, Column]:
    """Name key columns by position and type, so relationships share columns without casting."""
    child_types, parent_types = (
        dict(data.raw(table).dtypes)
        for table in (relationship.child, relationship.parent)
    )
    return {
        f"key{position}_{child_types.get(name)}_{parent_types.get(name)}": col(name)
        for position, name in enumerate(relationship.columns)
    }


def _build_relationship_labels(child: str, parent: str) -> list[Column]:
    return [lit(child).alias("child_table"), lit(parent).alias("parent_table")]


def _count_nulls_per_column(table_name: str, df: DataFrame) -> DataFrame:
    null_counts = array([F.count("*") - F.count(column) for column in df.columns])
    return df.agg(
        lit(table_name).alias("table_name"),
        F.count("*").alias("n_rows"),
        map_from_arrays(lit(df.columns), null_counts).alias("nulls"),
    )
