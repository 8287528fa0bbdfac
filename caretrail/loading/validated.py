"""Validated loading of the funnel tables, quarantining rows that violate constraints."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit

from caretrail.functions.columns import any_of, first_match
from caretrail.operators.reshape import union_by_name
from caretrail.quality.constraints import (
    Relationship,
    count_key_violations,
    count_orphan_rows,
)
from caretrail.sources.dataset import Dataset, Source, open_dataset
from caretrail.sources.filesystem import Folder
from caretrail.sources.schema import FUNNEL_TABLES, TABLES, Table
from caretrail.sources.staging import stage
from caretrail.sources.store import Store

LOADED = "loaded"

# Parent tables referenced by each table's foreign keys. An appointment's insurance plan must exist,
# but it need not be the patient's current one.
PARENT_TABLES = {
    "patient": ("insurance_type",),
    "appointment": (
        "patient",
        "provider",
        "insurance_type",
        "clinic_location",
        "screening_type",
    ),
    "screening": ("appointment",),
    "follow_up": ("screening",),
}


class ConstraintError(RuntimeError):
    """Raised when the stored tables violate a constraint that the load should have enforced."""


def validated_fact_load(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Load the four funnel tables, quarantining invalid rows and their dependent rows.

    Each distinct row gets the first ``verdict`` that applies:

    - ``missing_required``: a required column is null.
    - ``unknown_parent``: a foreign key has no match in the source parent table.
    - ``rejected_parent``: the referenced parent row was not loaded.
    - ``duplicate_parent``: a row with a lower id references the same one-to-one parent.
    - ``loaded``: all checks passed.

    Valid rows are deduplicated and stored under the table's name, and rejected rows are stored with
    all columns in ``NAME_quarantine``. Returns every row's id, number of copies and verdict.
    """
    dataset = open_dataset(spark, source)
    store = Store(spark, target)
    validated: dict[str, DataFrame] = {}
    loaded: dict[str, DataFrame] = {}
    is_loaded = col("verdict") == LOADED
    for table in FUNNEL_TABLES:
        df = validated[table.name] = stage(
            _with_validation_results(dataset, table, validated)
        )
        loaded[table.name] = store.replace_all(
            {
                table.name: table.parse_dates(
                    df.where(is_loaded).drop("copies", "verdict")
                ),
                f"{table.name}_quarantine": df.where(~is_loaded),
            }
        )[table.name]
    validate_constraints(
        Dataset(lambda name: loaded[name] if name in loaded else dataset.raw(name))
    )
    return union_by_name(
        df.select(
            lit(name).alias("table_name"),
            col(TABLES[name].key).alias("row_id"),
            "copies",
            "verdict",
        )
        for name, df in validated.items()
    )


def validate_constraints(dataset: Dataset) -> None:
    """Raise if a funnel table has a duplicate key, a missing required value or an orphan row."""
    key_violations = [
        count_key_violations(table, dataset.raw(table.name)).selectExpr(
            "concat_ws(' ', table_name, rule_name, column_name) AS rule",
            "n_violations AS n",
        )
        for table in FUNNEL_TABLES
    ]
    relationships = [
        Relationship(child, parent, [TABLES[parent].key])
        for child, parents in PARENT_TABLES.items()
        for parent in parents
    ]
    orphan_counts = count_orphan_rows(dataset, relationships).selectExpr(
        "concat(child_table, ' without ', parent_table) AS rule", "orphan_rows AS n"
    )
    if (
        violations := union_by_name([*key_violations, orphan_counts])
        .where("n > 0")
        .collect()
    ):
        raise ConstraintError("; ".join(f"{rule}: {n} rows" for rule, n in violations))


def _with_validation_results(
    dataset: Dataset, table: Table, validated: dict[str, DataFrame]
) -> DataFrame:
    """Deduplicate a table and add ``copies`` and ``verdict``, given its validated parent tables."""
    raw_df = dataset.raw(table.name)
    df = raw_df.groupBy(*raw_df.columns).agg(count("*").alias("copies"))
    for column in table.unique:
        min_keys = raw_df.groupBy(column).agg(F.min(table.key).alias(table.key))
        first_row_flags = min_keys.select(
            table.key, lit(True).alias(f"first_of_{column}")
        )
        df = df.join(first_row_flags, table.key, "left")

    parents = PARENT_TABLES[table.name]
    for parent in parents:
        key = TABLES[parent].key
        if parent in validated:
            parent_df = validated[parent]
            is_loaded = col("verdict") == LOADED
        else:
            parent_df = dataset.dimension(parent)
            is_loaded = lit(True)
        df = df.join(
            parent_df.select(key, is_loaded.alias(f"{parent}_loaded")), key, "left"
        )

    rules = {
        "missing_required": [isnull(column) for column in table.required],
        "unknown_parent": [isnull(f"{parent}_loaded") for parent in parents],
        "rejected_parent": [~col(f"{parent}_loaded") for parent in parents],
        "duplicate_parent": [isnull(f"first_of_{column}") for column in table.unique],
    }
    verdict = first_match(
        {name: any_of(conditions) for name, conditions in rules.items()}, LOADED
    )
    return df.select(*raw_df.columns, "copies", verdict.alias("verdict"))
