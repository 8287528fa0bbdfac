"""Load the nine core tables and build the denormalised appointment master table from them."""

from functools import partial
from operator import getitem

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, count_if, isnull, lit

from caretrail.operators.reshape import union_by_name
from caretrail.plans.appointments import build_master_table
from caretrail.session import run_concurrently
from caretrail.sources.bucketing import Buckets
from caretrail.sources.dataset import Source, open_dataset
from caretrail.sources.filesystem import Folder
from caretrail.sources.schema import CORE_TABLES, Table
from caretrail.sources.store import Store

# The most frequently used join key of each large table.
BUCKET_COLUMNS = {
    "patient": "patient_id",
    "appointment": "appointment_id",
    "screening": "appointment_id",
}


def load_warehouse(
    spark: SparkSession,
    source: Source,
    target: Folder | None = None,
    buckets: int | None = None,
) -> DataFrame:
    """Write the nine core tables with their declared schemas and return a load summary.

    Parent tables are written first. No rows are dropped, and each table overwrites its previous
    load. All source tables are resolved before the first write. The target folder can then be
    used as the source of any batch job.

    If ``buckets`` is set, the three largest tables are bucketed, so they are shuffled once at load
    time instead of in every report.
    """
    dataset = open_dataset(spark, source, conform=True)
    store = Store(spark, target)
    typed_dfs = run_concurrently(
        spark, {t.name: partial(getitem, dataset, t.name) for t in CORE_TABLES}
    )

    def load_table(name: str) -> DataFrame:
        if buckets and name in BUCKET_COLUMNS:
            bucket_spec = Buckets(BUCKET_COLUMNS[name], buckets)
            return store.table(name).replace_bucketed(typed_dfs[name], bucket_spec)
        return store.replace(name, typed_dfs[name])

    summary_df = union_by_name(
        _summarise_table(table, load_order, load_table(table.name))
        for load_order, table in enumerate(CORE_TABLES, start=1)
    )
    return store.replace("load_warehouse", summary_df)


def appointment_master(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Build and write the appointment master table, with ages, calendar labels and outcome flags.

    Each appointment has one row per matching screening row, or a single row if it has none.
    """
    master_df = build_master_table(open_dataset(spark, source))
    return Store(spark, target).replace("appointment_master", master_df)


def _summarise_table(table: Table, load_order: int, loaded_df: DataFrame) -> DataFrame:
    agg_exprs = [
        lit(table.name).alias("table_name"),
        lit(load_order).alias("load_order"),
        count("*").alias("n_rows"),
        count_distinct(table.key).alias("distinct_ids"),
    ]
    if table.date_column:
        agg_exprs += [
            count_if(isnull(table.date_column)).alias("null_dates"),
            F.min(table.date_column).alias("min_date"),
            F.max(table.date_column).alias("max_date"),
        ]
    return loaded_df.agg(*agg_exprs)
