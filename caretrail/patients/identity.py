"""Patient identity resolution: link duplicate registrations and merge them into one record."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    isnull,
    lit,
    max_by,
    struct,
    trim,
    when,
)

from caretrail.functions.columns import any_of, alias_columns, coalesce_zero
from caretrail.functions.text import comparable
from caretrail.operators.components import connected_components
from caretrail.operators.joins import join_summary
from caretrail.sources.dataset import Source, open_dataset
from caretrail.sources.filesystem import Folder
from caretrail.sources.schema import PATIENT
from caretrail.sources.staging import releases_staged, stage
from caretrail.sources.store import Store

CONSOLIDATED_TABLE = "consolidated_register"

# A match requires the first name plus two of these. Address and ZIP code count as one attribute.
MATCH_ATTRIBUTES = (("last_name",), ("date_of_birth",), ("address", "zip_code"))


@releases_staged
def patient_identity_clusters(spark: SparkSession, source: Source) -> DataFrame:
    """Assign each registration a ``person_id``, the lowest id among that person's registrations.

    Two registrations match if they share the first name and two of last name, birth date and
    address with ZIP code. Matching is transitive, so a name change followed by an address change
    still resolves to one person.
    """
    patients = open_dataset(spark, source)["patient"]

    # Link registrations that share a match key to its lowest id (the hub) to avoid pairwise edges.
    match_keys = stage(_build_match_keys(patients))
    shared_keys = (
        match_keys.groupBy("key")
        .agg(F.min("patient_id").alias("hub"), count("*").alias("holders"))
        .where("holders > 1")
    )
    linked = stage(
        join_summary(match_keys, shared_keys, "key")
        .groupBy("patient_id")
        .agg(F.min("hub").alias("node"), collect_set("hub").alias("hubs"))
    )

    # A registration has up to three hubs; these edges put them in the same connected component.
    edges = linked.select(col("node").alias("a"), explode("hubs").alias("b"))
    members = stage(
        linked.join(connected_components(edges), "node", "left").select(
            "patient_id", coalesce("component", "node").alias("component")
        )
    )
    clusters = members.groupBy("component").agg(
        F.min("patient_id").alias("person_id"), count("*").alias("registrations")
    )
    return patients.join(
        join_summary(members, clusters, "component"), "patient_id", "left"
    ).select(
        "patient_id",
        coalesce("person_id", "patient_id").alias("person_id"),
        coalesce("registrations", lit(1)).alias("registrations"),
    )


@releases_staged
def register_consolidation(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Merge each person's registrations into one golden record and remap their appointments to it.

    The lowest id survives. Each column takes the latest registration's non-blank value, and the
    ZIP code comes from the same record as the address. Appointments with a null or unknown patient
    are unchanged.

    The tables ``patient``, ``patient_id_map`` and ``appointment`` are replaced together, in the
    folder ``Store(spark, target).published("consolidated_register")``. The source is not modified.
    """
    dataset = open_dataset(spark, source)
    with Store(spark, target).publishing(CONSOLIDATED_TABLE) as folder:
        store = Store(spark, folder)
        clusters = patient_identity_clusters(spark, dataset).select(
            "patient_id", "person_id"
        )
        id_map = store.replace("patient_id_map", clusters)

        appointments = dataset.raw("appointment")
        changed_ids = id_map.where("patient_id <> person_id")
        remapped = appointments.join(changed_ids, "patient_id", "left")
        remapped = remapped.withColumn(
            "patient_id", coalesce("person_id", "patient_id")
        )

        n_appointments = coalesce_zero("count")
        is_remapped = expr("patient_id <> person_id")
        golden_records = (
            dataset["patient"]
            .join(id_map, "patient_id")
            .join(appointments.groupBy("patient_id").count(), "patient_id", "left")
            .groupBy("person_id")
            .agg(
                *alias_columns(_build_survivorship_aggregates(dataset["patient"])),
                count("*").alias("registrations"),
                F.sum(n_appointments).alias("appointments"),
                F.sum(when(is_remapped, n_appointments).otherwise(0)).alias(
                    "moved_appointments"
                ),
            )
            .withColumnRenamed("person_id", "patient_id")
        )
        tables = {
            "patient": golden_records,
            "appointment": remapped.select(appointments.columns),
        }
        return store.replace_all(tables)["patient"]


def _build_survivorship_aggregates(patients: DataFrame) -> dict[str, Column]:
    """Build aggregates that pick each column's surviving value from a person's registrations."""
    dtypes = dict(patients.dtypes)
    non_blank = {
        name: (
            when(trim(name) != "", col(name)) if dtypes[name] == "string" else col(name)
        )
        for name in PATIENT.columns
        if name != PATIENT.key
    }

    def get_latest_value(required: str, name: str) -> Column:
        return max_by(
            non_blank[name], when(non_blank[required].isNotNull(), col(PATIENT.key))
        )

    latest = {name: get_latest_value(name, name) for name in non_blank}
    address_zip = when(
        latest["address"].isNotNull(), get_latest_value("address", "zip_code")
    )
    return latest | {"zip_code": address_zip.otherwise(latest["zip_code"])}


def _build_match_keys(patients: DataFrame) -> DataFrame:
    """Build one match key per patient and attribute pair, skipping keys with a null field."""
    columns = [
        "first_name",
        *[column for attribute in MATCH_ATTRIBUTES for column in attribute],
    ]
    match_keys = []
    for first_attr, second_attr in combinations(MATCH_ATTRIBUTES, 2):
        key_cols = ("first_name", *first_attr, *second_attr)
        fields = [
            column if column in key_cols else lit(None).alias(column)
            for column in columns
        ]
        match_keys.append(when(~any_of(map(isnull, key_cols)), struct(*fields)))
    normalised = {
        name: comparable(name) for name in ("first_name", "last_name", "address")
    }
    return (
        patients.withColumns(normalised)
        .select("patient_id", explode(array(*match_keys)).alias("key"))
        .where("key IS NOT NULL")
    )
