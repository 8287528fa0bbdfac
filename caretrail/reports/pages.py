"""Jobs that refresh the tables behind each dashboard page.

Each job scans the appointments once for all of its panels. It writes one table per panel, plus
a long-format union of the panels under the page's name, which it returns. Pages that are
refreshed together share that scan through ``with_shared_totals``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from caretrail.functions.columns import ColumnOrName, as_column
from caretrail.functions.numbers import percent_text
from caretrail.operators.reshape import union_by_name
from caretrail.plans.appointments import SummarisedDataset, aggregate_by_groupings
from caretrail.plans.screenings import count_follow_up_delays
from caretrail.reports import kpis, measures
from caretrail.sources.dataset import Dataset, Source, open_dataset
from caretrail.sources.filesystem import Folder
from caretrail.sources.staging import stage
from caretrail.sources.store import Store

_NO_SHOW_RATE_COLUMNS = {"total": "total", "hits": "no_shows", "rate": "no_show_rate"}

# Pre-aggregations that the pages and the headline report roll up further. Patients per state is
# excluded: it has nearly as many rows as the master table, and only one panel reads it.
SHARED_GROUPINGS = {
    "provider": measures.PROVIDER_COLUMNS,
    "calendar": ["year_month", "status"],
    "background": ["coverage_type", "ethnicity", "education_level", "facility_type"],
    "age": ["gender", "age", "age_group"],
}


def with_shared_totals(data: Dataset) -> SummarisedDataset:
    """Pre-aggregate the stored master table once for the headline report and all pages."""
    return SummarisedDataset(
        data.raw,
        data.master,
        list(aggregate_by_groupings(data, SHARED_GROUPINGS).values()),
    )


def overview_page(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Refresh the headline KPIs, monthly volume and counts by status, result and outcome."""
    data = open_dataset(spark, source)
    store = Store(spark, target)
    totals = aggregate_by_groupings(
        data, {"month": ["year_month"], "status": ["status"]}
    )
    tables = store.replace_all(
        {
            "headline_figures": kpis.compute_headline_kpis(data),
            "monthly_volume": measures.volume_by_month(totals["month"]),
            "status_counts": measures.volume_by_status(totals["status"]),
            "result_counts": kpis.result_counts(spark, data),
            "outcome_counts": kpis.follow_up_outcomes(spark, data),
        }
    )
    monthly_panels = [
        _build_panel(
            f"monthly_{series}", tables["monthly_volume"], label="year_month", n=series
        )
        for series in ("appointments", "completed", "no_shows")
    ]
    count_panels = [
        _build_panel(column, tables[f"{column}_counts"], label=column, n="count")
        for column in ("status", "result", "outcome")
    ]
    return store.replace("overview_page", union_by_name(monthly_panels + count_panels))


def demographics_page(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Refresh attendance by coverage, ethnicity, education and age, and the age histogram."""
    data = open_dataset(spark, source)
    store = Store(spark, target)
    totals = aggregate_by_groupings(
        data,
        {
            "background": ["coverage_type", "ethnicity", "education_level"],
            "age": ["gender", "age", "age_group"],
        },
    )
    demographic_totals = totals["background"]
    tables = store.replace_all(
        {
            "coverage_no_shows": measures.no_show_rates(
                demographic_totals, "coverage_type"
            ),
            "ethnicity_no_shows": measures.no_show_rates(
                demographic_totals, "ethnicity"
            ),
            "education_completion": measures.completion_rates(
                demographic_totals, "education_level"
            ),
            "patients_by_ethnicity": kpis.patients_by_ethnicity(spark, data),
            "age_distribution": measures.completed_by_age_group(totals["age"]),
            "age_gender_histogram": measures.age_histogram(totals["age"]),
        }
    )
    panels = [
        _build_panel(
            "no_show_by_coverage",
            tables["coverage_no_shows"],
            label="coverage_type",
            **_NO_SHOW_RATE_COLUMNS,
        ),
        _build_panel(
            "no_show_by_ethnicity",
            tables["ethnicity_no_shows"],
            label="ethnicity",
            **_NO_SHOW_RATE_COLUMNS,
        ),
        _build_panel(
            "completion_by_education",
            tables["education_completion"],
            label="education_level",
            total="total_appts",
            hits="completed",
            rate="completion_rate",
        ),
        _build_panel(
            "patients_by_ethnicity",
            tables["patients_by_ethnicity"],
            label="ethnicity",
            total="patients",
        ),
        _build_panel(
            "completed_by_age_group",
            tables["age_distribution"],
            label="age_group",
            total="screenings",
        ),
    ]
    return store.replace("demographics_page", union_by_name(panels))


def providers_page(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Refresh the top 15 providers by volume, the rates by specialty and the full scorecard."""
    data = open_dataset(spark, source)
    store = Store(spark, target)
    totals = aggregate_by_groupings(data, {"provider": measures.PROVIDER_COLUMNS})[
        "provider"
    ]
    tables = store.replace_all(
        {
            "top_providers": measures.workload(totals).limit(kpis.DASHBOARD_PROVIDERS),
            "specialty_no_shows": measures.no_show_rates(totals, "specialty"),
            "specialty_abnormal": measures.abnormal_rates(totals, "specialty"),
            "provider_scorecard": measures.scorecard(totals),
        }
    )
    panels = [
        _build_panel(
            "top_providers",
            tables["top_providers"].withColumnRenamed("total_appointments", "total"),
            *measures.PROVIDER_COLUMNS,
            **_NO_SHOW_RATE_COLUMNS,
        ),
        _build_panel(
            "no_show_by_specialty",
            tables["specialty_no_shows"],
            "specialty",
            **_NO_SHOW_RATE_COLUMNS,
        ),
        _build_panel(
            "abnormal_by_specialty",
            tables["specialty_abnormal"],
            "specialty",
            total="screenings",
            hits="abnormal",
            rate="abnormal_rate",
        ),
    ]
    return store.replace("providers_page", union_by_name(panels))


def geography_page(
    spark: SparkSession, source: Source, target: Folder | None = None
) -> DataFrame:
    """Refresh volume and no-show rate by state and facility type, and the follow-up delays."""
    data = open_dataset(spark, source)
    store = Store(spark, target)
    totals = aggregate_by_groupings(
        data, {"state": ["state", "patient_id"], "facility": ["facility_type"]}
    )
    delays = stage(count_follow_up_delays(data))
    tables = store.replace_all(
        {
            "appointments_by_state": measures.volume_by_state(totals["state"]),
            "facility_type_distribution": measures.volume_by_facility_type(
                totals["facility"]
            ),
            "follow_up_delay_histogram": measures.delay_histogram(delays),
            "follow_up_delay_stats": measures.delay_statistics(delays),
        }
    )
    metric_cols = {"appointments": "appointments", "no_show_rate": "no_show_rate"}
    panels = [
        _build_panel(
            "state",
            tables["appointments_by_state"],
            label="state",
            **metric_cols,
            patients="patients",
            no_show_text=percent_text("no_show_rate"),
        ),
        _build_panel(
            "facility_type",
            tables["facility_type_distribution"],
            label="facility_type",
            **metric_cols,
        ),
    ]
    return store.replace("geography_page", union_by_name(panels))


def _build_panel(
    name: str, df: DataFrame, *kept: str, **aliases: ColumnOrName
) -> DataFrame:
    """Project a panel to the page's common schema, passing ``kept`` columns through unchanged."""
    aliased_cols = [as_column(column).alias(alias) for alias, column in aliases.items()]
    return df.select(lit(name).alias("panel"), *kept, *aliased_cols)
