"""The declared schema and constraints of every table."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, localtimestamp
from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from caretrail.codes import SCHEDULED
from caretrail.functions.dates import parse_day

ID = LongType()
INT = IntegerType()
TEXT = StringType()
TIME = TimestampNTZType()

# Production database aliases for one table and one column. Sources may use either name.
PRODUCTION_NAMES = {"clinic_location": "location", "hospital_type": "type"}


class MissingColumnError(ValueError):
    """Raised when a table is missing a required column."""


@dataclass(frozen=True)
class ForeignKey:
    """Columns that must match the same-named columns of one row in the ``parent`` table."""

    parent: str
    columns: tuple[str, ...]


@dataclass(frozen=True)
class Table:
    """A raw table definition. The first column is the primary key; the date column is a string."""

    name: str
    columns: dict[str, DataType]
    date_column: str | None = None
    required: tuple[str, ...] = ()
    unique: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()

    @property
    def key(self) -> str:
        return next(iter(self.columns))

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, dtype) for name, dtype in self.columns.items()]
        )

    def require(self, columns: Iterable[str], actual_columns: Collection[str]) -> None:
        if missing := [column for column in columns if column not in actual_columns]:
            raise MissingColumnError(
                f"Table {self.name} has no column {', '.join(missing)}"
            )

    def adopt_names(self, df: DataFrame) -> DataFrame:
        """Rename columns from their production aliases to their declared names."""
        missing = PRODUCTION_NAMES.keys() & self.columns.keys() - set(df.columns)
        return df.withColumnsRenamed({PRODUCTION_NAMES[name]: name for name in missing})

    def conform(self, df: DataFrame) -> DataFrame:
        """Select and cast the columns of ``df`` to match the declared schema exactly.

        Undeclared columns, such as temporary columns with a leading underscore, are dropped.
        Missing columns are filled with defaults; nulls in existing columns are preserved.
        """
        self.require([self.key], df.columns)
        return df.select(
            [
                (df[name] if name in df.columns else _default(name))
                .cast(dtype)
                .alias(name)
                for name, dtype in self.columns.items()
            ]
        )

    def parse_dates(self, df: DataFrame) -> DataFrame:
        """Parse the date column if it is a string; otherwise return ``df`` unchanged."""
        if dict(df.dtypes).get(self.date_column) != "string":
            return df
        return df.withColumn(self.date_column, parse_day(self.date_column))


def _default(column: str) -> Column:
    if column in _AUDIT_TIMES:
        return localtimestamp()
    return lit(SCHEDULED if column == "status" else None)


_AUDIT_TIMES = {"created_at": TIME, "updated_at": TIME}

INSURANCE_TYPE = Table(
    "insurance_type",
    {
        "insurance_plan_id": ID,
        "plan_name": TEXT,
        "coverage_type": TEXT,
        "description": TEXT,
    },
    required=("plan_name", "coverage_type"),
    unique=("plan_name",),
)
HOSPITAL = Table(
    "hospital",
    {
        "hospital_id": ID,
        "hospital_name": TEXT,
        "hospital_type": TEXT,
        "phone_number": TEXT,
        "email": TEXT,
    },
    required=("hospital_name", "hospital_type"),
)
SCREENING_TYPE = Table(
    "screening_type",
    {
        "screening_type_id": ID,
        "screening_name": TEXT,
        "description": TEXT,
        "recommended_age_min": INT,
        "recommended_age_max": INT,
        "frequency_guideline": INT,
        "screening_modality": TEXT,
    },
    required=("screening_name",),
)
PATIENT = Table(
    "patient",
    {
        "patient_id": ID,
        "insurance_plan_id": ID,
        "first_name": TEXT,
        "last_name": TEXT,
        "date_of_birth": TEXT,
        "gender": TEXT,
        "ethnicity": TEXT,
        "address": TEXT,
        "zip_code": TEXT,
        "education_level": TEXT,
    },
    date_column="date_of_birth",
    required=("insurance_plan_id",),
    foreign_keys=(ForeignKey("insurance_type", ("insurance_plan_id",)),),
)
CLINIC_LOCATION = Table(
    "clinic_location",
    {
        "location_id": ID,
        "hospital_id": ID,
        "address": TEXT,
        "city": TEXT,
        "state": TEXT,
        "zip_code": TEXT,
        "facility_type": TEXT,
    },
    required=("hospital_id",),
    foreign_keys=(ForeignKey("hospital", ("hospital_id",)),),
)
PROVIDER = Table(
    "provider",
    {
        "provider_id": ID,
        "hospital_id": ID,
        "provider_name": TEXT,
        "specialty": TEXT,
        "email": TEXT,
        "phone_number": TEXT,
    },
    required=("hospital_id",),
    foreign_keys=(ForeignKey("hospital", ("hospital_id",)),),
)
APPOINTMENT = Table(
    "appointment",
    {
        "appointment_id": ID,
        "patient_id": ID,
        "insurance_plan_id": ID,
        "location_id": ID,
        "provider_id": ID,
        "screening_type_id": ID,
        "scheduled_date": TEXT,
        "status": TEXT,
        "lead_time_days": INT,
        **_AUDIT_TIMES,
    },
    date_column="scheduled_date",
    required=(
        "patient_id",
        "insurance_plan_id",
        "location_id",
        "provider_id",
        "screening_type_id",
        "status",
    ),
    foreign_keys=(
        ForeignKey("patient", ("patient_id", "insurance_plan_id")),
        ForeignKey("clinic_location", ("location_id",)),
        ForeignKey("provider", ("provider_id",)),
        ForeignKey("screening_type", ("screening_type_id",)),
    ),
)
SCREENING = Table(
    "screening",
    {
        "screening_id": ID,
        "appointment_id": ID,
        "screening_date": TEXT,
        "result": TEXT,
        "notes": TEXT,
        **_AUDIT_TIMES,
    },
    date_column="screening_date",
    required=("appointment_id",),
    unique=("appointment_id",),
    foreign_keys=(ForeignKey("appointment", ("appointment_id",)),),
)
FOLLOW_UP = Table(
    "follow_up",
    {
        "follow_up_id": ID,
        "screening_id": ID,
        "follow_up_date": TEXT,
        "action_taken": TEXT,
        "outcome": TEXT,
        "notes": TEXT,
        **_AUDIT_TIMES,
    },
    date_column="follow_up_date",
    required=("screening_id",),
    unique=("screening_id",),
    foreign_keys=(ForeignKey("screening", ("screening_id",)),),
)

APPOINTMENT_FEED = Table(
    "appointment_feed",
    {"change_id": ID, "change_type": TEXT, **APPOINTMENT.columns, "received_at": TIME},
    date_column="scheduled_date",
)
RISK_REQUEST = Table(
    "risk_request",
    {
        "request_id": ID,
        "requested_at": TIME,
        "age": INT,
        "lead_time_days": INT,
        "gender": TEXT,
        "ethnicity": TEXT,
        "education_level": TEXT,
        "coverage_type": TEXT,
        "facility_type": TEXT,
        "specialty": TEXT,
    },
)
ROSTER_LINE = Table(
    "roster_line",
    {
        "line_id": ID,
        "hospital_id": ID,
        "file_name": TEXT,
        "received_at": TIME,
        "raw_text": TEXT,
    },
)
FAXED_ROSTER_LINE = Table("faxed_roster_line", ROSTER_LINE.columns)

# The nine core tables in dependency order (parents first).
CORE_TABLES = (
    INSURANCE_TYPE,
    HOSPITAL,
    SCREENING_TYPE,
    PATIENT,
    CLINIC_LOCATION,
    PROVIDER,
    APPOINTMENT,
    SCREENING,
    FOLLOW_UP,
)

# Patient funnel stages in order; each table has a foreign key to the previous one.
FUNNEL_TABLES = (PATIENT, APPOINTMENT, SCREENING, FOLLOW_UP)

# Reference tables that do not grow with the number of patients.
LOOKUP_TABLES = (INSURANCE_TYPE, HOSPITAL, SCREENING_TYPE, CLINIC_LOCATION)

TABLES = {
    table.name: table
    for table in (
        *CORE_TABLES,
        APPOINTMENT_FEED,
        RISK_REQUEST,
        ROSTER_LINE,
        FAXED_ROSTER_LINE,
    )
}
