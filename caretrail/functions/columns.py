"""General-purpose column expression helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, create_map, lit, try_element_at, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column with its key, for use in ``select`` and ``agg``."""
    return [column.alias(name) for name, column in columns.items()]


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false so that it is safe to negate."""
    return coalesce(condition, lit(False))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, lit(False))


def as_flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def coalesce_zero(value: ColumnOrName) -> Column:
    return coalesce(value, lit(0))


def first_match(cases: Mapping[object, Column], default: object = None) -> Column:
    """Build a CASE WHEN that returns the key of the first true condition, or ``default``."""
    (first_value, first_condition), *remaining_cases = cases.items()
    case_expr = when(first_condition, first_value)
    for value, condition in remaining_cases:
        case_expr = case_expr.when(condition, value)
    return case_expr.otherwise(default)


def map_lookup(mapping: Mapping, key: ColumnOrName, default: object = None) -> Column:
    """Look up ``key`` in a small literal map, returning ``default`` for null or missing keys."""
    if not mapping:
        return lit(default)
    map_expr = create_map(*map(lit, chain.from_iterable(mapping.items())))
    return coalesce(try_element_at(map_expr, key), lit(default))
