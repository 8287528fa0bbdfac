"""Skew-aware window functions over groups of any size.

A plain window sorts each group in one task, which fails when one patient, provider or class has
a third of all rows, or when ranking the whole table. This module samples the data to detect
oversized groups and range-partitions them into slices. The window runs per slice, and cross-slice
state (a running total, the preceding value) comes from a summary table with one row per slice.
Unskewed groups form a single slice and cost one regular window.

The sample only determines the slice boundaries. Results are exact for any choice of boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    from_json,
    get,
    isnotnull,
    lit,
    max_by,
    min_by,
    shiftleft,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from caretrail.functions.columns import as_flag, coalesce_zero
from caretrail.operators.skew import sample_per_task
from caretrail.sources.staging import stage

SLICE = "_slice"
_IS_BOUNDARY = "_is_cut"
_JSON_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

WindowFunction = Callable[[str, WindowSpec], Column]


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped, ordered rows created by ``group_and_order``. Every method returns a new instance.

    Chained operations share one shuffle and one sort.
    """

    sliced: DataFrame
    by: tuple[str, ...]
    order: tuple[str, ...]
    has_cuts: bool
    n_input_rows: int

    @property
    def rows(self) -> DataFrame:
        """The result without helper columns. ``sliced`` keeps ``SLICE``, ascending per group."""
        return self.sliced.drop(SLICE, _IS_BOUNDARY, "_whole")

    def where(self, condition: Column) -> "OrderedGroups":
        """Filter rows by ``condition``; subsequent operations see only the matching rows."""
        return replace(self, sliced=self.sliced.where(condition))

    def running_sum(self, **values: Column) -> "OrderedGroups":
        """Add each value's cumulative sum within the group, including the current row."""

        def sum_up_to(frame_end: int) -> WindowFunction:
            frame = (Window.unboundedPreceding, frame_end)
            return lambda name, window: F.sum(name).over(window.rowsBetween(*frame))

        return self._scan(
            {name: coalesce_zero(value) for name, value in values.items()},
            within=sum_up_to(Window.currentRow),
            summarise=F.sum,
            across=sum_up_to(-1),
            combine=lambda slice_sum, carry: slice_sum + coalesce_zero(carry),
        )

    def numbered(self, name: str) -> "OrderedGroups":
        """Add a 1-based row number within each group, as a 64-bit integer."""
        return self.running_sum(**{name: lit(1)})

    def previous(self, **values: Column) -> "OrderedGroups":
        """Add the previous non-null value of each expression (``lag`` ignoring nulls)."""
        return self._nearest(values, "lag", max_by)

    def following(self, **values: Column) -> "OrderedGroups":
        """Add the next non-null value of each expression (``lead`` ignoring nulls)."""
        return self._nearest(values, "lead", min_by)

    def _nearest(
        self,
        values: Mapping[str, Column],
        offset_func: str,
        slice_agg: Callable[..., Column],
    ) -> "OrderedGroups":
        def nearest_non_null(name: str, window: WindowSpec) -> Column:
            return expr(f"{offset_func}({name}) IGNORE NULLS").over(window)

        sort_key = struct(*self.order)
        return self._scan(
            values,
            within=nearest_non_null,
            summarise=lambda name: slice_agg(name, when(isnotnull(name), sort_key)),
            across=nearest_non_null,
            combine=coalesce,
        )

    def _scan(
        self,
        values: Mapping[str, Column],
        within: WindowFunction,
        summarise: Callable[[str], Column],
        across: WindowFunction,
        combine: Callable[[Column, Column], Column],
    ) -> "OrderedGroups":
        """Combine a window ``within`` each slice with a window ``across`` the slice summaries."""
        df = self.sliced.withColumns(dict(values))
        slice_key = (*self.by, SLICE)
        slice_window = Window.partitionBy(*slice_key).orderBy(*self.order)
        partials = df.withColumns({name: within(name, slice_window) for name in values})
        if not self.has_cuts:
            return replace(self, sliced=partials)

        # Safe to broadcast: at most two rows per boundary, and ``MAX_SHARES`` caps the boundaries.
        window = Window.partitionBy(*self.by).orderBy(SLICE)
        carry = (
            df.where(_IS_BOUNDARY)
            .groupBy(*slice_key)
            .agg(*[summarise(name).alias(name) for name in values])
            .select(
                struct(*slice_key).alias("_place"),
                struct([across(name, window).alias(name) for name in values]).alias(
                    "_carry"
                ),
            )
        )
        joined = partials.join(
            broadcast(carry), struct(*slice_key) == col("_place"), "left"
        )
        combined = {name: combine(col(name), col(f"_carry.{name}")) for name in values}
        return replace(
            self, sliced=joined.withColumns(combined).drop("_place", "_carry")
        )


def group_and_order(
    df: DataFrame, by: Sequence[str], order: Sequence[str], is_staged: bool = False
) -> OrderedGroups:
    """Group ``df`` by the ``by`` columns (one group if empty) and sort each group by ``order``.

    The order is ascending with nulls first, and must not have ties within a group. The input is
    read several times, so it is staged first unless ``is_staged`` is set.
    """
    if not by:
        df = df.withColumn("_whole", lit(0))
        by = ["_whole"]
    df = df if is_staged else stage(df)
    n_rows = df.count()
    sort_key = struct(struct(*by).alias("group"), *order).alias("_position")
    sort_keys = df.select(sort_key)
    bounds = _find_slice_boundaries(sort_keys, n_rows)
    if not bounds:
        unsplit = df.withColumn(SLICE, lit(0))
        return OrderedGroups(unsplit, tuple(by), tuple(order), False, n_rows)

    # A row's slice index is the number of boundaries at or before it. Binary search computes it
    # one bit at a time, and each step embeds only the boundaries it can compare against.
    is_split = xxhash64("_position.group").isin({bound.group_hash for bound in bounds})
    sliced = df.select("*", sort_key).withColumns(
        {_IS_BOUNDARY: is_split, SLICE: lit(0)}
    )
    bounds_type = ArrayType(sort_keys.schema["_position"].dataType)
    for bit in reversed(range(len(bounds).bit_length())):
        midpoints = ",".join(
            bound.json for bound in bounds[2**bit - 1 :: 2 ** (bit + 1)]
        )
        midpoint = get(
            from_json(lit(f"[{midpoints}]"), bounds_type, _JSON_OPTIONS), SLICE
        )
        in_upper_half = col(_IS_BOUNDARY) & (midpoint <= col("_position"))
        sliced = sliced.withColumn(SLICE, shiftleft(SLICE, 1) + as_flag(in_upper_half))
    return OrderedGroups(
        sliced.drop("_position"), tuple(by), tuple(order), True, n_rows
    )


def _find_slice_boundaries(sort_keys: DataFrame, n_rows: int) -> list[Row]:
    """Return sorted slice boundaries for oversized groups, each a JSON sort key and group hash."""
    sample = sample_per_task(sort_keys, n_rows)
    if sample is None:
        return []

    def is_slice_boundary(point: Column, index: Column) -> Column:
        slice_start = get("points", index - sample.rows_per_task)
        return (index % sample.rows_per_task == 0) & (
            slice_start["group"] == point["group"]
        )

    return (
        sample.rows.agg(sort_array(collect_list("_position")).alias("points"))
        .select(explode(F.filter("points", is_slice_boundary)).alias("cut"))
        .select(
            to_json("cut", _JSON_OPTIONS).alias("json"),
            xxhash64("cut.group").alias("group_hash"),
        )
        .collect()
    )
