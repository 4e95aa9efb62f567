"""Global row numbering by a unique integer id, without a single-partition sort.

Ids are range-partitioned by quantile, so gaps and clusters do not cause skew. A row's position
is its rank within its range plus the total row count of all preceding ranges.
"""

import math
from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    get,
    lit,
    percentile_approx,
    row_number,
    when,
)

from curbline.functions.columns import constant_array

ROWS_PER_RANGE = 250_000
MANY_RANGES = 64


def with_range_index(
    rows: DataFrame, id_column: str, starts: list[int], name: str
) -> DataFrame:
    """Add the index of the last value in sorted ``starts`` that is <= each id, or 0 if none."""
    bounds = constant_array(starts, "bigint")
    steps = constant_array(
        [2**bit for bit in reversed(range(len(starts).bit_length()))], "int"
    )

    def binary_search_step(index: Column, step: Column) -> Column:
        can_advance = get(bounds, index + step) <= col(id_column)
        return when(can_advance, index + step).otherwise(index)

    return rows.withColumn(name, aggregate(steps, lit(0), binary_search_step))


@dataclass(frozen=True)
class IdRanges:
    """Ranges of an integer column. Range ``n`` starts at ``starts[n]`` and has ``sizes[n]`` ids."""

    id_column: str
    starts: list[int]
    sizes: list[int]

    @classmethod
    def of(cls, rows: DataFrame, id_column: str, rows_per_range: int) -> "IdRanges":
        """Compute ranges of up to roughly ``rows_per_range`` rows, each starting at an existing id.

        Small tables use ranges as small as a tenth of that size to increase parallelism.
        """
        count, min_id = rows.agg(F.count(id_column), F.min(id_column)).first()
        full_ranges = count / rows_per_range
        num_ranges = max(
            math.ceil(full_ranges), min(MANY_RANGES, int(10 * full_ranges))
        )
        if num_ranges < 2:
            return cls(id_column, [min_id or 0], [count])
        fractions = constant_array(
            [step / num_ranges for step in range(1, num_ranges)], "double"
        )
        (quantiles,) = rows.agg(
            percentile_approx(id_column, fractions, 4 * num_ranges)
        ).first()
        # Quantiles are computed as doubles, so precision loss can shift them off large ids.
        approx_starts = sorted({min_id, *quantiles})
        ids = with_range_index(
            rows.select(id_column).dropna(), id_column, approx_starts, "_range"
        )
        stats = sorted(
            ids.groupBy("_range").agg(F.min(id_column), F.count("*")).collect()
        )
        return cls(
            id_column, [start for _, start, _ in stats], [size for _, _, size in stats]
        )

    def assign(self, rows: DataFrame, name: str) -> DataFrame:
        """Add each row's range index as the column ``name``."""
        return with_range_index(rows, self.id_column, self.starts, name)


class RowNumbering:
    """Zero-based row numbering for ``rows``, ordered by ``id_column``.

    Initialization scans only the id column and stores one lower bound and one count per range.
    """

    def __init__(
        self, rows: DataFrame, id_column: str, rows_per_range: int = ROWS_PER_RANGE
    ):
        self._rows = rows
        self._id = id_column
        self.ranges = IdRanges.of(rows, id_column, rows_per_range)
        self._offsets = list(accumulate(self.ranges.sizes, initial=0))

    @property
    def row_count(self) -> int:
        """The number of rows."""
        return self._offsets[-1]

    def numbered(self, name: str = "position") -> DataFrame:
        """Return all rows with their position prepended as the column ``name``."""
        return self._number(self._rows, name)

    def between(self, start: int, end: int, name: str = "position") -> DataFrame:
        """Return the numbered rows in ``[start, end)``, reading only the overlapping ranges."""
        end = min(end, self.row_count)
        if start >= end:
            return self.numbered(name).limit(0)
        first, last = (
            bisect_right(self._offsets, position) - 1 for position in (start, end - 1)
        )
        rows = self._rows.filter(col(self._id) >= self.ranges.starts[first])
        if last + 1 < len(self.ranges.starts):
            rows = rows.filter(col(self._id) < self.ranges.starts[last + 1])
        return self._number(rows, name).filter(col(name).between(start, end - 1))

    def ids_at(self, positions: range) -> list[int]:
        """Return the ids at ``positions``, skipping any out of bounds. Reads only the id column."""
        offset = col("position") - positions.start
        rows = self.between(positions.start, positions.stop).filter(
            offset % positions.step == 0
        )
        return sorted(rows.select(self._id).toArrow()[0].to_pylist())

    def page(self, index: int, size: int) -> DataFrame:
        """Return the page at the zero-based ``index``, sorted by its ``position`` column.

        The cost does not depend on the page offset.
        """
        return (
            self.between(index * size, (index + 1) * size)
            .orderBy("position")
            .limit(size)
        )

    def _number(self, rows: DataFrame, name: str) -> DataFrame:
        rank = row_number().over(Window.partitionBy("_range").orderBy(self._id))
        position = constant_array(self._offsets, "bigint")[col("_range")] + rank - 1
        return (
            self.ranges.assign(rows, "_range")
            .select(position.alias(name), "*")
            .drop("_range")
        )
