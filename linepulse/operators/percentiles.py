"""Exact percentiles of integers, computed from a histogram instead of sorted rows.

The values are durations in seconds, so their range bounds the number of distinct values per group.
The histogram therefore stays small as the row count grows, and each task pre-aggregates its counts
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class Distribution:
    """Per-group histogram of one column. Nulls count as rows but are excluded from the statistics.

    `summarize` aggregates per group, using expressions built by the other methods. Each row counts
    `weight` times. `extra_aggs` are additional per-value aggregates that can be summed by name.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        value_col: str,
        weight: Column | int = 1,
        **extra_aggs: Column,
    ):
        self._keys = list(keys)
        self._value = F.col(value_col)
        window = Window.partitionBy(*keys).orderBy(value_col)
        self._whole = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        non_null_count = F.sum(F.when(self._value.isNotNull(), F.col("_rows")))
        weighted_sum = F.sum(self._value.cast("double") * F.col("_rows"))
        self._histogram = (
            rows.groupBy(*keys, value_col)
            .agg(
                F.sum(F.lit(weight)).alias("_rows"),
                *(agg.alias(name) for name, agg in extra_aggs.items()),
            )
            .withColumns(
                {
                    "_up_to": non_null_count.over(window),
                    "_all": non_null_count.over(self._whole),
                    "_mean": weighted_sum.over(self._whole)
                    / non_null_count.over(self._whole),
                }
            )
        )

    def summarize(self, **aggs: Column) -> DataFrame:
        agg_exprs = (agg.alias(name) for name, agg in aggs.items())
        return self._histogram.groupBy(*self._keys).agg(*agg_exprs)

    def count(self, condition: Column | bool = True) -> Column:
        """Count the group's rows, optionally only those whose value satisfies `condition`."""
        return F.sum(F.when(F.lit(condition), F.col("_rows")).otherwise(0))

    def mean(self) -> Column:
        return F.max("_mean")

    def stddev(self) -> Column:
        """Return the sample standard deviation, or null for a single value."""
        sum_of_squares = F.sum((self._value - F.col("_mean")) ** 2 * F.col("_rows"))
        return F.sqrt(F.try_divide(sum_of_squares, F.max("_all") - 1))

    def percentile(self, percent: int) -> Column:
        """Return the smallest value with at least `percent` % of the values at or below it."""
        return F.min(
            F.when(F.col("_up_to") * 100 >= F.col("_all") * percent, self._value)
        )

    def deviations_from_median(self, median_col: str) -> Distribution:
        """Return the distribution of absolute deviations from each group's median.

        The median is added as a grouping key named `median_col`.
        """
        median_df = self._histogram.withColumn(
            median_col, self.percentile(50).over(self._whole)
        )
        deviations = median_df.withColumn(
            "_deviation", F.abs(self._value - F.col(median_col))
        )
        return Distribution(
            deviations, [*self._keys, median_col], "_deviation", F.col("_rows")
        )
