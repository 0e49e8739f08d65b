"""Ranking and share-of-total operators that avoid sorting a large group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptrail.operators.measures import count_before
from shoptrail.operators.skew import join_skewed_lookup
from shoptrail.operators.timeline import Timeline
from shoptrail.sources.scratch import materialize


def top(df: DataFrame, order: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows in the given order, with a 1-based ``rank``."""
    rank = F.row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(n).withColumn("rank", rank.cast("long"))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group in the given order, with a 1-based ``rank``.

    Spark also applies the ``row_number`` limit before the shuffle, so each task emits at most
    ``n`` rows per group, regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    top_df = df.withColumn("rank", rank).filter(F.col("rank") <= n)
    return top_df.withColumn("rank", F.col("rank").cast("long"))


def with_global_row_number(
    df: DataFrame, order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a global 1-based row number in parallel. The last ``order`` column must be unique.

    The input is scanned three times, so it should be read directly from a table.
    """
    timeline = Timeline(df, [], order, row_id=order[-1])
    numbered = timeline.unsliced(timeline.scan(df, **{output_col: count_before()}))
    return numbered.withColumn(output_col, F.col(output_col) + 1)


def with_share(
    df: DataFrame, keys: Sequence[str], count_col: str, output_col: str
) -> DataFrame:
    """Add each row's ``count_col`` as a fraction of its group total.

    Totals use a join instead of a window because adaptive execution can split a skewed join.
    """
    df = materialize(df)
    totals = df.groupBy(*keys).agg(F.sum(count_col).alias("_total"))
    joined = join_skewed_lookup(df, totals, *keys)
    return joined.withColumn(output_col, F.col(count_col) / F.col("_total")).drop(
        "_total"
    )
