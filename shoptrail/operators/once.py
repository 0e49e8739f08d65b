"""An optimizer barrier that prevents re-evaluation of expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_pushdown_barrier(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add or replace a column so that filters on it neither duplicate nor skip its evaluation.

    Predicate pushdown inlines a column's expression into each filter. Wrapping the expression in
    a generator prevents that.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))
