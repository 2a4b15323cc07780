"""Filtering on columns that are expensive to compute."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows like `where`, but prevent predicate pushdown.

    Spark pushes a filter down by inlining the expressions of the columns it references, which
    would parse a header or document twice. Filtering through a generator blocks this.
    """
    singleton_or_null = F.when(condition, F.array(F.lit(True)))
    return df.withColumn("_kept", F.explode(singleton_or_null)).drop("_kept")
