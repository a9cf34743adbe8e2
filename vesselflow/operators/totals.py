"""Combine totals from several DataFrames with a union and one aggregation instead of chained outer joins."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame

from vesselflow.functions.numbers import sum_or_zero


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def sum_by_key(key: str, **measures: tuple[DataFrame, Column]) -> DataFrame:
    """Sum one measure from each DataFrame per ``key``, using 0 where a DataFrame has no rows for the key."""
    dfs = [
        df.select(key, measure.alias(name)) for name, (df, measure) in measures.items()
    ]
    return (
        union_by_name(*dfs)
        .groupBy(key)
        .agg(*(sum_or_zero(name).alias(name) for name in measures))
    )
