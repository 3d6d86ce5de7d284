"""Union DataFrames that share a schema."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_with_label(label_col: str, dfs: Mapping[str | int, DataFrame]) -> DataFrame:
    """Union ``dfs`` by name, adding each one's key as a leading column named ``label_col``."""
    labelled = (df.select(F.lit(key).alias(label_col), "*") for key, df in dfs.items())
    return reduce(DataFrame.unionByName, labelled)
