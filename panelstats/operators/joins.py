"""Attaching a one-row result to every row of another table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def attach_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Every row of `df` with the columns of the single row of `one_row`,
    through an equi-join on a constant key; the one-row side is broadcast,
    a proven size."""
    key = "_one"
    return (
        df.withColumn(key, F.lit(0))
        .join(F.broadcast(one_row.withColumn(key, F.lit(0))), key)
        .drop(key)
    )


def join_on_keys(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on `keys` treating null as a key value (a null department or
    role is a group of its own); the result keeps one copy of each key."""
    renamed = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = [left[k].eqNullSafe(renamed[f"_r_{k}"]) for k in keys]
    joined = left.join(renamed, cond, how)
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        joined = joined.select(
            *[F.coalesce(left[k], renamed[f"_r_{k}"]).alias(k) for k in keys],
            *[c for c in joined.columns if c not in keys and not c.startswith("_r_")],
        )
        return joined
    return joined.drop(*[f"_r_{k}" for k in keys])
