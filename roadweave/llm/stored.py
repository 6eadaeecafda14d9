"""Intermediate tables in the shared folder that the session names, and names of working columns."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from roadweave.session import checkpoint_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write a frame to a new folder in the shared checkpoint folder and read it back.

    Later steps then read the table, so a lost executor costs only the running
    step, and nothing is computed twice.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def free_name(name: str, df: DataFrame) -> str:
    """A column name like the given one that the frame doesn't have, however it is capitalised."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name
