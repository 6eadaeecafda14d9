"""Stage tables: results one stage writes and the next reads back."""

from __future__ import annotations

from pyspark.sql import DataFrame


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Drop and recreate the stage table at ``path`` from ``df``, then read it back.

    Writing cuts the lineage, so later stages start from stored files instead
    of recomputing the whole plan, and a lost executor costs at most the
    current stage.  Re-running replaces the table with the same rows.  ``df``
    must not itself read ``path``.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
