"""Materialising small derived tables so later steps can reuse them."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cinelytics.sources.storage import ensure_checkpoint_dir, new_run_dir


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the shared checkpoint folder and cut its lineage.

    A lost executor then re-reads the written files instead of recomputing
    the whole plan that produced them.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written_table(df: DataFrame, name: str) -> DataFrame:
    """Compute ``df`` once into a new Parquet table in the shared work folder and read it from there.

    Like :func:`materialize`, but compressed, with columns read only where
    needed and with a size that Spark knows when it plans joins.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
