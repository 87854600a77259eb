"""Intermediate tables in the session's shared checkpoint folder, and models sent to executors."""

from __future__ import annotations

import uuid

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderstar.session import ensure_checkpoint_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back.

    This cuts the lineage like ``checkpoint()``, but computes the rows only
    once, and lost executors cannot take the rows with them.
    """
    spark = df.sparkSession
    folder = f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def set_aside(df: DataFrame, names: list[str]) -> tuple[DataFrame, list[Column]]:
    """``df`` with its columns ``names`` renamed, where it has any, and the columns that bring its own names back."""
    renamed = {c: f"given_{c}_{uuid.uuid4().hex}" for c in df.columns if c.lower() in names}
    return df.withColumnsRenamed(renamed), [F.col(f"`{renamed.get(c, c)}`").alias(c) for c in df.columns]


def sent(df: DataFrame, model: object) -> Broadcast:
    """``model`` as bytes for ``pickle.loads`` on the executors, which need not have this package."""
    return df.sparkSession.sparkContext.broadcast(cloudpickle.dumps(model))
