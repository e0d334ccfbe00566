"""Structured Streaming jobs that keep the marts current as postings and files arrive."""

from __future__ import annotations

import json

from pyspark.sql import SparkSession


def batch_name(spark: SparkSession, checkpoint: str, batch_id: int) -> str:
    """A name for a micro-batch that no other stream shares and that a replay of the batch repeats.

    Spark keeps the id of a streaming query in its checkpoint, so the id stays
    the same over restarts and differs between checkpoints.
    """
    query = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
    return f"stream-{query}-{batch_id}"
