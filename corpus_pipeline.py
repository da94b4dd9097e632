"""Turn a table of raw documents into packed training sequences.

Toxic documents go, one document of each group of near copies stays, passages
that occur more than once are cut out, credentials are masked, and what is
left is packed.  Every stage is written before the next one reads it, so a
lost executor costs part of one stage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from fleetlens.llm import jobs
from fleetlens.session import checkpoint_root

STAGES = [
    ("toxicity", jobs.without_toxic),
    ("near copies", jobs.without_near_copies),
    ("repeated passages", jobs.without_repeats),
    ("secrets", jobs.without_secrets),
    ("packing", jobs.packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` below ``sf_dir``.

    Stages are written to a new folder of ``spark.checkpoint.dir``.  Returns
    the packed pieces, as the packing stage describes them.
    """
    folder = f"{checkpoint_root(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
