"""Five-stage pipeline that turns raw documents into packed training sequences.

Usage: python corpus_pipeline.py WAREHOUSE RESULT
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession

from trailshelf.llm import corpus, stages
from trailshelf.session import create_session
from trailshelf.sources.scratch import materialize, release

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("benchmark_decontamination", stages.drop_contaminated),
    ("pii", stages.replace_personal_data),
    ("best_fit_packing", stages.pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return the packed pieces.

    Each stage's output is materialized to shared storage as Parquet, so losing an executor never
    recomputes an earlier stage. Each intermediate result is released once the next is written.
    """
    docs = corpus.documents(spark, sf_dir)
    for name, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        release(previous_docs)
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 3:
        sys.exit(__doc__)
    run(create_session("corpus pipeline"), sys.argv[1]).write.parquet(sys.argv[2])
