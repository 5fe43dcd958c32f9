"""Turn raw documents into packed training sequences in five stages.

spark-submit corpus_pipeline.py DATA_DIR OUTPUT_DIR
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from feedpulse.llm import stages
from feedpulse.session import build_session

STAGES = [
    ("quality_classifier", stages.drop_low_quality),
    ("exact_dedup", stages.drop_exact_duplicates),
    ("simhash_near_dedup", stages.drop_near_duplicates),
    ("source_mixing", stages.mix_documents),
    ("best_fit_packing", stages.pack_documents),
]


def run(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Run all stages on ``documents`` in ``data_dir`` and return packed chunks with their IDs."""
    return stages.run_stages(spark, data_dir, STAGES, output_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir", help="the folder that holds documents and labels")
    parser.add_argument(
        "output_dir", help="gets one table per stage; a rerun resumes there"
    )
    options = parser.parse_args()
    run(
        build_session("corpus pipeline"),
        options.data_dir,
        output_dir=options.output_dir,
    )
