"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <input folder> <output folder>

The input folder contains `documents.parquet` and `benchmark.parquet`. Each stage consumes the full output of the
previous stage. All stages preserve their input columns except the last, which returns packed blocks of words.
With `--work-dir`, stage outputs are persisted there, and a restarted run skips the completed stages.

The first stage drops null, blank and short texts, and the second removes duplicate rows. When a later stage runs
standalone, it handles such rows as documented by its operator. Every stage returns empty output for empty input.
"""

import argparse
import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clausegrid.llm.common.stages import StageStore
from clausegrid.llm.decontamination import drop_contaminated
from clausegrid.llm.mixing import write_shards
from clausegrid.llm.quality.rules import drop_low_quality
from clausegrid.llm.queries import read_table, build_standard_mix
from clausegrid.llm.simhash import drop_near_duplicates
from clausegrid.llm.substrings import drop_repeated_passages
from clausegrid.session import build_session
from clausegrid.sources.scratch import scratch_folder


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or tokenization outliers for their language."""
    return drop_low_quality(docs)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each cluster."""
    return drop_near_duplicates(docs, shingle_words=3, radius=3)


def substring_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of at least 35 words, and drop documents left empty as a result."""
    deduped_df = drop_repeated_passages(docs, window=35)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars",
        F.coalesce(F.length("text"), "n_chars").cast(docs.schema["n_chars"].dataType),
    )


def benchmark_decontamination(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that hold 80% of the 5-word shingles of a benchmark item, or did and still hold a part of it."""
    originals, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return drop_contaminated(
        docs, benchmark, shingle_words=5, threshold=0.8, originals=originals
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into blocks and assign the blocks to shards according to source weights."""
    return build_standard_mix(docs).blocks()


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", simhash_near_dedup),
    ("substring_dedup", substring_dedup),
    ("benchmark_decontamination", benchmark_decontamination),
    ("mix_sources", mix_sources),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on `documents`, materializing each output to storage and releasing the stage's scratch tables.

    Outputs are persisted in `work_dir` and reused by later runs over the same input files. Without `work_dir`, they
    are written under `spark.checkpoint.dir` and retained for the lifetime of the application.
    """
    docs, benchmark = (
        read_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    store = (
        StageStore(spark, work_dir, docs, benchmark)
        if work_dir
        else StageStore(spark, scratch_folder(spark))
    )
    for name, stage in STAGES:
        docs = store.next_result(name, partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.partition("\n")[0])
    parser.add_argument("input_dir")
    parser.add_argument("output_dir")
    parser.add_argument(
        "--work-dir",
        help="keep each stage's result there, and skip the stages that it already has",
    )
    args = parser.parse_args()
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("clausegrid").setLevel(logging.INFO)
    write_shards(run(build_session(), args.input_dir, args.work_dir), args.output_dir)


if __name__ == "__main__":
    main()
