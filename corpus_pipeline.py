"""Five-stage pipeline that builds a training corpus from raw documents.

Each stage takes the Spark session, the previous stage's output and the source table location.
All stages preserve their input columns; the last also adds a copy number to each row.

Run it with `python corpus_pipeline.py SOURCE OUTPUT_TABLE`.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from cartlens.llm.decontamination import remove_leaks
from cartlens.llm.frames import materialize_and_release_shuffles
from cartlens.llm.jaccard import remove_near_duplicates
from cartlens.llm.line_dedup import remove_repeated_lines
from cartlens.llm.mixing import mix_sources
from cartlens.llm.quality import filter_by_quality
from cartlens.llm.queries import TRAINING_MIX
from cartlens.session import build_session
from cartlens.sources.scratch import temporary_scratch
from cartlens.sources.tables import read_table, table_path, write_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are short, repetitive or atypical of prose in their language."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines repeated across many documents and recompute `n_chars`."""
    return remove_repeated_lines(docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per cluster of exact and near duplicates."""
    return remove_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents contaminated with a benchmark item."""
    return remove_leaks(docs, read_table(spark, table_path(sf_dir, "benchmark")))


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count."""
    return mix_sources(docs, TRAINING_MIX)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source_mixing", source_mixing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing each result to shared storage."""
    docs = read_table(spark, table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize_and_release_shuffles(stage(spark, docs, sf_dir))
    return docs


def main(argv: list[str] | None = None) -> None:
    """Build the corpus and clean up intermediate results."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training corpus."
    )
    parser.add_argument("source", help="location of the tables documents and benchmark")
    parser.add_argument(
        "output_table", help="path or catalog name of the table to replace"
    )
    args = parser.parse_args(argv)
    spark = build_session("corpus-pipeline")
    with temporary_scratch(spark):
        write_table(run(spark, args.source), args.output_table)


if __name__ == "__main__":
    main()
