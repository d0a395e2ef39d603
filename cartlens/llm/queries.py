"""Queries that run the text operators on a location's full tables with production settings."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from cartlens.llm.context_mixing import ContextMixer
from cartlens.llm.decontamination import find_leaks
from cartlens.llm.jaccard import JaccardJoin
from cartlens.llm.line_dedup import build_keep_bitmaps, lines, with_kept_lines
from cartlens.llm.mixing import MixConfig, round_robin_weights, plan_copies
from cartlens.llm.quality import evaluate_quality
from cartlens.llm.secret_scan import DETECTORS, scan_secrets
from cartlens.llm.unigram import UnigramModel
from cartlens.llm.warc import build_capture_index, read_archives, write_archives
from cartlens.sources.scratch import new_scratch_path
from cartlens.sources.tables import read_table, table_path

TRAINING_MIX = MixConfig(round_robin_weights([5, 2, 1]), budget=1.5, max_copies=2)


def _read_documents(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, table_path(location, "documents"))


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Match documents to the benchmark items they leak, with the alignment score and position."""
    items = read_table(spark, table_path(location, "benchmark"))
    return find_leaks(_read_documents(spark, location), items)


def deduplicated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's dropped boilerplate line count and a digest of the remaining text."""
    docs = _read_documents(spark, location).select("doc_id", "text")
    n_lines = size(lines()).cast("long")
    return with_kept_lines(docs, build_keep_bitmaps(docs), "kept").select(
        "doc_id",
        n_lines.alias("n_lines"),
        (n_lines - size("kept")).alias("n_dropped"),
        sha2(array_join("kept", "\n"), 256).alias("kept_sha256"),
    )


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's counts, distances from its language profile and `kept` flag."""
    return evaluate_quality(_read_documents(spark, location))


def near_duplicate_components(spark: SparkSession, location: str) -> DataFrame:
    """Label each document with the smallest id in its component of exact and near-duplicates."""
    components = JaccardJoin.of(_read_documents(spark, location)).components()
    return components.select("doc_id", "n_shingles", "component_id", "class_id")


def secret_spans(spark: SparkSession, location: str) -> DataFrame:
    """Count pattern-matched secrets per document and list the `spans` of those and all live ones.

    A span has the format `kind:start:end` and covers a whole match. A `live` span is added for each
    value that the ownership check classifies as a working credential. `base_sha256` is the digest
    of the spans excluding the `live` ones.
    """
    kinds = [detector.kind for detector in DETECTORS if not detector.tentative]

    def extract_spans(kind: str, rank: int) -> Column:
        filter_field, start_field = (
            ("verdict", "value_start") if kind == "live" else ("kind", "start")
        )
        return transform(
            F.filter("findings", lambda finding: finding[filter_field] == kind),
            lambda finding: struct(
                finding[start_field].alias("start"),
                lit(rank).alias("rank"),
                finding.end.alias("end"),
                concat_ws(":", lit(kind), finding[start_field], finding.end).alias(
                    "label"
                ),
            ),
        )

    def format_spans(span_kinds: list[str]) -> Column:
        all_spans = concat(
            *[extract_spans(kind, rank) for rank, kind in enumerate(span_kinds)]
        )
        return array_join(array_distinct(sort_array(all_spans).label), ",")

    return scan_secrets(_read_documents(spark, location)).select(
        "doc_id",
        *[
            size(extract_spans(kind, 0)).cast("long").alias(f"n_{kind}")
            for kind in kinds
        ],
        sha2(format_spans(kinds), 256).alias("base_sha256"),
        format_spans([*kinds, "live"]).alias("spans"),
    )


def language_model_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return per-document log10 probabilities from the context-mixing (`score`) and unigram models.

    Both models are trained on four fifths of the documents. The fifth whose id has a CRC-32 of 1
    modulo 5 is `held_out`, as are rows with a null id.
    """
    fold = crc32(col("doc_id").cast("string")) % 5
    held_out = coalesce(fold == 1, lit(True)).alias("held_out")
    docs = _read_documents(spark, location).select("doc_id", held_out, "text")
    train_docs = docs.filter("NOT held_out")
    mixer = ContextMixer.train(train_docs)
    unigram = UnigramModel.train(train_docs)
    return unigram.score(docs.withColumn("cost", mixer.cost("text"))).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        lit(unigram.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        (-math.log10(2) * col("cost.bits")).alias("score"),
        (col("cost.bits") / col("cost.n_bytes")).alias("bits_per_byte"),
    )


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's word count in the training mix (`taken`), summed over its copies."""
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan_copies(_read_documents(spark, location), TRAINING_MIX).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "rate",
        "copies",
    )


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Round-trip pages through WARC archives and return each record with its capture index position."""
    pages = read_table(spark, table_path(location, "pages"))
    archives = write_archives(pages, new_scratch_path(spark, "archives"))
    return build_capture_index(read_archives(archives)).drop(
        "archive", "offset", "length"
    )
