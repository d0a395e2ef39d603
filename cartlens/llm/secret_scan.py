"""Detect credentials in text and distinguish live secrets from examples by ownership.

A key published by many unrelated owners comes from a tutorial. A random-looking key with a single
owner, in any number of repositories, is likely to be live. Each candidate is therefore hashed, and
distinct repositories and owners are counted per hash across the corpus.

The scan runs in the JVM. Texts are read once, and no candidate is stored or shuffled in plaintext.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from cartlens.llm.frames import materialize_and_release_shuffles, text_or_empty
from cartlens.operators.layout import salted_join


@dataclass(frozen=True)
class Detector:
    """A regex whose capture `group` extracts a secret of at least `min_length` characters.

    The group must end the match. Matches are leftmost and non-overlapping. A `tentative` detector
    has low precision, so its candidates are only reported when their ownership marks them as live.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    tentative: bool = False


DETECTORS = (
    Detector(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Detector("access", r"AKIA[A-Z0-9]{16,}"),
    Detector("hex", r"[0-9a-f]{24,}"),
    Detector("opaque", r"[A-Za-z0-9+_-]{20,}", tentative=True),
)

# Common placeholders for real credentials.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|xxxx|12345678"
)
_MIN_DISTINCT_CHARACTERS = 8


def _is_likely_live_secret(value: Column) -> Column:
    has_diverse_chars = (
        size(array_distinct(split(value, ""))) >= _MIN_DISTINCT_CHARACTERS
    )
    return (
        has_diverse_chars
        & value.rlike("[0-9][A-Za-z]")
        & ~value.rlike(_PLACEHOLDER_PATTERN)
    )


def _find_matches(text: Column, detector: Detector) -> Column:
    """Return all matches in order, with delta-encoded end offsets (`advance`) in code points."""
    pattern = lit(detector.pattern)

    def build_match_struct(gap: Column, match: Column) -> Column:
        value = regexp_extract(match, detector.pattern, detector.group)
        match_struct = struct(
            lit(detector.kind).alias("kind"),
            (length(gap) + length(match)).alias("advance"),
            length(match).alias("length"),
            length(value).alias("value_length"),
            (length(value) >= detector.min_length).alias("is_candidate"),
            sha2(value, 256).alias("fingerprint"),
            _is_likely_live_secret(value).alias("looks_live"),
        )
        return when(match.isNotNull(), match_struct)

    gaps = split(text, detector.pattern)
    matches = regexp_extract_all(text, pattern, 0)
    match_structs = array_compact(zip_with(gaps, matches, build_match_struct))
    return when(text.rlike(detector.pattern), match_structs).otherwise(array())


def _extract_candidates(scanned_df: DataFrame, is_high_confidence: Column) -> DataFrame:
    """Return candidates with offsets, dropping tentative duplicates of high-confidence matches."""
    offset_window = Window.partitionBy("row", "kind").orderBy("place")
    span_window = Window.partitionBy("row", "value_start", "end")
    matches = posexplode("matches").alias("place", "match")
    return (
        scanned_df.select("row", "repository", "owner", matches)
        .select("row", "repository", "owner", "place", "match.*")
        .repartition("row")
        .withColumn("end", F.sum("advance").over(offset_window))
        .filter("is_candidate")
        .withColumn("start", col("end") - col("length"))
        .withColumn("value_start", col("end") - col("value_length"))
        .withColumn("is_covered", bool_or(is_high_confidence).over(span_window))
        .filter(is_high_confidence | ~col("is_covered"))
        .drop("advance", "length", "value_length", "is_candidate", "is_covered")
    )


def count_repositories_and_owners(candidates_df: DataFrame) -> DataFrame:
    """Count distinct repositories and owners per `fingerprint`.

    Aggregates in stages, so even a string found in a third of all texts does not become a hot key.
    """
    return (
        candidates_df.select("fingerprint", "owner", "repository")
        .distinct()
        .groupBy("fingerprint", "owner")
        .count()
        .groupBy("fingerprint")
        .agg(F.sum("count").alias("n_repositories"), count("*").alias("n_owners"))
    )


def scan_secrets(
    docs: DataFrame,
    repository: str = "doc_id",
    owner: str = "source",
    example_owners: int = 3,
    example_repositories: int = 5,
    detectors: Sequence[Detector] = DETECTORS,
) -> DataFrame:
    """Return each input row's `doc_id` and `findings`, sorted by start offset, then by detector.

    A finding has its `kind`, the `start` and exclusive `end` of its match in code points, and the
    `value_start` offset where the secret itself begins. The secret has a SHA-256 `fingerprint`,
    `n_repositories`, `n_owners` and a `verdict`:

    - `example`: has at least `example_owners` owners and `example_repositories` repositories;
    - `weak`: is not that widely copied, but does not look generated;
    - `live`: looks generated and has a single owner;
    - `shared`: looks generated and has a few owners, e.g. after a fork.

    `repository` and `owner` are column names. Null counts as one repository or owner, and duplicate
    rows do not affect the counts. A text without findings gets an empty array.
    """
    input_df = docs.select(
        "doc_id",
        col(repository).alias("repository"),
        col(owner).alias("owner"),
        text_or_empty().alias("text"),
    )
    matches = concat(*[_find_matches(col("text"), detector) for detector in detectors])
    scanned_df = materialize_and_release_shuffles(
        input_df.withColumns(
            {"matches": matches, "row": monotonically_increasing_id()}
        ).drop("text")
    )
    is_high_confidence = col("kind").isin(
        [x.kind for x in detectors if not x.tentative]
    )
    candidates_df = materialize_and_release_shuffles(
        _extract_candidates(scanned_df, is_high_confidence)
    )
    n_owners = col("n_owners")
    n_repositories = col("n_repositories")
    verdict = (
        when(
            (n_owners >= example_owners) & (n_repositories >= example_repositories),
            "example",
        )
        .when(~col("looks_live"), "weak")
        .when(n_owners == 1, "live")
        .otherwise("shared")
    )
    detail_cols = "kind", "fingerprint", n_repositories, n_owners, "verdict"
    finding = struct("start", "place", "value_start", "end", *detail_cols)
    sorted_findings = transform(
        sort_array(collect_list(finding)), lambda x: x.dropFields("place")
    )
    findings_df = (
        salted_join(
            candidates_df, count_repositories_and_owners(candidates_df), "fingerprint"
        )
        .withColumn("verdict", verdict)
        .filter(is_high_confidence | (col("verdict") == "live"))
        .groupBy("row")
        .agg(sorted_findings.alias("findings"))
    )
    return scanned_df.join(findings_df, "row", "left").select(
        "doc_id", coalesce("findings", array()).alias("findings")
    )
