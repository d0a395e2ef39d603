"""Test that source mixing meets its targets by rounding exponentially tilted sampling rates."""

import math
import random
from collections import Counter, defaultdict

import pytest

from cartlens.llm.mixing import MixConfig, mix_sources, named_weights, plan_copies
from cartlens.llm.queries import TRAINING_MIX, source_mix
from tests.llm.corpus import documents, make_edge_case_rows, split_words
from tests.support import collect_sorted_rows


def generate_source_documents(source_counts, seed=0):
    rng = random.Random(seed)
    names = [name for name, count in source_counts.items() for _ in range(count)]
    return [
        (n, "w " * int(rng.lognormvariate(3, 1)), "en", name)
        for n, name in enumerate(names)
    ]


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def compute_redistributed_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda name: (name is None, name))
    weights = {name: (5, 2, 1)[index % 3] for index, name in enumerate(sorted_sources)}
    capped_targets = {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped_targets.values())
        uncapped = {
            name: weight
            for name, weight in weights.items()
            if name not in capped_targets
        }
        targets = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        if not (
            over_cap := [name for name in targets if targets[name] > 2 * sizes[name]]
        ):
            return targets | capped_targets
        capped_targets |= {name: 2 * sizes[name] for name in over_cap}


def test_targets_are_redistributed_and_met(scattered, location):
    rows = generate_source_documents(
        {"Z": 30, "a": 300, "b": 900, "é": 200, "￿": 80, "😀": 120, None: 150}
    )
    rows += [(5000, "", "en", "blank"), *make_edge_case_rows()]
    result = source_mix(scattered, location(documents=rows)).collect()
    assert Counter((row.doc_id, row.size) for row in result) == Counter(
        (row[0], len(split_words(row[1]))) for row in rows
    )
    groups = group_by_source(result)
    sizes = {
        name: sum(row.size for row in source_rows)
        for name, source_rows in groups.items()
    }
    for name, target in compute_redistributed_targets(sizes).items():
        for row in groups[name]:
            assert (row.source_size, row.target) == (sizes[name], pytest.approx(target))
            assert row.taken == row.copies * row.size and abs(row.copies - row.rate) < 1
            assert 0 <= row.copies <= 2
        abs_error = abs(sum(row.taken for row in groups[name]) - target)
        assert abs_error <= max(row.size for row in groups[name]) / 2 + 1e-6


def test_short_documents_offset_rounding_error_of_dominant_document(spark):
    sizes = [2000, *range(10, 200, 10)]
    rows = [(n, "w " * sizes[n % 20], "en", f"site{n // 20}") for n in range(400)]
    config = MixConfig(named_weights({}, default=1), budget=0.7)
    # The longest document under 1% of its source has 30 words; the tolerance is half of that.
    for source_rows in group_by_source(
        plan_copies(documents(spark, rows), config).collect()
    ).values():
        assert sum(row.copies * row.size for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=15
        )


@pytest.mark.parametrize("max_copies, length_power", [(2, 1.0), (6, 1.0), (4, 0.0)])
def test_rates_meet_target_with_one_exponential_tilt_per_source(
    spark, max_copies, length_power
):
    weights = named_weights({"up": 0.95 * max_copies, "down": 0.02, None: 1})
    config = MixConfig(weights, (0.95 * max_copies + 1) / 4.2, max_copies, length_power)
    rows = generate_source_documents(
        {"up": 300, "down": 300, None: 300, "unwanted": 300}
    )
    groups = group_by_source(
        plan_copies(documents(spark, rows), config).filter("size > 0").collect()
    )
    assert not any(row.copies for row in groups.pop("unwanted"))
    for source_rows in groups.values():
        expected_words = sum(row.rate * row.size for row in source_rows)
        assert (
            abs(expected_words - source_rows[0].target)
            <= 1e-4 * source_rows[0].target + 0.5
        )
        multipliers = [
            math.log((max_copies - 1) * row.rate / (max_copies - row.rate))
            / row.size**length_power
            for row in source_rows
            if 1e-6 < row.rate < max_copies - 1e-6
        ]
        assert multipliers == pytest.approx(multipliers[:1] * len(multipliers))


def test_mix_matches_planned_copies_regardless_of_partitioning(spark):
    rows = generate_source_documents({"a": 100, "b": 100, "c": 100})
    plan = collect_sorted_rows(
        plan_copies(documents(spark, rows, 1), TRAINING_MIX), "doc_id", "copies"
    )
    mixed = mix_sources(documents(spark, rows[::-1], 7), TRAINING_MIX)
    assert {copies for _, copies in plan} == {0, 1, 2}
    expected = [(doc_id, n + 1) for doc_id, copies in plan for n in range(copies)]
    assert collect_sorted_rows(mixed, "doc_id", "copy") == expected
