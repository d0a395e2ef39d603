"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow.parquet as pq
import pytest

from cartlens.llm.jaccard import JaccardJoin, _build_token_sets, remove_near_duplicates
from cartlens.llm.queries import near_duplicate_components
from cartlens.llm.token_groups import TokenGroupMatrix, find_candidate_queries
from cartlens.session import HOT_KEY_ROWS_CONF
from tests.llm.corpus import (
    ascii_lower,
    run_reference_query,
    documents,
    replace_random_words,
    make_edge_case_rows,
    generate_text,
    table,
    split_words,
)
from tests.support import (
    assert_same_table,
    max_shuffle_read_share,
    count_join_output_rows,
    simulate_executor_loss,
    capture_job_metrics,
    collect_sorted_rows,
)

COLUMNS = ["doc_id", "n_shingles", "component_id", "class_id"]


def shingles(text, width):
    words = split_words(ascii_lower(text))
    starts = range(max(len(words) - width + 1, min(len(words), 1)))
    return frozenset(tuple(words[start : start + width]) for start in starts)


def generate_near_duplicate_corpus(seed):
    """Generate borderline near-duplicates, a long overlap chain, and texts that share passages."""
    rng = random.Random(seed)
    chain_words = generate_text(seed, 400).split()
    passages = [generate_text(seed + 10 + n, rng.randint(8, 50)) for n in range(7)]
    texts = [
        replace_random_words(generate_text(seed + 1), n, rng.randint(0, 4))
        for n in range(90)
    ]
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 300, 7)]
    texts += [" ".join(rng.sample(passages, rng.randint(1, 4))) for _ in range(90)]
    texts += [
        "two words",
        "TWO\twords ",
        "two words more",
        "a b c d e",
        "a b c d e f",
        "É",
        "é",
    ]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(
    "width, percent, group_size", [(5, 75, 8), (3, 40, 256), (5, 100, 1)]
)
def test_links_match_all_pairs_comparison(spark, width, percent, group_size):
    rows = generate_near_duplicate_corpus(1)
    classes = {}
    for doc_id, text in rows:
        classes.setdefault(shingles(text, width), doc_id)
    expected = [
        (left_id, right_id, len(left_set & right_set), len(left_set | right_set))
        for (left_set, left_id), (right_set, right_id) in combinations(
            classes.items(), 2
        )
        if 100 * len(left_set & right_set) >= percent * len(left_set | right_set)
    ]
    join = JaccardJoin.of(documents(spark, rows), width, percent, group_size)
    assert collect_sorted_rows(join.links()) == sorted(expected)


@pytest.mark.parametrize("seed, group_size", [(2, 3), (3, 256)])
def test_components_match_reference(scattered, seed, group_size):
    rows = generate_near_duplicate_corpus(seed) + make_edge_case_rows()
    rows += [
        (None, rows[0][1]),
        (950, replace_random_words(generate_text(907), 1, 1)),
        (951, replace_random_words(generate_text(908), 2, 1)),
    ]
    components = JaccardJoin.of(
        documents(scattered, rows), group_size=group_size
    ).components()
    assert_same_table(
        components.select(COLUMNS),
        run_reference_query(table(rows), "near_duplicate_components"),
    )


def test_medium_dataset_matches_reference_under_executor_loss(spark, medium):
    expected = run_reference_query(
        pq.read_table(f"{medium}/documents.parquet"), "near_duplicate_components"
    )
    with simulate_executor_loss(spark):
        assert_same_table(near_duplicate_components(spark, medium), expected)


@pytest.fixture
def opened(monkeypatch):
    """Count the tiles per group replica during the connected-components search."""
    counts = Counter()
    original_spanning_links = TokenGroupMatrix.spanning_links

    def spy_spanning_links(matrix, tiles):
        counts.update(tiles.select("family", "part", "lane").collect())
        return original_spanning_links(matrix, tiles)

    monkeypatch.setattr(TokenGroupMatrix, "spanning_links", spy_spanning_links)
    return counts


@pytest.mark.parametrize("fewest_own_words, most_linked_words", [(21, 0), (15, 25)])
def test_tile_count_is_linear_for_templated_pages(
    spark, opened, fewest_own_words, most_linked_words
):
    # Pages share 120 shingles, so two match if they have at most 40 non-template words combined.
    template = [f"template{n}" for n in range(124)]
    unique_word_counts = [fewest_own_words, *(21 + n % 20 for n in range(1, 2000))]
    rows = [
        (n, " ".join([*template, *(f"{n}-{word}" for word in range(count))]))
        for n, count in enumerate(unique_word_counts)
    ]
    components = JaccardJoin.of(documents(spark, rows), group_size=10).components()
    expected = [
        (n, 0 if count <= most_linked_words else n)
        for n, count in enumerate(unique_word_counts)
    ]
    assert collect_sorted_rows(components, "doc_id", "component_id") == expected
    assert opened.total() <= 200


def test_tile_count_is_linear_for_large_near_duplicate_cluster(spark, opened):
    rows = [(n, replace_random_words(generate_text(5, 200), n, 2)) for n in range(2000)]
    components = JaccardJoin.of(documents(spark, rows), group_size=10).components()
    assert Counter(collect_sorted_rows(components, "component_id")) == {(0,): 2000}
    # An all-pairs comparison of 200 groups would cover 20,100 pairs.
    assert opened.total() < 2000
    # Every group probes the first group, but that work is spread across tasks.
    assert max(opened.values()) < 40


@pytest.mark.parametrize("n_classes", [500, 2000])
def test_shared_passage_is_joined_once_per_class(scattered, n_classes):
    classes = scattered.range(n_classes).selectExpr(
        "id AS class_key",
        "id AS class_id",
        "201L AS n_shingles",
        "array_append(sequence(-200L, -1L), id) AS shingles",
    )
    token_sets = _build_token_sets(classes, 75)
    # Two join output rows per class: one for the token lookup and one for the size lookup.
    assert count_join_output_rows(token_sets) == 2 * n_classes
    result = token_sets.select(
        "class_id", "tokens.weight", "prefix.largest_partner", "family"
    )
    assert collect_sorted_rows(result) == [
        (n, [200], [265], 0) for n in range(n_classes)
    ]


def test_many_exact_duplicates_do_not_cause_task_skew(scattered):
    scattered.conf.set(HOT_KEY_ROWS_CONF, "500")
    rows = [(n, "copied" if n % 3 == 1 else f"text {n}") for n in range(6000)]
    docs = documents(scattered, rows, partitions=8)
    with capture_job_metrics(scattered) as metrics:
        components = collect_sorted_rows(
            JaccardJoin.of(docs).components(), "doc_id", "component_id"
        )
    assert components == [(n, 1 if n % 3 == 1 else n) for n in range(6000)]
    assert max_shuffle_read_share(metrics, fewest_rows=1500) < 0.2


def test_candidate_queries_are_pruned_by_overlap_with_group_union():
    bounds = np.array([74, 75, 75, 60])
    sizes = np.array([100, 100, 75, 60])
    assert find_candidate_queries(bounds, sizes, least=75, percent=75).tolist() == [
        1,
        2,
        3,
    ]
    assert find_candidate_queries(bounds, sizes, least=100, percent=75).tolist() == [2]


def test_keeps_one_document_per_component_with_inclusive_threshold(spark):
    def make_numeric_text(start, n_shingles):
        return " ".join(map(str, range(start, start + n_shingles + 4)))

    expected = [
        (None, make_numeric_text(0, 100)),
        (1, make_numeric_text(0, 75)),
        (3, make_numeric_text(500, 74)),
    ]
    expected += [(4, make_numeric_text(500, 100)), (5, None), (6, None), (7, "a")]
    rows = [*expected, (2, make_numeric_text(0, 100)), expected[1], (7, "b"), (8, "A")]
    assert (
        collect_sorted_rows(
            remove_near_duplicates(documents(spark, rows)), "doc_id", "text"
        )
        == expected
    )
