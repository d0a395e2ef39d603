"""Test secret detection by pattern and classification by ownership. All credentials are fake."""

import hashlib
import random
import re
from collections import Counter

from cartlens.llm.queries import secret_spans
from cartlens.llm.secret_scan import scan_secrets
from tests.llm.corpus import documents, make_edge_case_rows
from tests.support import collect_sorted_rows

SECRET_NAME_PATTERN = "password|passwd|secret|token|api_?key"
SECRET_PATTERNS = {
    "assign": (
        rf"""(?ai)({SECRET_NAME_PATTERN})["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def make_fake_key(seed):
    return hashlib.sha1(str(seed).encode()).hexdigest()


def find_secrets_by_regex(text):
    spans = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, (pattern, group, min_length)) in enumerate(
            SECRET_PATTERNS.items()
        )
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [label for _, _, label in sorted(spans)]


def test_spans_match_regex_reference(scattered, location):
    rng = random.Random(5)
    fragments = [
        "token",
        "PassWd",
        "api_key",
        "APIKEY",
        "ſecret",
        "=",
        ": ",
        '"',
        "'",
        " ",
        "\n",
        "😀",
    ]
    fragments += [
        "AKIA",
        "AKIA" + "Q" * 15,
        "7",
        "abcde",
        "f" * 23,
        make_fake_key(1),
        "token=",
    ]
    rows = [
        (n, "".join(rng.choices(fragments, k=n % 60))) for n in range(400)
    ] + make_edge_case_rows()
    rows += [
        (500, "token: token: abcdefg"),
        (501, f"secret={make_fake_key(2)} " * 3000),
    ]
    result = secret_spans(scattered, location(documents=rows)).collect()

    def build_expected_row(doc_id, text):
        spans = find_secrets_by_regex(text)
        counts = [
            sum(span.startswith(kind) for span in spans) for kind in SECRET_PATTERNS
        ]
        return (
            doc_id,
            *counts,
            hashlib.sha256(",".join(spans).encode()).hexdigest(),
            tuple(spans),
        )

    base_span_pattern = re.compile(r"(?:assign|access|hex):\d+:\d+")
    actual = [
        (*row[:-1], tuple(base_span_pattern.findall(row.spans))) for row in result
    ]
    assert Counter(actual) == Counter(build_expected_row(*row[:2]) for row in rows)


def test_ownership_separates_examples_from_live_credentials(spark):
    example_key, live_key, shared_key = map(make_fake_key, range(3))
    rows = [(n, example_key, "en", f"owner{n % 3}") for n in range(5)]
    rows += [(10 + n, live_key, "en", None) for n in range(40)] + [
        (10, live_key, "en", None)
    ]
    rows += [(60, shared_key, "en", "one"), (61, shared_key, "en", "other")]
    rows += [(70, "password = changeme", "en", "one")]
    findings = scan_secrets(documents(spark, rows)).selectExpr("inline(findings)")
    assert Counter(
        collect_sorted_rows(findings, "verdict", "n_repositories", "n_owners")
    ) == {
        ("example", 5, 3): 5,
        ("live", 40, 1): 41,
        ("shared", 2, 2): 2,
        ("weak", 1, 1): 1,
    }


def test_generic_secret_is_reported_only_with_single_owner(spark, location):
    unique_key = "zq_9fK2mX7pL4vB8nR3tY6w"
    shared_key = "zq_1aS5dF9gH3jK7lZ2xC4v"
    rows = [
        (n, f"é {shared_key} {unique_key * (n == 0)}", "en", f"owner{n}")
        for n in range(5)
    ]
    rows.append((9, f'token = "{make_fake_key(9)}"'))
    result = secret_spans(spark, location(documents=rows)).filter("spans != ''")
    assert collect_sorted_rows(result, "doc_id", "spans") == [
        (0, "live:26:49"),
        (9, "assign:0:49,hex:9:49,live:9:49"),
    ]
