"""Tests for reply tree path selection and chat template round trips. All turns are synthetic."""

import hashlib
import random
from fractions import Fraction

import pyarrow as pa
import pytest

from cartlens.llm.chat_template import (
    MARKERS,
    format_conversations,
    parse_turns,
    compute_conversation_digests,
)
from cartlens.llm.reply_trees import select_best_paths, turns_to_messages
from tests.support import collect_sorted_rows

MESSAGES_SCHEMA = "tree_id long, message_id long, parent_id long, role string, text string, score double"
TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def make_df(spark, rows, schema):
    names = [field.split()[0] for field in schema.split(", ")]
    columns = {name: [row[i] for row in rows] for i, name in enumerate(names)}
    return spark.createDataFrame(pa.table(columns), schema).selectExpr(
        "*", "0 AS up", "0 AS turns"
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_best_paths_match_brute_force_traversal(scattered):
    rng, rows, expected = random.Random(2), [], []
    for tree_id, size in enumerate([1, 2, 3, 9, 17, 40, 70]):
        parents = [rng.randrange(max(n - 3, 0), n) if n else None for n in range(size)]
        scores = [rng.randint(-1, 2) for _ in parents]
        rows += [
            (tree_id, n, parents[n], "user", f"text {n}", float(scores[n]))
            for n in range(size)
        ]
        paths = [[leaf] for leaf in range(size) if leaf not in parents]
        for path in paths:
            while parents[path[0]] is not None:
                path.insert(0, parents[path[0]])
        paths.sort(
            key=lambda x: (-Fraction(sum(scores[n] for n in x), len(x)), -len(x), x[-1])
        )
        for branch, path in enumerate(paths[:3], 1):
            expected += [
                (tree_id, branch, position, f"text {n}")
                for position, n in enumerate(path, 1)
            ]
    best_paths = select_best_paths(
        make_df(scattered, rows, MESSAGES_SCHEMA), branches=3
    )
    assert (
        collect_sorted_rows(best_paths, "tree_id", "branch", "position", "text")
        == expected
    )


def test_best_paths_handle_orphans_cycles_and_duplicates(spark):
    rows = [
        *[
            (None, 1, 99, "user", "orphan", None),
            (None, 2, 1, None, None, float("nan")),
        ],
        *[(1, 1, 2, "user", "cycle", 9.0), (1, 2, 1, "user", "cycle", 9.0)],
        *[
            (1, 3, 2, "user", "below a cycle", 9.0),
            (1, 4, 4, "user", "answers itself", 9.0),
        ],
        *[(1, 5, None, "user", "worse", 0.0), (1, 5, None, "user", "better", 1.0)] * 2,
        (2, None, None, "user", "no id", 1.0),
    ]
    best_paths = select_best_paths(make_df(spark, rows, MESSAGES_SCHEMA), branches=5)
    assert collect_sorted_rows(
        best_paths, "tree_id", "position", "text", "path_score"
    ) == [
        (None, 1, "orphan", 0.0),
        (None, 2, None, 0.0),
        (1, 1, "better", 1.0),
    ]


@pytest.mark.parametrize("session, segment_turns", [("spark", 1024), ("scattered", 3)])
def test_turns_round_trip_with_arbitrary_content(request, session, segment_turns):
    rng = random.Random(4)
    fragments = [
        *MARKERS,
        "\\",
        "\\\\",
        "<\\",
        "<",
        "/turn>",
        "turn>",
        "\n",
        "### ",
        "😀",
        "ok",
    ]
    roles = ["user", "assistant", "assistant", "Assistant", None, "<text>\\"]
    conversations = {
        conv_id: [
            (rng.choice(roles), "".join(rng.choices(fragments, k=n % 9)))
            for n in range(size)
        ]
        for conv_id, size in [(None, 2), (-1, 1), (2, 8), (3, 33)]
    }
    conversations[4] = [("assistant", None), ("assistant", "long " * 100_000)]
    rows = [
        (key, 10 * n, *turn)
        for key, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    conversations[5] = [
        ("assistant", "b"),
        ("user", "a"),
        ("user", "a"),
        ("assistant", "last"),
    ]
    rows += [
        (5, None, *conversations[5][3]),
        *[(5, 0, *turn) for turn in conversations[5][:3]],
    ]
    rng.shuffle(rows)

    turns = select_best_paths(
        turns_to_messages(make_df(request.getfixturevalue(session), rows, TURNS_SCHEMA))
    )
    digests = compute_conversation_digests(
        format_conversations(turns, segment_turns=segment_turns)
    )
    expected = []
    for conv_id, conv_turns in conversations.items():
        full_text = "".join(
            f"{role or ''}\n{text or ''}\n" for role, text in conv_turns
        )
        assistant_text = "".join(
            text or "" for role, text in conv_turns if role == "assistant"
        )
        expected.append(
            (
                conv_id,
                len(conv_turns),
                sha256(full_text),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    assert collect_sorted_rows(digests.drop("branch", "formatted_chars")) == expected


def test_chat_template_and_loss_mask(spark):
    rows = [(1, 1, 1, "user", "😀?"), (1, 1, 2, "assistant", r"\ </turn>")]
    schema = "tree_id long, branch long, position long, role string, text string"
    formatted = format_conversations(make_df(spark, rows, schema))
    text, mask = formatted.select("formatted", "loss_mask").first()
    assert (
        text
        == "<turn>user<text>😀?</turn>\n<turn>assistant<text>\\\\ <\\/turn></turn>\n"
    )
    assert [text[start:end] for start, end in mask] == [r"\\ <\/turn>"]
    assert compute_conversation_digests(formatted).first().formatted_chars == len(text)
    with pytest.raises(ValueError):
        list(parse_turns(text[:-2]))


def test_empty_input_returns_no_conversations(spark):
    turns = select_best_paths(turns_to_messages(make_df(spark, [], TURNS_SCHEMA)))
    assert compute_conversation_digests(format_conversations(turns)).collect() == []
