"""Small test corpora. All text is synthetic."""

import random
import re

import duckdb
import pyarrow as pa

from cartlens.definitions import build_sql_definition

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
COMMON_WORDS = {
    "en": "the of and to a in is it".split(),
    "de": "der die und zu für mit".split(),
}
SYLLABLES = {
    "en": "th er on an re he ing ed st ou".split(),
    "de": "sch ü en ge ß ver ach".split(),
}

# Internal column names used by the operators that may collide with input columns.
CONFLICTING_COLUMN_NAMES = (
    "Verdict verdict_key profile common kept_lines line position key document count rank copy "
    "measures size plan digest private unwanted row matches owner words found given listed value _salt"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").encode().lower().decode()


def generate_text(seed, num_words=120, lang="en"):
    """Generate synthetic sentences in which about a third of the words are `lang` stop words."""
    rng, words = random.Random(seed), []
    for i in range(num_words):
        pseudoword = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 5)))
        word = rng.choice(COMMON_WORDS[lang]) if rng.random() < 0.35 else pseudoword
        words.append(word.capitalize() if i % 11 == 0 else word + "." * (i % 11 == 10))
    return " ".join(words)


def replace_random_words(text, seed, num_replacements):
    """Replace randomly chosen words with unique tokens."""
    words = text.split(" ")
    for i in random.Random(seed).sample(range(len(words)), num_replacements):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def table(rows):
    """Build an Arrow table of documents from (doc_id, text[, lang[, source]]) tuples."""
    padded_rows = [(*row, *("en", "web")[len(row) - 2 :]) for row in rows]
    return pa.Table.from_pylist(
        [dict(zip(SCHEMA.names, row)) for row in padded_rows], SCHEMA
    )


def documents(spark, rows, partitions=3):
    return spark.createDataFrame(table(rows)).repartition(partitions)


def make_edge_case_rows():
    """Return rows with nulls in every column, blank and very long text, and duplicate rows and IDs."""
    return [
        (900, None, "en", "web"),
        (901, "", None, None),
        (902, " \t\r\n\x0b\x0c\n", "en", None),
        (903, "x" * 70_000, "xx", "web"),
        (904, generate_text(904, 30_000), "en", "books"),
        (905, "naïve 😀 ÉCOLE 你好 世界 \x00 <b>&|\n\nend\nend", "de", "web"),
        (906, generate_text(906), "en", "web"),
        (906, generate_text(906), "en", "web"),
        (907, generate_text(907), "en", "web"),
        (907, generate_text(908), None, "books"),
        (None, generate_text(909), "en", "web"),
        (None, None, None, None),
        (-(2**63), "one", "en", "web"),
    ]


def run_reference_query(docs, query_name):
    """Run a query's reference SQL on the given documents in DuckDB."""
    with duckdb.connect() as connection:
        connection.register("documents", docs)
        return pa.table(connection.sql(build_sql_definition(query_name)))
