"""Synthetic documents and shared test helpers."""

import random

from pyspark.sql.functions import lit

from tests.support.tables import create_df, read_dataset
from tidemill.workspace import spooled

# Column names the operators use internally, for testing name collisions.
CONFLICTING_COLUMNS = """text_hash document row kept keep_id group_size class_id length start end size shard score predicted toxic
    label words kind spans item_id node bucket ids piece offset count digest tokens host rule
    _word _bits _shard""".split()


def generate_text(seed, num_words):
    """Generate deterministic sentences of synthetic words, where every third word is a stop word."""
    rng, words = random.Random(seed), []
    for i in range(num_words):
        synthetic_word = "".join(
            rng.choices(
                ["ka", "lo", "mi", "nu", "pre", "sta", "vé", "zo", "ri", "bu"], k=4
            )
        )
        word = (
            synthetic_word
            if i % 3
            else rng.choice(["the", "of", "and", "to", "in", "is"])
        )
        words.append(f"{word}." if i % 11 == 10 else word)
    return " ".join(words)


def replace_words(text, *positions):
    """Replace the words at the given positions with placeholders."""
    return " ".join(
        f"other{i}" if i in positions else word
        for i, word in enumerate(text.split(" "))
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, "word"),
    (5, generate_text("repeated", 60)),
    (5, generate_text("repeated", 60)),
    (None, generate_text("no id", 60)),
    (None, generate_text("no id either", 60)),
    (6, generate_text("long", 120_000)),
    (7, "x" * 300_000),
    (-8, "😀 İ ß \u00a0 \x00 <|endoftext|> 中文"),
]


def documents(spark, rows):
    return spooled(create_df(spark, rows, "doc_id bigint, text string").repartition(3))


def with_conflicting_columns(df):
    return df.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})


def read_texts_by_id(data_dir):
    return {
        row["doc_id"]: row["text"] or "" for row in read_dataset(data_dir, "documents")
    }


def assert_filtered_rows(result_df, input_df, expected):
    """Assert that a filter returned the expected (doc_id, text) rows and preserved the schema and other columns."""
    assert result_df.dtypes == input_df.dtypes
    rows = result_df.collect()
    assert sorted((row[:2] for row in rows), key=repr) == sorted(expected, key=repr)
    assert all(list(row[2:]) == input_df.columns[2:] for row in rows)
