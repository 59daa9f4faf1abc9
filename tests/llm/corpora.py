"""Small test corpora. All words and languages are synthetic."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from natalytics.operators.staging import stage
from tests.warehouses import make_df

SYLLABLES = {
    "aa": "ka lo mi nu ta re so va".split(),
    "bb": "sch ung keit ber ach zu ü pf".split(),
    "cc": "eau oi ment è que aux tre ç".split(),
}

# Edge cases for tokenization and hashing.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n",
    " \t\r\n\v\f",
    "x",
    "\0",
    "a\0 a",
    "É é",
    "no break here\x1c\x85",
    "😀 " * 3,
]


def words(rng, count, language="aa"):
    """Generate ``count`` random words."""
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_prose(rng, num_lines=3, language="aa"):
    """Generate random text with one sentence per line."""
    sentences = (
        " ".join(words(rng, rng.randint(8, 30), language)) for _ in range(num_lines)
    )
    return "\n".join(f"{sentence.capitalize()}." for sentence in sentences)


def documents(spark, texts):
    """Build a multi-partition DataFrame from (id, text) pairs or plain texts, which use their index as the ID."""
    rows = [
        text if isinstance(text, tuple) else (doc_id, text)
        for doc_id, text in enumerate(texts)
    ]
    shuffled = random.Random(0).sample(rows, len(rows))
    return stage(
        make_df(spark, shuffled, "doc_id long, text string").repartition(3), "documents"
    )


def make_labels_df(spark, labels, kind="int"):
    """Build a DataFrame of labels with sequential document IDs starting at 0."""
    return make_df(spark, list(enumerate(labels)), f"doc_id long, label {kind}")


def add_conflicting_columns(df, *names):
    """Add the named string columns, plus one with a dot in its name, all set to 'mine'."""
    return df.withColumns({name: F.lit("mine") for name in (*names, "odd.name")})
