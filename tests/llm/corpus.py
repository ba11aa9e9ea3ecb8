"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

from haulcast.session import create_lookup_table

SYLLABLES = [
    "ba",
    "ne",
    "ti",
    "or",
    "lu",
    "sch",
    "é",
    "ka",
    "mi",
    "ün",
    "do",
    "re",
    "st",
    "ya",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "one",
    "Two words",
    "It's <|endoftext|>x İSTANBUL ΟΔΟΣ e\u0301 a\u00a0b\x1cc\x85d 12ab3 ×÷ ÿß 日本語 😀 \x00",
    "ends with a line feed\n",
]

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = [
    "document",
    "digest",
    "size",
    "salt",
    "line",
    "kept",
    "kept_text",
    "score",
    "version",
    "a.b",
]


def generate_text(seed: int, n_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def replace_words(text: str, seed: int, n_changes: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_changes):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def make_documents_df(spark, rows):
    """Build a two-partition DataFrame from (doc_id, text) rows, adding the columns in `CONFLICTING_COLUMNS`."""
    schema = ", ".join(
        [
            "doc_id long",
            "text string",
            *[f"`{name}` string" for name in CONFLICTING_COLUMNS],
        ]
    )
    df = create_lookup_table(
        spark, [(*row, *CONFLICTING_COLUMNS) for row in rows], schema
    )
    return df.coalesce(2).checkpoint()
