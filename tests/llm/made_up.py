"""Small synthetic test corpora and helpers for loading them into Spark."""

from __future__ import annotations

import random
import re
import string
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.sources.tables import create_local_dataframe

SYLLABLES = [
    "ta",
    "re",
    "mon",
    "is",
    "ver",
    "lo",
    "an",
    "ké",
    "du",
    "sh",
    "ing",
    "pol",
    "e",
    "ur",
]
FUNCTION_WORDS = ["the", "of", "and", "to", "in", "a", "is", "with"]
# Column names that collide with the operators' internal or output columns.
CLASHING_COLUMNS = "key row count version n_words kept score size fingerprint spans document value".split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed: int, n_words: int, syllables: Sequence[str] = SYLLABLES) -> str:
    """Generate deterministic synthetic text with sentence and line breaks."""
    rng, tokens = random.Random(seed), []
    for position in range(1, n_words + 1):
        synthetic_word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        word = rng.choice(FUNCTION_WORDS) if rng.random() < 0.3 else synthetic_word
        word = word.capitalize() if position % 12 == 1 else word
        tokens.append(
            word
            + (".\n" if position % 48 == 0 else ". " if position % 12 == 0 else " ")
        )
    return "".join(tokens).rstrip(". \n") + "."


def edge_case_documents(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, short, long, duplicate and other edge-case documents."""
    texts = [
        None,
        "",
        " \t\r\n\v\f ",
        "One",
        "two Words",
        "ÉÎ İstanbul KK no break line\x85 \x00 🐈🐈 é <|endoftext|>",
        "x" * 70_000,
        "again " * 3000,
        "again " * 700,
        generate_text(first_id, 15_000),
    ]
    duplicate_text = generate_text(first_id + 1, 80)
    return [
        *enumerate(texts, first_id),
        *[(first_id + 20, duplicate_text)] * 2,
        (first_id + 21, duplicate_text),
        (first_id + 22, generate_text(first_id + 2, 70)),
        (first_id + 22, generate_text(first_id + 3, 90)),
        (None, duplicate_text),
        (None, generate_text(first_id + 4, 60)),
        (None, None),
        (-(2**63), generate_text(first_id + 5, 55)),
    ]


def create_documents_df(
    spark: SparkSession, rows: Iterable[Sequence], extra_schema: str = ""
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and any columns in ``extra_schema``.

    ``CLASHING_COLUMNS`` are added to expose column name collisions.
    """
    df = create_local_dataframe(
        spark, rows, f"doc_id bigint, text string{extra_schema}"
    )
    return df.withColumns(
        {name: F.lit("extra") for name in CLASHING_COLUMNS}
    ).repartition(3)


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a Counter of tuples for order-independent comparison."""
    return Counter(map(tuple, df.select(*columns or ["*"]).collect()))


def words(
    text: str | None, lower: bool = False, pattern: str = r"[^\x20\x09-\x0D]+"
) -> list[str]:
    """Split text into words, as a pure Python reference tokenizer."""
    return re.findall(pattern, (text or "").translate(_LOWER if lower else {}))
