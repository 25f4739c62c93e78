"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

from residuum.sources.scratch import literal_table

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es ing ly wh".split(),
    "de": "sch ein ich ung keit zu ver ge ber tz pf ä ö ü ß".split(),
    "fr": "eau ou ai oi ment ré è é ê ç que elle eux tion".split(),
}


def generate_text(seed: int, num_words: int, language: str = "en") -> str:
    """Generate random words from a language's syllables. Different seeds share no passages."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(SYLLABLES[language], k=rng.randint(1, 4)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "12 345 !?",
    "One",
    "It's  two\u00a0 spaces \u2003 and\ttabs\x0b\x0c\x1c\x85 \n\n end  ",
    "Ünï\u0301code ΣΟΦΟΣ İ 日本語のテキスト 🙂👩‍👩‍👧 \x00 <|endoftext|> \u3000 x",
    "x" * 3000,
    generate_text(99, 30_000),
]
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (4, "One"),
    (4, "Same id, other text"),
    (None, "No id at all"),
]


def documents(spark: SparkSession, rows) -> DataFrame:
    """Create a DataFrame with ``doc_id`` and ``text`` columns."""
    return literal_table(spark, rows, "doc_id long, text string")


def executed_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()
