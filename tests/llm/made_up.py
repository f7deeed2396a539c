"""Test corpora. All texts here are synthetic, as are the defects in them."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tallyfit.runtime import create_local_frame

Rows = list[tuple[int | None, str | None]]

SYLLABLES = {
    "north": "ka lo mi ren tu sa vel dor ni ba".split(),
    "south": "ché ño ri qua é zu pi gá les o".split(),
    "east": "ко ли ма ту вер ни са до ры бе".split(),
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "ONE",
    "two  words",
    "Two\nWords ",
    "ÉCOLE école",
    "no break  　 wide\u0085 \x1c spaces",
    "it's they'll we'VE 'd 12345 ½ !!! ... a,b.c;",
    "<|endoftext|> <|startoftext|>",
    "日本語のテキスト、句読点。😀👩‍👩‍👧 é ́x ΟΔΟΣ. İ",
    "nul\x00inside\x00\x00",
    "a" * 3_000,
    "ab " * 1_500,
    "ab " * 1_500,
]
# Names that the operators use for their output and intermediate columns.
COLLIDING_COLUMN_NAMES = (
    "kept key line length data label carried rest row offset ids spans a.b".split()
)


def generate_text(rng: random.Random, num_words: int, language: str = "north") -> str:
    """Generate sentences in a synthetic language whose most frequent words have one syllable."""
    words = []
    while len(words) < num_words:
        syllable_counts = rng.choices([1, 2, 3, 4], [3, 1, 3, 3], k=rng.randint(6, 14))
        sentence = " ".join(
            "".join(rng.choices(SYLLABLES[language], k=count))
            for count in syllable_counts
        )
        words += f"{sentence.capitalize()}.".split()
    return " ".join(words[:num_words])


def add_typos(
    rng: random.Random, text: str, num_edits: int, alphabet: str = "aké ю😀"
) -> str:
    """Apply `num_edits` random insertions, deletions or substitutions to the text."""
    for _ in range(num_edits):
        position = rng.randint(0, len(text))
        num_inserted, num_deleted = rng.choice([(1, 0), (0, 1), (1, 1)])
        text = (
            text[:position]
            + rng.choice(alphabet) * num_inserted
            + text[position + num_deleted :]
        )
    return text


def assign_ids(texts: Iterable[str | None], seed: int = 0) -> Rows:
    """Assign unique IDs to the texts in random order, including negative and very large IDs."""
    texts = list(texts)
    ids = random.Random(seed).sample(range(-50, 3 * len(texts)), len(texts))
    return [(n if n % 5 else n * 2**40, text) for n, text in zip(ids, texts)]


def documents(spark: SparkSession, rows: Rows) -> DataFrame:
    """Create a multi-partition documents DataFrame with extra columns to test name collisions."""
    docs = create_local_frame(spark, rows, "doc_id long, text string").repartition(3)
    return docs.withColumns({name: lit("extra") for name in COLLIDING_COLUMN_NAMES})
