"""Small synthetic text corpora for tests."""

import random
import re
from collections import Counter
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkin.sources.tables import create_local_df

FUNCTION_WORDS = "the of and to a in is that it for was on".split()
SYLLABLES = "ra ven tol mi sha der un po lin ek ba ster ow ni gal".split()

# Column names that collide with the operators' internal columns.
CLASHING_NAMES = "row key words spans anchors digest kept carried n_tokens score node tokens verdict a.b".split()


def generate_text(seed: int, n_words: int = 120) -> str:
    """Generate text in which about a third of the words are function words and the rest are random syllables."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(FUNCTION_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(SYLLABLES, k=3))
        )
        for _ in range(n_words)
    )


def replace_random_words(text: str, n_edits: int, seed: int) -> str:
    """Replace ``n_edits`` randomly chosen words with unique tokens."""
    words = text.split(" ")
    for index in random.Random(seed).sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "\ufeffÉcole École école ÉCOLE\u00a0nbsp \x1c\x85 İ 数据 😀😀 e\u0301 \x00",
    "a\n\nb b\r\nb b\r\n \n a\na\n#*$%&|<>",
    "spam " * 300,
    "x" * 3000,
    generate_text(1, 30_000),
]

# Includes null ids, duplicate ids and an exact duplicate row.
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (None, generate_text(2)),
    (None, None),
    (20, generate_text(3)),
    (20, generate_text(3)),
    (20, generate_text(4)),
]


def make_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Build English documents from (id, text) pairs, coalesced to three partitions, plus ``CLASHING_NAMES`` columns."""
    df = create_local_df(spark, rows, "doc_id long, text string").withColumn(
        "lang", F.lit("en")
    )
    return df.withColumns({name: F.lit("extra") for name in CLASHING_NAMES}).coalesce(3)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words(
        (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))
    )


def collect_row_counts(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))
