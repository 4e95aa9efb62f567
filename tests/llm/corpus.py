"""Small test corpora. All words and passages are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from curbline.operators.frames import create_small_df

EDGE_CASE_TEXTS = [None, "", " \t\n\v\f\r", "é", "\x00", "日本語 😀 e\u0301\u00a0x"]


def generate_text(seed: int, num_words: int) -> str:
    """Generate ``num_words`` synthetic words. Texts from different seeds share no passages."""
    rng = random.Random(seed)
    syllables = "ka lo mi nu pe ra si tu vé wo xa yu zö ba de fi".split()
    words = (rng.choices(syllables, k=rng.randint(2, 4)) for _ in range(num_words))
    return " ".join(map("".join, words))


def documents(spark: SparkSession, texts: list, *extra_columns: str) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` pairs, or from texts numbered from 0.

    Each name in ``extra_columns`` adds a placeholder column for testing name collisions.
    """
    pairs = [
        item if isinstance(item, tuple) else (i, item) for i, item in enumerate(texts)
    ]
    df = create_small_df(spark, pairs, "doc_id long, text string").coalesce(2)
    return df.withColumns({name: lit("theirs") for name in extra_columns})
