"""Synthetic test documents built from random, meaningless words."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

# Column names the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "key row score predicted spans blob rules fingerprint language found removed remainder copy "
    "node root group pool draw term position label n_chars a.b `"
).split()


def random_words(seed: int, count: int, alphabet: str = "abdeiklmnorstu") -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(count)]


def random_text(seed: int, count: int, alphabet: str = "abdeiklmnorstu") -> str:
    return " ".join(random_words(seed, count, alphabet))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id bigint, text string")


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.select("*", *(F.lit(7).alias(name) for name in CONFLICTING_COLUMNS))


REPEATED = random_text(1, 60)
UNNAMED = random_text(2, 60)
VERY_LONG_TEXT = "\n".join(random_text(seed, 20) for seed in range(100, 5100))
# Covers null, empty and very long texts; duplicate rows, IDs and texts; and null IDs.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, VERY_LONG_TEXT),
    (5, REPEATED),
    (5, REPEATED),
    (5, "İß😀 \x00 中文"),
    (6, REPEATED),
    (None, UNNAMED),
    (None, REPEATED),
    (None, None),
]
