"""Small synthetic test corpora and pure Python reference implementations of shared logic."""

import random
import re
from collections import Counter

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

DOC_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row id digest listed node group shard slot target score host verdict _rank a.b".split()

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").encode().lower().decode())


def generate_text(seed: int, n_words: int, vocabulary: int = 5_000) -> str:
    """Generate synthetic text with a long-tailed word frequency distribution."""
    rng = random.Random(seed)
    return " ".join(f"w{int(vocabulary ** rng.random())}" for _ in range(n_words))


def count_shingles(text: str | None, width: int = 5) -> Counter:
    tokens = words(text)
    if not tokens:
        return Counter([text or ""])
    return Counter(
        tuple(tokens[i : i + width]) for i in range(max(len(tokens) - width + 1, 1))
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    intersection_size = (left & right).total()
    return intersection_size / (left.total() + right.total() - intersection_size)


def edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, empty, wordless and very long texts, and duplicate ids and rows."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \n\t ?!"),
        (None, generate_text(9004, 30)),
        (None, None),
        (9005, generate_text(9005, 120_000)),
        (9006, generate_text(9006, 30)),
        (9006, generate_text(9007, 30)),
        (9008, generate_text(9008, 30)),
        (9008, generate_text(9008, 30)),
        (-9009, "Ünï\u00a0côdé 語 \U0001f600 MiXed\x00case_12"),
        (9010, "x" * 70_000),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def uses_python_workers(df: DataFrame) -> bool:
    return bool(
        re.search(
            "Python|Pandas|Arrow", df._jdf.queryExecution().executedPlan().toString()
        )
    )
