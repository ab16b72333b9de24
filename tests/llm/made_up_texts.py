"""Small made-up texts with odd rows, shared by the tests of the corpus operators."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import DataFrame, SparkSession

WORDS = "the of and a river stone light walks under old bridge while rain falls over quiet town people sing about winter".split()


def prose(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return "".join(pick.choice(WORDS) + pick.choice([" ", " ", " ", ", ", ".\n"]) for _ in range(n))


def odd_texts() -> list[str | None]:
    """Made up for the tests: NULL, empty, blank, strange characters, repeats, a very long text."""
    return [
        None, "", " ", "\n\n", "word", "Two words", " a  b ", "12 ### %% | <>", "\x01 \x00 x\x01y", "É à ß Straße ΑΣ İ",
        "<|endoftext|> [INST] </s>", "日本語 の テキスト", "a\tb\x0bc\x0cd\re", "same line\nsame line\nsame line\n",
        "again and again and again and again", prose(1, 300), prose(1, 300), prose(2, 40), prose(3, 9000),
        "x" * 50_000, "Released under the MIT License.\nmit license MIT-License apache license", "👍🏽 ﬁ ▁ x▁ y",
    ]


def table(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Texts numbered from 0, with an extra column whose name operators use themselves."""
    return spark.createDataFrame([(k, t, k, "en") for k, t in enumerate(texts)], "doc_id long, text string, ids long, lang string")


@pytest.fixture(scope="session")
def odd_docs(spark) -> DataFrame:
    return table(spark, odd_texts()).repartition(3, "doc_id")


@pytest.fixture(scope="session")
def no_docs(spark) -> DataFrame:
    return table(spark, [])
