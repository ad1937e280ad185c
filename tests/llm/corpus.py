"""Small test corpora and helpers. All texts are synthetic."""

import os
import random
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import frame

DOCS_SCHEMA = "doc_id long, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "It's 12,5°C, isn't it?!  We'll   see\n\n\n'S 's''t",
    "naïve café \N{NO-BREAK SPACE}straße İ \N{KELVIN SIGN} ǅ \x1c\x85 \x00",
    "漢字とかな 😀😀 \N{ZERO WIDTH JOINER} 𝐀𝟏's",
    "<|endoftext|>",
    "a <|endoftext|><|endoftext|> b  <|endoftext <s></s><unk><0x41>",
    "a" * 3000,
    " " * 3000 + "x",
    "one long line of words, " * 15_000,
]


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def documents(spark: SparkSession, texts: list) -> DataFrame:
    """Create a documents DataFrame using each text's index as its doc_id."""
    return frame(spark, DOCS_SCHEMA, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns whose names collide with those the operators create."""
    return df.withColumns(
        {name: lit("mine") for name in ("row", "id", "key", "a.b", *names)}
    )


def generate_words(rng: random.Random, count: int) -> list[str]:
    return [
        "".join(rng.choices("bcdfglmnprstaeiou", k=rng.randint(4, 9)))
        for _ in range(count)
    ]


def find_connected_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(component) for node, component in components.items()}
