"""Synthetic corpus builders and brute-force reference implementations for the operator tests."""

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cabrank.sources.datasets import create_small_df

# Names the operators use for output or intermediate columns.
CONFLICTING_COLUMNS = "id size hub label draw count shard score start length kept title language n_words toxicity point".split()

_SYLLABLES = [consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"]


def words(seed: object, num_words: int) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4))) for _ in range(num_words)
    ]


def generate_text(seed: object, num_words: int = 60) -> str:
    """Generate synthetic text with nine words per sentence."""
    return " ".join(
        word + "." * (pos % 9 == 0)
        for pos, word in enumerate(words(seed, num_words), 1)
    )


def replace_words(text: str, seed: object, num_edits: int) -> str:
    """Replace `num_edits` randomly chosen words with synthetic ones."""
    tokens = text.split(" ")
    for pos, word in zip(
        random.Random(str(seed)).sample(range(len(tokens)), num_edits),
        words((seed, "new"), num_edits),
    ):
        tokens[pos] = word
    return " ".join(tokens)


def corpus(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    return create_small_df(spark, rows, schema)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("mine")
            for name in [*CONFLICTING_COLUMNS, "odd.name"]
            if name not in df.columns
        }
    )


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(Path(data_dir, f"{name}.parquet"))


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node ID in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for src, dst in edges:
        if component_by_node[src] is not component_by_node[dst]:
            merged = component_by_node[src] | component_by_node[dst]
            component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in component_by_node.items()}
