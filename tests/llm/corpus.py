"""Small synthetic corpora and helpers for the LLM tests."""

import random

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from offerlens.llm.layout import into_tiles
from tests.builders import make_df

DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "row row_key size kept root node bucket shard place positions offset n_tokens ids notices digest".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "  two  spaces  ",
    "a b  c　  d\u0085 e ▁ ▁▁ f",
    "NUL\0 and � and 🦩 and 東京 and ΟΔΟΣ and é ́x",
    "<|endoftext|> <s> </s> <unk> it's 2024",
    "\n\nlines\r\n\r\nonly\n",
]


def random_text(seed: int, n_words: int) -> str:
    """Generate text from random words, so that different seeds produce no overlapping passages."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 7)))
        for _ in range(n_words)
    )


def replace_words(text: str, positions: list[int], prefix: str = "changed") -> str:
    words = text.split()
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def documents(texts: list[str | None], **columns: list) -> DataFrame:
    """Create a documents DataFrame from ``texts``. IDs are sequential from 0 unless ``doc_id`` is given."""
    values = {"doc_id": range(len(texts)), "text": texts, **columns}
    return make_df(
        DOCUMENTS,
        [dict(zip(values, row)) for row in zip(*values.values(), strict=True)],
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def make_edge_case_documents() -> DataFrame:
    """Create documents that cover ID and column name edge cases.

    Includes a duplicate row, an ID with two texts, an all-null row, a null ID with text, and conflicting columns.
    """
    texts = [
        random_text(1, 60),
        random_text(1, 60),
        random_text(2, 60),
        random_text(3, 60),
        None,
        random_text(4, 60),
    ]
    return with_conflicting_columns(
        documents(texts, doc_id=[1, 1, 2, 2, None, None], source=["a"] * 4 + [None] * 2)
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_tile_rows(monkeypatch, module) -> list[int]:
    """Patch ``into_tiles`` in ``module`` and return a list that records each call's output row count."""
    counts = []

    def into_tiles_spy(*args) -> DataFrame:
        tiles = into_tiles(*args)
        counts.append(tiles.count())
        return tiles

    monkeypatch.setattr(module, "into_tiles", into_tiles_spy)
    return counts


def connected_components(nodes: list, edges: list[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            components.update(dict.fromkeys(components[dst], components[src]))
    return {node: min(members) for node, members in components.items()}
