"""Small test corpora. All words, languages and insults are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from hazecast.session import create_local_df

SYLLABLES = {
    "north": ["sk", "or", "thu", "ng", "ei", "va", "rd", "hø"],
    "south": ["la", "mi", "ño", "ra", "que", "do", "ci", "é"],
    "east": ["ша", "ко", "ли", "ст", "ве", "на"],
}

# Column names that collide with the operators' internal or output columns.
COLLIDING_COLUMNS = "key row hash bucket id label score size group offset bin copies rate spans language"


def words(num_words: int, seed: int, language: str = "north") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_text(num_words: int, seed: int, language: str = "north") -> str:
    """Generate ``num_words`` random words in ten-word sentences."""
    tokens = words(num_words, seed, language)
    return " ".join(word + "." * (n % 10 == 9) for n, word in enumerate(tokens))


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    extra_exprs = (
        f"'other' AS `{name}`"
        for name in COLLIDING_COLUMNS.split()
        if name not in rows.columns
    )
    return rows.selectExpr("*", *extra_exprs)


def documents(
    spark: SparkSession, rows: Iterable[tuple], extra_fields: str = ""
) -> DataFrame:
    """Build a multi-partition DataFrame of ID, text, ``extra_fields`` and colliding columns."""
    df = create_local_df(
        spark,
        list(rows),
        f"doc_id long, text string{extra_fields and ', '}{extra_fields}",
    )
    return with_clashing_columns(df)


def index_by_id(rows: DataFrame) -> dict:
    """Collect the rows into a dict keyed by the first column."""
    return {row[0]: row for row in rows.collect()}


def brute_force_components(
    ids: Sequence[int], edges: Iterable[tuple[int, int]]
) -> dict:
    """Return each node's degree and its connected component's lowest ID, by depth-first search."""
    neighbours = {node: set() for node in ids}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    component_ids = {}
    for start in sorted(ids):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbours[node]
    return {node: (len(neighbours[node]), component_ids[node]) for node in ids}
