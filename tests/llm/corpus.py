"""Helpers for building small test corpora. All text is synthetic."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

# Column names the operators use internally, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = (
    "id row key digest size shard slot node block part tile count kept score rate copy doc origin topic task words "
    "row_key shuffle_key class_id n_links host cohort cell vector toxic"
).split()


def make_vocabulary(
    size: int, seed: int = 0, syllables: str = "ka lo mi nu pe ra si to vu we"
) -> list[str]:
    rng, words = random.Random(seed), {}
    while len(words) < size:
        words["".join(rng.choices(syllables.split(), k=rng.randint(2, 5)))] = None
    return list(words)


def prose(rng: random.Random, words: list[str], length: int) -> str:
    return " ".join(rng.choices(words, k=length))


def edge_case_documents(first_id: int = 10_000) -> list[tuple]:
    """Return rows covering nulls, empty and blank text, duplicate rows and ids, unusual Unicode and very long text."""
    long_text = prose(random.Random(1), make_vocabulary(3000, seed=1), 45_000)
    texts = [
        None,
        "",
        " \n\t",
        "one",
        "ONE ",
        "12345 ...",
        "İstanbul ẞ 😀 ΟΔΟΣ 北京\x00 é",
        long_text,
    ]
    rows = [(first_id + i, text, "en", "odd") for i, text in enumerate(texts)]
    duplicate_row = (first_id + 20, "this row comes twice in the table", "en", "odd")
    return [
        *rows,
        duplicate_row,
        duplicate_row,
        (first_id + 20, "and its id is used for another text", None, None),
        (None, "a text that has no id at all", "en", "odd"),
        (None, None, None, None),
        (-(2**63), "the least id", "en", "odd"),
        (2**63 - 1, "the greatest id", "en", "odd"),
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    conflicting_exprs = (
        f"'clash' AS {name}" for name in CONFLICTING_COLUMNS if name not in df.columns
    )
    return df.selectExpr("*", *conflicting_exprs, "map(1, 2) AS `odd.name`")


def make_df(
    spark: SparkSession,
    rows: list[tuple],
    schema: pa.Schema = DOCUMENTS_SCHEMA,
    partitions: int = 3,
) -> DataFrame:
    """Build a DataFrame from rows and add the conflicting columns. Omitted trailing fields are null."""
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return with_conflicting_columns(
        spark.createDataFrame(table).repartition(partitions)
    )


def expected_link_classes(
    ids: list[int | None], links: list[tuple[int, int]]
) -> list[tuple]:
    """Return (id, link count, minimum id in the connected component) per row. Links are pairs of row indices."""
    neighbours = [set() for _ in ids]
    for left, right in links:
        neighbours[left].add(right)
        neighbours[right].add(left)
    expected = []
    for node, row_id in enumerate(ids):
        visited, frontier = set(), {node}
        while frontier:
            visited |= frontier
            frontier = set().union(*(neighbours[other] for other in frontier)) - visited
        component_ids = [ids[other] for other in visited if ids[other] is not None]
        expected.append(
            (row_id, len(neighbours[node]), min(component_ids, default=None))
        )
    return sorted(expected, key=repr)
