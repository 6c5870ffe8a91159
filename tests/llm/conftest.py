import os

import duckdb
import pytest


@pytest.fixture(scope="session")
def corpus_dir() -> str:
    """Path to a corpus of 1,000 documents with labels, pages and embeddings."""
    return f"{os.environ['TEST_DATA_DIR']}/sf0.01"


@pytest.fixture(scope="session")
def corpus_database(corpus_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in ("documents", "labels", "pages", "embeddings"):
        connection.execute(
            f"CREATE VIEW {table} AS SELECT * FROM '{corpus_dir}/{table}.parquet'"
        )
    return connection
