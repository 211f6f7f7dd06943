"""Check queries that have a plain SQL equivalent against that statement's result in DuckDB."""

import duckdb
import pytest

from linepulse.llm import queries
from linepulse.statements import load_statement
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "name", ["exact_copies", "similar_documents", "similar_embeddings"]
)
def test_query_matches_reference_sql(spark, data_root, name):
    data_dir = f"{data_root}/sf0.01"
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        expected = connection.sql(load_statement(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, data_dir), expected)
