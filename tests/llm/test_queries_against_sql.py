"""Cross-check corpus queries that have a SQL equivalent against DuckDB."""

import duckdb
import pytest

from tallyhouse.llm import queries, queries_sql
from tests.support import get_snapshot_path

CROSS_CHECKS = {
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
    queries.near_duplicates: queries_sql.NEAR_DUPLICATE_CLASSES,
}


@pytest.mark.parametrize("query", CROSS_CHECKS, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, query):
    snapshot_dir = get_snapshot_path("sf0.01")
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{snapshot_dir}/{name}.parquet'"
            )
        expected = connection.sql(CROSS_CHECKS[query]).to_arrow_table()
    actual = query(spark, snapshot_dir).toArrow()
    sort_keys = [(n, "ascending") for n in expected.column_names]
    assert actual.schema.types == expected.schema.types
    assert (
        actual.sort_by(sort_keys).to_pylist() == expected.sort_by(sort_keys).to_pylist()
    )
