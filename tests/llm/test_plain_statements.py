import duckdb
import pytest

from guildbook.llm import queries
from guildbook.plain_sql import plain_sql
from tests.support.tables import to_multiset


@pytest.mark.parametrize(
    "query", [queries.minhash_dedup, queries.decontamination, queries.embedding_dedup]
)
def test_query_matches_reference_sql(spark, larger_export, query):
    with duckdb.connect() as conn:
        for table in ("documents", "benchmark", "embeddings"):
            conn.read_parquet(f"{larger_export}/{table}.parquet").create_view(table)
        expected = conn.sql(plain_sql(query)).to_arrow_table()
    result = query(spark, larger_export).toArrow()
    assert [(f.name, f.type) for f in result.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert to_multiset(result) == to_multiset(expected)
