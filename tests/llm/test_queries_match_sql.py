import duckdb
import pytest

from tests.compare import SPARK_TYPES, assert_same_rows
from wheeltrack.llm import queries


@pytest.mark.parametrize("name", ["nearest_vectors", "texts_without_boilerplate"])
def test_query_matches_reference_sql(spark, small_dir, name):
    actual_df = getattr(queries, name)(spark, small_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "embeddings"):
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{small_dir}/{table}.parquet'"
            )
        expected = connection.sql(getattr(queries, f"{name.upper()}_SQL"))
        expected_types = [
            SPARK_TYPES[str(duckdb_type)] for duckdb_type in expected.types
        ]
        assert actual_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(actual_df, expected.fetchall())
