"""Test the exact corpus jobs against their reference SQL, using sample data plus edge-case rows."""

import math

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS
from tests.support import assert_same_rows
from tillworks.llm import queries, queries_sql

REFERENCE_SQL = {
    queries.near_duplicates: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.repeated_lines: queries_sql.TEXTS_WITHOUT_REPEATED_LINES,
    queries.repeated_passages: queries_sql.REPEATED_PASSAGE_TOTALS,
    queries.nearest_embeddings: queries_sql.NEAREST_EMBEDDINGS,
}
EDGE_CASE_VECTORS = [
    None,
    [],
    [0.0, 0.0],
    [1.0, None],
    [1.0, math.nan],
    [math.inf, 1.0],
    [1.0, 2.0],
    [2.0, 1.0],
]


@pytest.fixture(scope="module")
def folder(sample, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    edge_cases = {
        "documents": ("doc_id", "text", EDGE_CASE_TEXTS),
        "embeddings": ("vec_id", "embedding", EDGE_CASE_VECTORS),
    }
    for name, (id_column, value_column, values) in edge_cases.items():
        table = pq.read_table(f"{sample('sf0.001')}/{name}.parquet")
        extra_rows = [
            {id_column: 1000 * i, value_column: value}
            for i, value in enumerate(values * 2, 1)
        ]
        pq.write_table(
            pa.concat_tables([table, pa.Table.from_pylist(extra_rows, table.schema)]),
            corpus_dir / f"{name}.parquet",
        )
    return corpus_dir


@pytest.mark.parametrize("query", REFERENCE_SQL)
def test_query_matches_reference_sql(spark, folder, query):
    result_df = query(spark, str(folder))
    with duckdb.connect() as connection:
        for table_path in folder.iterdir():
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        expected = connection.sql(REFERENCE_SQL[query])
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())
