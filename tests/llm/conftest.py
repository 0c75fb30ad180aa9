from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, DOCUMENTS_SCHEMA
from tests.support import create_arrow_table, create_df


@pytest.fixture
def docs_of(spark):
    """Return a factory for ``doc_id, text`` DataFrames.

    Extra columns are added to test for name collisions with the operators' own columns.
    """

    def create_docs_df(rows, schema="doc_id bigint, text string"):
        df = create_df(spark, schema, rows).coalesce(2)
        return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})

    return create_docs_df


@pytest.fixture
def tables_of(tmp_path):
    """Return a factory that writes ``documents`` and ``labels`` tables and returns their directory.

    Documents are given as ``doc_id, text[, source]`` rows.
    """

    def write_tables(rows, labels=()):
        documents = [
            (
                doc_id,
                text,
                None,
                source[0] if source else "web",
                text and len(text) or None,
            )
            for doc_id, text, *source in rows
        ]
        pq.write_table(
            create_arrow_table(DOCUMENTS_SCHEMA, documents),
            tmp_path / "documents.parquet",
        )
        pq.write_table(
            create_arrow_table("doc_id bigint, toxic int", labels),
            tmp_path / "labels.parquet",
        )
        return str(tmp_path)

    return write_tables


@pytest.fixture(scope="session")
def sample_texts(sample_dir) -> list[tuple]:
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    return list(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture
def embeddings_of(spark):
    """Return a factory that builds DataFrames from ``vec_id, embedding[, label]`` rows.

    Extra columns are added to test for name collisions with the operators' own columns.
    """

    def create_embeddings_df(rows):
        fields = {
            "vec_id": pa.int64(),
            "embedding": pa.list_(pa.float64()),
            "label": pa.string(),
        }
        table = pa.Table.from_pylist(
            [dict(zip(fields, row)) for row in rows], pa.schema(fields)
        )
        extra_cols = [*CONFLICTING_COLUMN_NAMES, "vector", "tile", "whitened"]
        return spark.createDataFrame(table).withColumns(
            {name: lit("extra") for name in extra_cols}
        )

    return create_embeddings_df
