from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from revloom.llm import queries
from revloom.sources.scratch import materialize
from tests.llm.corpus import CLASHING_COLUMNS, EDGE_CASE_TEXTS, read_rows
from tests.llm.test_packing import sequence_count

TABLES = ("documents", "labels", "benchmark")
QUERIES = (
    queries.document_languages,
    queries.license_notices,
    queries.near_copy_groups,
    queries.token_length_profile,
    queries.packed_pieces,
    queries.quality_scores,
    queries.repeated_passages,
    queries.exact_copy_groups,
    queries.benchmark_overlap,
    queries.shuffled_shards,
    corpus_pipeline.run,
)


def write_tables(folder: Path, schema_dir: str, **rows_by_table: list[dict]) -> str:
    for name in TABLES:
        table = pa.Table.from_pylist(
            rows_by_table.get(name, []), pq.read_schema(f"{schema_dir}/{name}.parquet")
        )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


@pytest.mark.parametrize(
    "statement", sorted(queries.SQL_FOLDER.glob("*.sql")), ids=lambda file: file.stem
)
def test_queries_match_reference_sql(spark, samples, tmp_path, statement):
    sample_dir = samples["sf0.001"]
    docs = read_rows(sample_dir, "documents") + [
        {"doc_id": -1 - i, "text": text} for i, text in enumerate(EDGE_CASE_TEXTS)
    ]
    items = read_rows(sample_dir, "benchmark") + [
        {"item_id": 1_000 + i, "text": text}
        for i, text in enumerate(EDGE_CASE_TEXTS[:5])
    ]
    folder = write_tables(tmp_path, sample_dir, documents=docs, benchmark=items)
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        expected = connection.sql(statement.read_text())
        actual = getattr(queries, statement.stem)(spark, folder)
        assert actual.columns == expected.columns
        assert sorted(actual.collect()) == sorted(expected.fetchall())


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_tables_return_no_rows(spark, samples, tmp_path, query):
    assert query(spark, write_tables(tmp_path, samples["sf0.001"])).collect() == []


def test_each_stage_drops_only_expected_documents(spark, samples, tmp_path):
    sample_dir = samples["sf0.001"]
    rows, items = read_rows(sample_dir, "documents"), read_rows(sample_dir, "benchmark")
    base_text = " ".join(reversed(max((row["text"] for row in rows), key=len).split()))
    injected = {
        1_000: None,
        1_001: "12 345 !?",
        1_002: base_text,
        1_003: base_text,
        1_004: base_text.replace(" ", "\n"),
        1_005: f"{base_text[:900]} {items[0]['text']}",
        1_006: base_text[900:1_800],
    }
    rows += [
        {"doc_id": doc_id, "text": text}
        for doc_id, text in [*injected.items(), (1_006, injected[1_006])]
    ]
    folder = write_tables(tmp_path, sample_dir, documents=rows, benchmark=items)

    docs = queries.read_table(spark, folder, "documents").select(
        "*", *(F.lit(0).alias(name) for name in CLASHING_COLUMNS)
    )
    dropped = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs, folder))
        before, after = set(docs.collect()), set(filtered_df.collect())
        assert (
            filtered_df.dtypes == docs.dtypes
            and after <= before
            and len(after) > 0.8 * len(before)
        )
        dropped.append({row.doc_id for row in before - after} & injected.keys())
        docs = filtered_df
    assert dropped == [{1_000, 1_001}, {1_002}, {1_004}, {1_005}]

    pieces = corpus_pipeline.best_fit_packing(spark, docs, folder).collect()
    assert sorted(piece.doc_id for piece in pieces if piece.piece == 0) == sorted(
        row.doc_id for row in after
    )
    assert sequence_count(pieces, 1_024) > 0
