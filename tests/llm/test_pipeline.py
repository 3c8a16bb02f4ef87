"""Tests for the corpus pipeline on synthetic cases, edge-case rows and empty input."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from duebook.llm import queries
from duebook.llm.bpe import decode_ids
from duebook.sources.scratch import materialize
from tests.llm.corpus import (
    documents,
    generate_long_text,
    generate_text,
    with_edge_case_rows,
)
from tests.support import assert_same_rows

METADATA_COLUMNS = {"lang": pa.string(), "source": pa.string(), "n_chars": pa.int64()}
COLUMNS = {
    "documents": {"doc_id": pa.int64(), "text": pa.string(), **METADATA_COLUMNS},
    "labels": {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()},
    "benchmark": {"item_id": pa.int64(), "text": pa.string()},
}


def write_corpus(data_dir, **tables):
    for name, columns in COLUMNS.items():
        rows = [dict(zip(columns, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(columns)), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def test_applies_every_stage_and_preserves_clean_documents(spark, tmp_path):
    rng = random.Random(1)
    clean = [generate_text(rng, 120) for _ in range(80)]
    # The junk text and the insult are synthetic test data.
    junk = [generate_text(rng, 120).replace(" ", "$$$ ") for _ in range(20)]
    toxic = [
        f"{generate_text(rng, 60)} nitwit {generate_text(rng, 60)}" for _ in range(20)
    ]
    benchmark_text = generate_text(rng, 30)
    unique_text = generate_text(rng, 120)
    words = clean[1].split()
    injected_texts = [
        clean[0],
        f"{unique_text}\n{clean[2]} extra",
        f"{' '.join(words[:60])}\n{' '.join(words[60:])}",
        f"{generate_text(rng, 50)} {benchmark_text} {generate_text(rng, 50)}",
    ]
    texts = clean + junk + toxic + injected_texts
    labels = [
        (n, int(texts[n] not in junk), int(texts[n] in toxic))
        for n in range(120)
        if n % 5
    ]
    data_dir = write_corpus(
        tmp_path,
        documents=[
            (n, text, "en", f"site{n % 4}", len(text)) for n, text in enumerate(texts)
        ],
        labels=labels,
        benchmark=[(0, benchmark_text)],
    )
    decoded_df = decode_ids(
        corpus_pipeline.run(spark, data_dir), queries.load_multilingual_vocabulary()
    )
    expected = [*enumerate(clean), (121, unique_text)]
    assert_same_rows(
        decoded_df.collect(), [(doc_id, text.encode()) for doc_id, text in expected]
    )


@pytest.mark.parametrize(
    "texts", [None, ["twice\ntwice", generate_long_text()]], ids=["empty", "odd"]
)
def test_filter_stages_preserve_input_schema(spark, tmp_path, texts):
    rows = with_edge_case_rows(texts) if texts else []
    input_df = docs_df = documents(spark, rows, **METADATA_COLUMNS)
    *filter_stages, (_, encode) = corpus_pipeline.PIPELINE_STAGES
    for name, stage in filter_stages:
        docs_df = materialize(stage(spark, docs_df, write_corpus(tmp_path)), name)
        assert docs_df.dtypes == input_df.dtypes
    expected = [(0, "twice", 5) if n == 0 else (n, text, None) for n, text in set(rows)]
    assert_same_rows(docs_df.select("doc_id", "text", "n_chars").collect(), expected)
    assert encode(spark, docs_df, str(tmp_path)).count() == len(expected)
