import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from spendloom.session import materialize
from tests.llm.corpus import (
    COLLIDING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    generate_text,
    collect_records,
    sample,
    table,
)
from tests.support import collect_by_key


def make_documents_df(spark, rows):
    full_rows = [
        (doc_id, text, lang, None, text and len(text) or 0)
        for doc_id, text, lang in rows
    ]
    string_type, long_type = pa.string(), pa.int64()
    return table(
        spark,
        full_rows,
        doc_id=long_type,
        text=string_type,
        lang=string_type,
        source=string_type,
        n_chars=long_type,
    )


def iter_stage_outputs(spark, docs_df, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        yield (docs_df := materialize(stage(spark, docs_df, data_dir)))


def test_each_stage_removes_its_target_and_keeps_clean_documents(spark, small_dir):
    texts = sample(small_dir)
    langs = sample(small_dir, column="lang")
    labels = sample(small_dir, "labels", column="toxic")
    non_toxic_texts = [
        texts[n] for n in texts if langs[n] == "en" and labels.get(n) == 0
    ]
    words = list(dict.fromkeys(" ".join(non_toxic_texts).split()))[::-1]
    clean_text = " ".join(words[:3000])
    unique_passage = " ".join(words[3000:3300])
    # Synthetic documents: a clean baseline, then one targeted by each filtering stage.
    synthetic_docs = {
        1000: clean_text,
        1001: f"{' '.join(words[4000:4050])} you 1d10t, you m0r0n, you idiot",
        1002: "12345 67890",
        1003: f"{clean_text} thing",
        1004: f"{unique_passage} {' '.join(words[100:160])}",
    }
    rows = [
        (n, text, langs.get(n, "en")) for n, text in (texts | synthetic_docs).items()
    ]
    input_df = make_documents_df(spark, rows)
    *filtered_dfs, packed_df = iter_stage_outputs(spark, input_df, small_dir)

    assert all(df.columns == input_df.columns for df in filtered_dfs)
    docs_by_stage = [
        collect_by_key(df, "doc_id", "text", "n_chars") for df in filtered_dfs
    ]
    assert [sorted(synthetic_docs.keys() - docs.keys()) for docs in docs_by_stage] == [
        [1001],
        [1001, 1002],
        [1001, 1002, 1003],
        [1001, 1002, 1003],
    ]
    assert all(n in docs_by_stage[0] for n, is_toxic in labels.items() if not is_toxic)
    assert (docs_by_stage[-1][1000], docs_by_stage[-1][1004]) == (
        (clean_text, len(clean_text)),
        (unique_passage, len(unique_passage)),
    )
    assert {piece["doc_id"] for piece in collect_records(packed_df)} == set(
        docs_by_stage[-1]
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows(spark, small_dir, name, stage):
    rows = [(*row, ("en", "fr", None)[n % 3]) for n, row in enumerate(EDGE_CASE_ROWS)]
    actual = collect_records(stage(spark, make_documents_df(spark, rows), small_dir))
    assert actual
    assert name == "packing" or all(
        row[column] == column for row in actual for column in COLLIDING_COLUMN_NAMES
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_duplicate_rows_with_very_long_text(
    spark, small_dir, name, stage
):
    long_text = generate_text(0, 100_000)
    actual = collect_records(
        stage(
            spark, make_documents_df(spark, [(1_000, long_text, "en")] * 3), small_dir
        )
    )
    if name == "packing":
        assert sum(piece["length"] for piece in actual) == 3 * actual[0]["doc_tokens"]
    else:
        assert [row["text"] for row in actual] == [long_text] * (
            1 if "simhash" in name else 3
        )


def test_empty_input_produces_no_pieces(spark, small_dir, tmp_path):
    for filename in ("documents.parquet", "labels.parquet"):
        pq.write_table(
            pq.read_table(f"{small_dir}/{filename}").slice(0, 0), tmp_path / filename
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
