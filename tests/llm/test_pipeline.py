"""Tests that each corpus pipeline stage processes the previous stage's output. The injected key is synthetic."""

import pytest

import corpus_pipeline
from tallyhouse.llm.sources import DOCUMENTS, LABELS
from tallyhouse.scratch import stage
from tests.llm.support import CONFLICTING_COLUMNS, EDGE_CASE_ROWS, make_corpus_df
from tests.llm.test_secret_scan import find_reference_spans
from tests.support import make_df, get_physical_plan

KEY = "9f3a61c07be24d58" * 2


def run_pipeline_stages(spark, docs_df, source_dir):
    results, input_dtypes = [], docs_df.dtypes
    for _, apply_stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = stage(apply_stage(spark, docs_df, source_dir))
        results.append(docs_df.collect())
    return results


@pytest.fixture
def empty_corpus_dir(spark, tmp_path):
    for source in (DOCUMENTS, LABELS):
        make_df(spark, source.schema, []).write.parquet(source.path(str(tmp_path)))
    return str(tmp_path)


def test_stages_drop_or_redact_injected_rows_and_keep_clean_documents(spark, samples):
    source_dir = str(samples / "sf0.01")
    docs_df = DOCUMENTS.read(spark, source_dir)
    high_quality_rows = (
        docs_df.join(
            LABELS.read(spark, source_dir).filter("quality = 1"), "doc_id", "semi"
        )
        .orderBy("doc_id")
        .collect()
    )
    first, second = [
        " ".join(row.text.split(" ")[::2])
        for row in high_quality_rows
        if len(row.text) > 4000
    ][:2]
    texts = [
        first.upper().replace(" ", "!! "),
        first,
        first,
        f"{first} More.",
        f'{second} token = "{KEY}"',
    ]
    injected_rows = [
        (5000 + i, text, None, None, len(text)) for i, text in enumerate(texts)
    ]
    results = run_pipeline_stages(
        spark,
        docs_df.union(make_df(spark, DOCUMENTS.schema, injected_rows)),
        source_dir,
    )

    ids_by_stage = [{row.doc_id for row in rows} for rows in results]
    remaining_injected = [
        sorted(doc_id - 5000 for doc_id in stage_ids if doc_id >= 5000)
        for stage_ids in ids_by_stage
    ]
    assert remaining_injected == [[1, 2, 3, 4], [2, 3, 4], [2, 4], [2, 4], [2, 4]]
    assert (
        ids_by_stage[0]
        > ids_by_stage[1]
        > ids_by_stage[2]
        == ids_by_stage[3]
        == ids_by_stage[4]
    )
    assert sum(
        row.doc_id in ids_by_stage[0] for row in high_quality_rows
    ) >= 0.99 * len(high_quality_rows)
    redacted_rows = set(results[3]) - set(results[2])
    assert (
        {row.doc_id for row in redacted_rows}
        == {row.doc_id for row in results[2] if find_reference_spans(row.text)}
        > {5004}
    )
    assert all(
        "[SECRET]" in row.text and KEY not in row.text and row.n_chars == len(row.text)
        for row in redacted_rows
    )


def test_handles_edge_case_rows(spark, empty_corpus_dir):
    results = run_pipeline_stages(
        spark,
        make_corpus_df(spark, [*EDGE_CASE_ROWS, (9, "Twin"), (9, "Twin")]),
        empty_corpus_dir,
    )
    assert len(results[0]) == len(EDGE_CASE_ROWS) + 2
    for rows in results[1:4]:
        assert sorted(row.doc_id or 0 for row in rows) == [0, 2, 3, 5, 7, 8, 9]
        assert {row[2:] for row in rows} == {CONFLICTING_COLUMNS}
    assert {row.doc_id for row in results[4]} == {None, 2, 3, 5, 7, 8, 9}


def test_handles_empty_corpus(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).collect() == []


def test_redaction_scans_each_text_once(spark, sample_dir):
    plan = get_physical_plan(
        corpus_pipeline.remove_secrets(
            spark, DOCUMENTS.read(spark, sample_dir), sample_dir
        )
    )
    assert "Exchange" not in plan and plan.count("makeValid") == 1
