from collections import Counter

import pytest

import corpus_pipeline
from shiftgauge.llm.mixing import plan_mix
from shiftgauge.llm.queries import SOURCE_WEIGHTS, read_table
from shiftgauge.llm.staging import stage_to_parquet
from tests.llm.corpus import edge_case_texts, reference_token_ids, table
from tests.support.comparison import collect_sorted_rows


def run_pipeline_stages(spark, docs_df, data_dir):
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(stage_to_parquet(stage(spark, stage_dfs[-1], data_dir)))
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs[:-1])
    return stage_dfs[1:]


def assert_all_tokens_packed(mixed_df, packed_df):
    expected_counts = Counter()
    actual_counts = Counter()
    for doc_id, text in collect_sorted_rows(mixed_df, "doc_id", "text"):
        expected_counts[doc_id] += len(reference_token_ids(text, 1))
    for doc_id, length in collect_sorted_rows(packed_df, "doc_id", "length"):
        actual_counts[doc_id] += length
    assert actual_counts == expected_counts


def test_pipeline_applies_every_stage_and_retains_clean_documents(spark, sample_dir):
    docs_df, labels_df = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    non_toxic_df, high_quality_df, deduped_df, mixed_df, packed_df = (
        run_pipeline_stages(spark, docs_df, sample_dir)
    )

    def retention_rate(filtered_df, condition):
        matching_labels_df = labels_df.filter(condition)
        return (
            matching_labels_df.join(filtered_df, "doc_id").count()
            / matching_labels_df.count()
        )

    assert (
        retention_rate(non_toxic_df, "toxic = 1") < 0.1
        and retention_rate(high_quality_df, "quality = 0") < 0.1
    )
    assert retention_rate(high_quality_df, "toxic = 0 AND quality = 1") > 0.98
    assert deduped_df.count() == deduped_df.select("text").distinct().count()
    assert (
        0.85
        < deduped_df.count() / high_quality_df.select("text").distinct().count()
        < 1
    )
    planned_copies = collect_sorted_rows(
        plan_mix(deduped_df, SOURCE_WEIGHTS), "doc_id", "copies"
    )
    assert collect_sorted_rows(mixed_df, "doc_id") == [
        (doc_id,) for doc_id, copies in planned_copies for _ in range(copies)
    ]
    assert {copies for _, copies in planned_copies} >= {0, 1, 2}
    assert set(collect_sorted_rows(mixed_df)) < set(collect_sorted_rows(deduped_df))
    assert_all_tokens_packed(mixed_df, packed_df)
    assert collect_sorted_rows(
        corpus_pipeline.run_pipeline(spark, sample_dir)
    ) == collect_sorted_rows(packed_df)


@pytest.mark.parametrize("is_empty", [False, True])
def test_pipeline_handles_edge_case_rows_and_empty_input(spark, sample_dir, is_empty):
    rows = [
        (doc_id, text, None, None if doc_id % 2 else "a")
        for doc_id, text in enumerate(edge_case_texts())
    ]
    rows += [rows[3], (None, "without an id", "en", "a")]
    schema = "doc_id long, text string, lang string, source string"
    docs_df = table(spark, [] if is_empty else rows, schema)
    *_, mixed_df, packed_df = run_pipeline_stages(spark, docs_df, sample_dir)
    assert packed_df.isEmpty() == is_empty
    assert_all_tokens_packed(mixed_df, packed_df)
