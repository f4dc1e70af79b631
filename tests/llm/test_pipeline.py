"""Test the pipeline stages end to end on synthetic documents. All personal data is made up."""

import pytest

import corpus_pipeline
from care_trends.llm.frames import stored
from tests.llm.corpus import documents, generate_text, words_of, write_table
from tests.support import collect_sorted_rows


@pytest.fixture(scope="module")
def outputs(spark, rows):
    extra_rows = [
        (3000, "καλημέρα κόσμε " * 40, None),
        (3001, "### ".join(words_of(generate_text(3001, 2000))), "en"),
        (3002, generate_text(3002, 3000), "en"),
        (3003, generate_text(3002, 3000) + " more", "en"),
        (3004, f"{generate_text(3004, 200)} someone@mail.example", "en"),
    ]
    docs, results = documents(spark, rows + extra_rows), {}
    for name, stage in [("input", lambda _, docs, __: docs), *corpus_pipeline.STAGES]:
        docs = results[name] = stored(stage(spark, docs, "unused"))
    return results


def collect_doc_ids(df):
    return [doc_id for (doc_id,) in collect_sorted_rows(df, "doc_id")]


def test_each_stage_drops_expected_documents(outputs):
    stage_ids = [set(collect_doc_ids(df)) for df in outputs.values()]
    language_drops, quality_drops, dedup_drops, pii_drops, packing_drops = (
        a - b for a, b in zip(stage_ids, stage_ids[1:])
    )
    assert {1001, 1002, 1003, 1006, 3000} <= language_drops
    assert {1004, 1009, 3001} <= quality_drops
    assert dedup_drops == {3003, 2**62 + 1}
    assert not pii_drops and not packing_drops
    assert {*range(60), None, 1011, 1012, 3002, 3004} <= stage_ids[-1]


def test_removes_duplicate_rows_and_redacts_pii(outputs):
    assert collect_doc_ids(outputs["quality_rules"]).count(1012) == 4
    assert collect_doc_ids(outputs["simhash_near_dedup"]).count(1012) == 2
    changed_df = outputs["pii"].exceptAll(outputs["simhash_near_dedup"])
    assert collect_sorted_rows(changed_df, "text") == [
        (f"{generate_text(3004, 200)} <EMAIL>",)
    ]


def test_all_stages_except_last_preserve_input_schema(outputs):
    *document_dfs, packed_df = outputs.values()
    assert all(df.dtypes == outputs["input"].dtypes for df in document_dfs)
    assert {"doc_id", "piece", "ids", "sequence_id", "offset"} < set(packed_df.columns)


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, write_table(tmp_path, []))) == []
    )
