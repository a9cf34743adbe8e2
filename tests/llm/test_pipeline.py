"""Test that each corpus pipeline stage is applied to the output of the previous stage.

The password in the test documents is synthetic.
"""

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, create_docs_df, recorded
from tests.support import get_test_data_dir, collect_records, collect_sorted_tuples
from vesselflow.storage.working import write_and_reload


def test_each_injected_defect_is_removed_by_expected_stage(spark):
    sf_dir = get_test_data_dir("sf0.01")
    high_quality_ids = {
        row["doc_id"] for row in recorded("labels", "sf0.01") if row["quality"]
    }
    texts = [
        row["text"]
        for row in recorded("documents", "sf0.01")
        if row["doc_id"] in high_quality_ids
    ]
    clean_text, contaminated_doc_text, secret_doc_text = [
        text for text in texts if len(text) > 2000
    ][:3]
    input_rows = [
        (1, clean_text),
        (1, clean_text),
        (2, clean_text.replace(" ", "### ")),
        (3, f"{clean_text}\n"),
        (4, f"{contaminated_doc_text} {recorded('benchmark', 'sf0.01')[0]['text']}"),
        (5, f"{secret_doc_text} password=made-up-1"),
        (6, None),
        (None, ""),
    ]
    docs = create_docs_df(spark, input_rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    input_columns = docs.columns
    doc_ids_per_stage = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = write_and_reload(stage(spark, docs, sf_dir))
        assert docs.columns == input_columns
        doc_ids_per_stage.append(
            [doc_id for (doc_id,) in collect_sorted_tuples(docs, "doc_id")]
        )
    assert doc_ids_per_stage == [[1, 1, 3, 4, 5], [1, 4, 5], [1, 5], [1, 5]]
    redacted_text = f"{secret_doc_text} password=[REDACTED]"
    assert collect_sorted_tuples(docs, "doc_id", "text", "n_chars") == [
        (1, clean_text, len(clean_text)),
        (5, redacted_text, len(redacted_text)),
    ]


def test_packing_stage_handles_edge_case_rows(spark, data_dir):
    pieces_df = corpus_pipeline.pack_sequences(
        spark, create_docs_df(spark, EDGE_CASE_ROWS), data_dir
    )
    assert pieces_df.filter("piece = 0").count() == len(EDGE_CASE_ROWS)


def test_all_stages_handle_empty_input(spark, data_dir):
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, create_docs_df(spark, []), data_dir).count() == 0


def test_run_packs_most_documents_and_drops_duplicates_and_low_quality(spark, data_dir):
    packed_doc_ids = {
        row["doc_id"] for row in collect_records(corpus_pipeline.run(spark, data_dir))
    }
    texts = [
        row["text"] for row in recorded("documents") if row["doc_id"] in packed_doc_ids
    ]
    assert len(set(texts)) == len(texts) > 0.6 * len(recorded("documents"))
    assert not packed_doc_ids & {
        row["doc_id"] for row in recorded("labels") if not row["quality"]
    }


def test_run_deletes_intermediate_stage_tables(spark, data_dir, tmp_path, monkeypatch):
    stages = [
        (name, lambda spark, docs, sf_dir: docs) for name in ("first", "second", "last")
    ]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    monkeypatch.setattr(corpus_pipeline, "scratch_folder", lambda spark: str(tmp_path))
    assert corpus_pipeline.run(spark, data_dir).count() == len(recorded("documents"))
    assert [path.name for path in tmp_path.iterdir()] == ["last"]
