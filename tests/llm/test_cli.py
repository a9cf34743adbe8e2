"""Test the corpus CLI commands, individually and chained. The password is synthetic."""

from collections.abc import Callable
from itertools import count

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import generate_text, recorded
from tests.support import collect_sorted_tuples
from vesselflow.llm.cli import main


@pytest.fixture
def run(spark, tmp_path) -> Callable[..., str]:
    """Provide a function that runs a command on a table path or column dict and returns the output directory."""
    run_ids = count()

    def run_command(command: str, source: str | dict, *options: str) -> str:
        output_dir = str(tmp_path / f"result-{next(run_ids)}")
        if isinstance(source, dict):
            pq.write_table(pa.table(source), source := f"{output_dir}-input.parquet")
        main([command, source, output_dir, *options], spark)
        return output_dir

    return run_command


def test_chained_commands_produce_packed_sequences(run, tmp_path, data_dir):
    benchmark_text = recorded("benchmark")[0]["text"]
    texts = [
        generate_text(1, 60),
        generate_text(1, 60),
        f"{generate_text(2, 40)} {benchmark_text}",
        f"{generate_text(3, 200)} {generate_text(1, 60)} passwd=made-up",
    ]
    docs_path = run("near-dedup", {"doc_id": [1, 2, 3, 4], "text": texts})
    docs_path = run(
        "decontaminate", docs_path, "--benchmark", f"{data_dir}/benchmark.parquet"
    )
    docs_path = run(
        "redact",
        run("substring-dedup", docs_path),
        "--ledger",
        str(tmp_path / "ledger"),
    )
    docs_path = run("shard", docs_path, "--shards", "2")
    assert collect_sorted_tuples(pq.read_table(docs_path), "doc_id", "text") == [
        (1, texts[0]),
        (4, f"{generate_text(3, 200)} passwd=[REDACTED]"),
    ]
    assert collect_sorted_tuples(pq.read_table(docs_path), "shard", "slot") == [
        (0, 0),
        (1, 0),
    ]
    (sequence,) = pq.read_table(run("pack", docs_path)).to_pylist()
    assert len(sequence["offsets"]) == 2


def test_incremental_scan_processes_only_new_text(run, tmp_path):
    options = ("--ledger", str(tmp_path / "ledger"), "--keys", "path", "commit")
    run(
        "find-secrets",
        {"path": ["a"], "commit": [1], "text": ["passwd=made-up"]},
        *options,
    )
    findings_path = run(
        "find-secrets",
        {"path": ["b", "a"], "commit": [2, 2], "text": ["passwd=made-up", "gone"]},
        *options,
    )
    assert [
        (path, len(spans))
        for path, spans in collect_sorted_tuples(
            pq.read_table(findings_path), "path", "findings"
        )
    ] == [
        ("a", 0),
        ("b", 1),
    ]
    assert pq.read_table(tmp_path / "ledger").num_rows == 2


def test_commands_run_on_recorded_tables(run, data_dir):
    docs_path = f"{data_dir}/documents.parquet"
    label_options = ("--labels", f"{data_dir}/labels.parquet")
    n_docs = len(recorded("documents"))
    assert (
        n_docs / 2
        < pq.read_table(run("quality", docs_path, *label_options)).num_rows
        < n_docs
    )
    assert pq.read_table(run("toxicity", docs_path, *label_options)).num_rows == n_docs
    assert ["MIT"] in pq.read_table(run("licenses", docs_path))["licenses"].to_pylist()
    assert any(
        pq.read_table(run("extract", f"{data_dir}/pages.parquet"))["text"].to_pylist()
    )


def test_rejects_existing_output_path(spark, tmp_path, data_dir):
    with pytest.raises(SystemExit):
        main(["licenses", f"{data_dir}/documents.parquet", str(tmp_path)], spark)
