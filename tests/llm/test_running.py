"""Tests for running corpus queries from the CLI and recovering from lost shuffle output."""

import pytest

from regionflow.llm import __main__ as command_line
from regionflow.llm import queries
from tests.support import losing_shuffle_output, records


def test_cli_writes_query_result(spark, sample, out_dir, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda cores: spark)
    command_line.main(["html_extraction", "--tables", sample.path, "--out", out_dir])
    assert spark.read.parquet(out_dir).count() == len(sample.records("pages"))


@pytest.mark.parametrize("name", ["exact_dedup", "jaccard_join", "substring_dedup"])
def test_lost_shuffle_output_does_not_change_results(spark, sample, name):
    def run_query() -> list[dict]:
        smallest_dataset_path = str(sample.folder.with_name("sf0.001"))
        return sorted(
            records(getattr(queries, name)(spark, smallest_dataset_path)), key=repr
        )

    with losing_shuffle_output(spark):
        recovered_result = run_query()
    assert recovered_result == run_query()
