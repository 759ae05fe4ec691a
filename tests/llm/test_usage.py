"""Tests that the README example and the CLI work as documented."""

import re
from pathlib import Path

from millrace import llm
from millrace.llm.__main__ import main
from millrace.llm.queries import REPORTS

README = Path(llm.__file__).with_name("README.md").read_text(encoding="utf-8")


def test_readme_example_runs(spark, data_dir, tmp_path):
    paths = {
        "input_dir": str(data_dir / "sf0.001"),
        "output_dir": str(tmp_path / "shards"),
    }
    (example,) = re.findall(r"```python\n(.*?)```", README, re.DOTALL)
    exec(example, {"spark": spark, **paths})
    sequences = spark.read.parquet(paths["output_dir"]).collect()
    assert {len(sequence.ids) for sequence in sequences} == {4 * 4096}


def test_readme_lists_every_report():
    assert all(f"`{report.__name__}`" in README for report in REPORTS)


def test_cli_writes_report(spark, data_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("millrace.llm.__main__.build_session", lambda name: spark)
    main(["document_shards", str(data_dir / "sf0.001"), str(tmp_path / "out")])
    documents_df = spark.read.parquet(str(data_dir / "sf0.001" / "documents.parquet"))
    assert spark.read.parquet(str(tmp_path / "out")).count() == documents_df.count()
