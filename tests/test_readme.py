import re
from pathlib import Path

from millrace.plans.catalog import JOBS

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_readme_examples_run(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("millrace.session.build_session", lambda: spark)
    namespace = {"input_dir": odd_dir, "output_dir": str(tmp_path)}
    for example in re.findall(r"```python\n(.*?)```", README, re.DOTALL):
        exec(example, namespace)


def test_readme_lists_every_job():
    assert JOBS.keys() <= set(re.findall(r"\w+", README))
