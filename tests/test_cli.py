import pytest

from millrace.cli import build_parser, main
from millrace.plans.catalog import JOBS
from millrace.plans.specifications import load_specifications
from millrace.sinks.tables import read_table
from tests.comparing import assert_matches_sql, collect_sorted_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("millrace.cli.build_session", lambda app_name: spark)


def test_batch_job_applies_options_and_writes_result(spark, odd_dir, tmp_path):
    main(["hot_items", odd_dir, str(tmp_path), "--n", "1"])
    top_items_sql = (
        f"SELECT * FROM ({load_specifications()['hot_items']}) WHERE rank = 1"
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), top_items_sql, odd_dir
    )


def test_option_accepts_multiple_values(spark, odd_dir, tmp_path):
    main(["watermark_delay_tradeoff", odd_dir, str(tmp_path), "--delays", "2", "20"])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "result")), "delay_seconds"
    ) == [(2,), (20,)]


def test_streaming_job_stops_and_resumes(spark, odd_dir, tmp_path):
    command = ["downloads_by_channel", odd_dir, str(tmp_path)]
    main([*command, "--batches", "2", "--stop-after", "1"])
    assert [path.name for path in tmp_path.glob("downloads/batch=*")] == ["batch=0"]
    main(command)
    totals_df = read_table(spark, str(tmp_path / "downloads"))
    assert_matches_sql(
        totals_df, load_specifications()["downloads_by_channel"], odd_dir
    )


@pytest.mark.parametrize("options", [["--ends"], ["--live", "--batches", "2"]])
def test_rejects_options_for_wrong_feed_type(capsys, options):
    with pytest.raises(SystemExit):
        main(["word_count_stream", "in", "out", *options])
    assert "need --live" in capsys.readouterr().err


def test_every_job_has_help_text(capsys):
    parser = build_parser()
    assert all(name in parser.format_help() for name in JOBS)
    for name in JOBS:
        with pytest.raises(SystemExit):
            parser.parse_args([name, "--help"])
        assert "input_dir output_dir" in " ".join(capsys.readouterr().out.split())
