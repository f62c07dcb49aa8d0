"""Tests for listing jobs and running them by name from the CLI."""

from millrace.__main__ import find_jobs, main


def test_lists_all_jobs_when_no_job_is_given(capsys):
    main([])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        find_jobs()
    )


def test_runs_job_with_options_and_writes_result(spark, small_dir, tmp_path):
    main(
        [
            "numeric_crosses",
            small_dir,
            'ranked=["num_3", "num_1"]',
            "--result",
            f"{tmp_path}/result",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/result").columns[1:] == [
        f"bicount_num_3_num_1_{operation}" for operation in ("add", "sub", "div")
    ]
