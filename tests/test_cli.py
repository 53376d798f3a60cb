import pytest

from adpulse import cli


def test_every_job_is_callable():
    assert all(callable(job) for job in cli.JOBS.values())
    args = cli.parse_args(["count_by_city", "/data", "--out", "/x", "--format", "json"])
    assert (args.job, args.data_dir, args.out, args.format, args.mode) == ("count_by_city", "/data", "/x", "json", None)


@pytest.mark.parametrize(
    "argv", [["province_counts_json", "/data", "--out", "/x", "--mode", "append"], ["count_by_city", "/data", "--root", "/x"]]
)
def test_options_that_a_job_would_ignore_are_refused(argv, capsys):
    with pytest.raises(SystemExit):
        cli.parse_args(argv)
    assert "apply" in capsys.readouterr().err


def test_a_stream_goes_on_in_its_root(spark, sf0001, scratch):
    for run in ("first", "second"):
        cli.main(["stream_region_kpi", sf0001, "--root", f"{scratch}/state", "--out", f"{scratch}/{run}"])
    first, second = (spark.read.parquet(f"{scratch}/{run}") for run in ("first", "second"))
    assert first.count() > 0 and first.exceptAll(second).isEmpty()


def test_main_writes_the_result(spark, sf0001, scratch):
    out = f"{scratch}/by_city"
    cli.main(["count_by_city", sf0001, "--out", out])
    written = spark.read.parquet(out)
    assert written.count() == cli.JOBS["count_by_city"](spark, sf0001).count()


def test_a_text_log_becomes_parquet_at_the_given_path(spark, sf0001, scratch):
    spark.read.parquet(f"{sf0001}/ad_log_lines.parquet").write.text(f"{scratch}/log")
    cli.main(["log_text_to_parquet", f"{scratch}/log", "--out", f"{scratch}/events"])
    expected = cli.JOBS["log_to_parquet"](spark, sf0001)
    assert spark.read.parquet(f"{scratch}/events").count() == expected.count()


def test_a_json_job_writes_json_at_the_given_path(spark, sf0001, scratch):
    cli.main(["province_counts_json", sf0001, "--out", f"{scratch}/provinces"])
    assert "pccount" in spark.read.json(f"{scratch}/provinces").columns
