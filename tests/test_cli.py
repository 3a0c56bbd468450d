from turnstile.__main__ import job_names, main


def test_lists_jobs(capsys):
    assert main(["--list"]) == 0
    names = capsys.readouterr().out.split()
    assert "risk_ranking" in names and "train_attrition_model" in names
    assert set(names) == set(job_names())


def test_runs_a_job_and_writes_a_new_path(spark, small_dir, tmp_path, capsys):
    out = str(tmp_path / "ranking")
    assert main(["risk_distribution", small_dir, "--out", out]) == 0
    back = spark.read.parquet(out)
    assert sorted(r["risk_category"] for r in back.collect()) == ["High", "Low", "Medium"]
