from types import SimpleNamespace

import pytest

from riskloom.cli import JOBS, build_parser, main
from riskloom.sources.workspace import get_shared_folder


def test_job_accepts_options_and_writes_result(spark, sample, tmp_path):
    options = [
        "--cutoffs",
        "0",
        "-30",
        "--output",
        str(tmp_path),
        "--result",
        f"{tmp_path}/result",
    ]
    main(["point_in_time_features", sample, *options])
    for name in ("result", "payment_snapshots.parquet"):
        stored_rows = spark.read.parquet(f"{tmp_path}/{name}").collect()
        assert {row.cutoff_day for row in stored_rows} == {0, -30}


def test_help_lists_every_job():
    help_text = build_parser().format_help()
    assert all(job.__name__ in help_text for job in JOBS)


def test_flags_and_required_options():
    parser = build_parser()
    assert (
        parser.parse_args(["build_feature_tables", "in", "--no-null-level"]).null_level
        is False
    )
    with pytest.raises(SystemExit):
        parser.parse_args(["merge_payment_delivery", "in", "--output", "store"])


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
