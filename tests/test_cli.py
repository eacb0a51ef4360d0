import pytest

from storemetrics.cli import build_parser, main
from storemetrics.jobs import JOBS
from tests.support import rows


def test_stored_table_prints_streaming_job_output(spark, small_shop, store_dir, capsys):
    main(
        [
            "stream_category_views",
            "--data-dir",
            small_shop,
            "--store-dir",
            store_dir,
            "--max-files",
            "1",
        ]
    )
    capsys.readouterr()
    main(["stored_table", "--store-dir", store_dir, "--name", "live_category_views"])
    assert "Cables" in capsys.readouterr().out


def test_options_are_parsed_by_parameter_type():
    options = build_parser().parse_args(
        ["assign_weighted_groups", "--data-dir", "shop", "--weights", '{"x": 2}']
    )
    assert (options.weights, options.seed) == ({"x": 2}, 42)


def test_every_job_prints_help(capsys):
    parser = build_parser()
    for args in ([], *([name] for name in JOBS)):
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([*args, "--help"])
        assert exc_info.value.code == 0 and capsys.readouterr().out
