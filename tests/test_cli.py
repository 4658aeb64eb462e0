import inspect
from datetime import date

import pytest

from metricloom import cli
from metricloom.functions.dates import DateRange
from tests.support import make_action, collect_sorted_rows


def options(*args):
    return vars(cli.build_parser().parse_args(args))


def test_defaults_round_trip_through_format_and_parse():
    for job in cli.discover_jobs().values():
        for parameter in inspect.signature(job).parameters.values():
            has_default = parameter.default not in (parameter.empty, None)
            if has_default and parameter.annotation is not bool:
                text = cli.format_value(parameter.default)
                assert cli.parse_value(text, parameter.annotation) == parameter.default


def test_rejects_invalid_option_value(capsys):
    with pytest.raises(SystemExit):
        options("daily_slices_etl", "data", "--run-date", "yesterday")
    assert "--run-date" in capsys.readouterr().err


def test_runs_job_and_saves_result(spark, source_of, output):
    source = source_of(feed_actions=[make_action(1, "2025-06-02")])
    cli.main(["weekly_audience", source, "--run-date", "2025-06-09", "--save", output])
    assert collect_sorted_rows(spark.read.parquet(output)) == [
        (date(2025, 6, 2), "new", 1)
    ]
