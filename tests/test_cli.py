"""Tests for the command-line interface."""

import pytest

from aquagrade.cli import JOBS, main
from tests.building import TableBuilder, make_date
from tests.comparing import read_published_csv


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    help_text = capsys.readouterr().out
    assert all(name in help_text for name in JOBS)


def test_passes_options_and_rules_to_job_and_writes_output(spark, tmp_path):
    tables = TableBuilder()
    for group, grades in (("long", "ABC"), ("short", "BA")):
        for day, grade in enumerate(grades):
            tables.sample("ec", "twin", grade, groups=(group,), time=make_date(day))
    (tmp_path / "rules.json").write_text('{"duplicate_types": ["twin"]}')
    main(
        [
            "inspect_group_timeline",
            f"--source={tables.write(tmp_path)}",
            f"--target={tmp_path / 'out'}",
            f"--rules={tmp_path / 'rules.json'}",
            "--group-key=short-ec",
        ]
    )
    rows = read_published_csv(spark, tmp_path / "out/inspect_group_timeline")
    assert [
        (row["position_no"], row["prec_grade"], row["applicable_after"]) for row in rows
    ] == [
        ("1", "B", "2020-05-31 00:00:00"),
        ("2", "A", "NA"),
    ]
