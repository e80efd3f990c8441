import json
from pathlib import Path

import pytest

from basketlake.__main__ import main
from basketlake.plans.lake import Lake
from basketlake.queries.catalogue import QUERIES
from basketlake.queries.sql import load_statement


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert list(descriptions) == list(QUERIES) and all(descriptions.values())


def test_every_query_is_documented():
    docs = (Path(__file__).parents[1] / "docs/queries.md").read_text(encoding="utf-8")
    assert [name for name in QUERIES if f"| `{name}` |" not in docs] == []


def test_load_applies_thresholds_and_prints_run_record(
    spark, awkward_folder, tmp_path, capsys
):
    main(
        [
            "load",
            "--lake",
            str(tmp_path),
            "--tables",
            awkward_folder,
            "--list-length",
            "2",
        ]
    )
    assert json.loads(capsys.readouterr().out)["outcome"] == "succeeded"
    assert (
        Lake(spark, tmp_path)
        .read("gold", "recommendations")
        .agg({"recommendation_rank": "max"})
        .first()[0]
        == 2
    )


@pytest.mark.parametrize(
    "options",
    [[], ["--database-schema", "source"], ["--tables", "t", "--control-table", "c"]],
)
def test_rejects_invalid_option_combinations(options):
    with pytest.raises(SystemExit):
        main(["load", "--lake", "lake", *options])
