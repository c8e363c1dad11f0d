"""Test that every job can be invoked from the CLI."""

import shlex

import pytest

from postlens import cli
from postlens.sources.archive import Archive, restore_pages


@pytest.fixture
def archive(spark, data_root):
    return Archive(spark, str(data_root / "sf0.001"))


@pytest.fixture
def shown(capsys, layout, archive):
    """Return a function that runs a command, asserts it prints rows and returns the column names."""

    def run(command):
        path_options = {
            "root": f"--root {layout.root}",
            "data": f"--data {archive.path}",
        }
        cli.main(shlex.split(command.format(**path_options, layout=layout)))
        header, *rows = (
            line for line in capsys.readouterr().out.split("\n") if line.startswith("|")
        )
        assert rows, command
        return [name.strip() for name in header.split("|")]

    return run


STEPS = {
    "run {root} {data} --namesake-term ondrela --allowed-handles ondrelanews": "mean_polarity",
    "flow {root} {data} --companies quibrex": "subject",
    "collect {root} --blocked-languages": "crawl_id",
    "export-raw {root} {data}": "record",
    "resume {root} {data} --pages {layout.landing}": "next_search",
    "load-raw {root} {data}": "hashtags",
    "audit-ids {layout.raw}": "idNull",
    "audit-files {layout.raw}": "malformed",
    "locate {root} {data}": "status",
    "repair-parents {root} {data}": "parent_status",
    "score {root} {data} --companies quibrex --export parts": "Polaridad",
    "trial quibrex {root} {data} --rows 5": "record_no",
    "upsert-posts {root} --pages {layout.landing}": "action",
    "upsert-users {root} {data}": "seen_at",
    "compact {layout.root}/tables/users --keep-snapshots 1": "expired",
    "load-sentiments {root} {data}": "Sentimiento",
    "score-missing {root} {data}": "Sentimiento",
    "enrich {root} {data}": "topic",
    "enrich-stored {root} {data}": "topic",
    "publish {root} --table posts --mode append": "location_name",
    "republish tavenor {root} {data} --table posts": "location_name",
    "dashboard {root} --table posts --imported": "subject",
    "load-model {root} {data}": "id_sentimiento",
    "audiences {root} {data}": "authors",
    "train sentiment {root} {data}": "split",
    "stream collect {root}": "pos",
    "query company_rollup {data}": "positivo",
}


def test_all_commands_run_sequentially_in_shared_storage_root(shown, layout, archive):
    assert {command.split()[0] for command in STEPS} == set(cli.COMMANDS)
    restore_pages(archive["search_pages"], layout.landing)
    for command, expected_column in STEPS.items():
        assert expected_column in shown(command)


@pytest.mark.parametrize("name", cli.STREAM_JOBS)
def test_stream_job_initializes_without_input_data(spark, layout, archive, name):
    argv = ["stream", name, "--root", layout.root, "--data", archive.path]
    job = cli.STREAM_JOBS[name](
        cli.RunContext(spark, cli.build_parser().parse_args(argv))
    )
    assert job.result().isEmpty()


def test_output_option_writes_result_as_parquet(spark, archive, tmp_path):
    output_path = str(tmp_path / "requests")
    cli.main(
        ["query", "backfill_requests", "--data", archive.path, "--output", output_path]
    )
    assert spark.read.parquet(output_path).count() == archive["companies"].count()


def test_missing_data_option_exits_with_error_message(spark):
    with pytest.raises(SystemExit, match="needs --data"):
        cli.main(["query", "post_summary"])
