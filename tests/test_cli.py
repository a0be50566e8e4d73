"""End-to-end CLI tests, from raw input to query results."""

import shutil
from datetime import datetime

from fleetloom.cli import main
from fleetloom.streaming.topics import TopicRateStream
from tests.helpers import encode_payload, table
from tests.rough_tables import write_tables


def parse_printed_table(capsys) -> list[list[str]]:
    lines = [
        line for line in capsys.readouterr().out.splitlines() if line.startswith("|")
    ]
    return [[cell.strip() for cell in line.strip("|").split("|")] for line in lines[1:]]


def test_load_verify_and_sql_commands(spark, tmp_path, capsys):
    param_messages = [(1, seq, "PARM", 1.0, "{}") for seq in range(3)]
    table(spark, "flight_messages", param_messages).write.parquet(f"{tmp_path}/flight")
    messages = [
        (1, 0, "a", 9, 5, encode_payload(x=1)),
        (1, 1, "b", 9, 5, encode_payload(x=2)),
        (1, 2, "b", 9, 5, encode_payload(x="?")),
    ]
    table(spark, "topic_messages", messages).write.parquet(f"{tmp_path}/topics")

    assert (
        main(
            [
                "load-flights",
                f"{tmp_path}/flight",
                f"{tmp_path}/flights",
                "--vehicle",
                "kite",
            ]
        )
        == 0
    )
    assert [row[1:3] for row in parse_printed_table(capsys)] == [
        ["PARM", "3"],
        ["NULL", "3"],
    ]
    assert (
        main(
            [
                "load-topics",
                f"{tmp_path}/topics",
                f"{tmp_path}/sensors",
                "--measurement",
                "trial",
            ]
        )
        == 0
    )
    assert parse_printed_table(capsys) == [["b/x", "1"]]

    assert (
        main(
            ["verify", str(tmp_path), "flights/PARM", "sensors/trial", "nowhere/trial"]
        )
        == 0
    )
    expected_counts = [
        ["flights", "PARM", "3", "ok"],
        ["nowhere", "trial", "NULL", "missing"],
        ["sensors", "trial", "1", "ok"],
    ]
    assert sorted(parse_printed_table(capsys)) == expected_counts
    assert main(["sql", f"{tmp_path}/sensors", "SELECT `a/x` + `b/x` FROM trial"]) == 0
    assert parse_printed_table(capsys) == [["3"]]


def test_named_query_result_can_be_saved(spark, rough_dir, tmp_path):
    assert (
        main(
            ["query", "points_per_measurement", rough_dir, "--save", f"{tmp_path}/out"]
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/out").where("is_total").count() == 1


def test_missing_input_prints_one_line_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert main(["load-wide", f"{tmp_path}/nowhere", str(tmp_path)]) == 1
    assert (
        capsys.readouterr().err == f"fleetloom: Input not found: {tmp_path}/nowhere\n"
    )


def test_remaining_commands_run_end_to_end(spark, tmp_path, capsys):
    received_at = datetime(2026, 3, 2)
    write_tables(
        tmp_path,
        {
            "log_files": [
                (1, "path", "flight", " Kite", None, received_at),
                (2, "path", "topic", "kite", None, received_at),
            ],
            "flight_messages": [(1, 0, "BAT", 1.0, '{"Volt": 12}')],
            "topic_messages": [(2, 0, "t", 2, 1, encode_payload(x=1))],
            "point_writes": [(1, received_at, "BAT", "kite", 10**9, "Curr", 3.0, None)],
        },
    )
    (tmp_path / "landing").mkdir()
    shutil.copy(tmp_path / "topic_messages.parquet", tmp_path / "landing")

    def run_cli(command: str) -> list[list[str]]:
        assert main([arg.replace("@", f"{tmp_path}/") for arg in command.split()]) == 0
        return parse_printed_table(capsys)

    run_cli("load-writes @point_writes.parquet @db")
    run_cli("load-backlog @flight_messages.parquet @log_files.parquet @db")
    run_cli("backfill @flight_messages.parquet @log_files.parquet @db")
    run_cli("retag @db")
    run_cli("freeze-schema @topic_messages.parquet @log_files.parquet @schema.json")
    run_cli("convert @topic_messages.parquet @wide --schema @schema.json")
    assert run_cli("admit @wide @verdicts") == []
    run_cli("load-wide @wide @db --log-files @log_files.parquet")
    assert [row[2] for row in run_cli("tables @db") if row[0] == "BAT"] == [
        "vehicle",
        "time_ns",
        "Curr",
        "Volt",
    ]
    assert sorted(row[:3] for row in run_cli("inventory @db")) == [
        ["BAT", "kite", "1"],
        ["sensor_data", "kite", "1"],
    ]

    run_cli("rollup @db @rollups")
    run_cli("export @db @lines")
    lines = sorted(file.read_text() for file in (tmp_path / "lines").rglob("part-*"))
    assert lines == [
        "BAT,vehicle=kite Curr=3.0,Volt=12.0 1000000000\n",
        "sensor_data,vehicle=kite log_time=2i,t/x=1i 1\n",
    ]
    run_cli("stream topic-rates @landing @rates --log-files @log_files.parquet")
    assert (
        TopicRateStream(spark, f"{tmp_path}/rates")
        .result()
        .where("vehicle = 'kite'")
        .count()
        == 2
    )
