import json
import shlex

import pytest

from netsluice.cli import main
from netsluice.schemas import AGENT_RECORD, CONTAINER_OUTPUT, GEO_RANGE, STORED_FLOW
from netsluice.store.flows import FLOWS
from netsluice.store.tables import Store
from tests.support import at, append_parquet_file, flow


@pytest.fixture
def run(spark, tmp_path, capsys):
    def run_command(line):
        main(shlex.split(line.replace("~", str(tmp_path))), spark)
        return [
            json.loads(text) if text.startswith("{") else text
            for text in capsys.readouterr().out.splitlines()
        ]

    return run_command


def test_publish_ingest_and_query_end_to_end(run, tmp_path):
    records = [
        (1, "agent", "2026-09-30T10:00:00Z", *flow(size=700)[1:8]),
        (2, "agent", "soon", *flow()[1:8]),
    ]
    append_parquet_file(tmp_path / "records", records, AGENT_RECORD)
    run("publish ~/records --broker ~/broker --aside ~/aside")
    run("publish ~/records --broker ~/broker --aside ~/aside --topic flows-proto")
    run("ingest ~/store --broker ~/broker --once")
    run("ingest ~/store --broker ~/broker --rewind-to 2000-01-01 --once")
    run("catch-up ~/store --broker ~/broker --topic flows-proto")
    assert run("count ~/store") == [{"n": 2}]
    assert [row["removed_rows"] for row in run("repair ~/store")] == [1]
    run("compact ~/store")
    assert [row["total_bytes"] for row in run("top-talkers ~/store --limit 1")] == [700]
    assert [
        row["total_bytes"]
        for row in run("bandwidth ~/store --minutes 5 --now 2026-09-30T10:05")
    ] == [700]


def test_loading_and_retention(run, tmp_path):
    append_parquet_file(
        tmp_path / "history",
        [flow("2025-01-01"), flow("2026-09-01"), flow()],
        STORED_FLOW,
    )
    for _ in range(2):
        run("load ~/store ~/history --load-id history")
    assert len(run("lookup ~/store 10.0.0.1 10.0.0.2 --start 2026-01-01")) == 2
    for command, expected_count in (
        ("expire --now 2026-10-01", 2),
        ("downsample --now 2026-10-01", 1),
        ("truncate", 0),
    ):
        run(f"{command} ~/store")
        assert run("count ~/store") == [{"n": expected_count}]
    assert [
        (day["raw_bytes"], day["rollup_bytes"]) for day in run("check ~/store")
    ] == [(0, 100)] * 3
    assert run("top-talkers ~/store")[0]["total_bytes"] == 300
    assert run("top-talkers ~/store --start 2020-01-01") == []
    assert any("/flows/" in path for path in run("reclaimable ~/store --grace-hours 0"))


def test_reports_and_maintenance_with_two_consumers(run, spark, tmp_path):
    append_parquet_file(
        tmp_path / "records",
        [(1, "agent", "2020-09-30T10:00:00Z", *flow(size=700)[1:8])],
        AGENT_RECORD,
    )
    append_parquet_file(
        tmp_path / "ranges", [(1, 0, 2**32 - 1, "XA", None, 12.0, -3.0)], GEO_RANGE
    )
    run("publish ~/records --broker ~/broker --aside ~/aside")
    run("ingest ~/store --broker ~/broker --once --consumer east")
    run("catch-up ~/store --broker ~/broker --consumer west")
    assert [
        (row["consumer"], row["stored_rows"]) for row in run("progress ~/store")
    ] == [("east", 1), ("west", 1)]
    assert [
        (row["flow_count"], row["bps"]) for row in run("rates ~/store --seconds 10")
    ] == [(2, 1_120)]
    assert {row["band"] for row in run("delays ~/store")} == {7}
    assert [
        (row["lat_cell"], row["lon_cell"]) for row in run("places ~/store ~/ranges")
    ] == [(10, -5)]
    run("merge-files ~/store")
    run("add-countries ~/store ~/ranges")
    flows_df = Store(spark, str(tmp_path / "store")).scan(FLOWS)
    assert (
        len(flows_df.inputFiles()),
        [row.src_country for row in flows_df.collect()],
    ) == (1, ["XA", "XA"])


def test_logs_ship_expire_and_search(run, tmp_path):
    entries = [
        (at(ts), "/flow-sink-1", "stderr", "write error")
        for ts in ("2026-09-01", "10:00")
    ]
    append_parquet_file(tmp_path / "inbox", entries, CONTAINER_OUTPUT)
    run("logs-ship ~/store ~/inbox --once")
    run("logs-expire ~/store --now 2026-10-01")
    assert (
        len(
            run(
                "logs-search ~/store --containers flow-.* --contains error --end 2026-09-30T10:00"
            )
        )
        == 1
    )


def test_exported_lines_can_be_recovered_from_the_logs(run, tmp_path):
    append_parquet_file(
        tmp_path / "records",
        [(1, "agent", "2026-09-30T10:00:00Z", *flow(size=700)[1:8])],
        AGENT_RECORD,
    )
    run("export-lines ~/records ~/lines --aside ~/aside")
    [line] = [
        line
        for file in tmp_path.glob("lines/part-*")
        for line in file.read_text().splitlines()
    ]
    append_parquet_file(
        tmp_path / "inbox",
        [(at("10:00"), "/flow-agent-1", "stdout", line)],
        CONTAINER_OUTPUT,
    )
    run("logs-ship ~/store ~/inbox --once")
    for _ in range(2):
        run("logs-recover ~/store --load-id outage")
    assert [row["total_bits"] for row in run("bits ~/store")] == [5_600]


def test_plans_are_listed_and_run_by_name(run, spark, awkward_dir, tmp_path):
    assert any(line.startswith("top_talkers ") for line in run("plans"))
    run(f"run top_talkers {awkward_dir} --output ~/ranking")
    assert spark.read.parquet(str(tmp_path / "ranking")).count() == 10


@pytest.mark.parametrize(
    "line",
    [
        "top-talkers ~ --limit 0",
        "count ~/absent",
        "run nonsense ~",
        "create ~/a[1]",
        "downsample ~ --days 0",
    ],
)
def test_invalid_arguments_exit_with_usage_error(run, line):
    with pytest.raises(SystemExit, match="2"):
        run(line)
