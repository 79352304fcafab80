import os
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest

from shiftgauge.jobs.team_days import rebuild_team_days
from shiftgauge.plans.rollups import roll_up_team_days
from shiftgauge.queries.equivalent_sql import get_equivalent_sql
from shiftgauge.sources.files import glob_paths
from shiftgauge.sources.landing import FILE_COLUMNS, stream_landing_files
from shiftgauge.sources.warehouse import Warehouse
from shiftgauge.streaming import alerts, batches, ingest, monitors
from shiftgauge.tables import (
    AGENT_BOARD,
    DIMENSIONS,
    EVENT_HISTORY,
    EVENTS,
    FACTS,
    FEED_HEALTH,
    FORECAST_BREACHES,
    LANDING_ROWS,
    OPEN_ALERTS,
    PREDICTIONS,
    REJECTED_EVENTS,
    REJECTED_ROWS,
    RUN_LOG,
    SEEN_EVENTS,
    TEAM_DAYS,
)
from tests.support.builders import (
    NOON,
    day,
    make_event,
    make_fact,
    make_df,
    make_landing_row,
    write_file,
    write_tables,
)
from tests.support.comparison import (
    assert_same_columns,
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
)
from tests.support.faults import outage_at


def append_and_run_stream(warehouse, start_stream, rows=(), table=EVENTS):
    """Append the rows as a new file, then restart the stream and wait until it catches up."""
    if rows:
        write_tables(warehouse.root, {table: rows})
    start_stream(
        warehouse, warehouse.read_stream(table, files_per_batch=1)
    ).awaitTermination()


# Query name -> (function that starts the stream, output table, table written late in a micro-batch).
STREAMS = {
    "stream_ingest_job": (ingest.ingest_events, FACTS, TEAM_DAYS),
    "stream_landing_ingest": (ingest.ingest_landing, TEAM_DAYS, TEAM_DAYS),
    "stream_decode_events": (ingest.record_history, EVENT_HISTORY, EVENT_HISTORY),
    "stream_rejected_events": (ingest.ingest_events, REJECTED_EVENTS, FACTS),
    "stream_hourly_feed_health": (monitors.watch_feed_health, FEED_HEALTH, SEEN_EVENTS),
    "stream_agent_latest_state": (
        monitors.keep_agent_board,
        AGENT_BOARD,
        monitors.BOARD_LATEST_EVENTS,
    ),
    "stream_risk_alerts": (alerts.raise_risk_alerts, OPEN_ALERTS, OPEN_ALERTS),
}


@pytest.mark.parametrize("query", STREAMS)
def test_stream_matches_sql_after_out_of_order_batches_and_restart(
    spark, awkward_dir, query
):
    start_stream, output_table, failing_table = STREAMS[query]
    source_table = LANDING_ROWS if start_stream is ingest.ingest_landing else EVENTS
    sandbox = Warehouse(spark, awkward_dir).sandbox(
        DIMENSIONS, [FACTS] if source_table is EVENTS else []
    )
    rows = pq.read_table(f"{awkward_dir}/{source_table.name}.parquet").to_pylist()
    Random(1).shuffle(rows)

    append_and_run_stream(sandbox, start_stream, rows[0::3], source_table)
    with outage_at(failing_table.name):
        append_and_run_stream(sandbox, start_stream, rows[1::3], source_table)
    append_and_run_stream(sandbox, start_stream, rows[2::3], source_table)

    expected = run_sql(get_equivalent_sql(query), awkward_dir)
    assert_same_columns(sandbox.read(output_table, lineage=True), expected)


@pytest.mark.parametrize("files_first", [True, False])
def test_files_and_events_update_same_rollup_in_either_order(warehouse, files_first):
    landing_df = make_df(
        warehouse.spark,
        LANDING_ROWS,
        [make_landing_row(n, agent=n, team_id=2) for n in (1, 2, 3)],
    )
    events = [make_event(n, agent=n, items=n, minute=n - 2) for n in (1, 2, 3)]
    steps = [
        lambda: ingest.load_landing_batch(warehouse, landing_df, "files"),
        lambda: append_and_run_stream(warehouse, ingest.ingest_events, events),
    ]
    for step in steps if files_first else reversed(steps):
        step()
    # The files landed after the first event, at the same time as the second and before the third.
    assert collect_sorted_rows(
        warehouse.read(TEAM_DAYS), "team_id", "total_items_handled"
    ) == [(1, 5), (2, 10)]


def test_correction_removes_contribution_from_previous_team(warehouse):
    append_and_run_stream(
        warehouse,
        ingest.ingest_landing,
        [make_landing_row(1), make_landing_row(2, items="x")],
        LANDING_ROWS,
    )
    append_and_run_stream(
        warehouse, ingest.ingest_landing, [make_landing_row(3, team_id=2)], LANDING_ROWS
    )
    assert collect_sorted_rows(warehouse.read(TEAM_DAYS), "team_id") == [(2,)]
    assert collect_sorted_rows(warehouse.read(REJECTED_ROWS), "row_id", "reason") == [
        (2, "bad_value")
    ]


def test_stream_ingests_file_with_old_modification_time(warehouse):
    append_and_run_stream(warehouse, monitors.watch_feed_health, [make_event(1)])
    write_tables(warehouse.root, {EVENTS: [make_event(2)]})
    os.utime(max(Path(warehouse.path(EVENTS)).iterdir()), (0, 0))
    append_and_run_stream(warehouse, monitors.watch_feed_health)
    assert collect_sorted_rows(warehouse.read(FEED_HEALTH), "event_count") == [(2,)]


def test_csv_files_are_ingested_incrementally(warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    for path, items in (
        ("call/2024-01-01.csv", 50),
        ("call/2024-01-02.csv", 40),
        ("a.csv", 30),
    ):
        write_file(
            landing_dir / path, ",".join(FILE_COLUMNS), f"1,1,1,20240101,{items},0.8,4"
        )
        landing_df = stream_landing_files(warehouse.spark, str(landing_dir))
        ingest.ingest_landing(warehouse, landing_df).awaitTermination()
    assert collect_sorted_rows(warehouse.read(FACTS), "items_handled") == [(40,)]
    assert collect_sorted_rows(warehouse.read(REJECTED_ROWS), "reason") == [
        ("bad_path",)
    ]


def test_csv_stream_handles_header_variants_and_restarts_without_data_loss(
    warehouse, tmp_path
):
    def run_ingest():
        landing_df = stream_landing_files(warehouse.spark, str(tmp_path / "landing"))
        ingest.ingest_landing(warehouse, landing_df).awaitTermination()

    # These files contain synthetic test data.
    header = ",".join(FILE_COLUMNS[:7])
    lines_by_channel = {
        "call": [",".join(FILE_COLUMNS[6::-1]), "4,0.8,10,20240101,1,1,1"],
        "chat": ["", f"note,{header}", '"two', 'lines",2,1,1,20240101,20,0.8,4'],
        "email": [header.replace("team_id", "team"), "3,1,1,20240101,30,0.8,4"],
    }
    for channel, lines in lines_by_channel.items():
        write_file(tmp_path / f"landing/{channel}/2024-01-01.csv", *lines)
    with outage_at(FACTS.name):
        run_ingest()
    run_ingest()
    assert collect_sorted_rows(warehouse.read(FACTS), "agent_id", "items_handled") == [
        (1, 10),
        (2, 20),
    ]
    rejected_rows = collect_sorted_rows(
        warehouse.read(REJECTED_ROWS), "line_no", "sent_text", "reason"
    )
    assert rejected_rows == [
        (n, line, "bad_header") for n, line in enumerate(lines_by_channel["email"], 1)
    ]
    assert set(collect_sorted_rows(warehouse.read(RUN_LOG), "status")) == {("Failed",)}


def test_batch_writes_only_changed_rows_without_rewriting_partitions(warehouse):
    facts = [
        make_fact(agent, day_number)
        for agent in range(1, 501)
        for day_number in range(1, 21)
    ]
    warehouse.replace(FACTS, make_df(warehouse.spark, FACTS, facts))
    rebuild_team_days(warehouse)
    write_tables(
        warehouse.root, {EVENTS: [make_event(n, on=n, team_id=2) for n in range(1, 21)]}
    )
    files_before = set(Path(warehouse.root).rglob("part-*"))
    append_and_run_stream(warehouse, ingest.ingest_events)

    files_after = set(Path(warehouse.root).rglob("part-*"))
    # Each event writes three rows: its fact and the rollups for the previous and new teams.
    assert (
        files_before < files_after
        and sum(pq.read_metadata(path).num_rows for path in files_after - files_before)
        == 60
    )
    assert warehouse.read(FACTS).count() == len(facts)
    assert_same_rows(
        warehouse.read(TEAM_DAYS), roll_up_team_days(warehouse.read(FACTS))
    )


def test_stream_compacts_changes_periodically(warehouse, monkeypatch):
    monkeypatch.setattr(batches, "BATCHES_PER_COMPACTION", 2)
    for n in (1, 2, 3):
        append_and_run_stream(
            warehouse, monitors.keep_agent_board, [make_event(n, on=n)]
        )
    assert collect_sorted_rows(warehouse.read(AGENT_BOARD), "reported_days") == [(3,)]
    assert pq.read_table(warehouse.path(AGENT_BOARD))["reported_days"].to_pylist() == [
        2
    ]


def test_producer_clock_skew_does_not_overpartition_or_drop_events(warehouse):
    events = [make_event(n, minute=n * 100_000, received_at=NOON) for n in range(500)]
    append_and_run_stream(warehouse, monitors.watch_feed_health, events)
    assert (
        collect_sorted_rows(warehouse.read(FEED_HEALTH), "event_count") == [(1,)] * 500
    )
    assert len(list(Path(warehouse.root).glob("*/*=*"))) < 20


def test_stream_with_trigger_interval_continues_after_invalid_batch(warehouse):
    write_tables(warehouse.root, {EVENTS: [make_event(1, payload="[]")]})
    stream = ingest.ingest_events(
        warehouse, warehouse.read_stream(EVENTS), "100 milliseconds"
    )
    try:
        stream.processAllAvailable()
        write_tables(warehouse.root, {EVENTS: [make_event(2)]})
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert collect_sorted_rows(warehouse.read(FACTS, lineage=True), "event_id") == [
        (2,)
    ]


def test_alert_is_cleared_only_by_newer_event(warehouse):
    write_tables(warehouse.root, {FACTS: [make_fact()]})
    recovered_kpis = {"csat_score": 4.01}
    for events, expected_alerts in [
        ([make_event(1, minute=5), make_event(2, agent=2, channel_id=2)], [(1,)]),
        ([make_event(3, minute=4, kpis=recovered_kpis)], [(1,)]),
        ([make_event(4, minute=6, kpis=recovered_kpis)], []),
    ]:
        append_and_run_stream(warehouse, alerts.raise_risk_alerts, events)
        assert (
            collect_sorted_rows(warehouse.read(OPEN_ALERTS), "event_id")
            == expected_alerts
        )


def test_breach_is_cleared_when_kpi_returns_within_bounds(warehouse):
    bounds = {
        "predicted_value": 4,
        "lower_bound": 3.5,
        "upper_bound": 4.5,
        "generated_at": NOON,
    }
    forecast = {
        "team_id": 1,
        "predicted_kpi": "avg_csat",
        "prediction_date": day(1),
        **bounds,
    }
    write_tables(warehouse.root, {PREDICTIONS: [forecast]})
    for events, expected_breaches in [
        (
            [make_event(n, on=n, kpis={"csat_score": 3}) for n in (1, 2)],
            [(day(1), 3, "below")],
        ),
        ([make_event(3, agent=2)], []),
    ]:
        append_and_run_stream(warehouse, alerts.watch_forecast_bounds, events)
        breaches_df = warehouse.read(FORECAST_BREACHES)
        assert (
            collect_sorted_rows(breaches_df, "full_date", "live_value", "side")
            == expected_breaches
        )
