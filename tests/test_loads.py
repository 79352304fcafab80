from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from shiftgauge.jobs.facts import (
    HeaderError,
    insert_new_facts,
    stage_valid_files,
    stage_valid_records,
    upsert_landed_rows,
)
from shiftgauge.jobs.loads import backfill, catch_up, load_day
from shiftgauge.jobs.nightly import run_nightly_pipeline
from shiftgauge.jobs.quarantine import replay_quarantine
from shiftgauge.jobs.run_log import logged_run
from shiftgauge.jobs.team_days import (
    rebuild_team_days,
    repair_team_days,
    run_team_rollup,
)
from shiftgauge.plans.conform import VERSION_TIME_ORDER
from shiftgauge.plans.rollups import roll_up_team_days
from shiftgauge.queries import loads
from shiftgauge.queries.equivalent_sql import get_partial_sql
from shiftgauge.sources.landing import FILE_COLUMNS, read_landing_files
from shiftgauge.streaming.ingest import ingest_events
from shiftgauge.tables import (
    AGENTS,
    EVENTS,
    FACTS,
    LANDING_ROWS,
    LAST_METRIC_ID,
    REJECTED_ROWS,
    RUN_LOG,
    STAGED_FACTS,
    TEAM_DAYS,
)
from tests.support.builders import (
    day,
    day_id,
    write_landing_csvs,
    make_event,
    make_fact,
    make_df,
    make_landing_row,
    write_file,
    write_tables,
)
from tests.support.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.support.faults import OUTAGE_MESSAGE, outage_at


@pytest.fixture
def stocked(warehouse):
    """Seed the warehouse with facts and rollups for agents 1 and 2 on day 1 and agent 1 on day 2."""
    facts = [
        make_fact(1, metric_id=1, aht_seconds=200),
        make_fact(2, metric_id=2, team_id=2),
        make_fact(1, on=2, metric_id=2**50),
    ]
    warehouse.replace(FACTS, make_df(warehouse.spark, FACTS, facts))
    rebuild_team_days(warehouse)
    return warehouse


def read_team_totals(warehouse):
    return collect_sorted_rows(
        warehouse.read(TEAM_DAYS), "date_id", "team_id", "total_items_handled"
    )


def read_log_entries(warehouse):
    entries = collect_sorted_rows(
        warehouse.read(RUN_LOG), "log_id", "run_date", "status", "rows_loaded"
    )
    return [entry[1:] for entry in entries]


def list_data_files(warehouse, table, date_id="*"):
    return set(Path(warehouse.root).glob(f"{table.name}*/date_id={date_id}/*.parquet"))


def test_daily_load_upserts_quarantines_merges_and_logs(stocked, tmp_path):
    rows = [
        make_landing_row(1, items=20),
        make_landing_row(2, items=30),
        make_landing_row(3, items="x"),
        make_landing_row(4, agent=3),
    ]
    root = write_landing_csvs(tmp_path, rows)
    files_before = list_data_files(stocked, FACTS, day_id(2))

    load_day(stocked, root, day(1))
    first_run_facts = collect_sorted_rows(stocked.read(FACTS))
    load_day(stocked, root, day(1))

    assert collect_sorted_rows(stocked.read(FACTS)) == first_run_facts
    facts = collect_sorted_rows(
        stocked.read(FACTS), "metric_id", "items_handled", "aht_seconds"
    )
    assert len(facts) == 4 and facts[0] == (1, 30, None) and facts[-1][0] > 2**50
    assert list_data_files(stocked, FACTS, day_id(2)) == files_before
    assert read_team_totals(stocked) == [
        (day_id(1), 1, 40),
        (day_id(1), 2, 10),
        (day_id(2), 1, 10),
    ]
    quarantined = collect_sorted_rows(
        stocked.read(REJECTED_ROWS), "row_id", "items_handled", "reason"
    )
    assert quarantined == [(3, "x", "bad_value")]
    assert read_log_entries(stocked) == [(day(1), "Success", 2)] * 2


def test_day_without_rows_is_skipped(stocked, tmp_path):
    files_before = list_data_files(stocked, FACTS) | list_data_files(stocked, TEAM_DAYS)
    load_day(stocked, write_landing_csvs(tmp_path, [make_landing_row(1, on=2)]), day(1))
    assert (
        list_data_files(stocked, FACTS) | list_data_files(stocked, TEAM_DAYS)
        == files_before
    )
    assert read_log_entries(stocked) == [(day(1), "Skipped", 0)]


def test_failed_load_is_logged_and_skips_rollup_merge(stocked, tmp_path):
    files_before = list_data_files(stocked, TEAM_DAYS)
    with outage_at(FACTS.name):
        load_day(
            stocked,
            write_landing_csvs(tmp_path, [make_landing_row(1, items=99)]),
            day(1),
        )
    assert list_data_files(stocked, TEAM_DAYS) == files_before
    entries = collect_sorted_rows(
        stocked.read(RUN_LOG), "job_name", "status", "rows_loaded", "error_message"
    )
    assert entries == [("daily_load", "Failed", 0, OUTAGE_MESSAGE)]


def test_header_missing_id_column_fails_load_without_changing_facts(stocked, tmp_path):
    root = write_landing_csvs(tmp_path, [make_landing_row(1, items=99)])
    files_before = list_data_files(stocked, FACTS)
    write_file(tmp_path / "chat/2024-01-01.csv", "1,1,1,20240101,50,0.8,4")
    with pytest.raises(HeaderError, match="chat/2024-01-01.csv"):
        load_day(stocked, root, day(1))
    assert list_data_files(stocked, FACTS) == files_before and read_log_entries(
        stocked
    ) == [(day(1), "Failed", 0)]


def test_valid_records_are_staged_when_another_file_fails(warehouse, tmp_path):
    root = write_landing_csvs(
        tmp_path,
        [make_landing_row(1), make_landing_row(2), make_landing_row(3, items="x")],
    )
    write_file(tmp_path / "chat/2024-01-02.csv", "agent_id")
    stage_valid_records(warehouse, read_landing_files(warehouse.spark, root))
    assert collect_sorted_rows(warehouse.read(STAGED_FACTS), "row_id") == [(1,), (2,)]
    assert collect_sorted_rows(warehouse.read(REJECTED_ROWS), "reason") == [
        ("bad_header",),
        ("bad_value",),
    ]
    assert read_log_entries(warehouse) == [(day(2), "Failed", 0)]


def test_rollup_failure_is_logged_and_raised(stocked):
    with outage_at(TEAM_DAYS.name):
        run_team_rollup(stocked, day(1))
    entries = collect_sorted_rows(
        stocked.read(RUN_LOG), "job_name", "status", "rows_loaded", "error_message"
    )
    assert entries == [("team_rollup", "Failed", 0, OUTAGE_MESSAGE)]


def test_run_log_preserves_overflowing_count_and_truncates_long_message(warehouse):
    with logged_run(warehouse, "huge", [day(1)]) as run:
        run.rows_loaded[day(1)] = 2**40
    with pytest.raises(OSError), logged_run(warehouse, "wordy", [day(1)]):
        raise OSError("x" * 5_000)
    entries = collect_sorted_rows(
        warehouse.read(RUN_LOG), "rows_loaded", "error_message"
    )
    assert entries == [(None, f"{2**40} rows were loaded."), (0, "x" * 1_000)]


def test_repair_updates_inserts_and_deletes_team_days(stocked):
    rows = [
        make_landing_row(1, agent=2, items=5, csat_score="2"),
        make_landing_row(2, on=3),
    ]
    upsert_landed_rows(stocked, make_df(stocked.spark, LANDING_ROWS, rows), "late")
    assert collect_sorted_rows(repair_team_days(stocked)) == [
        (1, day_id(1), "stale", "total_items_handled,avg_csat", 10, 15),
        (1, day_id(3), "missing", None, None, 10),
        (2, day_id(1), "orphan", None, 10, None),
    ]
    assert_same_rows(stocked.read(TEAM_DAYS), roll_up_team_days(stocked.read(FACTS)))
    assert repair_team_days(stocked).isEmpty()
    assert [entry[1:] for entry in read_log_entries(stocked)] == [
        ("Success", 3),
        ("Success", 0),
    ]


def test_quarantine_replay_loads_newly_valid_rows_and_recovers_from_failure(stocked):
    def load_rows(*rows):
        upsert_landed_rows(stocked, make_df(stocked.spark, LANDING_ROWS, rows), "load")

    load_rows(
        make_landing_row(1, 6),
        make_landing_row(2, 6, items=7),
        make_landing_row(3, 6, items="x"),
        make_landing_row(4, 6, on=2),
    )
    new_agent = {
        "agent_id": 6,
        "team_id": 1,
        "agent_name": "Agent 6",
        "hire_date": day(1),
    }
    write_tables(stocked.root, {AGENTS: [new_agent]})
    load_rows(make_landing_row(5, 6, on=2, items=1), make_landing_row(6, 7))
    with outage_at(REJECTED_ROWS.name):
        replay_quarantine(stocked)

    held = [(3, "held", "bad_value", None), (6, "held", "unknown_id", None)]
    released = [
        (2, "loaded", None, 17),
        *((n, "superseded", None, None) for n in (1, 4)),
    ]
    for expected in (sorted(held + released), held):
        outcomes_df = replay_quarantine(stocked)
        assert (
            collect_sorted_rows(
                outcomes_df, "row_id", "outcome", "reason", "team_items"
            )
            == expected
        )
        assert collect_sorted_rows(
            stocked.read(FACTS).filter("agent_id = 6"), "items_handled"
        ) == [(1,), (7,)]
    quarantined = collect_sorted_rows(
        stocked.read(REJECTED_ROWS), "items_handled", "reason"
    )
    assert quarantined == [("10", "unknown_id"), ("x", "bad_value")]


def test_rollup_merge_keeps_orphaned_team_day(stocked):
    reassigned_df = make_df(
        stocked.spark, LANDING_ROWS, [make_landing_row(1, agent=2, items=5)]
    )
    upsert_landed_rows(stocked, reassigned_df, "move")
    files_before = list_data_files(stocked, TEAM_DAYS, day_id(2))
    run_team_rollup(stocked, [day(1), day(9)])
    assert read_team_totals(stocked)[:2] == [(day_id(1), 1, 15), (day_id(1), 2, 10)]
    assert list_data_files(stocked, TEAM_DAYS, day_id(2)) == files_before
    assert read_log_entries(stocked) == [(day(1), "Success", 1), (day(9), "Success", 0)]


def test_catch_up_resumes_after_failure(stocked, tmp_path):
    root = write_landing_csvs(
        tmp_path,
        [
            make_landing_row(1, items=20),
            make_landing_row(2, on=3),
            make_landing_row(3, on=3, agent=404),
        ],
    )
    read_days = partial(read_landing_files, stocked.spark, root)
    load_day(stocked, root, day(1))
    with outage_at(TEAM_DAYS.name):
        catch_up(stocked, read_days)

    report = collect_sorted_rows(catch_up(stocked, read_days))
    assert len(report) == 30
    assert report[:2] == [
        (day(2), "Skipped", 0, 0, 0, 0),
        (day(3), "Success", 2, 1, 1, 10),
    ]
    assert stocked.read(FACTS).count() == 4 and stocked.read(REJECTED_ROWS).count() == 1
    assert (
        collect_sorted_rows(catch_up(stocked, read_days), "status")
        == [("Skipped",)] * 29
    )


def test_invalid_row_is_quarantined_once_when_pending_dates_change(stocked, tmp_path):
    root = write_landing_csvs(
        tmp_path,
        [
            make_landing_row(1, on=2, items="x"),
            make_landing_row(2, on=3, agent=404),
            make_landing_row(3),
        ],
    )
    read_days = partial(read_landing_files, stocked.spark, root)
    with outage_at(TEAM_DAYS.name):
        catch_up(stocked, read_days)
    load_day(stocked, root, day(2))
    catch_up(stocked, read_days)
    assert collect_sorted_rows(stocked.read(REJECTED_ROWS), "row_id") == [(1,), (2,)]


def test_catch_up_and_nightly_pipeline_do_not_overwrite_newer_event(stocked, tmp_path):
    write_tables(
        stocked.root,
        {EVENTS: [make_event(1, items=77, minute=5), make_event(2, 2, minute=-5)]},
    )
    ingest_events(stocked, stocked.read_stream(EVENTS)).awaitTermination()
    landing_df = make_df(
        stocked.spark,
        LANDING_ROWS,
        [make_landing_row(1, items=1), make_landing_row(2, 2, items=2)],
    )
    catch_up(stocked, lambda days: landing_df, VERSION_TIME_ORDER)
    assert read_team_totals(stocked)[0] == (day_id(1), 1, 79)
    with outage_at(TEAM_DAYS.name):
        run_nightly_pipeline(stocked, landing_df, day(1), VERSION_TIME_ORDER)
    assert collect_sorted_rows(stocked.read(FACTS), "items_handled") == [
        (2,),
        (10,),
        (77,),
    ]


def test_backfill_replaces_existing_data_and_matches_daily_loads(stocked, tmp_path):
    rows = [
        make_landing_row(10 * day_number + agent, agent, day_number, items=day_number)
        for day_number in (2, 4)
        for agent in (3, 4)
    ]
    root = write_landing_csvs(tmp_path / "landing", [*rows, make_landing_row(99, on=5)])
    backfill(stocked, root, day(2), days=3)

    daily_warehouse = stocked.sandbox(borrow=FACTS.parents)
    for day_number in (2, 3, 4):
        load_day(daily_warehouse, root, day(day_number))
    assert_same_rows(stocked.read(TEAM_DAYS), daily_warehouse.read(TEAM_DAYS))
    assert_same_rows(
        stocked.read(FACTS).drop("metric_id"),
        daily_warehouse.read(FACTS).drop("metric_id"),
    )
    assert read_log_entries(stocked) == [
        (day(2), "Success", 1),
        (day(3), "Success", 0),
        (day(4), "Success", 1),
    ]


def test_backfill_from_missing_directory_preserves_existing_facts(stocked, tmp_path):
    with pytest.raises(FileNotFoundError):
        backfill(stocked, str(tmp_path / "lnading"), day(1), days=1)
    assert stocked.read(FACTS).count() == 3
    assert read_log_entries(stocked) == [(day(1), "Failed", 0)]


@pytest.fixture
def bulk_loads(monkeypatch):
    """Treat batches of more than two rows as bulk loads and split each date across multiple tasks."""
    monkeypatch.setattr("shiftgauge.jobs.facts.FEW_ROWS", 2)
    monkeypatch.setattr("shiftgauge.jobs.facts._ROWS_PER_TASK", 4)


@pytest.mark.usefixtures("bulk_loads")
@pytest.mark.parametrize(
    ("precedence", "contested"), [((), 22), (VERSION_TIME_ORDER, 90)]
)
def test_bulk_load_rewrites_heavily_updated_partitions_and_revises_others(
    warehouse, precedence, contested
):
    def load_rows(*rows):
        batch_df = make_df(warehouse.spark, LANDING_ROWS, rows)
        return upsert_landed_rows(warehouse, batch_df, "load", precedence)

    facts = [
        make_fact(agent, metric_id=n)
        for n, agent in enumerate([1, 2, 5, 5, None], start=1)
    ]
    facts += [make_fact(agent, on=2, metric_id=100 + agent) for agent in range(2, 42)]
    warehouse.replace(FACTS, make_df(warehouse.spark, FACTS, facts))
    load_rows(make_landing_row(1, 1, items=11), make_landing_row(90, 2, items=90))
    files_before = list_data_files(warehouse, FACTS, day_id(2))
    rows = [
        make_landing_row(20 + agent, agent, items=20 + agent) for agent in (1, 2, 3, 4)
    ]
    upsert_result = load_rows(*rows, make_landing_row(5, 3), make_landing_row(6, on=2))

    stored_rows = collect_sorted_rows(
        warehouse.read(FACTS), "items_handled", "agent_id", "metric_id"
    )
    changes_by_agent = {
        agent: (items, metric_id)
        for items, agent, metric_id in stored_rows
        if items != 10
    }
    assert (changes_by_agent[1], changes_by_agent[2]) == ((21, 1), (contested, 2))
    assert all(
        changes_by_agent[n][0] == 20 + n
        and changes_by_agent[n][1] in upsert_result.new_ids
        for n in (3, 4)
    )
    assert (
        len(stored_rows) == len({row[2] for row in stored_rows}) == 48
        and upsert_result.row_count == 5
    )
    assert warehouse.spark.read.parquet(warehouse.path(FACTS)).count() == 47
    assert files_before < list_data_files(warehouse, FACTS, day_id(2))


@pytest.mark.usefixtures("bulk_loads")
def test_event_backlog_writes_new_partitions_without_revisions(warehouse):
    events = [make_event(n, agent=n % 3 + 1, items=n, minute=n) for n in range(6)]
    write_tables(warehouse.root, {EVENTS: events})
    ingest_events(warehouse, warehouse.read_stream(EVENTS)).awaitTermination()
    base_df = warehouse.spark.read.parquet(warehouse.path(FACTS))
    assert collect_sorted_rows(base_df, "agent_id", "items_handled") == [
        (1, 3),
        (2, 4),
        (3, 5),
    ]
    assert read_team_totals(warehouse) == [(day_id(1), 1, 12)]


def test_ids_stay_unique_when_high_water_mark_is_lost(stocked):
    upsert_landed_rows(
        stocked, make_df(stocked.spark, LANDING_ROWS, [make_landing_row(1, 3)]), "first"
    )
    max_id = stocked.read(FACTS).agg(F.max("metric_id")).first()[0]
    stocked.replace(LAST_METRIC_ID, stocked.empty(LAST_METRIC_ID))
    upsert_result = upsert_landed_rows(
        stocked, make_df(stocked.spark, LANDING_ROWS, [make_landing_row(2, 4)]), "next"
    )
    assert upsert_result.new_ids.start > max_id


def test_new_ids_are_allocated_when_existing_id_is_near_64_bit_limit(warehouse):
    facts = [make_fact(1, metric_id=2**63 - 1_000), make_fact(2, metric_id=5)]
    warehouse.replace(FACTS, make_df(warehouse.spark, FACTS, facts))
    for agent in (1, 3, 4):
        landing_df = make_df(
            warehouse.spark, LANDING_ROWS, [make_landing_row(agent, agent)]
        )
        assert bool(upsert_landed_rows(warehouse, landing_df, "load").new_ids) == (
            agent != 1
        )
    ids = [
        metric_id
        for _, metric_id in collect_sorted_rows(
            warehouse.read(FACTS), "agent_id", "metric_id"
        )
    ]
    assert ids[:2] == [2**63 - 1_000, 5] and len(set(ids)) == 4


def test_insert_only_load_reports_outcome_per_row(stocked):
    rows = [
        make_landing_row(1, items=99),
        make_landing_row(2, 3, items="x"),
        make_landing_row(3, 3, items=7),
        make_landing_row(4, 3),
    ]
    batch_df = make_df(
        stocked.spark,
        LANDING_ROWS,
        [*rows, make_landing_row(5, 4, file_path="stray.csv")],
    )
    first_outcomes, second_outcomes = (
        collect_sorted_rows(insert_new_facts(stocked, batch_df), "row_id", "outcome")
        for _ in "12"
    )
    assert first_outcomes == [
        (1, "exists"),
        (2, "invalid"),
        (3, "inserted"),
        (4, "repeat"),
    ]
    assert second_outcomes == [
        (1, "exists"),
        (2, "invalid"),
        (3, "exists"),
        (4, "exists"),
    ]
    assert collect_sorted_rows(stocked.read(FACTS), "items_handled") == [
        (7,),
        (10,),
        (10,),
        (10,),
    ]


def test_insert_only_load_keeps_first_line_without_row_ids(warehouse, tmp_path):
    lines = [f"1,1,1,20240101,{items},0.8,4" for items in (50, 40, 60)]
    write_file(tmp_path / "call/2024-01-01.csv", ",".join(FILE_COLUMNS), *lines)
    insert_new_facts(warehouse, read_landing_files(warehouse.spark, str(tmp_path)))
    assert collect_sorted_rows(warehouse.read(FACTS), "items_handled") == [(50,)]


def test_file_validation_rejects_entire_files_with_invalid_or_duplicate_rows(warehouse):
    valid_file_rows = [make_landing_row(1), make_landing_row(2, agent=2)]
    duplicate_file_rows = [make_landing_row(3, on=2), make_landing_row(4, on=2)]
    invalid_file_rows = [
        make_landing_row(5, on=3),
        make_landing_row(6, agent=2, on=3, items=""),
    ]
    stage_valid_files(
        warehouse,
        make_df(
            warehouse.spark,
            LANDING_ROWS,
            valid_file_rows + duplicate_file_rows + invalid_file_rows,
        ),
    )
    assert collect_sorted_rows(
        warehouse.read(STAGED_FACTS), "row_id", "items_handled"
    ) == [(1, 10), (2, 10)]
    assert collect_sorted_rows(
        warehouse.read(RUN_LOG), "run_date", "status", "error_message"
    ) == [
        (
            day(2),
            "Failed",
            "call/2024-01-02.csv refused: 0 invalid rows, 1 repeated agent-days",
        ),
        (
            day(3),
            "Failed",
            "call/2024-01-03.csv refused: 1 invalid rows, 0 repeated agent-days",
        ),
    ]


def test_upserted_facts_match_sql_except_for_new_ids(spark, data_dir):
    result_df = loads.upsert_facts(spark, data_dir)
    assert result_df.agg(F.count_distinct("metric_id")).first()[0] == result_df.count()
    existing_id = F.when(F.col("upsert_action") != "inserted", F.col("metric_id"))
    expected = run_sql(get_partial_sql("upsert_actions"), data_dir)
    assert_same_rows(result_df.withColumn("metric_id", existing_id), expected)


def test_insert_outcomes_match_sql_and_new_ids_are_unused(spark, data_dir):
    result_df = loads.append_new_facts(spark, data_dir)
    expected = run_sql(get_partial_sql("insert_outcomes"), data_dir)
    assert_same_rows(result_df.drop("metric_id"), expected)
    new_ids = {
        row.metric_id for row in result_df.filter("metric_id IS NOT NULL").collect()
    }
    existing_ids = run_sql("SELECT metric_id FROM fact_daily_metrics", data_dir)[
        0
    ].to_pylist()
    assert len(new_ids) == result_df.filter("outcome = 'inserted'").count() > 0
    assert new_ids.isdisjoint(existing_ids)
