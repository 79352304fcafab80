from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from shiftgauge.jobs.deployment import (
    audit_warehouse,
    create_warehouse,
    register_tables,
)
from shiftgauge.operators.execution import distinct_values
from shiftgauge.plans.integrity import IntegrityError
from shiftgauge.session import CHECKPOINT_SETTING, get_checkpoint_dir
from shiftgauge.sources.files import write_once
from shiftgauge.sources.warehouse import IS_WITHDRAWN, Warehouse
from shiftgauge.tables import AGENTS, FACTS, STAR_SCHEMA, TEAMS
from tests.support.builders import day, make_fact, make_df, write_tables
from tests.support.comparison import collect_sorted_rows


@pytest.fixture
def target(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "target"))


def test_create_warehouse_creates_typed_tables_and_is_idempotent(warehouse, target):
    write_tables(warehouse.root, {FACTS: [make_fact()]})
    assert len(create_warehouse(target, warehouse)) == 11
    for table in STAR_SCHEMA:
        assert set(target.spark.read.parquet(target.path(table)).columns) == set(
            table.columns
        )

    files_before = set(Path(target.root).rglob("*"))
    write_tables(warehouse.root, {FACTS: [make_fact(2)]})
    assert create_warehouse(target, warehouse) == []
    assert set(Path(target.root).rglob("*")) == files_before


def test_constraint_violations_are_reported_and_rejected_before_any_write(
    warehouse, target
):
    facts = [
        make_fact(1),
        make_fact(1),
        make_fact(2, csat_score=None),
        make_fact(3, team_id=404),
    ]
    long_name_agent = {
        "agent_id": 6,
        "team_id": 1,
        "agent_name": "x" * 101,
        "hire_date": day(1),
    }
    write_tables(warehouse.root, {FACTS: facts, AGENTS: [long_name_agent]})
    assert collect_sorted_rows(
        audit_warehouse(warehouse).filter("broken_rows > 0")
    ) == [
        (AGENTS.name, "length(agent_name)", 1),
        (FACTS.name, "known(team_id)", 1),
        (FACTS.name, "required(csat_score)", 1),
        (FACTS.name, "unique(agent_id, date_id)", 2),
    ]
    with pytest.raises(IntegrityError, match="2 rows break unique"):
        create_warehouse(target, warehouse)
    assert not Path(target.root).exists()


def test_registered_tables_can_be_queried_in_sql(target):
    create_warehouse(target)
    register_tables(target, "centre")
    target.append(FACTS, make_df(target.spark, FACTS, [make_fact(items=7)]))
    register_tables(target, "centre")
    assert collect_sorted_rows(
        target.spark.table("centre.fact_daily_metrics"), "items_handled"
    ) == [(7,)]
    assert len(target.spark.catalog.listTables("centre")) == 11


def test_sandbox_cannot_modify_source_tables(warehouse):
    sandbox = warehouse.sandbox(borrow=[TEAMS], copy=[AGENTS])
    with pytest.raises(PermissionError):
        sandbox.replace(TEAMS, sandbox.empty(TEAMS))
    sandbox.replace(AGENTS, sandbox.empty(AGENTS))
    assert (sandbox.read(TEAMS).count(), warehouse.read(AGENTS).count()) == (2, 5)


def test_read_partitions_raises_on_unpartitioned_table(warehouse):
    write_tables(warehouse.root, {FACTS: [make_fact()]})
    with pytest.raises(ValueError, match="not partitioned"):
        warehouse.read_partitions(FACTS, [20240101])


def test_exists_ignores_temp_directory_from_interrupted_write(warehouse):
    Path(warehouse.path(FACTS), "_temporary").mkdir(parents=True)
    assert not warehouse.exists(FACTS)


def test_recovers_staged_partition_after_interrupted_overwrite(warehouse):
    existing_df = make_df(warehouse.spark, FACTS, [make_fact(on=2, items=1)])
    warehouse.replace(FACTS, existing_df)
    # The day 1 partition is already deleted, and the new files for days 1 and 2 are still staged.
    staged_df = make_df(
        warehouse.spark, FACTS, [make_fact(on=1, items=2), make_fact(on=2, items=2)]
    )
    staged_df.write.partitionBy("date_id").parquet(
        f"{warehouse.path(FACTS)}/.spark-staging-1"
    )
    assert collect_sorted_rows(warehouse.read(FACTS), "items_handled") == [(1,), (2,)]
    recovered_df = warehouse.read_partitions(FACTS, [20240101, 20240102])
    assert collect_sorted_rows(recovered_df, "date_id", "items_handled") == [
        (20240101, 2),
        (20240102, 1),
    ]


def test_reads_are_consistent_before_during_and_after_compaction(
    warehouse, monkeypatch
):
    def make_facts_df(*rows):
        return make_df(warehouse.spark, FACTS, rows)

    def collect_facts(df):
        return collect_sorted_rows(df, "date_id", "agent_id", "items_handled")

    warehouse.replace(
        FACTS,
        make_facts_df(make_fact(1), make_fact(2), make_fact(on=2), make_fact(on=3)),
    )
    unchanged_files = set(Path(warehouse.path(FACTS)).glob("date_id=20240103/*"))
    warehouse.revise(FACTS, make_facts_df(make_fact(1, items=99), make_fact(on=4)))
    warehouse.revise(FACTS, make_facts_df(make_fact(1, items=5)))
    warehouse.mirror(FACTS, [20240102], make_facts_df())
    expected = [
        (20240101, 1, 5),
        (20240101, 2, 10),
        (20240103, 1, 10),
        (20240104, 1, 10),
    ]
    assert collect_facts(warehouse.read(FACTS)) == expected

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "_clear_changes", Mock(side_effect=OSError))
        warehouse.compact(FACTS)
    assert collect_facts(warehouse.read(FACTS)) == expected
    warehouse.compact(FACTS)
    assert (
        collect_facts(warehouse.spark.read.parquet(warehouse.path(FACTS))) == expected
    )
    assert not any("_changes" in file for file in warehouse.read(FACTS).inputFiles())
    assert all(file.exists() for file in unchanged_files)


def test_compaction_without_deletes_merges_rows_once(warehouse, monkeypatch):
    warehouse.revise(FACTS, make_df(warehouse.spark, FACTS, [make_fact(items=5)]))
    read_partitions_spy = Mock(wraps=warehouse.read_partitions)
    monkeypatch.setattr(Warehouse, "read_partitions", read_partitions_spy)
    distinct_values_spy = Mock(wraps=distinct_values)
    monkeypatch.setattr(
        "shiftgauge.sources.warehouse.distinct_values", distinct_values_spy
    )
    warehouse.compact(FACTS)
    assert read_partitions_spy.call_count == 1
    assert all(
        IS_WITHDRAWN in call.args[0].columns
        for call in distinct_values_spy.call_args_list
    )
    assert collect_sorted_rows(
        warehouse.spark.read.parquet(warehouse.path(FACTS)), "items_handled"
    ) == [(5,)]


def test_write_once_ignores_an_interrupted_attempt(spark, tmp_path):
    def failing_write(path):
        Path(path).write_text("half")
        raise OSError

    with pytest.raises(OSError):
        write_once(spark, str(tmp_path), failing_write)
    committed_path = write_once(
        spark, str(tmp_path), lambda path: Path(path).write_text("whole")
    )
    assert write_once(spark, str(tmp_path), failing_write).endswith(committed_path)


def stub_session(master, **conf):
    context = Mock(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_cluster_requires_explicit_checkpoint_dir():
    assert (
        get_checkpoint_dir(stub_session("yarn", **{CHECKPOINT_SETTING: "/shared"}))
        == "/shared"
    )
    assert Path(get_checkpoint_dir(stub_session("local[2]"))).is_dir()
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(stub_session("yarn"))
