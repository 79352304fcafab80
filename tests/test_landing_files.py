import csv
import io
from datetime import UTC, datetime
from random import Random

import pytest
from pyspark.sql import functions as F
from shiftgauge.plans.conform import conform_landing, get_latest_rows
from shiftgauge.sources import csv_records
from shiftgauge.sources.landing import (
    FILE_COLUMNS,
    read_landing_files,
    write_landing_files,
)
from shiftgauge.tables import FACT_IDS, FACTS, LANDING_ROWS
from tests.support.builders import day, make_df, write_file
from tests.support.comparison import assert_same_rows, collect_sorted_rows
from tests.support.session import settings

ID_HEADER = ",".join(FACT_IDS)
HEADER = ",".join(FILE_COLUMNS[:7]) + ",note"


def test_columns_are_resolved_from_each_file_header(spark, tmp_path):
    write_file(tmp_path / "call/2024-01-01.csv", f"{ID_HEADER},csat_score", "1,,,,4.5")
    nonstandard_header = '\ufeffcsat_score,a.b,"agent_id",date_id,team_id,channel_id\r'
    write_file(tmp_path / "chat/2024-01-01.csv", nonstandard_header, "3.5,x,2\r")
    landing_df = read_landing_files(spark, str(tmp_path), [day(1)])
    assert collect_sorted_rows(
        landing_df, "file_path", "agent_id", "csat_score", "aht_seconds"
    ) == [
        ("call/2024-01-01.csv", 1, "4.5", None),
        ("chat/2024-01-01.csv", 2, "3.5", None),
    ]


def test_missing_empty_and_unrelated_files_are_skipped(spark, tmp_path):
    for path in ("call/2024-01-01.csv", "call/2024-01-03.csv", "social/2024-01-01.csv"):
        write_file(tmp_path / path, ID_HEADER, "1")
    write_file(tmp_path / "chat/2024-01-01.csv")
    write_file(tmp_path / "email/2024-01-01.csv", ID_HEADER)
    landing_df = read_landing_files(spark, str(tmp_path), [day(1), day(2)])
    assert collect_sorted_rows(landing_df, "file_path") == [("call/2024-01-01.csv",)]
    assert read_landing_files(
        spark, str(tmp_path), [day(1)], folders=["chat"]
    ).isEmpty()
    empty_df = read_landing_files(spark, str(tmp_path), []).select(
        *LANDING_ROWS.columns
    )
    assert_same_rows(empty_df, make_df(spark, LANDING_ROWS, []))


def test_deduplication_keeps_last_line_without_row_ids(warehouse, tmp_path):
    path = tmp_path / "call/2024-01-01.csv"
    write_file(
        path,
        ",".join(FILE_COLUMNS),
        "1,1,1,20240101,50,0.8,4",
        "1,1,1,20240101,40,0.8,4",
    )
    landing_df = read_landing_files(warehouse.spark, str(tmp_path), [day(1)])
    (latest_row,) = get_latest_rows(
        conform_landing(landing_df, warehouse.parents(FACTS))
    ).collect()
    modified_at = datetime.fromtimestamp(path.stat().st_mtime, UTC).replace(tzinfo=None)
    assert latest_row.items_handled == 40
    assert abs((latest_row.version_ts - modified_at).total_seconds()) < 1


def test_rejects_malformed_lines_but_allows_missing_trailing_fields(
    warehouse, tmp_path
):
    # These malformed lines are synthetic test data.
    endings = {1: "4,5,,,,,,,", 2: "4", 3: '"4\n5",,,,,,,', 4: "4,,,,,,,"}
    lines = [
        f"{agent},1,1,20240101,50,0.8,{ending}" for agent, ending in endings.items()
    ]
    write_file(tmp_path / "call/2024-01-01.csv", ",".join(FILE_COLUMNS), *lines)
    landing_df = read_landing_files(warehouse.spark, str(tmp_path))
    valid_df = conform_landing(landing_df, warehouse.parents(FACTS)).filter(
        "reason IS NULL"
    )
    assert collect_sorted_rows(valid_df, "agent_id") == [(2,), (4,)]


@pytest.mark.parametrize("split_bytes", ["17", "128m"])
def test_reads_all_records_regardless_of_split_size(warehouse, tmp_path, split_bytes):
    # This malformed file is synthetic test data.
    truncated_line = '2,1,1,20240101,20,0.8,"4'
    write_file(
        tmp_path / "call/2024-01-01.csv",
        *(
            "",
            HEADER,
            "1.0,1.0,1,20240101.00,10,0.8,4,",
            truncated_line,
            "3,1,1,20240101,30,0.8,4,",
            "",
        ),
        *(
            '4,1,1,20240101,40,0.8,4,"it said:',
            "2,1,1,20240101,999,0.8,4,",
            "",
            'and ""no more"""',
        ),
        *('5,1,1,20240101,50,0.8,4,a 12" screen', "1.5,1,1,20240101,60,0.8,4,"),
    )
    with settings(warehouse.spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        landing_df = read_landing_files(warehouse.spark, str(tmp_path))
    conformed_df = conform_landing(landing_df, warehouse.parents(FACTS))
    assert collect_sorted_rows(
        conformed_df, "line_no", "agent_id", "items_handled", "reason", "sent_text"
    ) == [
        (3, 1, 10, None, None),
        (4, 2, 20, "malformed", truncated_line),
        (5, 3, 30, None, None),
        (7, 4, 40, None, None),
        (11, 5, 50, None, None),
        (12, None, 60, "missing_id", "1.5,1,1,20240101,60,0.8,4,"),
    ]


def test_truncated_records_do_not_corrupt_adjacent_records_across_splits_and_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "MAX_RECORD_LINES", 15)
    monkeypatch.setattr(csv_records, "BLOCK_LINES", 70)
    rng = Random(1)
    buffer = io.StringIO()
    expected = []
    writer = csv.writer(buffer, lineterminator="\n")
    for agent_id in range(2_000):
        fields = ["".join(rng.choices('a,"\n', k=rng.randint(1, 6))) for _ in range(2)]
        # After an unclosed quote, a quoted field starting with a delimiter would validly close it.
        if expected and expected[-1][-1]:
            fields[0] = f'a"{fields[0]}'
        if rng.random() < 0.1:
            buffer.write(f'{agent_id},"4\n')
            expected.append((agent_id, None, None, "malformed"))
        else:
            writer.writerow([agent_id, 1, 1, 1, *fields])
            expected.append((agent_id, *fields, None))
    write_file(
        tmp_path / "call/2024-01-01.csv",
        f"{ID_HEADER},csat_score,reopen_rate",
        buffer.getvalue(),
    )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "3k"}):
        landing_df = read_landing_files(spark, str(tmp_path))
    assert (
        collect_sorted_rows(
            landing_df, "agent_id", "csat_score", "reopen_rate", "defect"
        )
        == expected
    )


def test_large_file_is_read_by_multiple_tasks(spark, tmp_path):
    write_file(tmp_path / "call/2024-01-01.csv", ID_HEADER, *map(str, range(5_000)))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "4k"}):
        landing_df = read_landing_files(spark, str(tmp_path))
        assert landing_df.rdd.getNumPartitions() > 4
        assert collect_sorted_rows(landing_df, "agent_id") == [
            (agent,) for agent in range(5_000)
        ]


def test_only_large_date_partitions_are_written_to_multiple_files(spark, tmp_path):
    file_date = F.when(F.col("id") < 50, day(1)).otherwise(day(2)).alias("file_date")
    source_df = spark.range(2_000).select(
        *(F.col("id").alias(name) for name in FACT_IDS), file_date
    )
    write_landing_files(
        source_df.withColumn("folder", F.lit("call")), str(tmp_path), piece_rows=100
    )
    small_day_files, large_day_files = (
        list(tmp_path.glob(f"*/file_date={day(n)}/*.csv")) for n in (1, 2)
    )
    assert (
        len(small_day_files) == 1
        and len({part_file.name[:10] for part_file in large_day_files}) > 4
    )
    landing_df = read_landing_files(spark, str(tmp_path))
    assert collect_sorted_rows(landing_df, "agent_id") == collect_sorted_rows(
        source_df, "agent_id"
    )
