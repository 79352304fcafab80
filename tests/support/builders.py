"""Row builders for small, hand-written test cases. All names and values are synthetic."""

import csv
import json
from collections.abc import Mapping, Sequence
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DecimalType

from shiftgauge.functions.dates import date_to_id
from shiftgauge.tables import (
    AGENTS,
    CHANNELS,
    DATES,
    LANDING_ROWS,
    SERVICE_LINES,
    TEAMS,
    Table,
)

NOON = datetime(2024, 3, 1, 12)

_ids = count(1)


def day(day_of_year: int) -> date:
    """Return the date for a 1-based day of the year in 2024."""
    return date(2024, 1, 1) + timedelta(day_of_year - 1)


def day_id(day_of_year: int) -> int:
    return date_to_id(day(day_of_year))


def make_calendar_row(full_date: date) -> dict:
    return {
        "date_id": date_to_id(full_date),
        "full_date": full_date,
        "day_of_week": full_date.isoweekday(),
        "week_num": full_date.isocalendar().week,
        "month_num": full_date.month,
        "quarter": (full_date.month + 2) // 3,
    }


def make_small_dimensions() -> dict[Table, list[dict]]:
    """Build dimension rows for agents 1-5, teams 1-2, the Call and Chat channels, and January 2024."""
    return {
        SERVICE_LINES: [{"service_line_id": 1, "service_line_name": "Buyers"}],
        CHANNELS: [
            {"channel_id": channel_id, "channel_name": name, "direction": "Inbound"}
            for channel_id, name in ((1, "Call"), (2, "Chat"))
        ],
        TEAMS: [
            {
                "team_id": n,
                "service_line_id": 1,
                "channel_id": 1,
                "team_name": f"Team {n}",
            }
            for n in (1, 2)
        ],
        AGENTS: [
            {
                "agent_id": n,
                "team_id": 1,
                "agent_name": f"Agent {n}",
                "hire_date": day(1),
            }
            for n in range(1, 6)
        ],
        DATES: [make_calendar_row(day(n)) for n in range(1, 32)],
    }


def _keys(agent: int, on: int) -> dict:
    return {"agent_id": agent, "team_id": 1, "channel_id": 1, "date_id": day_id(on)}


def make_fact(agent: int = 1, on: int = 1, items: int = 10, **overrides) -> dict:
    kpis = {"items_handled": items, "resolution_rate": 0.8, "csat_score": 4}
    return {"metric_id": next(_ids), **_keys(agent, on), **kpis, **overrides}


def make_landing_row(
    row_id: int, agent: int = 1, on: int = 1, items: object = 10, **overrides
) -> dict:
    cells = {"items_handled": str(items), "resolution_rate": "0.8", "csat_score": "4"}
    metadata = {"row_id": row_id, "file_path": f"call/{day(on)}.csv", "landed_at": NOON}
    return {**metadata, **_keys(agent, on), **cells, **overrides}


def make_event(
    event_id: int,
    agent: int = 1,
    on: int = 1,
    items: object = 10,
    minute: int = 0,
    kpis: Mapping | None = None,
    **overrides,
) -> dict:
    payload_fields = {
        "items_handled": items,
        "resolution_rate": 0.8,
        "csat_score": 4,
        **(kpis or {}),
    }
    event_ts = NOON + timedelta(minutes=minute)
    metadata = {"event_id": event_id, "event_ts": event_ts, "received_at": event_ts}
    return {
        **metadata,
        **_keys(agent, on),
        "payload": json.dumps(payload_fields),
        **overrides,
    }


def make_arrow_table(table: Table, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of `table`. Decimals may be given as plain numbers."""

    def coerce_value(name: str, value):
        is_decimal = isinstance(table.columns[name], DecimalType) and value is not None
        return Decimal(str(value)) if is_decimal else value

    records = [
        {name: coerce_value(name, value) for name, value in row.items()} for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(table.schema()))


def make_df(spark: SparkSession, table: Table, rows: Sequence[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, rows), table.schema())


def write_tables(root: str | Path, tables: Mapping[Table, Sequence[Mapping]]) -> str:
    """Append one Parquet file to each table under `root` and return the root path."""
    for table, rows in tables.items():
        table_dir = Path(root) / f"{table.name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(table, rows), table_dir / f"part-{next(_ids):08}.parquet"
        )
    return str(root)


def write_file(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines))


def write_landing_csvs(root: Path, rows: Sequence[Mapping]) -> str:
    """Write landing rows to one CSV file per `file_path` and return the root path."""
    header = [
        name for name in LANDING_ROWS.columns if name not in ("file_path", "landed_at")
    ]
    for path in {row["file_path"] for row in rows}:
        records = [
            [row.get(name) for name in header]
            for row in rows
            if row["file_path"] == path
        ]
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        with open(root / path, "w", newline="") as file:
            csv.writer(file).writerows([header, *records])
    return str(root)
