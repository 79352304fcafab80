"""Generate a small random warehouse of schema-valid edge cases.

All names and values, including the malformed cells and payloads, are synthetic test data.
"""

import json
from datetime import date, datetime, timedelta
from random import Random

from shiftgauge.functions.dates import date_to_id
from shiftgauge.kpis import FOLDERS, KPI_NAMES
from shiftgauge.tables import (
    AGENTS,
    CHANNELS,
    DATES,
    EVENTS,
    FACT_IDS,
    FACTS,
    INTAKE,
    LANDING_ROWS,
    RUN_LOG,
    SERVICE_LINES,
    TARGETS,
    TEAMS,
    Table,
)
from tests.support.builders import make_calendar_row

# The calendar has missing dates (including a Sunday) and two much earlier dates.
_DAYS = [date(2023, 12, 16), date(2023, 12, 17)] + [
    date(2024, 2, 12) + timedelta(n) for n in range(40) if n not in (5, 20)
]
_LAST_LOADED_DATE = date(2024, 3, 15)
_CHANNEL_NAMES = {
    -1: "Call",
    0: "Call",
    3: "Chat",
    2**40: "Email",
    5: "call ",
    6: "Social",
}
_TEAM_CHANNELS = {-7: -1, 0: 0, 2: 3, 2**53 + 1: 2**40, 2**53: 5, 9: 3}
_AGENT_IDS = [-3, 0, *range(2**62, 2**62 + 22)]

_EDGE_CASE_CELLS = [
    *(
        None,
        "",
        "  ",
        "n/A",
        " NULL ",
        "nan",
        "-",
        ".",
        "+",
        "1e",
        "e1",
        "1 2",
        "\t4",
        "4\n",
        "４",
    ),
    *(
        "0,8",
        "4.4d",
        "Infinity",
        "0x1",
        'a "quoted",\nbroken line',
        "\\",
        "9" * 60,
        "1e30",
    ),
    *(
        " 4 ",
        "+.5",
        "4.",
        "-0.004",
        "-4.555",
        "9.995",
        "0.0009e3",
        "45E-1",
        "2147483647.9",
    ),
    *("2147483648", "-2147483648.5", "007", "4\r", "4\0", '"4"', "#4"),
]
_EDGE_CASE_PATHS = [
    "call/2024-02-30.csv",
    "Call/2024-03-15.csv",
    "call/2024-03-15.csv\n",
    "x/call/2024-03-15.csv",
    "chat/2024-3-15.csv",
    "email/2031-01-01.csv",
    "",
]
_EDGE_CASE_PAYLOADS = [
    None,
    "",
    "null",
    "[]",
    "7",
    '"x"',
    "{}",
    "[%s]",
    "%s x",
    "%s}",
    "%s,%s",
    " %s\n",
]


def make_edge_case_tables(seed: int = 7) -> dict[Table, list[dict]]:
    rng = Random(seed)
    staffed_teams = list(_TEAM_CHANNELS)[:-1]
    team_by_agent = {agent_id: rng.choice(staffed_teams) for agent_id in _AGENT_IDS}

    def make_agent_day(agent_id: int, day: date) -> dict:
        team_id = (
            team_by_agent[agent_id] if rng.random() < 0.9 else rng.choice(staffed_teams)
        )
        foreign_keys = dict(
            zip(FACT_IDS, (agent_id, team_id, _TEAM_CHANNELS[team_id], date_to_id(day)))
        )
        return foreign_keys | _make_kpis(rng, constant=team_id == 0)

    def make_source_record() -> dict:
        record = make_agent_day(
            rng.choice(_AGENT_IDS), rng.choice(_DAYS[-12:] + _DAYS[:2])
        )
        if rng.random() < 0.3:
            record[rng.choice(KPI_NAMES)] = rng.choice(_EDGE_CASE_CELLS)
        if rng.random() < 0.1:
            record[rng.choice(FACT_IDS)] = rng.choice([None, 404, 20241399])
        return record

    agent_days = [
        make_agent_day(agent_id, day)
        for agent_id in _AGENT_IDS[:-1]
        for day in _DAYS
        if day <= _LAST_LOADED_DATE and rng.random() < 0.85
    ]
    fact_rows = [
        row for row in agent_days if row["team_id"] != 2 or row["date_id"] < 20240308
    ]
    return {
        **_make_dimensions(rng, team_by_agent),
        FACTS: [{"metric_id": 3 * n - 50, **row} for n, row in enumerate(fact_rows)],
        LANDING_ROWS: [
            _make_landing_row(rng, n - 9, make_source_record()) for n in range(700)
        ],
        EVENTS: [
            event
            for n in range(500)
            for event in [_make_event(rng, n - 9, make_source_record())]
            * rng.choice([1, 1, 3])
        ],
        INTAKE: [_make_intake_row(rng, n) for n in range(200)],
        RUN_LOG: [_make_log_row(rng, n) for n in rng.sample(range(999), 150)],
    }


def _make_dimensions(
    rng: Random, team_by_agent: dict[int, int]
) -> dict[Table, list[dict]]:
    kpi_targets = {
        "csat_score": 3,
        "aht_seconds": 300,
        "items_handled": 20,
        "CSAT_score": 3,
    }
    return {
        SERVICE_LINES: [
            {"service_line_id": n, "service_line_name": "Désk"} for n in (8, -2, 30)
        ],
        CHANNELS: [
            {"channel_id": channel_id, "channel_name": name, "direction": "Inbound"}
            for channel_id, name in _CHANNEL_NAMES.items()
        ],
        TEAMS: [
            {
                "team_id": team_id,
                "service_line_id": 8 if team_id > 0 else -2,
                "channel_id": channel_id,
                "team_name": "Same, name",
            }
            for team_id, channel_id in _TEAM_CHANNELS.items()
        ],
        AGENTS: [
            {
                "agent_id": agent_id,
                "team_id": team_id,
                "agent_name": rng.choice([" 李 ", "", "Ann"]),
                "hire_date": date(2024, 4, 30) - timedelta(rng.randrange(300)),
            }
            for agent_id, team_id in team_by_agent.items()
        ],
        DATES: [make_calendar_row(day) for day in _DAYS],
        TARGETS: [
            {
                "target_id": 10 * channel_id + n,
                "channel_id": channel_id,
                "kpi_name": name,
                "target_value": target,
                "amber_limit": target + rng.choice([-0.5, 0.5]),
                "higher_is_better": rng.random() < 0.5,
            }
            for channel_id in list(_CHANNEL_NAMES)[1:]
            for n, (name, target) in enumerate(kpi_targets.items())
        ],
    }


def _make_kpis(rng: Random, constant: bool) -> dict:
    """Generate KPI values. `reopen_rate` is always null; `first_call_resolution` is constant when set."""
    if constant:
        return {"items_handled": 20, "resolution_rate": 0.7, "csat_score": 3}
    optional_kpis = {
        "aht_seconds": rng.choice([-5, 299, 300, 301, 40_000]),
        "first_call_resolution": 0.1,
        "avg_response_hours": rng.randint(-300, 100) / 100,
        "sla_compliance": rng.choice([0, 0.99, 1, 1.01, 95]),
    }
    return {
        "items_handled": rng.randint(-2, 40),
        "resolution_rate": rng.randint(60, 70) / 100,
        "csat_score": rng.randint(0, 600) / 100,
        "concurrent_chats_avg": 99.99 if rng.random() < 0.02 else None,
        **{name: value for name, value in optional_kpis.items() if rng.random() < 0.3},
    }


def _random_timestamp(rng: Random) -> datetime:
    """Pick a timestamp near a daylight saving transition, from a small set so ties are common."""
    offset = timedelta(
        minutes=30 * rng.randrange(8), microseconds=rng.choice([0, 1, 999999])
    )
    return datetime(2024, 3, 10) + offset


def _make_landing_row(rng: Random, row_id: int, record: dict) -> dict:
    file_date = rng.choice(_DAYS[-12:])
    if rng.random() < 0.9:
        file_date = next(
            (day for day in _DAYS if date_to_id(day) == record["date_id"]), file_date
        )
    path = f"{rng.choice(FOLDERS)}/{file_date}.csv"
    cells = {
        name: str(record[name]) for name in KPI_NAMES if record.get(name) is not None
    }
    return {
        **record,
        **cells,
        "row_id": row_id,
        "file_path": path if rng.random() < 0.95 else rng.choice(_EDGE_CASE_PATHS),
        "landed_at": _random_timestamp(rng),
    }


def _make_event(rng: Random, event_id: int, record: dict) -> dict:
    payload_fields = {name: record[name] for name in KPI_NAMES if name in record}
    payload_fields |= {
        "CSAT_SCORE": "x",
        "client": {"csat_score": 99},
        "note": 'says "aht_seconds": 5',
    }
    if rng.random() < 0.05:
        payload_fields[rng.choice(KPI_NAMES)] = rng.choice([True, [1], {"value": 1}])
    payload = json.dumps(payload_fields)
    if rng.random() < 0.15:
        template = rng.choice(_EDGE_CASE_PAYLOADS)
        payload = template and template.replace("%s", payload)
    return {
        "event_id": event_id,
        "event_ts": _random_timestamp(rng) if rng.random() < 0.95 else None,
        "received_at": _random_timestamp(rng),
        **{name: record[name] for name in FACT_IDS},
        "payload": payload,
    }


def _make_intake_row(rng: Random, intake_id: int) -> dict:
    names = [
        None,
        "",
        "  ",
        "\t",
        " Zoë ",
        "Zoë",
        "😀" * 100,
        "x" * 101,
        " " + "x" * 100,
    ]
    invalid_dates = [
        None,
        " ",
        "2023-02-29",
        "2023-5-01",
        "2023-05-01T08:00",
        "0000-01-01",
    ]
    return {
        "intake_id": intake_id,
        "staff_no": rng.choice([None, *range(-5, 60)]),
        "agent_name": rng.choice(names),
        "hire_date": rng.choice(invalid_dates + [" 2024-02-29 ", "1999-12-31"] * 5),
        "team_id": rng.choice([None, 404, *_TEAM_CHANNELS]),
    }


def _make_log_row(rng: Random, log_id: int) -> dict:
    return {
        "log_id": log_id,
        "run_date": rng.choice(_DAYS[-14:]),
        "job_name": rng.choice(["daily_load", "daily_load", "Daily_load"]),
        "status": rng.choice(
            ["Success", "Failed"] * 3 + ["Skipped", "success", "Failed "]
        ),
        "rows_loaded": rng.choice([None, 0, 12]),
        "error_message": rng.choice([None, "", "two\nlines"]),
        "duration_secs": rng.choice([None, -7, 2, 2**31 - 1]),
        "logged_at": _random_timestamp(rng),
    }
