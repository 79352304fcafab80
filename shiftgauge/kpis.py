"""The channel families and the ten KPIs. Schemas, checks, rollups and models derive from these."""

from dataclasses import dataclass

from pyspark.sql.types import DataType, DecimalType, IntegerType, LongType

CALL = "Call"
CHAT = "Chat"
EMAIL = "Email"
ISSUES = "Issue Resolution"

# Maps each channel family to the landing folder for its daily files.
CHANNEL_FOLDERS = {
    CALL: "call",
    CHAT: "chat",
    EMAIL: "email",
    ISSUES: "issue_resolution",
}
FOLDERS = tuple(CHANNEL_FOLDERS.values())
DIRECTIONS = ("Inbound", "Outbound")


@dataclass(frozen=True)
class Kpi:
    """A daily agent-level metric and the name of its team-level aggregate.

    A KPI without `channels` applies to every channel and is required on every fact row.
    `low` and `high` are the inclusive bounds of its valid range.
    """

    name: str
    team_name: str
    data_type: DataType
    channels: tuple[str, ...] = ()
    low: int = 0
    high: int | None = None
    summed: bool = False

    @property
    def required(self) -> bool:
        return not self.channels

    @property
    def is_integer(self) -> bool:
        return isinstance(self.data_type, IntegerType)

    @property
    def team_type(self) -> DataType:
        if self.summed:
            return LongType()
        return DecimalType(12, 2) if self.is_integer else self.data_type


ITEMS = Kpi("items_handled", "total_items_handled", IntegerType(), summed=True)
RESOLUTION = Kpi("resolution_rate", "avg_resolution_rate", DecimalType(5, 2), high=1)
CSAT = Kpi("csat_score", "avg_csat", DecimalType(3, 2), low=1, high=5)
HANDLE_TIME = Kpi("aht_seconds", "avg_aht", IntegerType(), (CALL, CHAT))
FIRST_CALL_RESOLUTION = Kpi(
    "first_call_resolution", "avg_fcr", DecimalType(5, 2), (CALL,), high=1
)
CONCURRENCY = Kpi(
    "concurrent_chats_avg", "avg_concurrent_chats", DecimalType(4, 2), (CHAT,)
)
RESPONSE_TIME = Kpi(
    "avg_response_hours", "avg_response_hours", DecimalType(6, 2), (EMAIL,)
)
SLA = Kpi(
    "sla_compliance", "avg_sla_compliance", DecimalType(5, 2), (EMAIL, ISSUES), high=1
)
DAYS_TO_CLOSE = Kpi(
    "avg_days_to_close", "avg_days_to_close", DecimalType(6, 2), (ISSUES,)
)
REOPEN_RATE = Kpi(
    "reopen_rate", "avg_reopen_rate", DecimalType(5, 2), (ISSUES,), high=1
)

# Column order of the fact table. Also used to break ties between KPIs.
KPIS = (
    ITEMS,
    RESOLUTION,
    CSAT,
    HANDLE_TIME,
    FIRST_CALL_RESOLUTION,
    CONCURRENCY,
    RESPONSE_TIME,
    SLA,
    DAYS_TO_CLOSE,
    REOPEN_RATE,
)
KPI_NAMES = tuple(kpi.name for kpi in KPIS)
REQUIRED_KPIS = tuple(kpi for kpi in KPIS if kpi.required)

# Column order of the team-day table.
TEAM_KPIS = (ITEMS, HANDLE_TIME, CSAT, RESOLUTION, *KPIS[4:])

# The primary averages shown on dashboards. These are forecast along with volume.
HEADLINE_KPIS = (CSAT, RESOLUTION, HANDLE_TIME, SLA)
FORECAST_KPIS = (ITEMS, *HEADLINE_KPIS)
