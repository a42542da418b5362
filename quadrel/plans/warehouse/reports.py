"""Per-delivery load reports. They are committed with the data, so they also serve as checkpoints on restart."""

from collections.abc import Iterable
from dataclasses import asdict, astuple, dataclass
from datetime import datetime
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession

from quadrel.frames import create_literal_df

LOADED = "loaded"
REFUSED = "refused"
SKIPPED = "skipped"
FAILED = "failed"

_REPORT_SCHEMA = """job string, platform string, delivered_at timestamp_ntz, status string, reason string,
    n_rows bigint, n_repeats bigint, n_rejected bigint, n_stored bigint"""


class Delivery(NamedTuple):
    """A full catalogue snapshot, identified by platform and delivery time."""

    platform: str
    delivered_at: datetime


@dataclass(frozen=True)
class LoadReport:
    """The outcome of one job for one delivery. For fact loads, ``n_stored`` counts only new versions."""

    job: str
    platform: str
    delivered_at: datetime
    status: str
    reason: str | None = None
    n_rows: int = 0
    n_repeats: int = 0
    n_rejected: int = 0
    n_stored: int = 0

    def __str__(self) -> str:
        outcome = f"{self.status} ({self.reason})" if self.reason else self.status
        counts = f"{self.n_rows} rows, {self.n_repeats} repeats, {self.n_rejected} rejected, {self.n_stored} stored"
        subject = f"delivery of {self.platform}" if self.platform else "load"
        return f"{self.job}: {subject} at {self.delivered_at} {outcome}; {counts}"

    @property
    def delivery(self) -> Delivery:
        """The delivery this report describes."""
        return Delivery(self.platform, self.delivered_at)

    def to_json(self) -> dict:
        """Serialize the report to a JSON-compatible dict for storage in a manifest."""
        return {**asdict(self), "delivered_at": self.delivered_at.isoformat()}

    @classmethod
    def from_json(cls, data: dict) -> Self:
        """Deserialize a report from the output of :meth:`to_json`."""
        return cls(
            **{**data, "delivered_at": datetime.fromisoformat(data["delivered_at"])}
        )


def reports_to_df(spark: SparkSession, reports: Iterable[LoadReport]) -> DataFrame:
    """Convert reports to a DataFrame with one row per job and delivery."""
    return create_literal_df(spark, map(astuple, reports), _REPORT_SCHEMA)
