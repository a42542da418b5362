"""Helpers for creating small deliveries and overriding job specs in warehouse tests."""

import csv
import io
import json
import shutil
from datetime import datetime, timedelta
from pathlib import Path
from urllib.parse import quote

from quadrel.plans.warehouse.specs import BUNDLED_JOBS_DIR
from quadrel.sources.stored import Manifest
from tests.support import slow
from tests.support.data import write_file


def week(number: int) -> datetime:
    return datetime(2025, 3, 23, 2, 30) + timedelta(weeks=number)


class LandingZone:
    """Writes deliveries to a warehouse's landing zone and tracks them as table rows."""

    def __init__(self, root: Path):
        self.root = root
        self.rows = []
        self.documents = []

    def csv(self, platform: str, delivered_at: datetime, *records: dict) -> None:
        write_file(
            self._folder("csv", platform, delivered_at) / "titles.csv",
            to_csv_text(*records),
        )
        self.rows += [
            {**record, "platform": platform, "delivered_at": delivered_at}
            for record in records
        ]

    def json(self, platform: str, delivered_at: datetime, *records: dict | str) -> None:
        lines = [
            record if isinstance(record, str) else json.dumps(record)
            for record in records
        ]
        write_file(
            self._folder("json", platform, delivered_at) / "titles.jsonl",
            "\n".join(lines),
        )
        self.documents += [
            {"doc": line, "platform": platform, "delivered_at": delivered_at}
            for line in lines
        ]

    def expected_history(self) -> list[tuple]:
        csv_deliveries = slow.get_accepted_deliveries(self.rows, slow.typed_csv_row)
        return slow.replay_deliveries(
            [],
            csv_deliveries
            + slow.get_accepted_deliveries(self.documents, slow.typed_document),
        )

    def _folder(self, file_format: str, platform: str, delivered_at: datetime) -> Path:
        return (
            self.root
            / "landing"
            / file_format
            / f"platform={platform}"
            / f"delivered_at={quote(str(delivered_at))}"
        )


def title(show_id: str | None, name: str | None = None, **fields) -> dict:
    return {"show_id": show_id, "title": name, **fields}


def to_csv_text(*records: dict, fields=slow.FIELDS, row_end: str = "\n") -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, fields, lineterminator=row_end)
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()


def inject_commit_failure(monkeypatch, layer: str) -> None:
    original_commit = Manifest.commit

    def commit_or_fail(manifest, previous, **changes):
        if f"/{layer}/" in manifest.root:
            raise InterruptedError
        original_commit(manifest, previous, **changes)

    monkeypatch.setattr(Manifest, "commit", commit_or_fail)


def copy_jobs_with_overrides(folder: Path, job: str, **overrides) -> Path:
    """Copy the bundled job specs, apply ``overrides`` to one job, and return the new directory."""
    jobs_dir = shutil.copytree(BUNDLED_JOBS_DIR, folder / "jobs")
    spec_path = jobs_dir / f"{job}.json"
    spec_path.write_text(json.dumps(json.loads(spec_path.read_text()) | overrides))
    return jobs_dir
