"""Job specs: one JSON file per load or materialized view, validated before any data is processed."""

import json
import re
from collections.abc import Iterable
from dataclasses import dataclass
from pathlib import Path

from quadrel.sources.csv_files import INT_DIGITS
from quadrel.sources.schema_files import read_schema_file

BUNDLED_JOBS_DIR = Path(__file__).with_name("jobs")

LAYERS = ("stage", "processed", "consumption")
SOURCE_TYPES = ("csv", "documents")
SCD_TYPES = (1, 2)

_PLATFORM_PLACEHOLDER = "{platform}"


class SpecError(ValueError):
    """Raised when a job spec is missing, incomplete or invalid."""


@dataclass(frozen=True)
class StageSpec:
    """Spec for loading the deliveries under ``input_path`` into one stage table per platform.

    ``multi_line`` allows records to span lines, which makes files non-splittable. It defaults to true for
    CSV, to support quoted line breaks. For documents it means one JSON array per file.
    ``platform`` applies to files outside any platform partition. Rejected rows are written under ``rejects_path``.
    Missing input is an error unless ``may_be_absent`` is set, e.g. for a landing folder awaiting its first delivery.
    Documents are staged via ``collection``; ``{platform}`` in its name gives each platform its own collection.
    """

    name: str
    source_type: str
    input_path: str
    multi_line: bool
    columns: dict[str, str]
    unique_keys: tuple[str, ...]
    surrogate_key: str
    target_table: str
    platform: str
    rejects_path: str
    may_be_absent: bool
    collection: str
    int_digits: int

    def collection_of(self, platform: str) -> str:
        """Return the name of the document collection for a platform."""
        return self.collection.replace(_PLATFORM_PLACEHOLDER, platform)

    def keeps_collection(self, name: str) -> bool:
        """Return whether this is a document job whose collection name template matches ``name``."""
        pattern = ".*".join(
            map(re.escape, self.collection.split(_PLATFORM_PLACEHOLDER))
        )
        return (
            self.source_type == "documents"
            and re.fullmatch(pattern, name, re.DOTALL) is not None
        )


@dataclass(frozen=True)
class FactSpec:
    """Spec for loading the stage tables of ``stage_jobs`` into a fact table. Job order breaks timestamp ties.

    The SQL file contains one statement. The ``{stage}`` placeholder resolves to the deliveries being loaded,
    and ``{<job name>}`` to the current stage tables of that job in ``lookup_jobs``. A job with only lookup
    jobs does not track deliveries: every run loads the query result, timestamped with the run time.
    """

    name: str
    stage_jobs: tuple[StageSpec, ...]
    lookup_jobs: tuple[StageSpec, ...]
    sql_file: Path
    unique_keys: tuple[str, ...]
    surrogate_key: str
    scd_type: int
    target_table: str


@dataclass(frozen=True)
class ViewSpec:
    """Spec for materializing a SQL query, in which ``{facts}`` resolves to the table of ``fact_job``, if set.

    A ``{<job name>}`` placeholder resolves to the current stage tables of that job in ``lookup_jobs``.
    """

    name: str
    fact_job: FactSpec | None
    lookup_jobs: tuple[StageSpec, ...]
    sql_file: Path
    target_table: str


JobSpec = StageSpec | FactSpec | ViewSpec


def read_spec(
    name: str, folder: str | Path = BUNDLED_JOBS_DIR, layers: tuple[str, ...] = LAYERS
) -> JobSpec:
    """Read ``<name>.json``, whose layer must be in ``layers``. Referenced files and jobs are resolved in ``folder``."""
    settings = _SpecConfig(name, Path(folder))
    parsers = {
        "stage": _parse_stage_spec,
        "processed": _parse_fact_spec,
        "consumption": _parse_view_spec,
    }
    return parsers[settings.required("run_layer", layers)](settings)


def find_dependent_views(
    fact_job: str, folder: str | Path = BUNDLED_JOBS_DIR
) -> list[ViewSpec]:
    """Return the view jobs in ``folder`` that read the table of ``fact_job``, sorted by name."""
    return [
        spec
        for spec in _read_specs(folder, ViewSpec)
        if spec.fact_job and spec.fact_job.name == fact_job
    ]


def find_collection_stage_job(
    collection: str, folder: str | Path = BUNDLED_JOBS_DIR
) -> StageSpec:
    """Return the stage job in ``folder`` that owns the document collection. Exactly one job must match."""
    matching_specs = [
        spec
        for spec in _read_specs(folder, StageSpec)
        if spec.keeps_collection(collection)
    ]
    if len(matching_specs) != 1:
        raise SpecError(
            f"{len(matching_specs)} jobs in {folder} name the collection {collection!r}; expected one"
        )
    return matching_specs[0]


def _read_specs(folder: str | Path, spec_type: type) -> list:
    specs = [
        read_spec(path.stem, folder) for path in sorted(Path(folder).glob("*.json"))
    ]
    return [spec for spec in specs if isinstance(spec, spec_type)]


class _SpecConfig:
    """The parsed settings of one spec file."""

    def __init__(self, name: str, folder: Path):
        self.name = name
        self.folder = folder
        try:
            self.entries = json.loads(
                _require_exists(folder / f"{name}.json").read_text(encoding="utf-8")
            )
        except json.JSONDecodeError as error:
            raise SpecError(f"job {name} is not valid JSON: {error}") from error

    def required(self, key: str, allowed: tuple = ()):
        """Return a required, non-empty setting, validating it against ``allowed`` if given."""
        value = self.entries.get(key)
        if not value:
            raise SpecError(f"job {self.name} needs {key}")
        if allowed and value not in allowed:
            raise SpecError(
                f"job {self.name} has {key} {value!r}; expected one of {allowed}"
            )
        return value

    def stage_specs(self, names: Iterable[str]) -> tuple[StageSpec, ...]:
        """Read the named stage specs from this spec's folder."""
        return tuple(read_spec(name, self.folder, ("stage",)) for name in names)

    def file(self, key: str) -> Path:
        """Return the file path configured under ``key``. The file must exist."""
        return _require_exists(self.folder / self.required(key))


def _parse_stage_spec(settings: _SpecConfig) -> StageSpec:
    source_type = settings.required("source_type", SOURCE_TYPES)
    columns = read_schema_file(settings.file("schema_path"))
    unique_keys = tuple(settings.required("unique_keys"))
    if undeclared_keys := [key for key in unique_keys if key not in columns]:
        raise SpecError(
            f"job {settings.name} has the keys {undeclared_keys}, which its schema file does not declare"
        )
    return StageSpec(
        name=settings.name,
        source_type=source_type,
        input_path=settings.required("input_path"),
        multi_line=settings.entries.get("multi_line", source_type == "csv"),
        columns=columns,
        unique_keys=unique_keys,
        surrogate_key=settings.required("surrogate_key"),
        target_table=settings.required("target_table"),
        platform=settings.entries.get("platform", settings.name),
        rejects_path=settings.entries.get(
            "rejects_path", f"rejects/{settings.required('target_table')}"
        ),
        may_be_absent=settings.entries.get("may_be_absent", False),
        collection=settings.entries.get(
            "collection", settings.required("target_table")
        ),
        int_digits=settings.entries.get("int_digits", INT_DIGITS),
    )


def _parse_fact_spec(settings: _SpecConfig) -> FactSpec:
    lookup_jobs = settings.stage_specs(settings.entries.get("lookup_jobs", ()))
    stage_job_names = (
        settings.entries.get("stage_jobs", ())
        if lookup_jobs
        else settings.required("stage_jobs")
    )
    return FactSpec(
        name=settings.name,
        stage_jobs=settings.stage_specs(stage_job_names),
        lookup_jobs=lookup_jobs,
        sql_file=settings.file("sql_file"),
        unique_keys=tuple(settings.required("unique_keys")),
        surrogate_key=settings.required("surrogate_key"),
        scd_type=settings.required("scd_type", SCD_TYPES),
        target_table=settings.required("target_table"),
    )


def _parse_view_spec(settings: _SpecConfig) -> ViewSpec:
    lookup_jobs = settings.stage_specs(settings.entries.get("lookup_jobs", ()))
    fact_job_name = (
        settings.entries.get("fact_job")
        if lookup_jobs
        else settings.required("fact_job")
    )
    return ViewSpec(
        name=settings.name,
        fact_job=(
            read_spec(fact_job_name, settings.folder, ("processed",))
            if fact_job_name
            else None
        ),
        lookup_jobs=lookup_jobs,
        sql_file=settings.file("sql_file"),
        target_table=settings.required("target_table"),
    )


def _require_exists(path: Path) -> Path:
    if not path.is_file():
        raise SpecError(f"{path} does not exist")
    return path
