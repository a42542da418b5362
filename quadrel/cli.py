"""Command-line interface: one subcommand per end-to-end job, plus one to run any query on a data directory."""

import argparse
import inspect
import json
import pkgutil
from collections.abc import Callable, Sequence
from datetime import UTC, datetime
from functools import partial
from types import ModuleType

from quadrel.plans.consultation import queries as consultation_queries
from quadrel.plans.consultation.answering import answer_questions
from quadrel.plans.consultation.files import (
    read_questions,
    read_recordings,
    read_transcripts,
)
from quadrel.plans.readmission import queries as readmission_queries
from quadrel.plans.readmission.study import run_study_on_export
from quadrel.plans.scores import queries as score_queries
from quadrel.plans.targeting import queries as targeting_queries
from quadrel.plans.targeting.call_plan import export_call_plan, read_register
from quadrel.plans.targeting.segments import Segmentation
from quadrel.plans.targeting.tier_model import TierModel
from quadrel.plans.warehouse import queries as warehouse_queries
from quadrel.plans.warehouse.runner import DEFAULT_FACT_JOB, Warehouse
from quadrel.plans.warehouse.specs import BUNDLED_JOBS_DIR
from quadrel.session import get_submit_session
from quadrel.sources.formats import CSV, JSON_LINES, PARQUET
from quadrel.sources.stored import publish
from quadrel.streaming import queries as stream_queries

WORKLOADS = {
    "Catalogue warehouse": warehouse_queries,
    "Readmission study": readmission_queries,
    "Score log": score_queries,
    "Doctor targeting": targeting_queries,
    "Consultation retrieval": consultation_queries,
    "Streams": stream_queries,
}
FORMATS = {"parquet": PARQUET, "csv": CSV, "json": JSON_LINES}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the subcommand. Job failures propagate, giving a non-zero exit code."""
    options = vars(_parser().parse_args(argv))
    options.pop("command")(**options)


def list_queries() -> None:
    """List every query with its description."""
    for workload, module in WORKLOADS.items():
        print(workload)
        for name, query in _get_module_queries(module).items():
            print(f"  {name}: {inspect.getdoc(query).splitlines()[0]}")


def run_query(
    name: str, data_dir: str, root: str | None, output: str | None, file_format: str
) -> None:
    """Run a query on a data directory, and write its result or show the first rows."""
    query = _all_queries()[name]
    if root:
        if "root" not in inspect.signature(query).parameters:
            raise SystemExit(
                f"{name} keeps nothing between runs, so it takes no --root"
            )
        query = partial(query, root=root)
    result_df = query(get_submit_session(name), data_dir)
    if output:
        FORMATS[file_format].write(result_df, output)
    else:
        result_df.show()


def run_warehouse(
    root: str, jobs: Sequence[str], jobs_folder: str, fact_job: str, at: datetime | None
) -> None:
    """Load new deliveries into the warehouse, and print a JSON report for each."""
    warehouse = Warehouse(get_submit_session("warehouse"), root, jobs_folder)
    reports = (
        [report for job in jobs for report in warehouse.run(job, at)]
        if jobs
        else warehouse.run_all(fact_job, at)
    )
    for report in reports:
        print(json.dumps(report.to_json()))


def run_study(encounters: str, output: str, multi_line: bool) -> None:
    """Fit and evaluate the readmission model on a hospital export, and publish its reports and predictions."""
    publish(
        run_study_on_export(
            get_submit_session("study"), encounters, output, multi_line
        ),
        f"{output}/predictions",
    )


def run_call_plan(
    prescriptions: str, register: str, output: str, multi_line: bool
) -> None:
    """Rank doctors by tier and prescribing probability, and publish the call plan with its reports."""
    export_call_plan(
        get_submit_session("call-plan"), prescriptions, register, output, multi_line
    )


def run_fit_tiers(doctors: str, model: str, output: str) -> None:
    """Cluster a doctor register into marketing tiers, save the model, and publish each doctor's tier."""
    spark = get_submit_session("fit-tiers")
    tiered_df, tier_model = Segmentation(read_register(spark, doctors)).fit_tiers()
    tier_model.save(spark, model)
    publish(tiered_df, output)


def run_assign_tiers(doctors: str, model: str, output: str) -> None:
    """Assign new doctors to tiers using a saved model, without refitting, and publish each doctor's tier."""
    spark = get_submit_session("assign-tiers")
    publish(TierModel.load(spark, model).assign(read_register(spark, doctors)), output)


def run_answers(
    questions: str, audio: str, transcripts: str, output: str, models: str
) -> None:
    """Answer questions about recorded consultations, and publish the answers."""
    spark = get_submit_session("answer")
    inputs = (
        read_questions(spark, questions),
        read_recordings(spark, audio),
        read_transcripts(spark, transcripts),
    )
    publish(
        answer_questions(*inputs, output, pkgutil.resolve_name(models)),
        f"{output}/answers",
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quadrel")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    add_command("list", list_queries)

    query = add_command("query", run_query)
    query.add_argument(
        "name",
        choices=_all_queries(),
        metavar="name",
        help="one of the names that 'list' prints",
    )
    query.add_argument(
        "data_dir", help="folder that holds each input table as <name>.parquet"
    )
    query.add_argument(
        "--root",
        help="where a stream or store keeps its tables; give it again to resume",
    )
    query.add_argument("--output", help="new folder for the result")
    query.add_argument(
        "--format",
        dest="file_format",
        choices=FORMATS,
        default="parquet",
        help="format of the output",
    )

    warehouse = add_command("warehouse", run_warehouse)
    warehouse.add_argument(
        "root", help="warehouse folder, which holds the landing folders"
    )
    warehouse.add_argument(
        "jobs",
        nargs="*",
        help="job specs to run in order; by default the whole warehouse",
    )
    warehouse.add_argument(
        "--jobs-folder",
        default=BUNDLED_JOBS_DIR,
        help="folder of job specs, schema and SQL files",
    )
    warehouse.add_argument(
        "--fact-job",
        default=DEFAULT_FACT_JOB,
        help="job to run whole, with its loads and views",
    )
    warehouse.add_argument(
        "--at", type=_zoneless_time, help="ISO time of the run; it dates plain files"
    )

    study = add_command("study", run_study)
    study.add_argument(
        "encounters", help="folder of headed CSV files with one row per stay"
    )
    study.add_argument("output", help="folder below which the results are published")

    call_plan = add_command("call-plan", run_call_plan)
    call_plan.add_argument(
        "prescriptions", help="folder of headed CSV files with one row per drug offered"
    )
    call_plan.add_argument(
        "register", help="folder of doctors as JSON arrays or as JSON Lines"
    )
    call_plan.add_argument(
        "output", help="folder below which the results are published"
    )

    for csv_command in (study, call_plan):
        split_help = (
            "share out large CSV files over tasks; no field may hold a line break"
        )
        csv_command.add_argument(
            "--split-files", dest="multi_line", action="store_false", help=split_help
        )

    for tiers in (
        add_command("fit-tiers", run_fit_tiers),
        add_command("assign-tiers", run_assign_tiers),
    ):
        tiers.add_argument(
            "doctors", help="folder of doctors as JSON arrays or as JSON Lines"
        )
        tiers.add_argument(
            "model",
            help="folder of the stored scaling, indicator values and tier means",
        )
        tiers.add_argument(
            "output", help="folder at which the doctors are published with their tiers"
        )

    answer = add_command("answer", run_answers)
    answer.add_argument(
        "questions", help="JSON Lines with request_id, patient_id and question"
    )
    answer.add_argument("audio", help="folder of <patient_id>.wav files")
    answer.add_argument(
        "transcripts", help="folder of <patient_id>.txt files, which may be empty"
    )
    answer.add_argument(
        "output",
        help="folder for the answers, and for transcripts and vectors that later runs reuse",
    )
    answer.add_argument(
        "--models",
        required=True,
        metavar="MODULE:NAME",
        help="the Models object to use",
    )
    return parser


def _zoneless_time(text: str) -> datetime:
    """Parse an ISO timestamp to a naive datetime, as stored in the tables. Zone-aware input is converted to UTC."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def _all_queries() -> dict[str, Callable]:
    return {
        name: query
        for module in WORKLOADS.values()
        for name, query in _get_module_queries(module).items()
    }


def _get_module_queries(module: ModuleType) -> dict[str, Callable]:
    """Return the module's public functions in definition order, excluding imported ones."""
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
