"""Command-line interface. Options are generated from each job's signature to keep the two in sync."""

import argparse
import dataclasses
import inspect
import typing
from collections.abc import Callable, Iterator, Sequence
from datetime import date, datetime
from types import ModuleType

from pyspark.sql import SparkSession

from rackledger.incremental.daily_energy import DailyEnergy
from rackledger.incremental.vm_snapshot import VmSnapshot
from rackledger.learning import forecast, sizes, vms
from rackledger.plans import (
    audits,
    capacity,
    catalog,
    chargeback,
    consolidation,
    energy,
    history,
    identity,
    inventory,
    metering,
    projects,
    refresh,
    renames,
    reports,
    sensitivity,
    services,
    sketches,
    steps,
    storage,
    validation,
)
from rackledger.session import build_session
from rackledger.sources.schemas import ALL_SCHEMAS
from rackledger.sources.sinks import replace_snapshot
from rackledger.sources.tables import (
    SchemaError,
    Source,
    resolve_table_location,
    read_table,
)
from rackledger.streaming.energy import (
    AttributedReadings,
    BusyPeriods,
    ClientDailyEnergy,
)
from rackledger.streaming.export_files import ExportFileLoad
from rackledger.streaming.inventory import CleanServices, EnrichedVms, PowerTransitions
from rackledger.streaming.job import Pace


def discover_jobs(*modules: ModuleType) -> dict[str, Callable]:
    """Return the public functions defined in `modules` whose first parameters are `spark` and `source`, by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        if list(inspect.signature(function).parameters)[:2] == ["spark", "source"]
    }


JOBS = {
    **discover_jobs(
        reports,
        validation,
        audits,
        identity,
        capacity,
        consolidation,
        inventory,
        history,
        storage,
        renames,
    ),
    **discover_jobs(
        projects,
        energy,
        metering,
        services,
        sketches,
        vms,
        sizes,
        forecast,
        catalog,
        chargeback,
        sensitivity,
    ),
}
STEPS = discover_jobs(steps)
MERGES = {"vm_snapshot": VmSnapshot, "daily_energy": DailyEnergy}
STREAMS = {
    "export_files": ExportFileLoad,
    "enriched_vms": EnrichedVms,
    "power_transitions": PowerTransitions,
    "clean_services": CleanServices,
    "attributed_readings": AttributedReadings,
    "client_daily_energy": ClientDailyEnergy,
    "busy_periods": BusyPeriods,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    options = build_parser().parse_args(argv)
    source = {
        table: resolve_table_location(options.source, table) for table in ALL_SCHEMAS
    } | dict(options.locations)
    try:
        options.command(build_session(options.master), source, options)
    except (SchemaError, validation.UnparsableInput) as exc:
        raise SystemExit(f"rackledger: {exc}") from exc


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="rackledger", description="Analytics for a virtual-machine estate."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    refresh_parser = _add_job_parser(
        subparsers,
        "refresh",
        refresh.Refresh,
        _refresh,
        "Store all six standing reports, resumably.",
    )
    refresh_parser.add_argument(
        "--target", required=True, help="the folder that receives the reports"
    )

    def add_group(
        name: str, summary: str, jobs: dict[str, Callable], handler: Callable
    ) -> list[argparse.ArgumentParser]:
        job_subparsers = subparsers.add_parser(name, help=summary).add_subparsers(
            required=True, metavar="NAME"
        )
        return [
            _add_job_parser(job_subparsers, job_name, job, handler)
            for job_name, job in jobs.items()
        ]

    batch_parsers = add_group("run", "Run one batch job.", JOBS, _run)
    for job_parser in batch_parsers + add_group(
        "step", "Show one step of a standing report.", STEPS, _run
    ):
        job_parser.add_argument(
            "--output",
            help="store the result at this location instead of printing its first rows",
        )
    add_group(
        "merge",
        "Merge the source's rows, as one batch, into a stored table.",
        MERGES,
        _merge,
    )
    for stream_parser in add_group(
        "stream", "Follow folders of arriving files.", STREAMS, _stream
    ):
        _add_options(stream_parser, Pace)
    return parser


def _refresh(spark: SparkSession, source: Source, options: argparse.Namespace) -> None:
    refresh.refresh_reports(
        spark, source, options.target, _call_with_options(refresh.Refresh, options)
    )
    refresh.get_report_sizes(spark, options.target).show(truncate=False)


def _run(spark: SparkSession, source: Source, options: argparse.Namespace) -> None:
    result = _call_with_options(options.job, options, spark, source)
    if options.output:
        replace_snapshot(result, options.output)
    else:
        result.show(truncate=40)


def _merge(spark: SparkSession, source: Source, options: argparse.Namespace) -> None:
    table = _call_with_options(options.job, options, spark)
    table.merge(read_table(spark, source, table.source_table))


def _stream(spark: SparkSession, source: Source, options: argparse.Namespace) -> None:
    _call_with_options(options.job, options, spark).start(
        source, _call_with_options(Pace, options)
    ).awaitTermination()


def _add_job_parser(
    subparsers, name: str, job: Callable, handler: Callable, summary: str = ""
) -> argparse.ArgumentParser:
    description = inspect.getdoc(job)
    parser = subparsers.add_parser(
        name,
        help=(summary or description.splitlines()[0]).replace("%", "%%"),
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.set_defaults(command=handler, job=job)
    parser.add_argument(
        "--source",
        required=True,
        help="a folder of <table>.parquet, or catalog:<database>",
    )
    parser.add_argument(
        "--location",
        dest="locations",
        action="append",
        default=[],
        type=_table_location,
        metavar="TABLE=LOCATION",
        help="a table that is kept elsewhere; may be repeated",
    )
    parser.add_argument(
        "--master", help="the Spark master, when not started by spark-submit"
    )
    _add_options(parser, job)
    return parser


def _table_location(text: str) -> tuple[str, str]:
    table, _, location = text.partition("=")
    if table not in ALL_SCHEMAS or not location:
        raise argparse.ArgumentTypeError(
            f"expected TABLE=LOCATION with one of {', '.join(ALL_SCHEMAS)}"
        )
    return table, location


def _get_job_parameters(job: Callable) -> Iterator[inspect.Parameter]:
    return (
        value
        for name, value in inspect.signature(job).parameters.items()
        if name not in ("spark", "source")
    )


def _add_options(parser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in _get_job_parameters(job):
        if dataclasses.is_dataclass(parameter.annotation):
            for field in dataclasses.fields(parameter.annotation):
                default = getattr(parameter.default, field.name, parameter.empty)
                _add_option(
                    parser, f"{parameter.name}_{field.name}", field.type, default
                )
        else:
            _add_option(parser, parameter.name, parameter.annotation, parameter.default)


def _add_option(
    parser: argparse.ArgumentParser, name: str, annotation: type, default: object
) -> None:
    arg_type, *_ = typing.get_args(annotation) or [annotation]
    if arg_type is bool:
        kwargs = {"action": argparse.BooleanOptionalAction}
    else:
        kwargs = {
            "type": (
                arg_type.fromisoformat if arg_type in (date, datetime) else arg_type
            ),
            "metavar": arg_type.__name__.upper(),
        }
    if typing.get_origin(annotation) is Sequence:
        kwargs["nargs"] = "+"
    if default is inspect.Parameter.empty:
        kwargs["required"] = True
    elif default is not None:
        kwargs |= {"default": default, "help": "default: %(default)s"}
    parser.add_argument(f"--{name.replace('_', '-')}", **kwargs)


def _call_with_options(job: Callable, options: argparse.Namespace, *args: object):
    kwargs = {}
    for parameter in _get_job_parameters(job):
        if dataclasses.is_dataclass(arg_type := parameter.annotation):
            values = [
                getattr(options, f"{parameter.name}_{field.name}")
                for field in dataclasses.fields(arg_type)
            ]
            kwargs[parameter.name] = arg_type(*values)
        else:
            kwargs[parameter.name] = getattr(options, parameter.name)
    return job(*args, **kwargs)
