"""Command-line interface: run ``python -m ticketrail <job> --data-dir ...`` or use ``spark-submit``.

A job's keyword-only parameters become its options. Settings are validated before Spark starts.
"""

from __future__ import annotations

import dataclasses
import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from typing import Any

from ticketrail.jobs import COMMANDS, Job
from ticketrail.session import build_session

_CONVERTERS: dict[str, Callable[[str], Any]] = {
    "int": int,
    "float": float,
    "date": date.fromisoformat,
    "bool": lambda text: bool(("false", "true").index(text.lower())),
}

_PYTHON_ONLY_SETTINGS = ("connect",)

_HELP = {
    "as_of": "the date of the run; the day before it is reported",
    "attempts": "tries per page while the API answers 429",
    "base_url": "address of the order API",
    "batches": "how many batches to apply the waiting changes in",
    "cursor": "the last order number already seen",
    "cutoff": "the first business date that is not learnt from",
    "files_per_batch": "the most new files in one micro-batch",
    "first_run_hour": "the UTC hour at which a date's first report runs",
    "forgotten_after_minutes": "how long a ticket counts as open if it is not done",
    "highest_price": "higher prices enter the model as this one",
    "interval": "keep running and look for new files this often, such as '5 minutes'",
    "lines_dir": "read the JSON-lines files in this folder instead of the table",
    "load_limit": "the most that the log of a kitchen's load may differ from its usual one",
    "longest_minutes": "longer durations enter the fit as this one",
    "lowest_price": "lower prices enter the model as this one",
    "output_dir": "folder of this job's stored tables",
    "partial_runs": "publish, hold or fail",
    "patience_pages": "throttled pages to try beyond the last known one before a run stalls",
    "pause_seconds": "wait between pages",
    "seed": "seed of the random draws",
    "shortest_minutes": "shorter durations enter the fit as this one",
    "size": "orders to draw per branch",
    "skip_throttled_pages": "true to go on after a page that stayed rate limited",
    "spike_factor": "days above this multiple of a branch's median count as the median; inf for none",
    "started_at": "the scheduled UTC start as ISO text; repeat it to resume",
    "status": "the order status that is reported",
    "target_bytes": "the file size to merge toward",
    "threshold_minutes": "orders that take longer are delayed",
    "vendor_key": "the object under a JSON order's meta that holds the kitchen times",
    "zone": "IANA name of the local time zone",
}


def build_parser(jobs: Mapping[str, Job] = COMMANDS) -> ArgumentParser:
    """Build an argument parser with one subcommand per job."""
    parser = ArgumentParser(
        "ticketrail", description="Kitchen service-time reporting on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the input tables"
        )
        subparser.add_argument(
            "--result-dir",
            help="new folder for the result as Parquet, instead of a preview",
        )
        for setting in _get_job_settings(job):
            _add_options(subparser, setting.name, setting.annotation, setting.default)
    return parser


def main(
    argv: Sequence[str] | None = None, commands: Mapping[str, Job] = COMMANDS
) -> None:
    """Run the selected job and save or preview its result."""
    parser = build_parser(commands)
    options = vars(parser.parse_args(argv))
    job = commands[options["job"]]
    try:
        settings = {
            setting.name: _resolve_setting(setting, options)
            for setting in _get_job_settings(job)
        }
    except ValueError as error:
        parser.error(str(error))

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("ticketrail").setLevel(logging.INFO)
    result = job(build_session(), options["data_dir"], **settings)
    if options["result_dir"]:
        result.write.parquet(options["result_dir"])
    else:
        result.show()


def _get_job_settings(job: Job) -> list[inspect.Parameter]:
    params = inspect.signature(job).parameters.values()
    return [
        param
        for param in params
        if param.kind is param.KEYWORD_ONLY and param.name not in _PYTHON_ONLY_SETTINGS
    ]


def _add_options(
    parser: ArgumentParser, name: str, annotation: str, default: Any
) -> None:
    """Add an option for a setting, or one option per field for a dataclass such as ``Rules``."""
    if dataclasses.is_dataclass(default):
        for field in dataclasses.fields(default):
            _add_options(parser, field.name, field.type, getattr(default, field.name))
        return
    # Scheduled runs must not default to a fixed date, or to a new directory that makes each run start from scratch.
    is_required = (
        default is inspect.Parameter.empty
        or isinstance(default, date)
        or name == "output_dir"
    )
    help_suffix = "" if is_required or default is None else f" (default: {default})"
    parser.add_argument(
        f"--{name.replace('_', '-')}",
        type=_CONVERTERS.get(annotation.split(" | ")[0], str),
        required=is_required,
        default=None if is_required else default,
        help=_HELP[name] + help_suffix,
    )


def _resolve_setting(setting: inspect.Parameter, options: dict[str, Any]) -> Any:
    if dataclasses.is_dataclass(setting.default):
        fields = dataclasses.fields(setting.default)
        return dataclasses.replace(
            setting.default, **{field.name: options[field.name] for field in fields}
        )
    return options[setting.name]
