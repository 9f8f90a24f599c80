"""Command-line entry point: ``python -m shelfline JOB INPUT_DIR [options]``."""

import argparse
import inspect
import json
from collections.abc import Callable
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path

from shelfline.jobs import get_all_jobs
from shelfline.session import build_session
from shelfline.site import SHOP, Site, rules_from_data
from shelfline.streaming.runner import TriggerConfig


def _load_json(path: str) -> dict:
    return json.loads(Path(path).read_text(encoding="utf-8"))


def _load_site_config(path: str) -> Site:
    settings = _load_json(path)
    site = SHOP.with_rules(rules_from_data(settings.get("rules", {})))
    return replace(site, base_url=settings.get("base_url", site.base_url))


# argparse settings for parameters whose parsing can't be inferred from their default value.
CLI_OPTIONS = {
    "output_dir": {"help": "default: a new folder under spark.checkpoint.dir"},
    "run_time": {
        "type": datetime.fromisoformat,
        "default": datetime.now(UTC),
        "help": "ISO 8601 time to stamp on rows; default: now",
    },
    "site": {
        "type": _load_site_config,
        "help": "JSON file with another base_url or other rules",
    },
    "rules": {
        "type": lambda path: rules_from_data(_load_json(path)),
        "help": "JSON file",
    },
    "options": {
        "type": _load_json,
        "help": "JSON file with JDBC properties, such as the login",
    },
    "category_ids": {"type": int, "nargs": "+"},
    "boundaries": {
        "type": datetime.fromisoformat,
        "nargs": "*",
        "help": "ISO 8601 times",
    },
    "afresh": {"action": "store_true"},
    "add_urls": {"nargs": "+"},
    "remove_ids": {"type": int, "nargs": "+"},
    "browser_grid": {"help": "address of a Selenium grid that renders product pages"},
}


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        flag = f"--{name.replace('_', '-')}"
        default = parameter.default
        if default is parameter.empty:
            parser.add_argument(name)
        elif name in CLI_OPTIONS:
            parser.add_argument(flag, **{"default": default} | CLI_OPTIONS[name])
        elif isinstance(default, TriggerConfig):
            live_kwargs = {
                "action": "store_const",
                "const": TriggerConfig(live=True),
                "help": "keep running",
            }
            parser.add_argument("--live", dest=name, default=default, **live_kwargs)
        elif default is None:
            parser.add_argument(flag)
        elif not callable(default):
            parser.add_argument(
                flag, type=type(default), default=default, help=f"default: {default}"
            )


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "shelfline", description="Product-catalog jobs for Spark."
    )
    run_command(parser, get_all_jobs(), argv)


def run_command(
    parser: argparse.ArgumentParser, jobs: dict[str, Callable], argv: list[str] | None
) -> None:
    """Register ``jobs`` as subcommands with their parameters as options, and run the chosen job."""
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in jobs.items():
        docstring = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=docstring.splitlines()[0], description=docstring
        )
        _add_job_arguments(subparser, job)
        subparser.add_argument(
            "--save", help="new Parquet folder for the result; default: a preview"
        )

    args = vars(parser.parse_args(argv))
    job = jobs[args.pop("job")]
    save_path = args.pop("save")
    result_df = job(build_session(), **args)
    if save_path:
        result_df.write.parquet(save_path)
    else:
        result_df.show()


if __name__ == "__main__":
    main()
