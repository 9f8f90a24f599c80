"""Command-line entry point: ``python -m shelfline.llm JOB INPUT_DIR [options]``."""

import argparse

from shelfline.__main__ import run_command
from shelfline.jobs import discover_jobs
from shelfline.llm import jobs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        "shelfline.llm", description="Training-data jobs for Spark."
    )
    run_command(parser, discover_jobs(jobs), argv)


if __name__ == "__main__":
    main()
