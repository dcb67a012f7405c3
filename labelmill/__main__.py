"""Command-line entry point. See ``python -m labelmill --help``."""

import argparse
import dataclasses
import json
import os
import sys
from collections.abc import Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from labelmill.errors import JobError, get_root_cause_message
from labelmill.plans.dispatch import run_job
from labelmill.plans.settings import Settings
from labelmill.session import build_session


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one option per setting. Secrets are excluded because other users can see the command line."""
    settings = dataclasses.fields(Settings)
    secrets = [
        f"{field.name.upper()} ({field.metadata['help']})"
        for field in settings
        if field.metadata["secret"]
    ]
    parser = argparse.ArgumentParser(
        prog="labelmill",
        description="Read a query or table, optionally categorize columns, and deliver the rows.",
        epilog="Every option can also be an environment variable, such as SOURCE_QUERY. "
        f"These are read only from the environment: {', '.join(secrets)}.",
    )
    for setting in settings:
        if not setting.metadata["secret"]:
            flag_kwargs = (
                {"nargs": "?", "const": "true"} if setting.type is bool else {}
            )
            option = "--" + setting.name.replace("_", "-")
            parser.add_argument(
                option,
                dest=setting.name.upper(),
                help=setting.metadata["help"],
                **flag_kwargs,
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print its summary as JSON. On failure, print the error message and return 1."""
    options = vars(build_parser().parse_args(argv))
    try:
        settings = Settings.from_texts(os.environ, options)
        summary = run_job(build_session(), settings)
    except (JobError, PySparkException, Py4JJavaError) as error:
        print(f"labelmill: {get_root_cause_message(error)}", file=sys.stderr)
        return 1
    print(json.dumps(summary, indent=2, ensure_ascii=False))
    return 0


if __name__ == "__main__":
    sys.exit(main())
