"""The ``starloom`` CLI, with one subcommand per job for scheduled or interactive use."""

import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import is_dataclass
from datetime import datetime

from starloom.cli.arguments import build_parser
from starloom.cli.commands import Invocation
from starloom.jobs.catalog_target import UnsupportedTargetError
from starloom.jobs.control import EmptyTierError, UnknownSourceError
from starloom.jobs.tiers import LoadFailedError
from starloom.session import build_session
from starloom.sources.base import SchemaMismatchError
from starloom.storage.pointer import ConcurrentWriteError
from starloom.storage.table import MissingTableError

# These errors have self-explanatory messages, so they are printed without a traceback.
_USER_FACING_ERRORS = (
    ConcurrentWriteError,
    EmptyTierError,
    LoadFailedError,
    MissingTableError,
    SchemaMismatchError,
    UnknownSourceError,
    UnsupportedTargetError,
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one subcommand, print its result as JSON, and return the exit status."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("starloom").setLevel(logging.INFO)
    try:
        result = options.command(Invocation(build_session(options.master), options))
    except _USER_FACING_ERRORS as error:
        print(f"starloom: {error}", file=sys.stderr)
        return 1
    if result is not None:
        print(json.dumps(result, default=_json_default))
    return 0


def _json_default(value: object) -> object:
    return vars(value) if is_dataclass(value) else datetime.isoformat(value)
