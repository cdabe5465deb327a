"""Train models, score an audience, do both, or report storage usage for the output folder."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from dataclasses import replace

from kinscore.config import require
from kinscore.plans.configured import run_settings
from kinscore.session import build_session
from kinscore.settings import Settings, load_settings
from kinscore.sources.area import StorageArea

log = logging.getLogger("kinscore")


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="kinscore", description=__doc__)
    parser.add_argument(
        "command",
        choices=["train", "score", "run", "storage"],
        help="'run' trains and then scores",
    )
    parser.add_argument("settings", help="a TOML file; see examples/job.toml")
    parser.add_argument(
        "--name", help="a name for the run; the name of a stopped run resumes it"
    )
    args = parser.parse_args(argv)
    try:
        settings = _get_command_settings(load_settings(args.settings), args.command)
    except (OSError, ValueError) as error:
        parser.error(str(error))

    if args.command == "storage":
        _print_storage_report(StorageArea(build_session(), settings.output))
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    result = run_settings(build_session(), settings, args.name)
    log.info(
        "run %s is saved in %s; skipped campaigns: %s",
        result.run.name,
        settings.output,
        [*result.skipped],
    )


def _print_storage_report(storage: StorageArea) -> None:
    for usage in storage.usage().collect():
        print(
            f"{usage.dataset}: {usage.readable_rows} readable rows, {usage.stored_rows} stored"
        )
    for path in storage.leftovers():
        print(f"left over: {path}")


def _get_command_settings(settings: Settings, command: str) -> Settings:
    if command == "storage":
        return settings
    require(
        settings.training or command == "score",
        f"'{command}' needs a [training] table in the settings",
    )
    require(
        settings.scoring or command == "train",
        f"'{command}' needs a [scoring] table in the settings",
    )
    overrides = {"train": {"scoring": None}, "score": {"training": None}, "run": {}}
    return replace(settings, **overrides[command])
