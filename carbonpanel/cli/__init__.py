"""Command-line interface. A command exits with 1 if a check fails or a source is too stale."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from carbonpanel.cli.commands import FAILED, OK
from carbonpanel.cli.parser import build_parser
from carbonpanel.session import open_session
from carbonpanel.storage.relations import NotPublishedError

log = logging.getLogger(__name__)


def main(argv: Sequence[str] | None = None) -> int:
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("carbonpanel").setLevel(logging.INFO)
    spark = open_session(options.master, dict(options.conf))
    try:
        return options.command(spark, options) or OK
    except NotPublishedError as exc:
        log.error("%s", exc)
        return FAILED
