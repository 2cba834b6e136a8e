"""Run a job's named steps concurrently, with retries and checkpoints to skip completed steps."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import timedelta
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from carbonpanel.storage.files import Folder

log = logging.getLogger(__name__)


class RunStopped(Exception):
    """Raised when a run stops after the requested step. The run can be resumed."""


@dataclass(frozen=True)
class Step:
    """A named job step. `action` must be idempotent and return a JSON-serializable result."""

    name: str
    action: Callable[[], Any]
    retries: int = 1
    pause: timedelta = timedelta(minutes=5)
    is_finished: Callable[[Any], bool] = lambda result: True


class StepRunner:
    """Runs each step once, without retries or checkpoints."""

    def __init__(self, spark: SparkSession):
        self._spark = spark

    def run(self, *steps: Step) -> list[Any]:
        """Run independent steps concurrently. If one fails, the others still run to completion."""
        if len(steps) == 1:
            return [self._run_one(steps[0])]
        with ThreadPoolExecutor(len(steps)) as pool:
            # Each thread needs its own copy of the job group and other local properties.
            futures = [
                pool.submit(inheritable_thread_target(self._spark)(self._run_one), step)
                for step in steps
            ]
        return [future.result() for future in futures]

    def _run_one(self, step: Step) -> Any:
        return step.action()


class ResumableStepRunner(StepRunner):
    """Retries failed steps and checkpoints completed results so a restarted run can resume."""

    def __init__(
        self,
        journal: Folder,
        pause: timedelta | None = None,
        stop_after: str | None = None,
    ):
        """If set, `pause` overrides the retry delay of every step."""
        super().__init__(journal.spark)
        self._journal = journal
        self._finished = set(journal.names())
        self._pause = pause
        self._stop_after = stop_after

    def run(self, *steps: Step) -> list[Any]:
        results = super().run(*steps)
        if any(step.name == self._stop_after for step in steps):
            raise RunStopped(f"stopped after {self._stop_after}")
        return results

    def _run_one(self, step: Step) -> Any:
        checkpoint_file = f"{step.name}.json"
        if checkpoint_file in self._finished:
            log.info("%s: finished earlier in this run", step.name)
            return self._journal.read_json(checkpoint_file)
        result = self._with_retries(step)
        if step.is_finished(result):
            self._journal.write_json(checkpoint_file, result)
        return result

    def _with_retries(self, step: Step) -> Any:
        retry_delay = step.pause if self._pause is None else self._pause
        for retries_left in range(step.retries, 0, -1):
            try:
                return step.action()
            except Exception:
                log.exception("%s failed; %d retries left", step.name, retries_left)
                time.sleep(retry_delay.total_seconds())
        return step.action()
