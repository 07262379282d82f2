"""Run dependent steps in order, with retries and support for resuming an interrupted run."""

import logging
from collections.abc import Callable, Mapping
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from cartlake.sinks.folder import Folder

log = logging.getLogger(__name__)


class StepFailedError(RuntimeError):
    """Raised when a step fails on every attempt. Downstream steps are not started."""


class RunJournal:
    """Durable event log for one run, with a small JSON file for each attempt's start and another for its outcome."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = Folder(spark, path)

    def record(self, step: str, attempt: int, event: str, detail: str = "") -> None:
        entry = {
            "step": step,
            "attempt": attempt,
            "event": event,
            "at": datetime.now(UTC).isoformat(),
        }
        self._folder.create_json(
            f"{step}.{attempt}.{event}.json", entry | {"detail": detail}
        )
        log.info("%s, attempt %d: %s", step, attempt, event)

    def attempts(self, step: str) -> int:
        return self._count(step, "started")

    def succeeded(self, step: str) -> bool:
        return self._count(step, "succeeded") > 0

    def _count(self, step: str, event: str) -> int:
        return sum(
            name.startswith(f"{step}.") and name.endswith(f".{event}.json")
            for name in self._folder.names()
        )


def run_steps(
    steps: Mapping[str, Callable[[], None]], journal: RunJournal, retries: int = 1
) -> None:
    """Run the steps in order, skipping those the journal records as succeeded. Each step must be idempotent."""
    for name, step in steps.items():
        if not journal.succeeded(name):
            _run_step(name, step, journal, retries)


def _run_step(
    name: str, step: Callable[[], None], journal: RunJournal, retries: int
) -> None:
    first_attempt = journal.attempts(name) + 1
    for attempt in range(first_attempt, first_attempt + retries + 1):
        journal.record(name, attempt, "started")
        try:
            step()
        except Exception as error:
            journal.record(name, attempt, "failed", f"{type(error).__name__}: {error}")
            if attempt == first_attempt + retries:
                raise StepFailedError(
                    f"{name} failed on {retries + 1} attempts: {error}"
                ) from error
        else:
            journal.record(name, attempt, "succeeded")
            return
