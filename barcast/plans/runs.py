"""Base class for the daily and intraday runs: a resumable sequence of jobs in a fixed order."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import ClassVar

from barcast.sources import files
from barcast.sources.store import Store, format_run_name

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Run:
    """A pipeline run against a store, identified by ``run_time``. Each entry in ``steps`` names a job method.

    Jobs are idempotent and exchange data only through the store. Each completed job writes a success marker under
    the ``markers`` directory, so restarting the same run resumes where it stopped.
    """

    steps: ClassVar[Sequence[str]]
    markers: ClassVar[str]

    store: Store
    run_time: datetime

    def execute(
        self, steps: Sequence[str] | None = None, stop_after: str | None = None
    ) -> list[str]:
        """Run all or selected steps in order, skipping completed ones, and return those executed. Aborts on failure."""
        steps = self.steps if steps is None else steps
        unknown_steps = {*steps, stop_after} - {*self.steps, None}
        if unknown_steps:
            raise ValueError(
                f"unknown steps {sorted(unknown_steps)}; the steps are {self.steps}"
            )
        executed_steps = []
        for step in sorted(steps, key=self.steps.index):
            marker_path = self.store.path(
                f"{self.markers}/{format_run_name(self.run_time)}/{step}"
            )
            if not files.exists(self.store.spark, marker_path):
                log.info("run %s: %s", self.run_time, step)
                getattr(self, step)()
                files.touch(self.store.spark, marker_path)
                executed_steps.append(step)
            if step == stop_after:
                break
        return executed_steps
