"""A time budget for maintenance jobs.

Retention purges run inside a fixed time budget. The steps of a run share one
Spark job group; when the budget runs out, a timer cancels every job of the
group. Steps that write output do so through Spark's commit protocol, so a
cancelled write leaves nothing behind, and a step not yet started is skipped.
"""

from __future__ import annotations

import threading
import time
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession

SUCCESS = "SUCCESS"
TIMED_OUT = "TIMED_OUT"
_GROUP_PROPERTIES = ("spark.jobGroup.id", "spark.job.description", "spark.job.interruptOnCancel")


class Budget:
    """Runs steps until ``seconds`` have passed since it was opened.

    Use as a context manager. ``run`` skips a step once the budget is spent
    and reports a step the timer cancelled; ``status`` is TIMED_OUT when any
    step was skipped or cancelled. ``None`` means no limit.
    """

    def __init__(self, spark: SparkSession, seconds: float | None, name: str = "budget"):
        self.spark = spark
        self.seconds = seconds
        self.group = f"{name}-{uuid.uuid4().hex}"
        self.expired = False
        self._fired = threading.Event()
        self._timer: threading.Timer | None = None
        self._deadline: float | None = None
        self._saved: dict = {}

    def __enter__(self) -> "Budget":
        sc = self.spark.sparkContext
        # The caller's own job group, if any, comes back on exit.
        self._saved = {k: sc.getLocalProperty(k) for k in _GROUP_PROPERTIES}
        sc.setJobGroup(self.group, "time-limited maintenance run", interruptOnCancel=True)
        if self.seconds is not None:
            wait = max(float(self.seconds), 0.0)
            self._deadline = time.monotonic() + wait
            self._timer = threading.Timer(wait, self._cancel)
            self._timer.daemon = True
            self._timer.start()
        return self

    def _cancel(self) -> None:
        self._fired.set()
        self.spark.sparkContext.cancelJobGroup(self.group)

    def __exit__(self, *exc) -> bool:
        if self._timer is not None:
            self._timer.cancel()
        sc = self.spark.sparkContext
        for key, value in self._saved.items():
            sc.setLocalProperty(key, value)
        return False

    def spent(self) -> bool:
        return self._fired.is_set() or (self._deadline is not None and time.monotonic() >= self._deadline)

    def run(self, step: Callable[[], object]) -> bool:
        """Run ``step`` if time remains. False when it was skipped or cancelled."""
        if self.expired or self.spent():
            self.expired = True
            return False
        try:
            step()
        except Exception:
            if self._fired.is_set():
                self.expired = True
                return False
            raise
        return True

    @property
    def status(self) -> str:
        return TIMED_OUT if self.expired else SUCCESS
