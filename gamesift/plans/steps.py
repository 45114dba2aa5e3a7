"""Helpers for running job steps so that one failure does not stop the others."""

import logging
from collections.abc import Callable, Mapping
from typing import Any

Report = dict[str, Any]

logger = logging.getLogger("gamesift")


class StepsFailed(RuntimeError):
    """Raised after all steps have run if any failed. `report` holds each step's outcome."""

    def __init__(self, report: Report):
        errors = {
            name: outcome["error"]
            for name, outcome in report.items()
            if not outcome["succeeded"]
        }
        super().__init__(f"failed steps: {errors}")
        self.report = report


def attempt(step: Callable[[], Any]) -> Report:
    """Run a step and return a `succeeded` flag with its `result` or `error`."""
    try:
        return {"succeeded": True, "result": step()}
    except Exception as error:
        logger.exception("a step failed")
        return {"succeeded": False, "error": format_error(error)}


def report_or_raise(outcomes: Report) -> Report:
    """Return the named `attempt` outcomes as the job report, or raise `StepsFailed` if any step failed."""
    if not all(outcome["succeeded"] for outcome in outcomes.values()):
        raise StepsFailed(outcomes)
    return outcomes


def run_steps(steps: Mapping[str, Callable[[], Any]]) -> Report:
    """Run every step in order, then raise `StepsFailed` if any failed."""
    return report_or_raise({name: attempt(step) for name, step in steps.items()})


def format_error(error: Exception) -> str:
    """Format an error as a single line, without the JVM stack trace."""
    return f"{type(error).__name__}: {error}".splitlines()[0]


def with_total(counts: Mapping[str, int]) -> dict[str, int]:
    return {**counts, "total": sum(counts.values())}
