"""Build marts that pass their checks by quarantining invalid rows instead of failing the run."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from carbonpanel.plans.build import CheckReport, build_models, check_models
from carbonpanel.plans.steps import StepRunner, Step
from carbonpanel.quality.screening import QUARANTINE_RULES, screen
from carbonpanel.storage.warehouse import INTERMEDIATE, MARTS, Warehouse


def build_with_quarantine(warehouse: Warehouse, run_time: datetime) -> CheckReport:
    """Validate both sources, build the downstream layers from the valid rows, and run all checks.

    Each staging view points to `<name>_kept` until its next regular build. Until then, any build
    or check first revalidates sources that have been reloaded. Rejected rows are written to
    `<name>_quarantined`, with their `source`, the `reason` and their number of `copies`.
    """
    steps = (
        Step(model.name, partial(screen, warehouse, model))
        for model in QUARANTINE_RULES
    )
    StepRunner(warehouse.spark).run(*steps)
    build_models(warehouse, run_time, INTERMEDIATE, MARTS)
    return check_models(warehouse)
