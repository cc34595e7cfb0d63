"""Audit logging of job runs to the `flow_runs` table."""

import json
import logging
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from decimal import Decimal

from stridebook.functions.times import utc_now
from stridebook.sources.warehouse import Warehouse

SUCCESS = "SUCCESS"
FAILED = "FAILED"
SKIPPED = "SKIPPED"

logger = logging.getLogger(__name__)


def new_run_id() -> str:
    """Generate an ID for a single run, or to share across all steps of a pipeline run."""
    return str(uuid.uuid4())


@dataclass
class Run:
    """Status and metrics of a job run. Jobs update `rows` and `details` while running, then return the record."""

    flow: str
    step: str
    run_id: str = field(default_factory=new_run_id)
    status: str = SUCCESS
    rows: int | None = None
    error: str | None = None
    details: dict[str, object] = field(default_factory=dict)
    started: datetime = field(default_factory=utc_now)
    # Use a timestamp as the log ID so that IDs increase without having to read the log table.
    log_id: int = field(default_factory=time.time_ns)

    def fail(self, error: str) -> None:
        """Mark the run as failed without stopping it."""
        self.status, self.error = FAILED, error


@contextmanager
def logged_run(
    warehouse: Warehouse, flow: str, step: str, run_id: str | None = None
) -> Iterator[Run]:
    """Yield a `Run` and log it on exit. Exceptions are logged as FAILED with their message, then re-raised."""
    run = Run(flow, step, run_id or new_run_id())
    try:
        yield run
    except BaseException as error:
        run.fail(f"{type(error).__name__}: {error}")
        raise
    finally:
        log_run(warehouse, run)


def log_run(warehouse: Warehouse, run: Run) -> None:
    """Append a finished run to the log."""
    ended_at = utc_now()
    record = {
        "id": run.log_id,
        "run_id": run.run_id,
        "flow_name": run.flow,
        "etape": run.step,
        "statut": run.status,
        "debut": run.started,
        "fin": ended_at,
        "duree_ms": (ended_at - run.started) // timedelta(milliseconds=1),
        "nb_lignes": run.rows,
        "erreur": run.error,
        "metadata": json.dumps(run.details, default=_json_default),
    }
    warehouse.table("flow_runs").write_records([record])
    logger.info(
        "%s / %s: %s, %s rows %s",
        run.flow,
        run.step,
        run.status,
        run.rows,
        record["metadata"],
    )


def _json_default(value: object) -> float | str:
    return float(value) if isinstance(value, Decimal) else str(value)
