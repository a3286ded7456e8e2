"""Hand result bodies to a delivery callback, from the executors, without retries."""

from __future__ import annotations

import logging
import sys
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import DataFrame

log = logging.getLogger(__name__)

# Ships the functions below with the task, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def log_body(batch_end: object, body: str) -> None:
    """Delivery to the log, for jobs that name no receiver."""
    log.info("batch %s: %s", batch_end, body)


def deliver(bodies: DataFrame, callback: Callable[[object, str], None]) -> None:
    """Call ``callback(batch_end, body)`` for every row; a failure is logged and skipped."""

    def send(rows):
        for row in rows:
            try:
                callback(row["batch_end"], row["body"])
            except Exception as exc:
                log.warning("delivery of batch %s failed: %s", row["batch_end"], exc)

    bodies.foreachPartition(send)
