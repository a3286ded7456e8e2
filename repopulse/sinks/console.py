"""Print the result and the running states after a batch."""

from __future__ import annotations

from itertools import groupby

from pyspark.sql import DataFrame, Row

from repopulse.operators.history import at_last_batch


def print_batch(history: DataFrame, batch_id: int) -> None:
    """Print every row of the latest batch, then each running state by language.

    The latest batch has one row per language, and only those reach the driver.
    """
    _print_rows(at_last_batch(history).collect(), history.columns[1], batch_id)


def print_batches(history: DataFrame) -> None:
    """Print every batch of a history in turn, as :func:`print_batch` prints one.

    Rows come to the driver a partition at a time, in order.
    """
    key = history.columns[1]
    rows = history.orderBy("batch_end", key).toLocalIterator()
    for end, batch in groupby(rows, key=lambda row: row["batch_end"]):
        _print_rows(list(batch), key, end)


def _print_rows(rows: list[Row], key: str, batch: object) -> None:
    rows = sorted(rows, key=lambda row: row[key])
    print(f"batch {batch}, {len(rows)} languages")
    for row in rows:
        print("  " + ", ".join(f"{name}={value}" for name, value in row.asDict(recursive=True).items()))
    for state in ("countrepository", "countoneminutepush", "AverageStar", "Toptenwords"):
        print(f"{state}: " + ", ".join(f"{row[key]}={row.asDict(recursive=True)[state]}" for row in rows))
