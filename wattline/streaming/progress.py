"""Running a query to the end of its source while counting the rows it drops as late."""

from __future__ import annotations

import logging

from pyspark.sql.streaming import StreamingQuery

POLL_SECONDS = 2

logger = logging.getLogger(__name__)


def run_to_end(query: StreamingQuery) -> int:
    """Wait for ``query`` and return the number of rows dropped as late in all its micro-batches.

    Spark keeps only the latest progress reports, so they are gathered while the query runs.
    """
    dropped: dict[int, int] = {}
    ended = False
    while not ended:
        ended = bool(query.awaitTermination(POLL_SECONDS))
        for report in query.recentProgress:
            late = sum(op.get("numRowsDroppedByWatermark", 0) for op in report.get("stateOperators") or [])
            dropped[report["batchId"]] = max(late, dropped.get(report["batchId"], 0))
    total = sum(dropped.values())
    logger.info("%d rows dropped as late in %d micro-batches", total, len(dropped))
    return total
