"""Folds over sorted rows, run by ``mapInPandas``.

They depend only on the standard library and pandas, and the module asks
cloudpickle to ship them by value, so executors can run them without the
package being installed there.
"""

from __future__ import annotations

import bisect
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle


def fold_booking_islands(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decide booking requests that arrive island by island, each island in request order.

    An island may continue in the next frame; only its admitted windows are kept.
    They never overlap each other, so they stay sorted by start and a new window is
    checked against its one possible neighbour by bisection. A request that meets an
    active session is refused without blocking anything.
    """
    island, starts, ends = None, [], []
    for pdf in frames:
        times = (pdf[name].to_numpy().astype("datetime64[us]").astype("int64").tolist() for name in ("start_time", "end_time"))
        reasons = []
        for connector, number, busy, s, e in zip(pdf["connector_id"], pdf["_island"], pdf["active_session"], *times):
            if (connector, number) != island:
                island, starts, ends = (connector, number), [], []
            i = bisect.bisect_left(starts, e) - 1
            if i >= 0 and ends[i] > s:
                reasons.append("slot_taken")
            elif busy:
                reasons.append("active_session")
            else:
                j = bisect.bisect_left(starts, s)
                starts.insert(j, s)
                ends.insert(j, e)
                reasons.append(None)
        yield pd.DataFrame({"req_id": pdf["req_id"], "fold_reason": pd.Series(reasons, dtype=object, index=pdf.index)})


def fold_token_chains(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Decide refresh requests whose token an earlier request of the same user may have made.

    Rows come user by user in request order. ``decided`` rows are accepted already and only
    record their successor. ``known``, ``live`` and ``live_until`` (microseconds) say what the
    stored ledger holds of the presented token; ``made`` holds what the batch has changed since:
    whether the stored rows are revoked, and until when a new row is valid.
    """
    user, made = None, {}
    for pdf in frames:
        reasons = []
        for who, token, successor, at, until, decided, known, live, live_until in zip(
                *(pdf[c] for c in ("user_id", "token", "successor", "at", "valid_until", "decided", "known", "live", "live_until"))):
            if who != user:
                user, made = who, {}
            reason = None
            if not decided:
                revoked, renewed = made.get(token, (False, None))
                valid = ([live_until] if live and not revoked else []) + ([renewed] if renewed is not None else [])
                if not valid:
                    reason = "token_revoked" if known or token in made else "token_unknown"
                elif max(valid) < at:
                    reason = "token_expired"
                elif not isinstance(successor, str):
                    reason = "bad_request"
                else:
                    made[token] = (True, None)
            if reason is None:
                revoked, renewed = made.get(successor, (False, None))
                made[successor] = (revoked, max(until, renewed or until))
            reasons.append(reason)
        yield pd.DataFrame({"req_id": pdf["req_id"], "chain_reason": pd.Series(reasons, dtype=object, index=pdf.index)})


cloudpickle.register_pickle_by_value(sys.modules[__name__])
