"""The refresh cadence runs one refresh at a time and queues late ticks."""

import threading
import time

from claimslake.jobs import run_on_schedule


def test_overlapping_run_is_queued_not_overlapped():
    active, starts = [], []
    lock = threading.Lock()

    def refresh():
        with lock:
            active.append(1)
            assert len(active) == 1
        starts.append(time.monotonic())
        time.sleep(0.15 if len(starts) == 1 else 0.0)   # the first run overruns its interval
        with lock:
            active.pop()

    run_on_schedule(refresh, interval_seconds=0.1, runs=3)
    assert len(starts) == 3
    assert starts[1] - starts[0] >= 0.15            # the second tick waited for the first run
    assert starts[2] - starts[0] >= 0.2 - 0.01       # and the cadence continues afterwards
