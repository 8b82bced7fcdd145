"""Naive row-by-row reference implementations of the operators in plain Python."""

import math
from collections import Counter, defaultdict
from collections.abc import Callable, Iterable


def complete(readings: Iterable[tuple]) -> list[tuple]:
    return sorted(row for row in readings if None not in row)


def filter_finite(readings: Iterable[tuple]) -> list[tuple]:
    return [row for row in complete(readings) if math.isfinite(row[3])]


def timed(readings: Iterable[tuple]) -> list[tuple]:
    return [row for row in complete(readings) if 0 <= row[2] < 2**32]


def group_by(rows: Iterable, key: Callable) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def nan_last_key(value: float) -> tuple:
    return math.isnan(value), 0.0 if math.isnan(value) else value


def window_starts(ts: int, size: int, slide: int, offset: int = 0) -> list[int]:
    return [
        start for start in range(ts - size + 1, ts + 1) if (start - offset) % slide == 0
    ]


def group_by_arrival_window(
    readings: Iterable[tuple], size: int, slide: int, offset: int = 0
) -> dict:
    """Group readings by ``(sensor, start, end)``, each group sorted by ``seq``."""
    windows = defaultdict(list)
    for row in sorted(readings):
        for start in window_starts(math.floor(row[4].timestamp()), size, slide, offset):
            windows[row[1], start, start + size].append(row)
    return windows


def sessions(times: Iterable, gap) -> list[list]:
    groups = []
    for time in sorted(times):
        if groups and time - groups[-1][-1] <= gap:
            groups[-1].append(time)
        else:
            groups.append([time])
    return groups


def compute_watermarks(rows: Iterable[tuple], delay: int, partitions: int = 1) -> dict:
    """Return the watermark in effect when each ``(seq, partition, ts)`` row arrived, keyed by ``seq``."""
    max_times, watermarks = {}, {}
    for seq, partition, ts in sorted(rows):
        watermarks[seq] = (
            min(max_times.values()) - delay if len(max_times) == partitions else None
        )
        max_times[partition] = max(ts, max_times.get(partition, ts))
    return watermarks


def emitted_counts(
    rows: Iterable[tuple], size: int, delay: int, allowed_lateness: int
) -> list[tuple]:
    """Return ``(start, end, seq, n, is_update)`` for every window result triggered by the ``(seq, ts)`` rows."""
    counts, watermark, results = Counter(), -math.inf, []
    for seq, ts in sorted(rows):
        end = ts - ts % size + size
        if watermark < end + allowed_lateness:
            counts[end] += 1
            if end <= watermark:
                results.append((end - size, end, seq, counts[end], True))
        results += [
            (end - size, end, seq, n, False)
            for end, n in counts.items()
            if watermark < end <= ts - delay
        ]
        watermark = max(watermark, ts - delay)
    return results


def active_partition_levels(
    rows: Iterable[tuple], idle_timeout: float, progress: Iterable[tuple]
) -> list[tuple]:
    """Return each distinct watermark across active partitions, with the first ``seq`` that produced it.

    ``rows`` are (seq, partition, time, arrival) and ``progress`` is (partition, time, arrival), in seconds.
    """
    max_times = {}
    last_arrivals = {}
    first_seq_by_watermark = {}
    for seq, partition, *values in [*((None, *row) for row in progress), *rows]:
        for maxima, value in zip((max_times, last_arrivals), values):
            if value is not None:
                maxima[partition] = max(maxima.get(partition, value), value)
        active = [
            p
            for p in last_arrivals
            if p is not None
            and last_arrivals[p] >= max(last_arrivals.values()) - idle_timeout
        ]
        if seq is not None:
            first_seq_by_watermark.setdefault(
                min((max_times[p] for p in active if p in max_times), default=None), seq
            )
    return list(first_seq_by_watermark.items())
