"""Short sequential models of the ordered operators, used as test oracles."""

from __future__ import annotations

from collections import defaultdict


def trunc_half(total: int) -> int:
    q = abs(total) // 2
    return q if total >= 0 else -q


def count_windows(rows, ttl_ms=None):
    """rows: (key, seq, value, ts_ms).  Returns (averages, expired, pending).

    averages: (key, window_no, last_seq, average); expired: key -> (count, sum);
    pending: key -> (seq, value) left waiting at the end.
    """
    by_key = defaultdict(list)
    for key, seq, value, ts in rows:
        if value is not None:
            by_key[key].append((ts, seq, value))
    averages, expired, pending_out = [], {}, {}
    for key, items in by_key.items():
        items.sort()
        pending, last_ts, pairs = None, None, 0
        for ts, seq, value in items:
            if ttl_ms is not None and last_ts is not None and ts - last_ts >= ttl_ms and pending is not None:
                c, s = expired.get(key, (0, 0))
                expired[key] = (c + 1, s + pending[1])
                pending = None
            if pending is None:
                pending = (seq, value)
            else:
                pairs += 1
                averages.append((key, pairs, seq, trunc_half(pending[1] + value)))
                pending = None
            last_ts = ts
        if pending is not None:
            pending_out[key] = pending
    return averages, expired, pending_out


def watermarks(rows, delay_ms=3000):
    """rows: (event_id, split_id, ts_ms, is_special) -> per row, in input order:
    (event_id, split_id, ts_ms, periodic_ms, is_late, punctuated_ms, is_late_punctuated)."""
    by_split = defaultdict(list)
    for r in rows:
        by_split[r[1]].append(r)
    out = []
    for split, items in by_split.items():
        items.sort(key=lambda r: r[0])
        max_ts, punct, first = 0, None, True
        for event_id, _, ts, special in items:
            before = max_ts - delay_ms
            late = ts is not None and not first and ts <= before
            late_p = ts is not None and punct is not None and ts <= punct
            if ts is not None:
                max_ts = max(max_ts, ts)
                if special:
                    punct = ts if punct is None else max(punct, ts)
            out.append((event_id, split, ts, max_ts - delay_ms, late, punct, late_p))
            first = False
    return out


def disorder(rows):
    """rows: (key, seq, ts_us) -> key -> (n_rows, n_out_of_order, max_delay_us)."""
    by_key = defaultdict(list)
    for key, seq, ts in rows:
        by_key[key].append((ts, seq))
    out = {}
    for key, items in by_key.items():
        items.sort()
        n_ooo, max_delay = 0, 0
        for i, (ts, seq) in enumerate(items):
            if any(s > seq for _, s in items[:i]):
                n_ooo += 1
                first = min(t for t, s in items if s > seq)
                max_delay = max(max_delay, ts - first)
        out[key] = (len(items), n_ooo, max_delay)
    return out
