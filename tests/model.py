"""A tick-by-tick model of the counting rules, in plain Python, for tests.

It walks every tick in order like the live job does: a batch closes at its
tick, stale messages are dropped against that tick, the window count sums the
last n batches, and a key stays visible while it had a batch in the last 2W
(the zero-fill feed) or in the last W.
"""

from collections import defaultdict


def model_hit_counts(requests, slide_ms, window_ms):
    """requests: iterable of (key, event_ms, hits, arrival_ms) -> {(key, tick): count}."""
    batches = defaultdict(lambda: defaultdict(int))  # tick -> key -> hits
    for key, event_ms, hits, arrival_ms in requests:
        b = (arrival_ms // slide_ms + 1) * slide_ms
        if event_ms > b - window_ms:
            batches[b][key] += hits
            batches[b].setdefault(key, 0)
    if not batches:
        return {}
    out = {}
    first, last = min(batches), max(batches) + 3 * window_ms
    t = first
    while t <= last:
        # zero-fill feed: keys with a batch in (t - 2W, t]; summed over (t - 3W + 2S .. t]
        keys = set()
        for b in range(t - 3 * window_ms + 2 * slide_ms, t + 1, slide_ms):
            keys.update(batches.get(b, {}).keys())
        for key in keys:
            out[(key, t)] = sum(
                batches.get(b, {}).get(key, 0) for b in range(t - window_ms + slide_ms, t + 1, slide_ms)
            )
        t += slide_ms
    return out
