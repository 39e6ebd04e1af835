"""Counting settings: slide, window and site, validated once up front."""

from __future__ import annotations

from dataclasses import dataclass

# Defaults of the counting job: a 2 s slide (also the batch interval),
# a 10 s trailing window and the site "hq".
DEFAULT_SLIDE_MS = 2000
DEFAULT_WINDOW_MS = 10000
DEFAULT_SITE = "hq"
# The rate limit that reports and notices use unless told otherwise.
HITS_PER_WINDOW = 100


class InvalidSettings(ValueError):
    """Raised when slide and window cannot describe a sliding count."""


def settings_problem(slide_ms, window_ms) -> str | None:
    """Return the first rule the pair breaks, or None when it is usable.

    The rules, in order: both values present ('missing'), a positive slide
    ('slide'), a window of at least one second so that the store TTL is not
    zero ('short_window'), and a window that is a whole number of slides
    ('not_multiple').
    """
    if slide_ms is None or window_ms is None:
        return "missing"
    if slide_ms <= 0:
        return "slide"
    if window_ms < 1000:
        return "short_window"
    if window_ms % slide_ms != 0:
        return "not_multiple"
    return None


@dataclass(frozen=True)
class MeterSettings:
    """Slide S, window W and site of one counting job.

    Ticks are the multiples of S since the epoch.  A message arriving at
    ``a`` belongs to the batch ``(floor(a / S) + 1) * S`` and is admitted iff
    its event time is newer than ``batch - W``.  The count of a key at tick
    ``t`` sums admitted hits of batches in ``(t - W, t]``; a key stays
    visible, at zero, until ``3W - 2S`` after its last batch.
    """

    slide_ms: int = DEFAULT_SLIDE_MS
    window_ms: int = DEFAULT_WINDOW_MS
    site: str = DEFAULT_SITE

    def __post_init__(self):
        problem = settings_problem(self.slide_ms, self.window_ms)
        if problem is not None:
            raise InvalidSettings(
                f"slide_ms={self.slide_ms}, window_ms={self.window_ms}: {problem}"
            )

    @property
    def slides_per_window(self) -> int:
        """n = W / S, the number of ticks a batch's hits are counted at."""
        return self.window_ms // self.slide_ms

    @property
    def ticks_per_batch(self) -> int:
        """3n - 1: ticks at which one batch makes its key appear."""
        return 3 * self.slides_per_window - 1

    @property
    def ttl_ms(self) -> int:
        """Store time to live: the window in whole seconds, as milliseconds."""
        return (self.window_ms // 1000) * 1000
