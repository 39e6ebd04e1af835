"""Continuous versions of the counting jobs (Structured Streaming).

The streaming counter keeps window state in Spark's state store under a
checkpoint, emits a tick's rows once the job's clock has passed it, and keeps
ticking when no messages arrive: a clock stream (a ``rate`` source when live,
clock files when replaying a stored log) is unioned in before the watermark.
"""
