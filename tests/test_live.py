"""Metering by the machine's clock, user-supplied store writers, and strict parsing."""

import os

import pytest
from hitmeter.operators.messages import parse_requests
from hitmeter.plans import counting as batch
from hitmeter.plans import jobs
from hitmeter.sources.tables import LOG_SCHEMA
from hitmeter.streaming import queries


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_strict_parsing_ends_the_job(spark):
    good, bad = (0, 1, "g:c", "5,1", 9), (0, 2, "g:c", None, 9)
    assert parse_requests(spark.createDataFrame([good, good], LOG_SCHEMA), "fail").count() == 1
    with pytest.raises(Exception, match="malformed message"):
        parse_requests(spark.createDataFrame([good, bad], LOG_SCHEMA), "fail").collect()


def test_writer_job_delivers_every_change(spark, tiny):
    delivered = jobs.write_state_with(spark, tiny)
    changes = batch.state_changes(spark, tiny).select(*delivered.columns)
    assert same(delivered, changes)
