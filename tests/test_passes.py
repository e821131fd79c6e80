"""Check that each aggregation pass gets its own arguments, even when passes run concurrently."""

import os
import socket
import stat
from operator import add
from threading import Barrier

import pytest
from hazecast.session import run_concurrently


def test_concurrent_actions_have_isolated_local_properties(spark):
    sc, barrier = spark.sparkContext, Barrier(2)

    def set_and_get_description(description: str) -> str:
        sc.setJobDescription(description)
        barrier.wait(timeout=60)
        return sc.getLocalProperty("spark.job.description")

    assert run_concurrently(
        spark,
        lambda: set_and_get_description("a"),
        lambda: set_and_get_description("b"),
    ) == ["a", "b"]
