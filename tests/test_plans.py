"""Plan shape of every job: no Python outside the per-symbol fetch, pruned
scans, and no sort of a whole table in one task."""

import contextlib
import inspect
import io
import re

import pytest

from stockyard.jobs import checks, columns
PYTHON_NODES = re.compile(r"(ArrowEvalPython|BatchEvalPython|MapInPandas|MapInArrow|FlatMapGroupsInPandas|PythonMapInArrow)")


def plan_text(df, mode="formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


SINGLE_TASK_WINDOW = re.compile(r"Window \[[^\n]*\n[^\n]*Sort \[[^\n]*\n[^\n]*Exchange SinglePartition")


def test_single_task_window_is_detected(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    df = spark.range(10).withColumn("p", F.lag("id").over(Window.orderBy("id")))
    assert SINGLE_TASK_WINDOW.search(plan_text(df, "simple"))
