"""Helpers for inspecting Spark sessions and query plans."""

import io
import re
from contextlib import contextmanager, redirect_stdout
from unittest.mock import patch

from pyspark.sql import DataFrameWriter


def get_physical_plan(df, mode="simple"):
    """Return the DataFrame's physical plan as a string."""
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


@contextmanager
def plans_written():
    """Yield a list that captures the physical plan of every DataFrame written in the block."""
    plans = []
    original_init = DataFrameWriter.__init__

    def spy_init(writer, df):
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    with patch.object(DataFrameWriter, "__init__", spy_init):
        yield plans


def assert_no_python_or_cross_joins(plans):
    """Assert that no plan runs Python on the executors or joins without a join key."""
    for plan in plans:
        assert not re.search("Python|InPandas|InArrow|Cartesian|NestedLoop", plan), plan
