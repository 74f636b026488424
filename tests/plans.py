"""Helpers that check physical plans for operators that do not scale."""

import contextlib
import io
import re

import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame as ClassicDataFrame

_UNSCALABLE_OPERATORS = {
    "a cross join": r"CartesianProduct|BroadcastNestedLoopJoin",
    "a row-at-a-time Python function": r"BatchEvalPython",
    "a window over one partition": r"Window .*\n.*Sort .*\n.*Exchange SinglePartition",
}


def get_physical_plan(table: DataFrame) -> str:
    return table._jdf.queryExecution().executedPlan().toString()


def get_exchange_columns(table: DataFrame) -> set[str]:
    """Return the names of all columns that the plan shuffles or broadcasts."""
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        table.explain("formatted")
    return set(
        re.findall(
            r"(\w+)#", " ".join(re.findall(r"Exchange\nInput .*", plan.getvalue()))
        )
    )


def assert_scalable(table: DataFrame) -> str:
    plan = get_physical_plan(table)
    for description, pattern in _UNSCALABLE_OPERATORS.items():
        assert not re.search(pattern, plan), f"the plan has {description}:\n{plan}"
    return plan


@contextlib.contextmanager
def checking_every_step():
    """Assert that every DataFrame checkpointed or saved in this context has a scalable plan.

    Yields the list of these intermediate plans, which no longer appear in the final plan.
    """
    checkpoint = ClassicDataFrame.checkpoint
    save = DataFrameWriter.save
    plans = []

    def checked_checkpoint(table):
        plans.append(assert_scalable(table))
        return checkpoint(table)

    def checked_save(writer, *args, **kwargs):
        plans.append(assert_scalable(writer._df))
        return save(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(ClassicDataFrame, "checkpoint", checked_checkpoint)
        patch.setattr(DataFrameWriter, "save", checked_save)
        yield plans
