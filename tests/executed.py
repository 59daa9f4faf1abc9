"""Helpers for inspecting a query's executed plan and runtime metrics."""

from __future__ import annotations


def get_final_plan(df):
    """Run the query and return its final adaptive query execution (AQE) plan as text."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def measured(frame, kind, metric, mentioning=""):
    """Run the query and sum ``metric`` over plan nodes of class ``kind`` whose output contains ``mentioning``."""
    frame.collect()
    total = 0
    stack = [frame._jdf.queryExecution().executedPlan()]
    while stack:
        node = stack.pop()
        class_name, children = node.getClass().getSimpleName(), node.children()
        if class_name == "AdaptiveSparkPlanExec":
            stack.append(node.executedPlan())
        elif class_name.endswith("QueryStageExec"):
            stack.append(node.plan())
        elif class_name == kind and mentioning in node.output().toString():
            total += node.metrics().apply(metric).value()
        stack.extend(children.apply(i) for i in range(children.size()))
    return total


def count_shuffled_rows(frame, mentioning=""):
    """Run the query and return the number of shuffle records written."""
    return measured(frame, "ShuffleExchangeExec", "shuffleRecordsWritten", mentioning)
