"""Helpers for rule-generated expressions, which are easier to build as SQL strings."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def apply_sql(text: Column | str, body: str) -> Column:
    """Evaluate the SQL ``body`` over the variable ``text``, which is computed once however often it is referenced."""
    return F.call_function("transform", F.array(text), F.expr(f"text -> {body}"))[0]


def build_fold_sql(initial_value: str, acc_name: str, steps: list[str]) -> str:
    """Build SQL that applies ``steps`` in order to the accumulator variable ``acc_name``.

    A fold keeps the expression flat. Nesting the steps would triple its size with every rule,
    because each step references its input three times.
    """
    if not steps:
        return initial_value
    merge_sql = (
        f"({acc_name}, step) -> {_build_step_dispatch_sql(steps, 0, len(steps))}"
    )
    return f"aggregate(sequence(0, {len(steps) - 1}), {initial_value}, {merge_sql})"


def _build_step_dispatch_sql(steps: list[str], start: int, end: int) -> str:
    middle = (start + end) // 2
    if middle == start:
        return steps[start]
    return f"if(step < {middle}, {_build_step_dispatch_sql(steps, start, middle)}, {_build_step_dispatch_sql(steps, middle, end)})"
