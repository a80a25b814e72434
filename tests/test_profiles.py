"""Column profiles: the most frequent values in order, found without sorting all values."""

import re
from collections import Counter

import pytest

from switchboard.operators.reports import profile_columns

ROWS = [("b", None, 1), ("a", None, 2), ("é", None, 10), ("", None, 10), (None, None, 1), (None, None, 3), ("b", None, 4), ("B", None, 5)]


def expected_profile(rows, columns, elem_max):
    lines = []
    for at, name in enumerate(columns):
        counts = Counter(None if row[at] is None else str(row[at]) for row in rows)
        more = f", max printed : {elem_max}" if len(counts) > elem_max else ""
        lines.append((name, f"summary - datatype :character, uniques : {len(counts)}{more}", "", len(counts), ""))
        ranked = sorted(counts.items(), key=lambda item: (-item[1], item[0] is None, (item[0] or "").encode()))
        lines += [(name, "element", value, n, f"{round(100 * n / len(rows))} %") for value, n in ranked[:elem_max]]
    return [(seq, *line) for seq, line in enumerate(lines, start=1)]


@pytest.mark.parametrize("elem_max", [1, 3, 20])
@pytest.mark.parametrize("repeats", [1, 50])
def test_profile_of_odd_values(spark, elem_max, repeats):
    """Ties, nulls, empty texts and a column without values, also in a table of 150 columns."""
    columns = [f"{name}{i}" for i in range(repeats) for name in ("text", "none", "number")]
    rows = [row * repeats for row in ROWS]
    df = spark.createDataFrame(rows, ", ".join(f"{name} {'int' if name.startswith('number') else 'string'}" for name in columns))
    assert [tuple(row) for row in profile_columns(df, elem_max=elem_max).orderBy("seq").collect()] == expected_profile(rows, columns, elem_max)


def test_profile_without_rows_or_elements(spark):
    df = spark.createDataFrame(ROWS, "text string, none string, number int")
    assert profile_columns(df.limit(0)).count() == 0
    assert profile_columns(df, elem_max=0).count() == 0


def test_values_are_not_sorted_to_rank_them(spark):
    """Only the finished lines are sorted; a sort of all distinct values would outgrow a task's memory."""
    df = spark.createDataFrame(ROWS, "text string, none string, number int")
    plan = profile_columns(df)._jdf.queryExecution().executedPlan().toString()
    assert len(re.findall(r"\bSort \[", plan)) == 1
    assert plan.count("Exchange hashpartitioning(value") == 1
