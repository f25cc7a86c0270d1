"""Plan checks: batch jobs stay in the JVM, prune columns and never funnel rows into one task."""

import pytest
from streamtally.plans import text_jobs

PYTHON_NODES = ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")
# Jobs whose single-partition step only merges bounded summaries: one row per
# bucket for the global rank, fixed-size sketches and a one-row total.
BOUNDED_MERGES = {"bounded_source", "approx_heavy_hitter_words", "side_output_tag_counts",
                  "accumulator_count", "accumulator_sum", "route_with_counters", "approx_distinct_words"}


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def unbounded_single_partitions(plan: str) -> list[str]:
    """Single-partition exchanges that are not fed by a keyless partial
    aggregate (one row per task, such as a global count)."""
    lines = plan.split("\n")
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            below = lines[i + 1] if i + 1 < len(lines) else ""
            if not ("HashAggregate(keys=[]" in below and "partial_" in below):
                bad.append(line.strip())
    return bad


def test_word_count_reads_only_the_text_column(spark, sf0001):
    plan = executed_plan(text_jobs.word_counts(spark, sf0001))
    assert "ReadSchema: struct<line:string>" in plan
    assert "partial_count" in plan
