"""Physical plan shape of the report: pruned scan, pushed filter, one shuffle, no Python."""

import os

from weatherlens.operators import report
from weatherlens.sources.tables import read_table


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def formatted(df):
    jvm = df.sparkSession._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_report_plan(spark, data_root):
    obs = read_table(spark, os.path.join(data_root, "sf0.001"), "observations")
    for compat in (False, True):
        text = formatted(report.window_report(obs, compat=compat))
        assert text.count("Arguments: hashpartitioning(") == 1, text
        assert "PushedFilters: [IsNotNull(datetime)]" in text
        assert "ReadSchema: struct<datetime:timestamp,description:string,temp:decimal(10,2),name:string>" in text
        assert "ArrowEvalPython" not in text and "BatchEvalPython" not in text
        assert "partial_" in text
