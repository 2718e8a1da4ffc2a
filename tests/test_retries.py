"""Results stay exact when tasks fail and are retried.

Runs in a separate process whose local master allows task retries; a Python
filter makes the first attempt of some tasks fail part way through.
"""

import json
import os
import subprocess
import sys
import textwrap

SCRIPT = textwrap.dedent("""
    import json, sys
    from pyspark import TaskContext
    from pyspark.sql import SparkSession, functions as F, types as T
    from ledgerlens.operators import estimates, reports
    from ledgerlens.sources.tables import read_text_lines, read_transactions

    spark = (SparkSession.builder.master("local[4,4]").config("spark.ui.enabled", "false")
             .config("spark.sql.shuffle.partitions", "4").getOrCreate())
    spark.sparkContext.setLogLevel("OFF")
    spark.sparkContext.setCheckpointDir(sys.argv[2])

    marker_dir = sys.argv[2]

    def flaky(value):
        ctx = TaskContext.get()
        if ctx.attemptNumber() == 0 and ctx.partitionId() % 2 == 0 and value is not None and value % 7 == 0:
            open(f"{marker_dir}/failed-{ctx.stageId()}-{ctx.partitionId()}", "w").close()
            raise RuntimeError("simulated executor loss")
        return True

    flaky_udf = F.udf(flaky, T.BooleanType())
    sales = read_transactions(spark, sys.argv[1]).repartition(6)
    shaky = sales.where(flaky_udf("transaction_id"))
    lines = read_text_lines(spark, sys.argv[1]).repartition(6)
    shaky_lines = lines.where(flaky_udf("line_id"))
    out = {
        "quality": [list(r) for r in reports.quality_counts(shaky).collect()],
        "quality_clean": [list(r) for r in reports.quality_counts(sales).collect()],
        "kpis": [list(r) for r in reports.kpis(shaky).collect()],
        "kpis_clean": [list(r) for r in reports.kpis(sales).collect()],
        "words": sorted(map(list, estimates.heavy_words(shaky_lines).collect())),
        "words_clean": sorted(map(list, estimates.heavy_words(lines).collect())),
    }
    print("RESULT" + json.dumps(out))
""")


def test_aggregates_exact_under_task_retries(small_tables, tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = dict(os.environ, PYTHONPATH=repo + os.pathsep + os.environ.get("PYTHONPATH", ""))
    done = subprocess.run([sys.executable, "-c", SCRIPT, small_tables, str(tmp_path)], capture_output=True,
                          text=True, env=env, cwd=repo, timeout=600)
    lines = [line for line in done.stdout.splitlines() if line.startswith("RESULT")]
    assert lines, done.stderr[-2000:]
    out = json.loads(lines[0][len("RESULT"):])
    assert len(list(tmp_path.glob("failed-*"))) >= 3
    assert out["quality"] == out["quality_clean"]
    assert out["kpis"] == out["kpis_clean"]
    assert out["words"] == out["words_clean"]
