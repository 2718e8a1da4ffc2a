"""Python work inside tasks runs where executors cannot import this package."""

import os
import subprocess
import sys
import textwrap

SCRIPT = textwrap.dedent("""
    import sys
    sys.path.insert(0, sys.argv[1])
    from pyspark.sql import SparkSession
    from ledgerlens.operators import estimates, python_columns
    from ledgerlens.sources.tables import read_product_costs, read_text_lines, read_transactions

    spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").getOrCreate()
    spark.sparkContext.setLogLevel("OFF")
    spark.sparkContext.setCheckpointDir(sys.argv[3])
    sales = read_transactions(spark, sys.argv[2])
    n1 = python_columns.price_tier_by_python(sales).count()
    n2 = python_columns.unit_profit_by_python(sales, read_product_costs(spark, sys.argv[2])).count()
    n3 = estimates.heavy_words(read_text_lines(spark, sys.argv[2])).count()
    print("RESULT", n1, n2, n3 > 0)
""")


def test_task_code_ships_by_value(small_tables, tmp_path):
    repo = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = {k: v for k, v in os.environ.items() if k != "PYTHONPATH"}
    done = subprocess.run([sys.executable, "-c", SCRIPT, repo, small_tables, str(tmp_path)], capture_output=True,
                          text=True, env=env, cwd=str(tmp_path), timeout=600)
    result = [line for line in done.stdout.splitlines() if line.startswith("RESULT")]
    assert result, done.stderr[-2000:]
    assert result[0].split()[3] == "True"
