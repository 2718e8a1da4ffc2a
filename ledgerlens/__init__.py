"""Sales and text analytics on Spark.

Every operator is a lazy ``DataFrame -> DataFrame`` function built from Spark's
DataFrame and SQL APIs, so Catalyst plans, prunes and pushes down the work and
the same code runs on a laptop or a cluster.

Layout:

* ``sources``   reading and writing tables and files, synthetic data
* ``functions`` column expressions shared by many operators (money, dates, words)
* ``operators`` reports, rankings, estimates and table maintenance
* ``plans``     end-to-end jobs over a folder of tables, the dashboard and SQL access
* ``streaming`` Structured Streaming versions of the ingest and report jobs
"""

__version__ = "0.1.0"
