"""Built-in queries. Each takes a SparkSession and a warehouse directory and returns a DataFrame.

Queries never modify the warehouse. A query named after a job or stream runs it in a sandbox and
returns the output written there.

`sql/` contains the equivalent queries in plain SQL; see `shiftgauge.queries.equivalent_sql`.
"""
