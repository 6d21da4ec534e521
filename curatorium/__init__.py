"""curatorium: Spark jobs that ingest, de-duplicate, curate and report on a media wiki's catalog.

Every operator is a plain function from DataFrames to a DataFrame, so it composes with
``DataFrame.transform`` and stays inside Catalyst's optimiser. Runnable jobs in
``curatorium.plans`` read the catalog tables from a folder and call the operators.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]
