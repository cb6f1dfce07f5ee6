"""Named queries: each takes (spark, tables_root) and returns a DataFrame.

The functions here read the landed tables under ``tables_root`` and chain the
operators of ``equilake.operators``. Reference SQL beside a query states the
same result in plain SQL, for tests against an independent engine.
"""
