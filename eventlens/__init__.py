"""eventlens: where Spark SQL workloads spend their time, from their event logs.

The library reads Spark listener event logs (plain, rolling or LZ4-compressed),
assigns their events to SQL executions, and produces DataFrames of stage metric
totals, per-task metrics, summed stage time, optimizer rule costs and call
audits of SQL scripts, with comparisons across queries.  Every operator is a
DataFrame transformation that handles many logs in one job.
"""

from eventlens.session import checkpoint_dir, make_session

__all__ = ["checkpoint_dir", "make_session"]
