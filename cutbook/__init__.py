"""Change tracking and reporting for financial transactions delivered as full daily snapshots (cuts).

Use `cutbook.jobs.daily.run_daily` to maintain a warehouse and `cutbook.queries` to query it.
See the README for the input format and the warehouse layers.
"""

__version__ = "0.1.0"
