"""Batch jobs that write tables.

Each job takes a session, an input folder and a ``target`` folder, and returns a result read from
its output. Every job is safe to interrupt and rerun. Without a target it is a dry run: tables are
written to shared scratch space and kept for the lifetime of the application.
"""


class ControlTotalError(RuntimeError):
    """Raised when control totals do not reconcile, aborting the job before it publishes them."""
