"""Batch jobs. Each takes a `Warehouse`, writes tables atomically, logs its run, and is safe to rerun.

Open the warehouse with `dry_run=True` to have any job report what it would write without writing it.
"""
