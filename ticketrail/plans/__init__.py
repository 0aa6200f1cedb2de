"""Batch jobs that load orders, keep order tables current and publish the daily report."""
