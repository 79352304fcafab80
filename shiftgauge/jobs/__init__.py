"""Batch jobs that write to a warehouse. Each can be rerun without duplicating rows."""
