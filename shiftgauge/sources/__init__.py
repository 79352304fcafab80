"""Readers and writers: warehouse tables, landing files, the event topic and databases."""
