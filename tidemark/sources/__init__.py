"""Readers: tables, change records, snapshots and exports."""
