"""Flows that write: lake snapshot, day-partitioned raw table, published models, full refresh."""
