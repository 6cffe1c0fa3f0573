"""Warehouse builders, reports, checks, incremental loads, estimates and models."""
