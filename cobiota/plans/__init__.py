"""Spark plan utilities for truncating lineage, mitigating key skew and running jobs concurrently."""
