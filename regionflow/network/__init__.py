"""Iterative graph algorithms over the links between towns.

Each iteration is a join and an aggregation, and only a convergence metric is collected to the
driver. State is checkpointed to shared storage every few iterations, which truncates lineage and
limits recomputation after an executor failure to those iterations.
"""
