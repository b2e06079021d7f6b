"""Job supply and migration flow analytics on PySpark.

See the README for an overview and :mod:`regionflow.queries` to get started.
"""
