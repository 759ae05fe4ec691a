"""Resumable streaming jobs and stateful micro-batch operators.

Simple aggregates use Spark's state store. Order-dependent state is persisted in state tables:
each micro-batch runs the batch operator over its input and the few state rows it affects, so
results and hot-key splitting match batch execution.
"""
