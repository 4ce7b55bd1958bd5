"""Batch jobs that read input, apply the operators and commit tables to a warehouse.

Every job is idempotent: rerunning it after a failure or a success never loses or duplicates data.
"""
