"""Operators that prepare text for training language models.

Each module holds one operator with a general interface over DataFrames, and
the jobs over a folder of tables that apply it. The operators never collect
documents, links or groups to the driver; what is sent to every task has a
fixed bound, stated where it is built.
"""
