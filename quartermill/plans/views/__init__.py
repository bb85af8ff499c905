"""Views that each apply one step of the period close to a full input, for tracing the lineage of a reported value.

The constant above each view is its SQL definition.
"""
