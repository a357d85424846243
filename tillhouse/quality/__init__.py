"""Data-quality rules for the source extract.

A check returns one row per violation, with the rule name in the `rule` column. Rules that share an input
are evaluated in one pass. Violations are rare, so most checks scan the raw rows and deduplicate only
their output. Rules never raise on bad data: a rule skips any row that is missing a value it needs.
"""
