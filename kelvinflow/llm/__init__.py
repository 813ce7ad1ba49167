"""Training-data operators over text and embedding tables: near-duplicate joins, scoring, scans and tokenising.

Nothing else in the library imports this subpackage.
"""
