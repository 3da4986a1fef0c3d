"""starmart: a retail star-schema warehouse built on Spark DataFrames.

Raw ERP feeds are staged (typed and masked), kept as type-2 history for
customers and products, and turned into dimensions, facts, a payment
quarantine, reports and data-quality checks.  Ingestion merges feed batches
and landed API pages into keyed lake tables with extraction cursors.
"""

__version__ = "0.1.0"
