"""ledgerlake: company financial statements from XBRL company facts, on Spark.

The package lands raw company-facts documents as flat datapoints, picks one
annual value per company, fiscal year and line item, fills documented gaps
by formula while recording provenance, loads a checked star schema and
computes cash-flow, profitability, liquidity, leverage, growth and peer
metrics.  Every step is a DataFrame transformation, so the same code runs on
a laptop and on a cluster.
"""

__version__ = "0.1.0"
