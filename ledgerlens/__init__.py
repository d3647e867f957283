"""ledgerlens: fraud-risk analytics for company filings on Apache Spark.

The package turns a raw feed of accounting line items into one statement per
company and period, derives financial ratios and the Altman Z and Beneish M
scores, labels suspicious statements by transparent rules, trains and evaluates
a neural classifier across the cluster, and explains every score with Shapley
attributions. Every step is a DataFrame transformation; see README.md.
"""

__version__ = "0.1.0"
