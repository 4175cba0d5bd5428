"""vaultline: a Spark-native change-data-capture and reporting engine for bank data.

Customers, accounts and transactions arrive as row-change envelopes; the library
decodes them, lands after-images as Parquet, validates and loads each landed file
once, cleans and joins the records, and publishes reporting marts, data-quality
audits and ledger checks. Everything is expressed as DataFrame operations so that
Catalyst plans the work and the same code runs on one machine or a large cluster.
"""

__version__ = "0.1.0"
