"""DataFrame-to-DataFrame operators: staging, marts, quality, ledger, change decoding."""
