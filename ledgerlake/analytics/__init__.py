"""Analyses of the Silver ledger and the Gold marts, by currency, budget, account and merchant."""
