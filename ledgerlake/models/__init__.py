"""DataFrame transformations that build the Silver ledger and the four Gold marts."""
