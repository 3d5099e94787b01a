"""Historical analysis of the Bronze log: versions, loads, late arrivals and restatements."""
