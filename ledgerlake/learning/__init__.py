"""Machine learning on the ledger: categorisation, forecasts, segmentation and billing schedules."""
