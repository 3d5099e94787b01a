"""Structured Streaming jobs that update a warehouse as rows and files arrive.

A correction may arrive years after its transaction, so no job uses a watermark and late data is
never dropped. Results do not depend on arrival order, batch boundaries or restarts.
"""
