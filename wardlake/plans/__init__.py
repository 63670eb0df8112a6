"""Runnable jobs: each reads the raw zone at a root path and returns or
publishes its result. Operators live in ``wardlake.operators``; these functions
wire them to tables and locations.
"""
