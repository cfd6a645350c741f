"""Materialized results that are updated incrementally, one batch at a time.

All state is persisted, so a new instance on the same folder resumes where the previous one
stopped. Batches are raw rows matching ``Feed.export_schema``. They may overlap, be replayed or
arrive out of order.
"""
