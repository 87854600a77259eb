"""Structured Streaming jobs over landed delta files."""

from orderstar.streaming.deltas import (
    delivery_status_by_day_stream,
    ingest_deltas_stream,
    monthly_sales_stream,
)

__all__ = ["delivery_status_by_day_stream", "ingest_deltas_stream", "monthly_sales_stream"]
