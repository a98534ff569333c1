"""Structured Streaming jobs over landed feeds: bronze ingest, quarantine,
running revenue totals with per-order state, and watermarked daily revenue."""
