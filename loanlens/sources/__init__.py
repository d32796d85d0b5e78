"""Declared landing schemas, landing-table scans and the ingest job."""
