"""Typed scans, schema lifting, file catalogs and sinks."""
