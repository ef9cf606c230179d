"""Ingestion of data dictionary exports stored in workbooks."""
