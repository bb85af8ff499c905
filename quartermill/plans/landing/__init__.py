"""Ingestion of landing zone files and workbooks, CSV extracts, and the document library listing."""
