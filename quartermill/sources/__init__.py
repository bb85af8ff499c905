"""Readers for tables, folders, delimited files and workbooks, all using an explicit schema."""
