"""Readers and writers: input tables, company-facts documents, CSV and JSON files."""
