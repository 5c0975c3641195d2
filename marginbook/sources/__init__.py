"""Readers and writers for feed tables, saved responses, workbooks, CSV reports, stored tables."""
