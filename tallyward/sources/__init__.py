"""Readers for tables and workbooks, and writers for exports, reports and stored tables."""
