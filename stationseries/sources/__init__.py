"""Readers for the stored tables, the request planner, the fetcher and the JDBC sink."""
