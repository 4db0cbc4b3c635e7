"""Readers for the portfolio tables and raw scoring requests."""
