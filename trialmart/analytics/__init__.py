"""Analyses of the six core tables beyond the dashboard reports."""
