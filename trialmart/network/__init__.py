"""Sponsor network analysis: partnerships, the collaboration graph and competitors."""
