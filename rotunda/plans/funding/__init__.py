"""Unified ledger across the three funding eras, and the donor and recipient reports built on it."""
