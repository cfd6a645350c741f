"""Ledger reports: per-order statements, cash flow, receivables and orphan payment matching."""
