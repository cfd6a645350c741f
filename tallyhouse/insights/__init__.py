"""Revenue, customer and gateway reports built on the reconciled data."""
