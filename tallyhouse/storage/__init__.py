"""Storage for jobs: scratch space, incrementally written tables, and typed CSV files."""
