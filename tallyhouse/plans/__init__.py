"""End-to-end jobs that compose the operators, run them and write the results."""
