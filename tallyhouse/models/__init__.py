"""Trained models that complement the fixed rules. Each is fitted on all rows, without sampling."""
