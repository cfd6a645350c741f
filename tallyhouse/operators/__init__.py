"""Reusable DataFrame transformations.

The reconciliation pipeline runs ``cleaning``, ``totals``, ``fences``, ``rules``, ``explanations``
and ``summaries``, in that order. ``joins``, ``scans``, ``quantiles`` and ``components`` are
domain-independent, skew-resistant implementations of joins, window functions, percentiles and
connected components.
"""
