"""Reconcile a shop's orders against payments and refunds on Spark, and flag anomalies."""

from tallyhouse.books import Books
from tallyhouse.feeds import FEEDS, ORDERS, PAYMENTS, REFUNDS, InputError
from tallyhouse.options import OptionError, RunOptions, Thresholds
from tallyhouse.plans.outputs import MissingOutputs, RunFolder
from tallyhouse.plans.run import reconcile
from tallyhouse.session import get_session

__all__ = [
    "FEEDS",
    "ORDERS",
    "PAYMENTS",
    "REFUNDS",
    "Books",
    "InputError",
    "MissingOutputs",
    "OptionError",
    "RunFolder",
    "RunOptions",
    "Thresholds",
    "get_session",
    "reconcile",
]
