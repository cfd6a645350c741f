"""Month-end close. Late-arriving data is posted as an adjustment; closed months are immutable."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.books import Books
from tallyhouse.functions.clock import month_of
from tallyhouse.functions.money import money_sum
from tallyhouse.operators.cleaning import union_by_name, filter_successful_payments
from tallyhouse.storage.tables import AppendOnlyTable

_POSTING_SCHEMA = (
    "close_month DATE, order_month DATE, orders_placed BIGINT, payments_success_sum DECIMAL(38,4), "
    "refunds_sum DECIMAL(38,4), net_revenue DECIMAL(38,4), adjustment BOOLEAN"
)


def postings(books: Books) -> DataFrame:
    """Compute the revenue delta that each export month contributes to each order month.

    A payment or refund counts once per dated row of its order, in the first close by which both
    have been exported. A single join therefore yields every close without recomputation. Both
    sides are pre-aggregated by month, so even a heavily skewed order id has only a few rows.
    """
    export_month = month_of("exported_at")
    order_month = month_of("order_datetime")
    orders = (
        books.orders.dropna(subset="order_datetime")
        .groupBy(
            "order_id",
            export_month.alias("close_month"),
            order_month.alias("order_month"),
        )
        .agg(F.count("*").alias("order_rows"))
    )
    transactions = (
        union_by_name(filter_successful_payments(books.payments), books.refunds)
        .groupBy("order_id", export_month.alias("money_month"))
        .agg(
            money_sum("paid_amount").alias("paid"),
            money_sum("refund_amount").alias("refunded"),
        )
    )
    posted_amounts = orders.join(transactions, "order_id").select(
        F.greatest("close_month", "money_month").alias("close_month"),
        "order_month",
        *(
            (F.col("order_rows") * F.col(name)).alias(name)
            for name in ("paid", "refunded")
        ),
    )
    paid = money_sum("paid")
    refunded = money_sum("refunded")
    return (
        union_by_name(orders, posted_amounts)
        .groupBy("close_month", "order_month")
        .agg(
            F.coalesce(F.sum("order_rows"), F.lit(0)).alias("orders_placed"),
            paid.alias("payments_success_sum"),
            refunded.alias("refunds_sum"),
            (paid - refunded).alias("net_revenue"),
        )
        .filter("orders_placed <> 0 OR payments_success_sum <> 0 OR refunds_sum <> 0")
        .withColumn("adjustment", F.col("order_month") < F.col("close_month"))
    )


class PeriodCloseLedger:
    """An append-only ledger of postings. Months close in order and are never reposted."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._postings = AppendOnlyTable(
            spark, folder, _POSTING_SCHEMA, ["close_month", "order_month"]
        )

    def close(self, books: Books, before: date | None = None) -> None:
        """Close the months after the last posted one, only those ended by ``before`` if given."""
        pending = postings(books.exported(before=before and before.replace(day=1)))
        if last_closed_month := self.read().agg(F.max("close_month")).first()[0]:
            pending = pending.filter(F.col("close_month") > last_closed_month)
        self._postings.append(self._postings.next_commit(), pending)

    def read(self) -> DataFrame:
        return self._postings.read()
