"""Schemas and required columns for the orders, payments and refunds feeds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

SUCCESS = "SUCCESS"
FAILED = "FAILED"
REVERSED = "REVERSED"


class InputError(ValueError):
    """Raised when an input cannot be reconciled because of its format or schema."""


@dataclass(frozen=True)
class Feed:
    """Maps the column roles shared by orders, payments and refunds to a feed's column names.

    ``export_schema`` is the full schema of the shop's exports. Streaming jobs declare it; batch
    jobs need only the ``required`` columns and pass any others through.
    """

    kind: str
    id_column: str
    time_column: str
    amount_column: str
    export_schema: str
    text_columns: tuple[str, ...] = ()

    @property
    def table(self) -> str:
        return f"raw_{self.kind}"

    @property
    def keys(self) -> tuple[str, ...]:
        """The key columns that must be non-null for a row to be reconciled."""
        return tuple(dict.fromkeys((self.id_column, "order_id")))

    @property
    def required(self) -> tuple[str, ...]:
        return (*self.keys, self.time_column, self.amount_column, *self.text_columns)

    @property
    def clean_schema(self) -> str:
        """``export_schema`` after the timestamp and amount columns are parsed."""
        return self.export_schema.replace(
            f"{self.time_column} STRING", f"{self.time_column} TIMESTAMP_NTZ"
        ).replace(f"{self.amount_column} STRING", f"{self.amount_column} DECIMAL(18,4)")

    def check(self, raw_df: DataFrame) -> None:
        """Raise ``InputError`` listing any required columns missing from ``raw_df``."""
        missing = sorted(set(self.required) - set(raw_df.columns))
        if missing:
            raise InputError(
                f"The {self.kind} input lacks required columns: {', '.join(missing)}"
            )


ORDERS = Feed(
    kind="orders",
    id_column="order_id",
    time_column="order_datetime",
    amount_column="order_amount",
    export_schema=(
        "order_id BIGINT, customer_id BIGINT, order_datetime STRING, order_amount STRING, "
        "channel STRING, order_note STRING, exported_at TIMESTAMP_NTZ"
    ),
)
PAYMENTS = Feed(
    kind="payments",
    id_column="payment_id",
    time_column="payment_datetime",
    amount_column="paid_amount",
    text_columns=("payment_status", "gateway"),
    export_schema=(
        "payment_id BIGINT, order_id BIGINT, payment_datetime STRING, paid_amount STRING, "
        "payment_status STRING, gateway STRING, instrument_id BIGINT, exported_at TIMESTAMP_NTZ"
    ),
)
REFUNDS = Feed(
    kind="refunds",
    id_column="refund_id",
    time_column="refund_datetime",
    amount_column="refund_amount",
    export_schema=(
        "refund_id BIGINT, order_id BIGINT, refund_datetime STRING, refund_amount STRING, "
        "refund_reason STRING, exported_at TIMESTAMP_NTZ"
    ),
)
FEEDS = (ORDERS, PAYMENTS, REFUNDS)
