"""Generate human-readable reasons, evidence and suggested actions for flagged orders."""

from __future__ import annotations

from string import Formatter
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.clock import day_of, time_text
from tallyhouse.operators import rules


class Explanation(NamedTuple):
    """Report text for a flag. ``evidence`` is a template filled from ``_build_evidence_values``."""

    flag: str
    reason: str
    evidence: str
    suggested_action: str


# Report text for each flag, in output order.
EXPLANATIONS = (
    Explanation(
        rules.PAYMENT_MISMATCH,
        "Payment mismatch",
        "Order amount: {amount}, Successful payments sum: {paid}",
        "Verify payment records and reconcile discrepancies",
    ),
    Explanation(
        rules.OVER_REFUND,
        "Over-refund",
        "Refund sum: {refunded} exceeds order amount: {amount}",
        "Check refund process for errors or fraud",
    ),
    Explanation(
        rules.LATE_REFUND,
        "Late refund",
        "First refund at {refunded_at}, order placed at {placed_at}",
        "Ensure refunds are processed within 7 days",
    ),
    Explanation(
        rules.OFFHOURS,
        "Off-hours order",
        "Order placed at {time_of_day}",
        "Verify legitimacy of off-hours transactions",
    ),
    Explanation(
        rules.WEEKEND,
        "Weekend order",
        "Order placed on {day_name}",
        "Check if weekend policy was followed",
    ),
    Explanation(
        rules.MULTIGATEWAY,
        "Multi-gateway success",
        "Gateways used: {gateways}",
        "Verify if multiple payments were intended",
    ),
    Explanation(
        rules.OUTLIER_AMOUNT,
        "Outlier amount",
        "Order amount: {amount}",
        "Review unusual transaction amounts",
    ),
    Explanation(
        rules.INVALID_AMOUNT,
        "Invalid/negative amount",
        "Order amount: {amount}, Payment sum: {paid}, Refund sum: {refunded}",
        "Check data source for incorrect negative amounts",
    ),
)


def _build_evidence_values() -> dict[str, Column]:
    """Map each evidence template placeholder to a string column."""
    return {
        "amount": F.coalesce(F.col("order_amount").cast("string"), F.lit("null")),
        "paid": F.col("success_sum").cast("string"),
        "refunded": F.col("refund_sum").cast("string"),
        "placed_at": time_text("order_datetime"),
        "refunded_at": time_text("first_refund_time"),
        "time_of_day": F.substring_index(time_text("order_datetime"), " ", -1),
        "day_name": F.date_format(day_of("order_datetime"), "EEEE"),
        "gateways": F.to_json("gateways_used"),
    }


def _render_template(template: str, values: dict[str, Column]) -> Column:
    parts = []
    for literal, field_name, _, _ in Formatter().parse(template):
        parts += (
            [F.lit(literal), values[field_name]] if field_name else [F.lit(literal)]
        )
    return F.concat(*parts)


def _build_explanation_columns() -> list[tuple[Column, Column]]:
    """Return a (flag, rendered explanation struct) column pair for each explanation."""
    values = _build_evidence_values()
    return [
        (
            F.col(explanation.flag),
            F.struct(
                F.lit(explanation.reason).alias("reason"),
                _render_template(explanation.evidence, values).alias("evidence"),
                F.lit(explanation.suggested_action).alias("suggested_action"),
            ),
        )
        for explanation in EXPLANATIONS
    ]


def _customer_id_or_null(rule_results: DataFrame) -> Column:
    has_customer_id = "customer_id" in rule_results.columns
    return (
        F.col("customer_id")
        if has_customer_id
        else F.lit(None).cast("string").alias("customer_id")
    )


def flag_reasons(rule_results: DataFrame) -> DataFrame:
    """Return one row per triggered flag with its reason number, reason and evidence."""
    entries = F.array(
        *(F.when(flag, entry) for flag, entry in _build_explanation_columns())
    )
    exploded = rule_results.select(
        "order_id", _customer_id_or_null(rule_results), F.posexplode(entries)
    )
    return exploded.filter(F.col("col").isNotNull()).select(
        "order_id",
        "customer_id",
        (F.col("pos") + 1).alias("reason_no"),
        "col.reason",
        "col.evidence",
    )


def order_details(rule_results: DataFrame) -> DataFrame:
    """Return one record per flagged order row, with an ``anomalies`` entry per triggered flag."""
    # Concatenating zero- or one-element arrays supports codegen; filtering an array does not.
    arrays = (
        F.when(flag, F.array(entry)).otherwise(F.array())
        for flag, entry in _build_explanation_columns()
    )
    return rules.flagged_orders(rule_results).select(
        "order_id",
        _customer_id_or_null(rule_results),
        F.concat(*arrays).alias("anomalies"),
    )
