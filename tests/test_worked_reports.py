"""Check each report against hand-calculated results on small datasets covering boundary cases."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tallyhouse.catalog import discover_queries
from tests.shops import (
    EXPORTED_AT,
    timestamp_str,
    order,
    payment,
    refund,
    write_dataset,
)

JUNE, JULY = date(2025, 6, 1), date(2025, 7, 1)
LATER_EXPORTED_AT = EXPORTED_AT + timedelta(days=1)
IN_JULY = datetime(2025, 7, 1)
IN_AUGUST = datetime(2025, 8, 31, 23, 45)


def datetime_at(minutes=0, days=0):
    """Return the datetime that ``timestamp_str`` formats for the same offset."""
    return datetime(2025, 6, 2, 12) + timedelta(days=days, minutes=minutes)


@dataclass(frozen=True)
class ReportCase:
    """A report's input records and its ``expected`` rows after applying the ``where`` filter."""

    expected: list[tuple]
    orders: tuple = ()
    payments: tuple = ()
    refunds: tuple = ()
    where: str = "true"


AUDIT_CASES = {
    "control_totals": ReportCase(
        orders=(order(1), order(1, "90"), order(1, time=None), order(2, time=None)),
        payments=(
            *[payment(1, 1, "1")] * 2,
            payment(1, 1, "1.00"),
            payment(None, 1, "20"),
            payment(3, 9, "300"),
            payment(4, 2, "4000"),
            payment(5, 1, "50000", status="success"),
        ),
        refunds=(refund(1, 1, "7"), refund(2, None, "5"), refund(3, 1, "junk")),
        expected=[
            ("payments", 4323, 2, 20, 300, 4000, 1, 2),
            ("refunds", 12, 0, 5, 0, 0, 7, 14),
        ],
    ),
    "unreadable_values": ReportCase(
        orders=(
            order(1, "$12.50"),
            order(None, "$3.0"),
            order(2, "$3.0"),
            order(3, None, ""),
        ),
        refunds=(refund(1, 1, "1e3", "31-02-2025 10:00"),),
        expected=[
            ("order_amount", "$9.9", 3, 2, "$12.50"),
            ("order_datetime", "", 1, 1, ""),
            ("refund_datetime", "9-9-9 9:9", 1, 1, "31-02-2025 10:00"),
        ],
    ),
    "conflicting_ids": ReportCase(
        orders=(order(1), order(1, "100.00"), order(2), order(2, "70", channel=None)),
        payments=(
            payment(1, 1, None),
            payment(1, 1, "junk", exported=LATER_EXPORTED_AT),
        ),
        expected=[
            ("orders", 2, 2, "channel,order_amount", 30),
            ("payments", 1, 2, "exported_at", None),
        ],
    ),
    # At an average of 12 rows per 15 minutes, four missed exports equal 48 rows and five equal 60.
    "export_gaps": ReportCase(
        orders=tuple(
            order(n, exported=EXPORTED_AT + timedelta(minutes=minutes))
            for minutes in (0, 75, 165)
            for n in range(48)
        ),
        expected=[
            ("orders", datetime(2025, 6, 10, 1, 15), datetime(2025, 6, 10, 2, 45), 60)
        ],
    ),
    "orphan_transactions": ReportCase(
        orders=(order(1, None, None),),
        payments=(payment(1, 1), payment(2, 9, status="FAILED"), payment(None, 9)),
        refunds=(refund(3, 8, time=None), refund(4, None)),
        expected=[
            ("payments", 2, 9, datetime_at(5), 100, "FAILED", "A"),
            ("refunds", 3, 8, None, 10, None, None),
        ],
    ),
    "overstated_payments": ReportCase(
        payments=(
            *(payment(n, n) for n in (1, 2, 3, 4, 4)),
            payment(1, 1, status="REVERSED", exported=LATER_EXPORTED_AT),
            payment(2, 2, exported=LATER_EXPORTED_AT),
            payment(3, 3, "80", exported=LATER_EXPORTED_AT),
        ),
        expected=[(1, 100, 0, 100), (2, 200, 100, 100), (3, 180, 80, 100)],
    ),
    "payment_mismatch_worklist": ReportCase(
        orders=(order(1, None), *(order(n) for n in range(2, 7))),
        payments=(
            payment(1, 3, status=" success "),
            payment(2, 4, "99.99"),
            payment(3, 5, "100.015"),
            payment(4, 6, "100.005"),
        ),
        expected=[
            (1, datetime_at(), None, 0, None, "no_amount", 0, 0),
            (2, datetime_at(), 100, 0, -100, "no_payment", 0, 0),
            (3, datetime_at(), 100, 0, -100, "no_success", 1, 100),
            (
                4,
                datetime_at(),
                100,
                Decimal("99.99"),
                Decimal("-0.01"),
                "underpaid",
                1,
                0,
            ),
            (
                5,
                datetime_at(),
                100,
                Decimal("100.015"),
                Decimal("0.015"),
                "overpaid",
                1,
                0,
            ),
        ],
    ),
    "over_refund_worklist": ReportCase(
        orders=(order(1), order(2), order(3)),
        payments=(payment(1, 1), payment(2, 2, "5"), payment(3, 3)),
        refunds=(
            refund(1, 1, "100"),
            refund(2, 1, "30", timestamp_str(days=2)),
            refund(3, 1, "-30", timestamp_str(days=2)),
            refund(4, 1, "1", timestamp_str(days=3)),
            refund(5, 2),
            refund(6, 3, "100"),
        ),
        expected=[
            (1, 100, 100, 101, 1, 1, True, datetime_at(days=3)),
            (2, 100, 5, 10, -90, 5, False, None),
        ],
    ),
    "late_refund_worklist": ReportCase(
        orders=(order(1), order(2)),
        refunds=(
            refund(1, 1, time=timestamp_str(192 * 60 - 1)),
            refund(2, 1, time=timestamp_str(192 * 60)),
            refund(3, 2, time=timestamp_str(-1, days=10)),
        ),
        expected=[
            (2, 1, datetime_at(), datetime_at(days=8), 10, 8, False),
            (3, 2, datetime_at(), datetime_at(-1, days=10), 10, 9, True),
        ],
    ),
    "negative_entries": ReportCase(
        payments=(
            payment(1, 1, "-5"),
            payment(2, 1, "5"),
            payment(3, 1, "-9", status="FAILED"),
        ),
        refunds=(refund(1, 1, "-2"), refund(2, 1, "0")),
        expected=[
            ("payments", 1, 1, datetime_at(5), -5, 0, True),
            ("refunds", 1, 1, datetime_at(days=1), -2, -2, False),
        ],
    ),
    "top_exposure_per_day": ReportCase(
        orders=(*(order(n, "10") for n in range(1, 7)), order(7, "5"), order(8, None)),
        payments=(payment(1, 7, "5"),),
        refunds=(refund(1, 7, "16"),),
        expected=[
            (date(2025, 6, 2), 1, 7, 5, 5, 16, 11),
            *((date(2025, 6, 2), n + 1, n, 10, 0, 0, 10) for n in range(1, 5)),
        ],
    ),
    "order_hour_profile": ReportCase(
        orders=(
            order(1),
            order(2, time=timestamp_str(59)),
            order(3, time=timestamp_str(-1, days=6)),
        ),
        payments=(payment(1, 1), payment(2, 3)),
        where="order_rows > 0 OR (weekday = 0 AND hour = 13)",
        expected=[
            (0, 12, 2, 200, 1, 0.5),
            (0, 13, 0, 0, 0, None),
            (6, 11, 1, 100, 0, 0),
        ],
    ),
    "flag_overlap": ReportCase(
        orders=(order(1), order(2, time=timestamp_str(days=5)), order(3), order(4)),
        payments=(payment(3, 3), payment(4, 4)),
        where="lift IS NOT NULL",
        expected=[("anomaly_payment_mismatch", "anomaly_weekend", 2, 1, 1, 0.5, 2)],
    ),
    # The quartiles are 20 and 40, so 70 is exactly on the standard 1.5 * IQR upper fence.
    "rule_threshold_sweep": ReportCase(
        orders=tuple(order(n, str(n)) for n in (10, 20, 30, 40, 70)),
        payments=tuple(
            payment(int(amount[:2]), int(amount[:2]), amount)
            for amount in ("10.5", "20.05", "30.005", "40.0005", "70")
        ),
        refunds=(
            refund(1, 10, "1", timestamp_str(-1, days=8)),
            refund(2, 20, "1", timestamp_str(days=15)),
        ),
        expected=[
            *(
                ("anomaly_payment_mismatch", decimals, decimals)
                for decimals in range(4)
            ),
            *(
                ("anomaly_late_refund", *pair)
                for pair in ((3, 2), (7, 1), (14, 1), (30, 0))
            ),
            *(
                ("anomaly_outlier_amount", *pair)
                for pair in ((1, 1), (1.5, 0), (2, 0), (3, 0))
            ),
        ],
    ),
    "iterated_outlier_fences": ReportCase(
        orders=tuple(order(n, str(n)) for n in (1, 2, 3, 4, 8, 100)),
        expected=[(1, 6, -4.875, 14.125, 1), (2, 5, -1, 7, 1), (3, 4, -0.5, 5.5, 0)],
    ),
}

LEDGER_CASES = {
    "order_running_balance": ReportCase(
        payments=(payment(1, 1, "30"), payment(2, 1, "20"), payment(3, 1, time=None)),
        refunds=(
            refund(1, 1, time=timestamp_str()),
            refund(2, 1, "15", timestamp_str(5)),
        ),
        expected=[
            (1, datetime_at(), 1, 0, 10, -10, -10),
            (1, datetime_at(5), 2, 50, 15, 25, -10),
        ],
    ),
    "refund_source_payment": ReportCase(
        payments=(
            payment(1, 1),
            payment(2, 1, "3"),
            payment(3, 1, time=timestamp_str(6)),
        ),
        refunds=(
            refund(1, 1, time=timestamp_str(4)),
            refund(2, 1, time=timestamp_str(5)),
        ),
        expected=[
            (1, 1, datetime_at(4), 10, None, None, None, None),
            (2, 1, datetime_at(5), 10, 2, datetime_at(5), 3, "A"),
        ],
    ),
    "refund_allocation": ReportCase(
        payments=(
            payment(8, 1, "30"),
            payment(7, 1, "20", timestamp_str(days=9)),
            payment(6, 1, "-4"),
        ),
        refunds=(
            refund(1, 1, "30"),
            refund(2, 1, "25"),
            refund(3, 1, "2"),
            refund(4, 2),
        ),
        expected=[
            (1, 1, 8, 30),
            (1, 2, 7, 20),
            (1, 2, None, 5),
            (1, 3, None, 2),
            (2, 4, None, 10),
        ],
    ),
    "double_charges": ReportCase(
        payments=(
            *(
                payment(n, 1, time=timestamp_str(minutes))
                for n, minutes in enumerate((0, 0, 10, 21))
            ),
            payment(3, 1, time=timestamp_str(21), exported=LATER_EXPORTED_AT),
            payment(4, 1, "99", timestamp_str(22)),
        ),
        expected=[
            (1, 1, datetime_at(), 100, 0, 0),
            (2, 1, datetime_at(10), 100, 1, 10),
        ],
    ),
    "double_refunds": ReportCase(
        refunds=(
            *(
                refund(n, 1, time=timestamp_str(minutes))
                for n, minutes in enumerate((0, 1440, 2881))
            ),
            refund(3, 2, time=timestamp_str(2881)),
        ),
        expected=[(1, 1, datetime_at(days=1), 10, 0, 1440)],
    ),
    "daily_cash_flow": ReportCase(
        orders=(order(1),),
        payments=(
            payment(1, 1, "60", timestamp_str(719)),
            payment(2, 1, "40", timestamp_str(720)),
            payment(3, 9, "1"),
        ),
        refunds=(refund(1, 1, time=timestamp_str(days=4)),),
        expected=[
            (date(2025, 6, 2), 61, 0, 61, 90, -29),
            (date(2025, 6, 3), 40, 0, 40, 0, 11),
            (date(2025, 6, 6), 0, 10, -10, 0, 1),
        ],
    ),
    "receivables_ageing": ReportCase(
        orders=(
            order(1, "1", "23-06-2025 00:01"),
            order(2, "20", "23-06-2025 00:00"),
            order(3, "300", "31-05-2025 00:00"),
            order(4, "4000", "01-04-2025 00:00"),
            order(5, "7"),
            order(6, "9", "01-07-2025 00:00"),
        ),
        payments=(
            payment(1, 2, "20", "01-07-2025 00:00"),
            payment(2, 3, "299.99"),
            payment(3, 5, "6.995"),
        ),
        where="month = DATE '2025-06-01'",
        expected=[
            (JUNE, "0-7", 1, 1),
            (JUNE, "8-30", 1, 20),
            (JUNE, "31-90", 1, Decimal("0.01")),
            (JUNE, "91+", 1, 4000),
        ],
    ),
    "orphan_payment_candidates": ReportCase(
        orders=(
            order(1),
            order(3, time=timestamp_str(9)),
            order(2, time=timestamp_str(9)),
            order(4, time=timestamp_str(20)),
        ),
        payments=(
            payment(1, 4),
            *(payment(n, 99, time=timestamp_str(n)) for n in (0, 1440, 1450)),
        ),
        expected=[
            (0, datetime_at(), 100, 1, 1, 0),
            (1440, datetime_at(1440), 100, 3, 2, 1431),
            (1450, datetime_at(1450), 100, 0, None, None),
        ],
    ),
    "month_end_close": ReportCase(
        orders=(
            order(1),
            order(1, "90", exported=IN_AUGUST),
            order(2, exported=IN_JULY),
        ),
        payments=(payment(1, 1), payment(2, 2, "7")),
        refunds=(refund(1, 1, exported=IN_JULY),),
        expected=[
            (JUNE, JUNE, 1, 100, 0, 100, False),
            (JULY, JUNE, 1, 7, 10, -3, True),
            (date(2025, 8, 1), JUNE, 1, 100, 10, 90, True),
        ],
    ),
}

INSIGHTS_CASES = {
    "revenue_rollup": ReportCase(
        orders=(
            order(1, channel=" WEB"),
            order(2, channel=""),
            order(3, time=timestamp_str(days=29)),
        ),
        payments=(payment(1, 1),),
        refunds=(refund(1, 1),),
        where="level <> 'month_channel' OR channel IS NULL",
        expected=[
            ("month_channel", JUNE, None, 1, 0, 0, 0, 1),
            ("month", JUNE, None, 2, 100, 10, 90, 1),
            ("month", JULY, None, 1, 0, 0, 0, 1),
            ("channel", None, "web", 2, 100, 10, 90, 1),
            ("channel", None, None, 1, 0, 0, 0, 1),
            ("total", None, None, 3, 100, 10, 90, 2),
        ],
    ),
    "unusual_revenue_days": ReportCase(
        orders=(order(1, time="28-01-2025 9:00"), order(2, time="29-01-2025 9:00")),
        payments=(payment(1, 1), payment(2, 2, "5")),
        where="date IN (DATE '2025-01-28', DATE '2025-01-29', DATE '2025-02-04')",
        expected=[
            (date(2025, 1, 28), 100, 100, 100, None, None, False),
            (date(2025, 1, 29), 5, 105, 105, 0, 0, True),
            (date(2025, 2, 4), 0, 5, 105, 0, 0, False),
        ],
    ),
    "time_to_payment": ReportCase(
        orders=tuple(order(n) for n in range(4)),
        payments=tuple(
            payment(n, n, time=timestamp_str(minutes))
            for n, minutes in enumerate((-1, 0, 100))
        ),
        expected=[(JUNE, 4, 1, 1, 2, 50, 90, 99)],
    ),
    "refund_cohorts": ReportCase(
        orders=(order(1), order(1, "80", exported=LATER_EXPORTED_AT)),
        refunds=tuple(
            refund(n, 1, time=timestamp_str(n)) for n in (-1, 0, 168 * 60 - 1, 168 * 60)
        ),
        expected=[(JUNE, 0, 80, 2, 20, 20, 0.25), (JUNE, 1, 80, 1, 10, 30, 0.375)],
    ),
    "customer_risk_profile": ReportCase(
        orders=(
            order(1),
            order(1, time=timestamp_str(1)),
            order(2, time=None),
            order(3, customer=2),
        ),
        payments=(payment(1, 1),),
        refunds=(refund(1, 1, "25", timestamp_str(days=8)),),
        expected=[
            (1, 3, 2, datetime_at(), datetime_at(1), 200, 50, 0.25, 2, 2),
            (2, 1, 1, datetime_at(), datetime_at(), 0, 0, None, 1, 1),
        ],
    ),
    "customer_amount_outliers": ReportCase(
        orders=(
            *(order(n, "11" if n == 0 else "10") for n in range(8)),
            *(order(n, "900" if n == 10 else "20", customer=2) for n in range(10, 17)),
        ),
        expected=[(0, 1, 11, 8, 10, 10, False)],
    ),
    "customer_order_bursts": ReportCase(
        orders=tuple(
            order(n, "1", timestamp_str(minutes))
            for n, minutes in enumerate((0, 30, 60, 60, 91))
        ),
        expected=[(2, 1, datetime_at(60), 4, 4), (3, 1, datetime_at(60), 4, 4)],
    ),
    "gateway_scorecard": ReportCase(
        payments=(
            payment(1, 1, "75", gateway=" É "),
            payment(2, 1, gateway="é"),
            payment(2, 1, gateway="é", status="FAILED", exported=LATER_EXPORTED_AT),
            payment(3, 2, "25", gateway=" "),
        ),
        expected=[
            (JUNE, "é", 2, 1, 1, 1, 75, 0.5, 0.75),
            (JUNE, None, 1, 1, 0, 1, 25, 1, 0.25),
        ],
    ),
    "gateway_failover": ReportCase(
        payments=(
            payment(1, 1, status="FAILED"),
            payment(2, 1, status="FAILED"),
            payment(3, 1, time=timestamp_str(35), gateway=None),
            payment(4, 2, status="FAILED"),
        ),
        expected=[("A", "A", 1, 0, 0), ("A", None, 1, 1, 30)],
    ),
    "multigateway_combinations": ReportCase(
        orders=(order(1), order(2)),
        payments=(
            *(
                payment(n, 1, "40", gateway=gateway)
                for n, gateway in enumerate(("A", "B", None))
            ),
            payment(5, 2, "50"),
            payment(6, 2, "50", gateway="B"),
        ),
        expected=[("A", "B", 2, 1, 20), (None, "A", 1, 1, 20), (None, "B", 1, 1, 20)],
    ),
}
CASES = AUDIT_CASES | LEDGER_CASES | INSIGHTS_CASES


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a mapping from each selected case name to a future of its result rows.

    Cases run concurrently because query planning dominates the runtime on such small inputs.
    """
    queries = discover_queries()

    def run_case(name, case_dir):
        case = CASES[name]
        dataset_path = write_dataset(case_dir, case.orders, case.payments, case.refunds)
        rows = (
            queries[name](spark.newSession(), dataset_path)
            .filter(case.where)
            .toArrow()
            .to_pylist()
        )
        return [tuple(row.values()) for row in rows]

    case_names = [
        test.callspec.params["name"]
        for test in request.session.items
        if test.path == request.path
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(run_case, name, tmp_path_factory.mktemp(name))
        for name in case_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_report_returns_expected_rows(results, name):
    rows = results[name].result()
    expected = CASES[name].expected
    assert set(rows) == set(expected)
    assert len(rows) == len(expected)
