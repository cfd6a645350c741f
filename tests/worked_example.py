"""A week of synthetic transactions in which each order is a boundary case for one rule.

The expected values were calculated by hand. The quartiles are 100 and 110, so the IQR outlier
fences are 85 and 125. 2 June 2025 is a Monday.
"""

import csv
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

ORDERS_CSV = """\
order_id,customer_id,order_datetime,order_amount
O01,U1,02-06-2025 09:00,100
O01,U1,2-6-2025 9:00,100.00
O02,U2,02-06-2025 12:00,110
O03,U3,02-06-2025 21:00,120
O04,U1,03-06-2025 08:59,100
O05,U2,03-06-2025 10:00,90
O06,U3,03-06-2025 10:00,100
O07,U1,03-06-2025 10:00,110
O08,U2,07-06-2025 00:00,120
O09,U3,07-06-2025 12:00,5000
O10,U1,04-06-2025 12:00,0
O11,U2,04-06-2025 12:00,abc
O12,,31-02-2025 12:00,100
O13,U1,04-06-2025 12:00,100
O14,U2,04-06-2025 12:00,90
O15,U3,05-06-2025 12:00,100
O15,U3,05-06-2025 12:00,110
,U1,05-06-2025 12:00,100
"""
PAYMENTS_CSV = """\
payment_id,order_id,payment_datetime,paid_amount,payment_status,gateway
P01,O01,02-06-2025 09:05,100,SUCCESS,A
P01,O01,02-06-2025 09:05,100,SUCCESS,A
P02,O02,02-06-2025 12:05,100,SUCCESS,A
P03,O02,02-06-2025 12:01,10,FAILED,B
P04,O02,02-06-2025 12:07,10,success,B
P05,O03,02-06-2025 21:05,60,SUCCESS,A
P06,O03,02-06-2025 21:06,60,SUCCESS,A
P07,O04,03-06-2025 09:05,50,SUCCESS,A
P08,O04,03-06-2025 09:06,50,SUCCESS,B
P09,O05,03-06-2025 10:05,90,SUCCESS,A
P10,O06,not a date,100,SUCCESS,A
P11,O07,03-06-2025 10:05,110.004,SUCCESS,A
P12,O08,07-06-2025 00:05,120,SUCCESS,A
P13,O09,07-06-2025 12:05,5000,SUCCESS,A
P14,O13,04-06-2025 12:05,50,SUCCESS,A
P15,O13,04-06-2025 12:06,50,SUCCESS,
P16,O14,04-06-2025 12:05,90,SUCCESS,A
P17,O15,05-06-2025 12:05,100,SUCCESS,A
P18,O99,05-06-2025 12:05,70,SUCCESS,A
,O12,05-06-2025 12:05,100,SUCCESS,A
P19,,05-06-2025 12:05,100,SUCCESS,A
"""
REFUNDS_CSV = """\
refund_id,order_id,refund_datetime,refund_amount
R01,O05,04-06-2025 10:00,50
R02,O05,23-06-2025 10:00,50
R03,O06,11-06-2025 09:59,100
R04,O07,11-06-2025 10:00,10
R04,O07,11-06-2025 10:00,10
R05,O14,05-06-2025 12:00,-5
R06,O98,05-06-2025 12:00,20
,O01,05-06-2025 12:00,500
"""
INPUT_CSVS = (ORDERS_CSV, PAYMENTS_CSV, REFUNDS_CSV)

# Assumes off-hours of 21:00-09:00 and that the weekend rule is enabled.
EXPECTED_ANOMALY_ORDER_IDS = {
    "anomaly_payment_mismatch": ["O02", "O11", "O12", "O15"],
    "anomaly_over_refund": ["O05"],
    "anomaly_late_refund": ["O07"],
    "anomaly_multigateway": ["O04", "O13"],
    "anomaly_outlier_amount": ["O09", "O10"],
    "anomaly_invalid_amount": ["O10", "O14"],
    "anomaly_offhours": ["O03", "O04", "O08"],
    "anomaly_weekend": ["O08", "O09"],
}
EXPECTED_DAILY_REPORT = [
    (date(2025, 6, 2), 3, 320, 0, 320, 1, 0, 0, 0, 0, 0, 1, 0),
    (
        date(2025, 6, 3),
        4,
        Decimal("400.004"),
        210,
        Decimal("190.004"),
        0,
        1,
        1,
        1,
        0,
        0,
        1,
        0,
    ),
    (date(2025, 6, 4), 4, 190, -5, 195, 1, 0, 0, 1, 1, 2, 0, 0),
    (date(2025, 6, 5), 2, 200, 0, 200, 1, 0, 0, 0, 0, 0, 0, 0),
    (date(2025, 6, 7), 2, 5120, 0, 5120, 0, 0, 0, 0, 1, 0, 1, 2),
]


def grid(text: str) -> list[list[str | None]]:
    return [[cell or None for cell in row] for row in csv.reader(text.splitlines())]


def create_raw_dataframes(spark: SparkSession) -> list[DataFrame]:
    """Return the raw orders, payments and refunds DataFrames, with all columns as strings."""
    return [
        spark.createDataFrame(rows, header) for header, *rows in map(grid, INPUT_CSVS)
    ]
