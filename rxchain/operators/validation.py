"""Order feed hygiene: latest version per order, rule checks, quarantine.

The feed repeats rows exactly and re-sends corrected orders later under the
same ``order_id``; ``current_orders`` reduces it to one version per order.
``validate_orders`` keeps every row and lists the rules it breaks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rxchain.functions import iso_date, join_codes

ORDER_COLUMNS = [
    "order_id",
    "date",
    "pharmacy_id",
    "supplier_id",
    "product_id",
    "order_qty",
    "unit_price",
    "requested_delivery_date",
    "order_channel",
    "is_priority",
    "anomaly_flag_gen",
    "anomaly_type_gen",
    "ingested_at",
]

# Validation codes, in the order they are listed.
VALIDATION_CODES = [
    "NEG_OR_ZERO_QTY",
    "NON_POSITIVE_PRICE",
    "INVALID_REQUESTED_DATE",
    "MISSING_ORDER_ID",
    "MISSING_PHARMACY_ID",
    "MISSING_SUPPLIER_ID",
    "MISSING_PRODUCT_ID",
]


def latest_version(df: DataFrame, key: str, version_col: str, columns: list[str]) -> DataFrame:
    """One row per non-null ``key``: the greatest ``version_col``, then the
    greatest row with its other columns compared in order, nulls lowest.

    A ``row_number`` over the key: one shuffle on the key and a sort inside
    each partition. Keys are order or shipment ids, so no key is hot. Few keys
    repeat, so rows are shuffled first: Spark would otherwise sort every input
    split as well, to drop older versions early.
    """
    others = [c for c in columns if c not in (key, version_col)]
    order = [F.col(version_col).desc_nulls_last(), *[F.col(c).desc_nulls_last() for c in others]]
    w = Window.partitionBy(key).orderBy(*order)
    return (
        df.where(F.col(key).isNotNull())
        .repartition(key)
        .withColumn("_latest", F.row_number().over(w))
        .where(F.col("_latest") == 1)
        .select(*columns)
    )


def current_orders(feed: DataFrame) -> DataFrame:
    """The latest version of each order in the raw feed."""
    return latest_version(feed, "order_id", "ingested_at", ORDER_COLUMNS)


def _missing(col: str) -> Column:
    return F.col(col).isNull() | (F.col(col) == F.lit(""))


def validation_errors(df: DataFrame) -> Column:
    """Pipe-joined codes of the rules a row breaks, '' when none."""
    order_day = iso_date("date")
    requested = iso_date("requested_delivery_date")
    bad_dates = order_day.isNull() | requested.isNull() | (requested < order_day)
    return join_codes(
        [
            (F.col("order_qty").isNull() | (F.col("order_qty") < 1), VALIDATION_CODES[0]),
            (F.col("unit_price").isNull() | (F.col("unit_price") <= 0), VALIDATION_CODES[1]),
            (bad_dates, VALIDATION_CODES[2]),
            (_missing("order_id"), VALIDATION_CODES[3]),
            (_missing("pharmacy_id"), VALIDATION_CODES[4]),
            (_missing("supplier_id"), VALIDATION_CODES[5]),
            (_missing("product_id"), VALIDATION_CODES[6]),
        ]
    )


def validate_orders(orders: DataFrame) -> DataFrame:
    """Every row, plus ``validation_errors`` and ``is_valid``. Ids are not trimmed."""
    return orders.withColumn("validation_errors", validation_errors(orders)).withColumn(
        "is_valid", F.col("validation_errors") == F.lit("")
    )


def parse_order_dates(orders: DataFrame) -> DataFrame:
    """``date`` and ``requested_delivery_date`` texts as dates (null when not a real ISO day)."""
    return orders.withColumn("date", iso_date("date")).withColumn(
        "requested_delivery_date", iso_date("requested_delivery_date")
    )


def valid_orders(current: DataFrame) -> DataFrame:
    """Current orders that break no rule, with their dates typed."""
    checked = validate_orders(current)
    return parse_order_dates(checked.where(F.col("is_valid"))).drop("validation_errors", "is_valid")


def quarantine_input(feed: DataFrame) -> DataFrame:
    """What quarantine judges: current orders plus each distinct row that has no order id."""
    keyless = feed.where(F.col("order_id").isNull()).select(*ORDER_COLUMNS).distinct()
    return current_orders(feed).unionByName(keyless)


def split_valid_invalid(candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(valid rows with typed dates, invalid rows with raw columns and their codes)."""
    checked = validate_orders(candidates)
    valid = parse_order_dates(checked.where(F.col("is_valid"))).drop("validation_errors", "is_valid")
    invalid = checked.where(~F.col("is_valid")).drop("is_valid")
    return valid, invalid
