"""Schemas and keys of the input tables. Codes are strings to preserve leading zeros."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from spendline.functions.money import MONEY_TYPE

TEXT = StringType()
DATE = DateType()
TIME = TimestampNTZType()
INT = IntegerType()
LONG = LongType()

ORDER_KEY = ["ebeln"]
ITEM_KEY = ["ebeln", "ebelp"]
RECEIPT_KEY = ["mblnr", "zeile"]
INVOICE_KEY = ["belnr", "gjahr"]

_HEADER = {"lifnr": TEXT, "ekorg": TEXT, "werks": TEXT, "bsart": TEXT, "bedat": DATE}
_ITEM = {
    "matnr": TEXT,
    "matkl": TEXT,
    "menge": LONG,
    "meins": TEXT,
    "netpr": MONEY_TYPE,
    "netwr": MONEY_TYPE,
    "werks": TEXT,
}
ITEM_VALUES = list(_ITEM)


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "ekko": _schema(
        ebeln=TEXT, **_HEADER, netwr=MONEY_TYPE, waers=TEXT, entered_at=TIME
    ),
    "ekpo": _schema(ebeln=TEXT, ebelp=TEXT, **_ITEM, txz01=TEXT),
    "mseg": _schema(
        mblnr=TEXT,
        ebeln=TEXT,
        ebelp=TEXT,
        matnr=TEXT,
        menge=LONG,
        bwart=TEXT,
        budat=DATE,
        werks=TEXT,
        zeile=TEXT,
        entered_at=TIME,
    ),
    "rbkp": _schema(
        belnr=TEXT,
        ebeln=TEXT,
        bldat=DATE,
        budat=DATE,
        netwr=MONEY_TYPE,
        waers=TEXT,
        bstat=TEXT,
        gjahr=INT,
        xblnr=TEXT,
        entered_at=TIME,
    ),
    "lfa1": _schema(
        lifnr=TEXT, name=TEXT, parent_lifnr=TEXT, tax_no=TEXT, bank_acct=TEXT
    ),
    "mara": _schema(matnr=TEXT, description=TEXT, price_lo=INT, price_hi=INT),
    "order_drafts": _schema(draft_id=LONG, **_HEADER, waers=TEXT),
    "draft_lines": _schema(
        line_id=LONG, draft_id=LONG, matnr=TEXT, menge=LONG, netpr=MONEY_TYPE
    ),
    "deliveries": _schema(doc_seq=LONG, ebeln=TEXT, lead_days=INT),
    "billings": _schema(
        doc_seq=LONG, ebeln=TEXT, lag_days=INT, factor=DecimalType(6, 4), bstat=TEXT
    ),
    "ekpo_changes": _schema(
        change_id=LONG, changed_at=TIME, op=TEXT, ebeln=TEXT, ebelp=TEXT, **_ITEM
    ),
    "extract_lines": _schema(record_id=LONG, doc_table=TEXT, payload=TEXT),
    "payment_terms": _schema(
        lifnr=TEXT, net_days=INT, discount_days=INT, discount_pct=DecimalType(4, 2)
    ),
    "payments": _schema(
        payment_id=LONG,
        belnr=TEXT,
        gjahr=INT,
        lifnr=TEXT,
        paid_on=DATE,
        amount=MONEY_TYPE,
        discount=MONEY_TYPE,
        note=TEXT,
        entered_at=TIME,
    ),
}

# These columns are optional because the standard reports don't use them.
OPTIONAL_COLUMNS = frozenset(
    {
        "entered_at",
        "txz01",
        "zeile",
        "gjahr",
        "xblnr",
        "parent_lifnr",
        "tax_no",
        "bank_acct",
    }
)


def required_fields(table: str) -> list[StructField]:
    """Return the table's required fields in schema order."""
    return [field for field in SCHEMAS[table] if field.name not in OPTIONAL_COLUMNS]
