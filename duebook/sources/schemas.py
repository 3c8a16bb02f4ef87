"""Source table schemas. All columns are nullable and keys are not guaranteed to be unique."""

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

ID = LongType()
NUMBER = IntegerType()
TEXT = StringType()
DAY = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(18, 2)
SUM = DecimalType(28, 2)
COUNT = LongType()


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from `base_schemas`, appending one nullable field per keyword argument."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in column_types.items()]
    )


def drop_fields(schema: StructType, *names: str) -> StructType:
    """Return the schema without the named fields."""
    return StructType([field for field in schema if field.name not in names])


CONTRACTS = columns(
    applyid=ID, applycd=TEXT, dt=DAY, closedate=DAY, fininstid=NUMBER, remark=TEXT
)

LEDGER = columns(
    chargeid=ID,
    applyid=ID,
    applycd=TEXT,
    seqno=NUMBER,
    paytype=NUMBER,
    amount=MONEY,
    resultflg=NUMBER,
    repaydate=TIME,
    realpaiddate=TIME,
    repaymonth=TEXT,
)

TEXT_LEDGER = columns(
    drop_fields(LEDGER, "chargeid", "repaydate", "realpaiddate", "repaymonth"),
    repaydate=TEXT,
    realpaiddate=TEXT,
    repaymonth=NUMBER,
)

LEDGER_CHANGES = columns(
    columns(changeid=ID, chargeid=ID, changetype=TEXT, changedat=TIME, receivedat=TIME),
    drop_fields(LEDGER, "chargeid"),
)

PARTNER_PLAN = columns(
    applyid=ID, ovdprinpenint=MONEY, ovdintpenint=MONEY, ovdprin=MONEY, ovdint=MONEY
)

PARTNER_TERMS = columns(
    applyid=ID,
    applycd=TEXT,
    termno=NUMBER,
    status=TEXT,
    termenddate=DAY,
    termnomprin=MONEY,
    termnomint=MONEY,
    termovdprin=MONEY,
    termovdint=MONEY,
    paidprinbal=MONEY,
    paidintbal=MONEY,
)

PARTNER_SCHEDULE = drop_fields(LEDGER, "chargeid", "applycd", "resultflg", "repaymonth")

PARTNER_FEED = columns(lineid=ID, filedate=DAY, rawline=TEXT)

TABLES = {
    "contracts": CONTRACTS,
    "repay_schedule": LEDGER,
    "legacy_schedule": TEXT_LEDGER,
    "schedule_changes": LEDGER_CHANGES,
    "partner_plan": PARTNER_PLAN,
    "partner_terms": PARTNER_TERMS,
    "partner_schedule": PARTNER_SCHEDULE,
    "partner_feed": PARTNER_FEED,
    "excluded_codes": columns(applycd=TEXT),
}
