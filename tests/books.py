"""Small loan books for tests. All contracts, remarks and malformed strings are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from duebook.sources.schemas import PARTNER_PLAN, PARTNER_TERMS, TABLES

RUN_DAY = date(2020, 3, 15)
LARGEST_AMOUNT = Decimal("9999999999999999.99")

_PARSERS = {
    "long": int,
    "integer": int,
    "string": str,
    "decimal": Decimal,
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
}

_HOT_CONTRACT_ID = 7
_REGISTER_DAYS = [date(2019, 12, 31), date(2020, 2, 29), date(2020, 3, 14), RUN_DAY]
_EDGE_CASE_CODES = [
    "",
    " C3",
    "c3",
    "C4 ",
    "贷款5",
    "𠀀" * 20,
    "X" * 21,
    "SKIP",
    "skip",
]
_REMARKS = [
    "",
    " ",
    '"',
    '""',
    'a "b", c',
    "\\",
    '\\"',
    "null",
    "\\N",
    "#1",
    "a\r\nb\rc\n",
    "\t中 ",
]
_DELAYS = [-400, -40, -1, 0, 0, 0, 0, 1, 2, 30, 31, 32, 60, 90, 91, 92, 200]
_EDGE_CASE_TIMESTAMPS = [
    *(
        "",
        " ",
        "null",
        "0000-00-00 00:00:00",
        "0000-01-01",
        "2019-02-30",
        "2019/05/10",
        "2019",
    ),
    *(
        "2019-5-10",
        "2019-05-10T09:00:00",
        "2019-05-10 24:00:00",
        "2019-05-10 09:00",
        "２０１９-05-10",
    ),
    *(
        "2019-05-10 09:00:60",
        "2019-05-10 09:00:00.1234567",
        "2019-05-10\n",
        "\t2019-05-10",
    ),
    *("2019-05-10", "  2019-05-10 09:00:00.0 ", "2020-02-29 23:59:59.999999"),
    "2020-03-08 02:30:00",
]
_EDGE_CASE_FIELDS = [
    "",
    " ",
    "1\n",
    "9" * 17,
    *"x -1 1. .5 1.234 1e3 +1 １ 2020-02-30".split(),
]
_BOUNDARY_VALUES = [
    *({"seqno": seqno} for seqno in (-(2**31), -64, 63, 64, 65, 2**31 - 1)),
    *({"chargeid": chargeid} for chargeid in (-(2**63), 2**63 - 1)),
    {"amount": -LARGEST_AMOUNT},
    {"realpaiddate": datetime(1582, 10, 10)},
    {"realpaiddate": datetime(2020, 3, 8, 2, 30)},
    {"realpaiddate": datetime(9999, 12, 31, 23, 59, 59, 999_999)},
]


def write_book(data_dir, **tables):
    """Write all source tables to `data_dir`. Omitted tables are empty and omitted columns null."""
    data_dir.mkdir(exist_ok=True)
    for name in TABLES:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def write_table(path, table_name, rows):
    pq.write_table(
        pa.Table.from_pylist(rows, to_arrow_schema(TABLES[table_name])), path
    )


def parse_rows(table, text):
    """Parse a whitespace-delimited table with a header line into rows, reading `-` as null."""
    names, *lines = [line.split("#")[0].split() for line in text.strip().splitlines()]
    schema = TABLES[table] if isinstance(table, str) else table
    parsers = {name: _PARSERS[schema[name].dataType.typeName()] for name in names}
    return [
        {
            name: None if cell == "-" else parsers[name](cell)
            for name, cell in zip(names, line)
        }
        for line in lines
    ]


def generate_edge_case_tables(seed):
    """Generate tables with many boundary dates, nulls, duplicates, hot keys and extreme amounts."""
    rng = random.Random(seed)
    ids = [*range(1, 70), 2**62]
    ledger = _generate_ledger(rng, ids[5:55] + ids[-1:])
    terms = [
        _generate_partner_term(rng, applyid, n)
        for applyid in ids[45:]
        for n in rng.sample(range(9), 5)
    ]
    plan_headers = [
        {"applyid": rng.choice(ids[42:])}
        | {name: _random_amount(rng) for name in PARTNER_PLAN.names[1:]}
        for _ in range(35)
    ]
    return {
        "contracts": _inject_nulls_and_duplicates(
            rng, _generate_register(rng, ids[:48] + ids[52:]), keep={"dt"}
        ),
        "repay_schedule": _inject_nulls_and_duplicates(rng, ledger, keep={"chargeid"}),
        "legacy_schedule": _inject_nulls_and_duplicates(
            rng, [_to_text_ledger_row(rng, row) for row in rng.sample(ledger, 250)]
        ),
        "schedule_changes": _generate_change_log(rng, ledger),
        "partner_plan": _inject_nulls_and_duplicates(rng, plan_headers),
        "partner_terms": _inject_nulls_and_duplicates(rng, terms),
        "partner_feed": [
            _generate_feed_line(rng, lineid, rng.choice(ids[60:]))
            for lineid in range(300)
        ],
        "excluded_codes": [{"applycd": code} for code in ("SKIP", "C9", "C60")],
        "partner_schedule": _inject_nulls_and_duplicates(
            rng, _generate_ledger(rng, ids[20:])
        ),
    }


def _inject_nulls_and_duplicates(rng, rows, keep=()):
    """Randomly null out values outside the `keep` columns and duplicate some rows."""
    rows_with_nulls = [
        {
            name: value
            for name, value in row.items()
            if name in keep or rng.random() > 0.04
        }
        for row in rows
    ]
    return rows_with_nulls + rng.sample(rows_with_nulls, len(rows_with_nulls) // 12)


def _random_amount(rng):
    if rng.random() < 0.15:
        return rng.choice(
            [Decimal("0.00"), Decimal("-25.50"), Decimal("0.01"), Decimal(50_000)]
        )
    return Decimal(rng.randrange(90_000, 110_000, 2_501)) / 100


def _random_code(rng, applyid):
    if rng.random() < 0.92:
        return f"C{applyid}"
    return rng.choice([*_EDGE_CASE_CODES, *[f"C{applyid + 1}"] * 6])


def _generate_register(rng, contract_ids):
    rows = []
    for applyid in contract_ids:
        funder_id = rng.choice([1, 3, 4, 4, 5, 5, 6, 6, 7, 8])
        for day in rng.sample(_REGISTER_DAYS, 3) + rng.sample(_REGISTER_DAYS, 2):
            is_closed = rng.random() < 0.12
            rows.append(
                {
                    "applyid": applyid,
                    "applycd": _random_code(rng, applyid),
                    "dt": day,
                    "closedate": (
                        date(rng.choice([2018, 2020]), 1, 5) if is_closed else None
                    ),
                    "fininstid": funder_id if rng.random() < 0.8 else rng.randint(1, 8),
                    "remark": rng.choice(_REMARKS),
                }
            )
    return rows


def _generate_ledger(rng, contract_ids):
    rows = []
    for applyid in contract_ids:
        first_due_at = datetime(2020, 3, 15) - timedelta(
            days=rng.choice([45, 106, 150, 240, 1260])
        )
        n_terms = rng.randint(1, 12)
        paid_off_at = first_due_at + timedelta(days=40) if applyid % 5 == 0 else None
        for seqno in rng.sample(range(-1, n_terms + 1), n_terms):
            due_at = first_due_at + timedelta(days=30 * seqno)
            for _ in range(60 if applyid == _HOT_CONTRACT_ID else rng.randint(1, 4)):
                charge = _generate_charge(rng, due_at)
                charge["realpaiddate"] = paid_off_at or charge["realpaiddate"]
                rows.append({"applyid": applyid, "seqno": seqno, **charge})
    for chargeid, row in enumerate(rows):
        row.update(
            chargeid=chargeid - (chargeid % 50 == 1),
            applycd=_random_code(rng, row["applyid"]),
        )
    max_amount_row = {
        **rows[0],
        "paytype": 12,
        "amount": LARGEST_AMOUNT,
        "realpaiddate": None,
    }
    null_amount_row = {**max_amount_row, "applyid": 2, "seqno": 1, "amount": None}
    base_row = rows[0] | {
        "applyid": contract_ids[3],
        "seqno": 1,
        "paytype": 12,
        "amount": Decimal(900),
    }
    base_row |= {
        "repaydate": datetime(2020, 1, 5),
        "realpaiddate": datetime(2020, 1, 9),
    }
    return (
        rows
        + [max_amount_row] * 50
        + [null_amount_row]
        + [base_row | override for override in _BOUNDARY_VALUES]
    )


def _generate_charge(rng, due_at):
    due_at += timedelta(
        days=rng.choice([0, 0, 0, 0, -1, 1, 16]), hours=rng.choice([0, 0, 0, 13])
    )
    paid_at = due_at + timedelta(
        days=rng.choice(_DELAYS), microseconds=rng.choice([0, 9_000_000_001])
    )
    month = f"{due_at:%Y%m}"
    return {
        "paytype": rng.choice([12, 12, 12, 12, 13, 13, 22, 14, 16, 16, 9, 2, 7, 8, 19]),
        "amount": _random_amount(rng),
        "resultflg": rng.choice([0, 1, 2, 3, 3, 4, 6, 8]),
        "repaydate": datetime(2099, 12, 31) if rng.random() < 0.01 else due_at,
        "realpaiddate": rng.choice(
            [paid_at] * 60 + [None] * 39 + [datetime(1970, 1, 1)]
        ),
        "repaymonth": rng.choice(
            [month] * 15 + ["202004", "2020-04", "202013", "202003\n"]
        ),
    }


def _to_text_ledger_row(rng, charge):
    timestamp_strings = {
        name: (
            rng.choice(_EDGE_CASE_TIMESTAMPS)
            if rng.random() < 0.4
            else charge[name] and str(charge[name])
        )
        for name in ("repaydate", "realpaiddate")
    }
    return (
        charge
        | timestamp_strings
        | {"repaymonth": rng.choice([201901, 202003, 202004, 99])}
    )


def _generate_change_log(rng, ledger):
    """Generate changes with a hot key, out-of-order events, exact boundary gaps and duplicates."""
    changed_charges = rng.sample(ledger, 60) + [
        {**ledger[n], "chargeid": 10_000 + n} for n in range(10)
    ]
    rows = []
    for changeid in range(450):
        charge = (
            changed_charges[0] if changeid % 3 == 0 else rng.choice(changed_charges)
        )
        changed_at = datetime(2020, 3, 1, 1) + timedelta(
            days=rng.choice([0, 1, 7, 8, 14, 30, 45]),
            minutes=30 * rng.randint(0, 4),
            microseconds=rng.choice([0, 0, 1]),
        )
        rows.append(
            {
                **charge,
                "changeid": changeid,
                "changetype": rng.choice("UUUUUUUIDd"),
                "changedat": changed_at,
                "receivedat": changed_at
                + timedelta(seconds=rng.choice([5, 5, 86_400, 86_401])),
                "applyid": charge["applyid"] + (rng.random() < 0.1),
                "amount": _random_amount(rng),
                "resultflg": rng.choice([0, 1, 2, 3, 4, 6]),
                "realpaiddate": changed_at if rng.random() < 0.4 else None,
            }
        )
    rows = _inject_nulls_and_duplicates(
        rng,
        rows,
        keep={"changeid", "chargeid", "changetype", "changedat", "receivedat"},
    )
    rng.shuffle(rows)
    return rows


def _generate_partner_term(rng, applyid, termno):
    return {
        "applyid": applyid,
        "applycd": _random_code(rng, applyid),
        "termno": termno,
        "status": rng.choice(["normal", "ovd", "clear", "clear", "OVD", "clear ", ""]),
        "termenddate": RUN_DAY + timedelta(days=15 * (termno - 5) - rng.randint(0, 1)),
        **{
            name: rng.choice([Decimal(0), _random_amount(rng)])
            for name in PARTNER_TERMS.names[5:]
        },
    }


def _generate_feed_line(rng, lineid, applyid):
    fields = [
        (
            rng.choice(_EDGE_CASE_FIELDS)
            if rng.random() < 0.06
            else rng.choice(["{}", " {} "]).format(value)
        )
        for value in _generate_partner_term(rng, applyid, rng.randint(1, 12)).values()
    ]
    line = "|".join(fields)
    return {
        "lineid": lineid,
        "filedate": date(2020, 3, rng.randint(16, 19)),
        "rawline": rng.choice([line] * 20 + [None, "", line + "|", line[:20]]),
    }
