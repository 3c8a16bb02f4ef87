"""A synthetic loan book and its hand-calculated expected snapshot for 2020-03-15."""

from duebook.plans.snapshot.layout import SNAPSHOT
from tests.books import parse_rows

TABLES = {
    "contracts": parse_rows(
        "contracts",
        """
        applyid applycd dt         closedate  fininstid
        1       C1      2020-03-15 -          4  # ordinary arrears and fees
        1       C1      2020-03-14 -          4  # an older copy must not double the sums
        2       C2      2020-03-15 -          5  # no charges
        3       C3      2020-03-15 -          6  # only balloons left
        4       C4      2020-03-15 -          4  # waivers and a payment holiday
        5       C5      2020-03-15 -          4  # unknown amount
        6       C6      2020-03-15 2020-03-01 4  # closed
        7       C7      2020-03-15 -          7  # the partner bank's
        8       X8      2020-03-15 -          4  # excluded
        9       -       2020-03-15 -          4  # no code
        10      C10     2020-03-14 -          4  # not in the day's copy
        """,
    ),
    "repay_schedule": parse_rows(
        "repay_schedule",
        """
        applyid seqno paytype amount resultflg repaydate repaymonth realpaiddate
        1 1 12 1000 1 2020-01-10 202001 2020-01-10T09:00
        1 1 13  100 1 2020-01-10 202001 2020-01-11T10:30
        1 2 12 1000 3 2020-02-10 202002 -
        1 2 22   90 4 2020-02-10 202002 -
        1 2 16   15 3 2020-02-10 202002 -
        1 3 12 1000 0 2020-03-15 202003 -                 # due on the run day, so not overdue
        1 0  9  300 0 2020-03-01 202003 -                 # term 0 is never overdue
        1 0  2   20 0 2020-03-01 202003 -
        1 0  7   30 0 2020-03-01 202003 -
        1 0  8  999 0 2020-03-01 202003 -                 # in no sum
        3 1 12  500 1 2020-01-20 202001 2020-03-20T08:00  # paid, yet sets the term's due day
        3 1 13   50 0 2020-01-25 202001 -                 # the term is both repaid and overdue
        3 2 14 2000 3 2020-02-20 202002 -                 # flag 3, but not the lowest
        3 2 14 1000 3 2020-04-20 202004 -
        4 1 12  400 0 2020-01-05 202001 -
        4 1 16   11 6 2020-01-05 202001 -                 # waives the whole term
        4 2 16   12 8 2020-02-05 202002 -                 # not owed, but the term is overdue
        4 2 16   13 - 2020-02-05 202002 -
        4 3 19   14 0 2020-03-05 202003 -                 # any kind makes a term overdue
        4 4 12  400 0 2020-03-10 202004 -                 # due, but not billed yet
        5 1 12    - - 2020-03-14 202003 -
        6 1 12  700 0 2020-01-10 202001 -
        """,
    ),
    "partner_plan": parse_rows(
        "partner_plan",
        """
        applyid ovdprinpenint ovdintpenint ovdprin ovdint
        7       7             3            510     51  # differs from its terms, and wins
        11      5             -            0       0
        13      0             0            0       0
        14      1             1            1       1   # no terms
        """,
    ),
    "partner_terms": parse_rows(
        "partner_terms",
        "applyid applycd termno status termenddate "
        """termnomprin termnomint termovdprin termovdint paidprinbal paidintbal
        7  C7  1 clear  2020-01-15   0  0   0  0 600 60
        7  C7  2 ovd    2020-02-15   0  5 500 50 100 10
        7  C7  3 normal 2020-03-15 600 40   0  2   0  0  # overdue by amount only
        7  C7  4 -      2020-04-15 600 30   0  0   0  0
        11 C11 1 clear  2020-04-15   0  0   0  0 300 30  # prepaid, so not counted as received
        12 C12 1 ovd    2020-02-15   0  0 100 10   0  0  # no header
        13 X13 1 normal 2020-04-15 100 10   0  0   0  0  # excluded
        """,
    ),
    "excluded_codes": [{"applycd": "X8"}, {"applycd": "X13"}],
}

# Expected snapshot, transposed: one line per snapshot column and one column per contract.
_SNAPSHOT_BY_COLUMN = """
    applyid                 1    2  3    4   5  7    11
    applycd                 C1   C2 C3   C4  C5 C7   C11
    remainseed              2000 0  0    800 -  1100 0
    remaininterest          90   0  50   0   0  97   0
    remainremain            0    0  3000 0   0  0    0
    remaincount             2    0  2    2   1  2    0
    realreceiverefundamount 1100 0  500  0   0  770  0
    remainamount            1000 0  1000 0   0  1272 0
    legalfee                300  0  0    0   0  0    0
    collectfee              50   0  0    0   0  0    0
    recentdeducttime        2020-01-11T10:30 - 2020-03-20T08:00 - - - -
    overduefine             15   0  0    0   0  10   0
    receiverefundamount     2190 0  550  400 0  775  0
    dueseqno                2    -  1    2   1  2    -
    chuckflg                1    0  0    0   0  0    0
    dueinterest             90   -  50   0   0  51   0
    dueremain               0    -  2000 0   0  0    0
    dueseed                 1000 -  0    0   -  510  0
    dueterms                1    0  2    2   1  1    0
    maxduedate              2020-02-10 - 2020-02-20 2020-03-05 2020-03-14 2020-03-15 -
    duedate                 2020-02-10 - 2020-01-20 2020-02-05 2020-03-14 2020-02-15 -
    overduedays             34   -  55   39  1  29   -
    leasehold               1    0  1    0   0  1    1
"""
_BY_ROW = zip(*[line.split() for line in _SNAPSHOT_BY_COLUMN.strip().splitlines()])
SNAPSHOT_ROWS = [
    tuple(row.values())
    for row in parse_rows(SNAPSHOT, "\n".join(map(" ".join, _BY_ROW)))
]


def extend_example_tables(**extra_rows):
    """Return a copy of the example tables with extra rows appended to the named tables."""
    return {name: rows + extra_rows.get(name, []) for name, rows in TABLES.items()}
