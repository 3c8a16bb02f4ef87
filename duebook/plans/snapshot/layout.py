"""Output schema of the snapshot, with columns in published order."""

from duebook.sources.schemas import COUNT, DAY, ID, NUMBER, SUM, TEXT, TIME, columns

SNAPSHOT = columns(
    applyid=ID,
    applycd=TEXT,
    remainseed=SUM,  # unpaid principal
    remaininterest=SUM,  # unpaid interest
    remainremain=SUM,  # unpaid balloon
    remaincount=COUNT,  # remaining repayments
    realreceiverefundamount=SUM,  # monthly payments received
    remainamount=SUM,  # instalments not yet due
    legalfee=SUM,  # unpaid legal fees
    collectfee=SUM,  # unpaid collection fees
    recentdeducttime=TIME,  # latest payment time
    overduefine=SUM,  # penalties owed
    receiverefundamount=SUM,  # monthly payments due to date
    dueseqno=NUMBER,  # first overdue term
    chuckflg=NUMBER,  # 1 if the minimum debit result of overdue charges equals `Rules.chuck_flag`
    dueinterest=SUM,  # overdue interest
    dueremain=SUM,  # overdue balloon
    dueseed=SUM,  # overdue principal
    dueterms=COUNT,  # overdue terms
    maxduedate=DAY,  # latest overdue due date
    duedate=DAY,  # due date of the first overdue term
    overduedays=NUMBER,  # days past due
    leasehold=COUNT,  # terms repaid
)

DATED_SNAPSHOT = columns(columns(run_day=DAY), SNAPSHOT)

INHOUSE = "inhouse"
PARTNER = "partner"
