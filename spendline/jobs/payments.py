"""Jobs that pay invoices and close the payables ledger."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag, lit

from spendline.analytics import AS_OF, payments
from spendline.functions.columns import all_not_null
from spendline.functions.money import TOTAL_TYPE, as_total, total
from spendline.jobs import ControlTotalError
from spendline.operators.ordered import position, scan_table
from spendline.sources.ledgers import open_ledger, append_to_ledger
from spendline.sources.readers import read_table, read_tables
from spendline.sources.schemas import INVOICE_KEY
from spendline.sources.scratch import materialize, resolve_target_dir
from spendline.sources.store import StoredTable, write_table, write_tables


def payment_run(
    spark: SparkSession, folder: str, target: str | None = None, run_day: date = AS_OF
) -> DataFrame:
    """Pay due or discount-eligible invoices; return each open invoice with its verdict.

    The run is first persisted as a numbered ``proposal``. It then appends one row per vendor to
    ``transfers``, writes the remaining invoices to ``unpaid_invoices``, and finally appends its
    clearing payments to the target's copy of ``payments``. An interrupted run resumes from its
    proposal, so no invoice is paid twice. New payments get negative ids to avoid collisions with
    payments that arrive later.
    """
    ekko, rbkp, terms, lfa1 = read_tables(
        spark, folder, "ekko", "rbkp", "payment_terms", "lfa1"
    )
    source_payments = read_table(spark, folder, "payments", all_columns=True)
    target = resolve_target_dir(spark, target)
    # Widen the type: a clearing payment settles a summed balance, which may exceed any one amount.
    widened = source_payments.withColumn("amount", col("amount").cast(TOTAL_TYPE))
    ledger = open_ledger(widened, f"{target}/payments")
    proposal = StoredTable(spark, f"{target}/proposal")

    is_unfinished = _run_number(proposal) > _run_number(ledger)
    if is_unfinished:
        _execute_payment_proposal(proposal, ledger, target)
    if (
        not is_unfinished
        or proposal.version().progress["run_day"] != run_day.isoformat()
    ):
        verdicts = payments.payment_proposal(
            ekko, rbkp, ledger.read(), terms, lfa1, run_day
        )
        proposal.replace(
            verdicts, run=_run_number(ledger) + 1, run_day=run_day.isoformat()
        )
        _execute_payment_proposal(proposal, ledger, target)
    return proposal.read().drop("bank_acct")


def _run_number(table: StoredTable) -> int:
    return table.version().progress.get("run", 0)


def _execute_payment_proposal(
    proposal: StoredTable, ledger: StoredTable, target: str
) -> None:
    run = _run_number(proposal)
    run_day = date.fromisoformat(proposal.version().progress["run_day"])
    verdicts = proposal.read()
    is_paid = col("verdict") == payments.PAY
    paid = verdicts.filter(is_paid).withColumns(
        {"run": lit(run), "paid_on": lit(run_day)}
    )
    transfers = paid.selectExpr(
        "run", "paid_on", "lifnr", "bank_acct", "transfer_amount AS amount"
    ).distinct()
    min_payment_id = min(ledger.read().agg(F.min("payment_id")).first()[0] or 0, 0)
    clearings = scan_table(paid, INVOICE_KEY, place=position()).select(
        (min_payment_id - col("place")).alias("payment_id"),
        *INVOICE_KEY,
        "lifnr",
        "paid_on",
        as_total(col("balance") - col("discount")).alias("amount"),
        "discount",
    )
    transfer_total, clearing_total = (
        df.agg(total("amount")).first()[0] for df in (transfers, clearings)
    )
    if transfer_total != clearing_total:
        raise ControlTotalError(
            f"the transfers come to {transfer_total}, but the payments to {clearing_total}"
        )

    outbox = StoredTable(proposal.spark, f"{target}/transfers")
    if _run_number(outbox) < run:
        outbox.append(transfers, run=run)
    unpaid = verdicts.filter(~is_paid).drop("bank_acct", "transfer_amount")
    write_table(unpaid, f"{target}/unpaid_invoices")
    append_to_ledger(ledger, clearings, run=run)


def payables_close_run(
    spark: SparkSession, folder: str, target: str | None = None, as_of: date = AS_OF
) -> DataFrame:
    """Roll each vendor's open and overdue balance forward through the month of ``as_of``.

    Writes ``monthly_balances``, ``open_invoices`` (as of the last month end) and
    ``unbooked_payments``, and returns ``monthly_balances``. A late-arriving document can affect
    any month, so all months are recomputed.
    """
    ekko, rbkp, terms = read_tables(spark, folder, "ekko", "rbkp", "payment_terms")
    booked = materialize(
        payments.with_booking_status(rbkp, read_table(spark, folder, "payments"))
    )
    invoice_balances = materialize(
        payments.monthly_invoice_balances(ekko, rbkp, booked, terms, as_of)
    )
    balances = materialize(payments.monthly_balances(invoice_balances, as_of))
    check_roll_forward(balances)
    tables = {
        "monthly_balances": balances,
        "open_invoices": invoice_balances.filter("is_last AND balance != 0").select(
            *INVOICE_KEY, "lifnr", "balance", "now.overdue"
        ),
        "unbooked_payments": booked.filter(all_not_null("reason")).drop("booked_on"),
    }
    return write_tables(tables, resolve_target_dir(spark, target))["monthly_balances"]


def check_roll_forward(balances: DataFrame) -> None:
    """Raise unless each closing balance equals the previous one plus the month's net activity."""
    opening = lag("closing_balance").over(
        Window.partitionBy("lifnr").orderBy("month_end")
    )
    mismatch = (
        balances.withColumn("opening", as_total(opening))
        .filter("closing_balance != opening + invoiced - paid - discount")
        .first()
    )
    if mismatch:
        raise ControlTotalError(
            f"the balance of {mismatch.lifnr} breaks off on {mismatch.month_end}"
        )
