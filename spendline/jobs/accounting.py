"""Jobs that release verified invoices and post documents to the ledger."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from spendline.analytics import accounting, releases
from spendline.analytics.payables import UPPER_TOLERANCE
from spendline.concurrency import run_in_parallel
from spendline.functions.dates import month_label
from spendline.jobs import ControlTotalError
from spendline.sources.readers import Documents, read_table, read_tables
from spendline.sources.scratch import materialized, resolve_target_dir
from spendline.sources.transactions import Transaction, transaction


def invoice_release_run(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    limit: Decimal = UPPER_TOLERANCE,
    invoice_folder: str = "",
) -> DataFrame:
    """Release blocked invoices now covered by goods receipts and return the release decisions.

    An order accepts invoices up to ``limit`` times the value received. The job atomically writes
    ``rbkp`` with the released invoices unblocked, the remaining ``blocked_invoices`` and all
    ``release_verdicts``. To continue from a previous run's invoices, pass its target as
    ``invoice_folder``; nothing more is released unless there are new receipts.
    """
    ekko, ekpo, mseg = read_tables(spark, folder, "ekko", "ekpo", "mseg")
    rbkp = read_table(spark, invoice_folder or folder, "rbkp", all_columns=True)
    decisions = releases.release_verdicts(
        Documents(ekko, ekpo, mseg, rbkp), Decimal(str(limit))
    )
    with transaction(spark, resolve_target_dir(spark, target)) as txn:
        (decisions,) = txn.write({"release_verdicts": decisions}).values()
        invoices, still_blocked = releases.apply_release_decisions(rbkp, decisions)
        stored = txn.write({"rbkp": invoices, "blocked_invoices": still_blocked})
        if stored["rbkp"].count() != rbkp.count():
            raise ControlTotalError("the copy of rbkp has lost or gained rows")
    return decisions


def ledger_posting_run(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Post receipts, invoices and payments as a double-entry journal; return the trial balance.

    Writes the ``journal`` partitioned by month, the ``trial_balance`` derived from it, and rows
    that can't be posted under ``quarantine``. All are committed atomically, and only if every
    document's stored lines sum to zero. A late-arriving order or price correction can affect any
    month, so each run reprocesses the full input.
    """
    names = (*Documents._fields, "payments")
    ekko, ekpo, mseg, rbkp, payments = read_tables(
        spark, folder, *names, all_columns=True
    )
    with (
        materialized(
            accounting.postings(ekpo, mseg, rbkp, payments), spark
        ) as documents,
        transaction(spark, resolve_target_dir(spark, target)) as txn,
    ):

        def write_quarantine() -> None:
            unposted = accounting.unposted_rows(documents, mseg, rbkp, payments)
            txn.write({f"quarantine/{name}": df for name, df in unposted.items()})

        balances, _ = run_in_parallel(
            spark,
            [
                lambda: _write_journal_and_trial_balance(
                    txn, accounting.journal(documents, ekko)
                ),
                write_quarantine,
            ],
        )
    return balances


def _write_journal_and_trial_balance(txn: Transaction, lines: DataFrame) -> DataFrame:
    journal = txn.table("journal")
    journal.replace(
        lines.withColumn("period", month_label("posted_on")), partition_by="period"
    )
    if document := accounting.unbalanced_documents(journal.read()).first():
        raise ControlTotalError(
            f"a document's lines don't add up to zero: {document.asDict()}"
        )
    return txn.write({"trial_balance": accounting.trial_balance(journal.read())})[
        "trial_balance"
    ]
