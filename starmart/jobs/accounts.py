"""Staff-account jobs: bulk password hashing, the constrained load, updates and deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.jobs.common import JobContext
from starmart.plans import accounts as A

ACCOUNTS = "employees_accounts"
QUARANTINE = "employees_accounts_quarantine"
STAFF_TABLE = "staff_account"


def _spread(df: DataFrame) -> DataFrame:
    """Give the CPU-heavy hashing at least one partition per core.

    A small input can arrive as a single file and so a single task; hashing is
    far costlier than moving the rows, so spread them first.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def hash_password_column(spark: SparkSession, source_dir: str) -> DataFrame:
    """staff_account with salted bcrypt hashes in place of the plaintext passwords."""
    ctx = JobContext(spark, source_dir)
    out = A.hash_password_column(_spread(ctx.source(STAFF_TABLE)))
    return out.select(*A.ACCOUNT_COLUMNS)


def account_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load accounts with hashed passwords, quarantining NULLs and repeated emails.

    Hashes are salted at random, so the hashed table is written once and
    everything downstream reads the written copy.  The quarantine keeps the
    plaintext out as well: it stores the row without its password.
    """
    ctx = JobContext(spark, source_dir)
    good, bad = A.split_valid(ctx.source(STAFF_TABLE))
    hashed = A.hash_password_column(_spread(good)).select(*A.ACCOUNT_COLUMNS)
    staged = [ctx.store.stage(ACCOUNTS, hashed),
              ctx.store.stage(QUARANTINE, bad.drop("password"))]
    ctx.store.publish(staged)
    return ctx.store.read(ACCOUNTS)


def _first_email(accounts: DataFrame) -> str | None:
    row = accounts.where(F.col("email").isNotNull()).orderBy("id").select("email").first()
    return None if row is None else row[0]


def account_update(spark: SparkSession, source_dir: str, email: str | None = None,
                   last_name: str = "Updated") -> DataFrame:
    """Set ``last_name`` on every account whose email is exactly ``email``; write the new version.

    ``email`` defaults to the email of the lowest account id.
    """
    ctx = JobContext(spark, source_dir)
    accounts = ctx.source(STAFF_TABLE)
    email = email if email is not None else _first_email(accounts)
    return ctx.store.write(STAFF_TABLE, A.set_last_name_by_email(accounts, email, last_name))


def account_delete(spark: SparkSession, source_dir: str, email: str | None = None) -> DataFrame:
    """Delete accounts whose email is exactly ``email``; write the reduced table.

    ``email`` defaults to the email of the lowest account id.
    """
    ctx = JobContext(spark, source_dir)
    accounts = ctx.source(STAFF_TABLE)
    email = email if email is not None else _first_email(accounts)
    return ctx.store.write(STAFF_TABLE, A.delete_by_email(accounts, email))
