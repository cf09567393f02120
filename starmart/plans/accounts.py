"""Account tables: hashed passwords on load, and row updates and deletes by email."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions.hashing import BCRYPT_DEFAULT_COST, bcrypt_hash
from starmart.operators.changes import delete_where, update_where

ACCOUNT_COLUMNS = ["id", "first_name", "last_name", "email", "encrypted_password"]
REQUIRED = ["first_name", "last_name", "email", "password"]


def hash_password_column(accounts: DataFrame, column: str = "password",
                         target: str = "encrypted_password",
                         cost: int = BCRYPT_DEFAULT_COST) -> DataFrame:
    """Replace the plaintext column with salted bcrypt hashes (NULL stays NULL)."""
    cols = [F.col(c) for c in accounts.columns if c != column]
    return accounts.select(*cols, bcrypt_hash(F.col(column), cost).alias(target))


def split_valid(accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(loadable rows, quarantined rows with a reason).

    A row is quarantined when a required column is NULL or its email, compared
    exactly, is held by another row too.  Counting rows per email is a grouped
    aggregate with partial aggregation, joined back on the email.
    """
    missing = None
    for c in REQUIRED:
        cond = F.col(c).isNull()
        missing = cond if missing is None else (missing | cond)
    per_email = accounts.where(F.col("email").isNotNull()).groupBy("email").agg(
        F.count(F.lit(1)).alias("_holders"))
    flagged = accounts.join(per_email, "email", "left").select(*accounts.columns, "_holders")
    reason = (F.when(missing, F.lit("null column"))
              .when(F.col("_holders") > 1, F.lit("repeated email")))
    flagged = flagged.withColumn("reason", reason).drop("_holders")
    good = flagged.where(F.col("reason").isNull()).drop("reason")
    bad = flagged.where(F.col("reason").isNotNull())
    return good, bad


def set_last_name_by_email(accounts: DataFrame, email: str, last_name: str) -> DataFrame:
    """Every row whose email equals ``email`` exactly gets ``last_name``."""
    return update_where(accounts, F.col("email") == F.lit(email), {"last_name": F.lit(last_name)})


def delete_by_email(accounts: DataFrame, email: str) -> DataFrame:
    """Remove rows whose email equals ``email`` exactly; NULL emails stay."""
    return delete_where(accounts, F.col("email") == F.lit(email))
