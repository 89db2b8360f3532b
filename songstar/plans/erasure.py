"""Delete listeners who closed their account from the stored log and star.

The log, the plays set aside for want of a user number, songplays and users are tables of one
release (``songstar.sinks.releases``). An erasure writes those that hold erased rows anew and
publishes them together, so a failed one leaves all of them as they were. The
folders of the release before still hold the erased rows: remove them once no reader uses them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from songstar.functions import user_number
from songstar.operators.dimensions import users_distinct
from songstar.operators.events import filter_plays
from songstar.operators.facts import plays_without_user, songplays_hashed
from songstar.sinks.files import stored
from songstar.sinks.releases import publish, read_release

CLOSING_PAGE = "Cancellation Confirmation"
#: Tables with rows of listeners, and their columns of the user number and the session.
LISTENER_COLUMNS = {
    "log": ("userId", "sessionId"), "quarantined_plays": ("userId", "sessionId"),
    "songplays": ("user_id", "session_id"), "users": ("user_id", None),
}


def publish_listening(spark: SparkSession, catalog: DataFrame, log: DataFrame, name: str, run: int) -> None:
    """Publish the log with the tables made from it."""
    tables = {
        "log": log, "quarantined_plays": plays_without_user(log), "songplays": songplays_hashed(log, catalog),
        "users": users_distinct(filter_plays(log), drop_null_keys=True),
    }
    publish(spark, name, run, tables, may_be_empty=tables)


def closed_accounts(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The numbers of listeners who closed their account, and all sessions in which these numbers occur."""
    numbered = log.select("page", F.col("sessionId").alias("erased_session"), user_number("userId").alias("erased_user"))
    users = stored(numbered.where((F.col("page") == CLOSING_PAGE) & F.col("erased_user").isNotNull()).select("erased_user").distinct(), "closed-accounts")
    sessions = numbered.join(users, "erased_user", "left_semi").where("erased_session IS NOT NULL").select("erased_session").distinct()
    return users, stored(sessions, "closed-sessions")


def without_listeners(rows: DataFrame, users: DataFrame, sessions: DataFrame, user: str, session: str | None) -> DataFrame:
    """The rows but those of the users, and those without a user number in one of the sessions."""
    number = user_number(user)
    rows = rows.join(users, number == F.col("erased_user"), "left_anti")
    if session is None:
        return rows
    return rows.join(sessions, number.isNull() & (F.col(session) == F.col("erased_session")), "left_anti")


def erase_closed_accounts(spark: SparkSession, name: str, run: int) -> int:
    """Erase the listeners from the current release; returns their number. If there are none, nothing is written."""
    tables = read_release(spark, name)
    users, sessions = closed_accounts(tables["log"])
    erased = users.count()
    if erased:
        kept = {t: without_listeners(tables[t], users, sessions, *columns) for t, columns in LISTENER_COLUMNS.items()}
        publish(spark, name, run, kept, may_be_empty=kept, keep_others=True)
    return erased
