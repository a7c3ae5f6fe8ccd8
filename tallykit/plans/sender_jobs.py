"""Jobs over the lines of senders that number their own messages and have clocks of their own."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallykit.operators.windows import windowed_word_count
from tallykit.plans.text_jobs import LOWER_SQL
from tallykit.sources.tables import read_table


def first_deliveries(lines: DataFrame) -> DataFrame:
    """Each message once, as it first arrived, with ``n_rows``, its number of deliveries.

    ``lag`` is arrival less sending time in microseconds. Copies are folded in every task, so neither a busy
    sender nor a message that is repeated endlessly gathers in one.
    """
    first = F.min_by(F.struct("sent_ts", "line"), "recv_ts").alias("first")
    found = lines.groupBy("sender_id", "msg_no").agg(first, F.min("recv_ts").alias("recv_ts"), F.count(F.lit(1)).alias("n_rows"))
    lag = F.unix_micros("recv_ts") - F.unix_micros("first.sent_ts")
    return found.select("sender_id", "msg_no", "first.*", "recv_ts", "n_rows", lag.alias("lag"))


def sender_clock_report(spark: SparkSession, root: str) -> DataFrame:
    """How far each sender's clock is off, how late its messages came, and how many were repeated or lost.

    The fastest message tells the offset of the clock: nothing arrives before it is sent.
    """
    numbers = F.max("msg_no") - F.min("msg_no") + 1 - F.count(F.lit(1))
    return first_deliveries(read_table(spark, root, "sender_lines")).groupBy("sender_id").agg(
        F.sum("n_rows").alias("n_rows"), F.count(F.lit(1)).alias("n_messages"), numbers.alias("n_missing"),
        F.min("lag").alias("clock_offset_us"), (F.max("lag") - F.min("lag")).alias("max_delay_us"))


def skew_corrected_word_count(spark: SparkSession, root: str) -> DataFrame:
    """Words in 5-second windows of sending time, each message once, with every sender's clock put right.

    A message without a sending time counts when it arrived.
    """
    messages = first_deliveries(read_table(spark, root, "sender_lines"))
    offsets = messages.groupBy("sender_id").agg(F.min("lag").alias("offset"))
    sent = F.timestamp_micros(F.unix_micros("sent_ts") + F.col("offset"))
    timed = messages.join(offsets, "sender_id").select(F.coalesce(sent, "recv_ts").alias("sent_at"), "line")
    return windowed_word_count(timed, ts_col="sent_at")


# --- SQL statements of the same results ------------------------------------

_FIRST_SQL = """
SELECT *, epoch_us(recv_ts) - epoch_us(sent_ts) AS lag
FROM (SELECT DISTINCT * FROM sender_lines) QUALIFY row_number() OVER (PARTITION BY sender_id, msg_no ORDER BY recv_ts) = 1
"""

SENDER_CLOCK_REPORT_SQL = f"""
SELECT sender_id, any_value(n) AS n_rows, count(*) AS n_messages, max(msg_no) - min(msg_no) + 1 - count(*) AS n_missing,
       min(lag) AS clock_offset_us, max(lag) - min(lag) AS max_delay_us
FROM ({_FIRST_SQL}) JOIN (SELECT sender_id, count(*) AS n FROM sender_lines GROUP BY sender_id) USING (sender_id) GROUP BY sender_id
"""

SKEW_CORRECTED_WORD_COUNT_SQL = f"""
WITH timed AS (SELECT coalesce(epoch_us(sent_ts) + min(lag) OVER (PARTITION BY sender_id), epoch_us(recv_ts)) // 5000000 * 5 AS start, line
               FROM ({_FIRST_SQL}))
SELECT to_timestamp(start) AS window_start, to_timestamp(start) + INTERVAL 5 SECOND AS window_end, word, CAST(count(*) AS BIGINT) AS count
FROM (SELECT start, unnest(string_split({LOWER_SQL.format('line')}, ',')) AS word FROM timed WHERE line IS NOT NULL)
WHERE length(word) > 0 GROUP BY ALL
"""
