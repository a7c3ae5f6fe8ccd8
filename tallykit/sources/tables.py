"""Readers for the project's Parquet tables, each with a fixed schema.

Reading with an explicit schema (never inference) keeps column types stable
across files; Catalyst still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # lines of text files, as a line reader returns them
    "text_lines": "line_id BIGINT, file_name STRING, line_no INT, line STRING",
    # manifest of announced text files
    "corpus_files": "file_name STRING, arrived_ts TIMESTAMP, line_ending STRING, size_bytes BIGINT",
    # lines received from senders, in arrival order
    "socket_lines": "seq BIGINT, port INT, sent_ts TIMESTAMP, recv_ts TIMESTAMP, line STRING",
    # 2-D points to cluster
    "plane_points": "point_id BIGINT, x DOUBLE, y DOUBLE",
    # initial centroids
    "start_centroids": "id INT, x DOUBLE, y DOUBLE",
    # several sets of initial centroids
    "seed_sets": "set_id BIGINT, id BIGINT, x DOUBLE, y DOUBLE",
    # lines of senders that number their own messages
    "sender_lines": "sender_id BIGINT, msg_no BIGINT, sent_ts TIMESTAMP, recv_ts TIMESTAMP, line STRING",
    # raw rows of space-delimited coordinate files
    "coord_file_rows": "row_id BIGINT, path STRING, line_no INT, raw STRING",
}


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` inside the folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the folder ``root`` with its fixed schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(root, name))


def from_rows(spark: SparkSession, name: str, rows) -> DataFrame:
    """A small in-memory table with the fixed schema of table ``name``."""
    return spark.createDataFrame(list(rows), SCHEMAS[name])
