"""Compare a Spark result with DuckDB SQL over the same Parquet tables.

The Spark result is written to Parquet and DuckDB checks both differences
(``EXCEPT ALL``), so large results never pass through Python."""

from __future__ import annotations

import os
import tempfile

import duckdb

TABLES = ("fw_log", "auth_log", "dns_log", "malware_alert", "upload_lines")


def _connect(log_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(log_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(log_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    cur = _connect(log_dir).execute(sql)
    return [d[0] for d in cur.description], cur.fetchall()


def assert_same(df, log_dir: str, sql: str) -> int:
    """Same column names and the same rows as a multiset (doubles to 6 places)."""
    out = os.path.join(tempfile.mkdtemp(prefix="loglens-compare-"), "result")
    df.write.parquet(out)
    con = _connect(log_dir)
    con.execute(f"CREATE VIEW oracle AS {sql}")
    con.execute(f"CREATE VIEW got AS SELECT * FROM read_parquet('{out}/*.parquet')")
    ocols = [d[0] for d in con.execute("SELECT * FROM oracle LIMIT 0").description]
    assert df.columns == ocols, f"columns differ: {df.columns} vs {ocols}"
    types = dict(con.execute("SELECT column_name, column_type FROM (DESCRIBE oracle)").fetchall())

    def norm(c):
        q = f'"{c}"'
        return f"round({q}, 6) AS {q}" if types[c] in ("DOUBLE", "FLOAT") else f"{q}::{types[c]} AS {q}"

    cols = ", ".join(norm(c) for c in ocols)
    only_got = con.execute(f"SELECT * FROM (SELECT {cols} FROM got EXCEPT ALL SELECT {cols} FROM oracle) LIMIT 5").fetchall()
    only_sql = con.execute(f"SELECT * FROM (SELECT {cols} FROM oracle EXCEPT ALL SELECT {cols} FROM got) LIMIT 5").fetchall()
    n = con.execute("SELECT count(*) FROM got").fetchone()[0]
    assert not only_got and not only_sql, f"{n} rows; only in spark {only_got}; only in sql {only_sql}"
    return n
