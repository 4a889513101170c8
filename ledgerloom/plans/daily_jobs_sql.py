"""Reference SQL (DuckDB dialect) for the snapshot batch checks, used as a test oracle."""


def _quarantine(table: str, keys: list[str], others: list[str]) -> str:
    null_key = " OR ".join(f"{k} IS NULL" for k in keys)
    key_cols = ", ".join(keys)
    row = "(" + ", ".join(others) + ")" if others else "1"
    key_tuple = "(" + key_cols + ")" if len(keys) > 1 else keys[0]
    return f"""SELECT '{table}' AS table_name, record_date, 'null_key' AS reason, count(*) AS bad_rows,
       0 AS bad_keys
FROM {table} WHERE {null_key} GROUP BY record_date
UNION ALL
SELECT '{table}', s.record_date, 'conflicting_rows', count(*), count(DISTINCT {", ".join("s." + k for k in keys) if len(keys) == 1 else "(" + ", ".join("s." + k for k in keys) + ")"})
FROM {table} s JOIN (SELECT {key_cols}, record_date FROM {table} WHERE NOT ({null_key})
                     GROUP BY {key_cols}, record_date HAVING count(DISTINCT {row}) > 1) c
  ON {" AND ".join(f"s.{k} = c.{k}" for k in keys)} AND s.record_date = c.record_date
GROUP BY s.record_date"""


# Rows set aside per snapshot table, date and reason.
SNAPSHOT_BATCH_QUARANTINE_SQL = "\nUNION ALL\n".join([
    _quarantine("customer_snapshots", ["cust_id"], ["cust_no", "cust_name", "cust_join_date"]),
    _quarantine("account_snapshots", ["acct_id"], ["acct_open_date", "acct_no", "product", "sub_product",
                                                   "is_actv", "retail_acct", "holding_type"]),
    _quarantine("link_snapshots", ["cust_id", "acct_id"], []),
])
