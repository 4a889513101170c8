"""ledgerloom: a PySpark library for a history-keeping banking warehouse.

Raw feeds of customers, accounts, customer-account links and transactions are
kept as type 2 slowly changing dimensions (full backfill or daily full-snapshot
apply with soft deletes), loaded into month-end gold snapshots and monthly
transaction rollups, and reported per customer.  Everything is expressed with
DataFrame operations so that Catalyst plans it and executors run it.
"""

__version__ = "0.1.0"
