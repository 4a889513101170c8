"""Standardised feeds, compacted histories and source reconciliation against plain walks through the rows."""

import datetime as dt
from collections import Counter, defaultdict

import duckdb
import pytest

from ledgerloom.plans import compaction, standards
from ledgerloom.plans.runs import load_feeds, run_store
from ledgerloom.schemas import FEEDS, OPEN_DATE


def landed(data, name, spec):
    rows = duckdb.sql(f"SELECT {', '.join(spec.columns)} FROM read_parquet('{data}/{name}.parquet')").fetchall()
    return [dict(zip(spec.columns, r)) for r in rows]


def upper(text):
    return "".join(c.upper() if "a" <= c <= "z" else c for c in text)


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_values_get_one_spelling_and_stay_so(spark, request, folder):
    data, store = request.getfixturevalue(folder), run_store(spark)
    expected = Counter()
    for name, columns in standards.STANDARDS.items():
        for row in landed(data, name, FEEDS[name]):
            for column, spellings in columns.items():
                if (raw := row[column]) is not None:
                    clean = raw.strip(" \t\r\n") or None
                    if clean:
                        clean = upper(clean) if spellings is None else spellings.get(clean.lower(), clean)
                    if clean != raw:
                        expected[name, column, raw, clean] += 1
    found = standards.standardised_feeds(spark, data, store).collect()
    assert {tuple(r)[:4]: r["rows"] for r in found} == expected and expected
    for name, feed in load_feeds(spark, data).items():
        clean = store.read(f"standardised_{name}")
        assert clean.columns == feed.columns and clean.count() == feed.count()
        assert standards.standardised(clean, standards.STANDARDS[name]).exceptAll(clean).isEmpty()


@pytest.mark.parametrize("folder", ["odd", "sf0001"])
def test_compacted_histories_match_a_walk(spark, request, folder):
    data, store = request.getfixturevalue(folder), run_store(spark)
    expected = []
    for name, spec in FEEDS.items():
        days, aside = defaultdict(list), 0
        for row in landed(data, name, spec):
            key = tuple(row[k] for k in spec.keys)
            if None in key:
                aside += 1
            else:
                days[key, row["record_date"]].append(tuple(v for c, v in row.items() if c != "record_date"))
        versions = defaultdict(list)
        for (key, date), rows in sorted(days.items()):
            if len(set(rows)) > 1:
                aside += len(rows)
            elif versions[key] and versions[key][-1][1] == rows[0]:
                versions[key][-1][2] += len(rows)
            else:
                versions[key].append([date, rows[0], len(rows)])
        for key, found in versions.items():
            ends = [v[0] - dt.timedelta(days=1) for v in found[1:]] + [OPEN_DATE]
            expected += [(spec.history, key[0], key[1] if len(key) > 1 else None, start, end, n)
                         for (start, _, n), end in zip(found, ends)]
        expected.append((spec.history, aside))
    found = [tuple(r) for r in compaction.history_compaction(spark, data, store).collect()]
    found += [(s.history, store.read(f"{s.history}_compact_quarantine").count()) for s in FEEDS.values()]
    assert Counter(found) == Counter(expected)


def test_compaction_shuffles_whole_rows_once_and_treats_heavy_keys_alike(spark, odd):
    for name, feed in load_feeds(spark, odd, ["customers", "cust_acct"]).items():
        spec = FEEDS[name]
        usual, heavy = (compaction.compacted(feed, spec, n)[0].drop("updated_at") for n in (100_000, 2))
        assert usual.exceptAll(heavy).isEmpty() and heavy.exceptAll(usual).isEmpty()
        usual.collect()
        final = usual._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        assert final.count("Exchange hashpartitioning") == 1
