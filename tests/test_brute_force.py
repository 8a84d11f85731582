"""Order-dependent and graph jobs against straightforward pandas versions on stored tables."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from hearth.plans import analytics, operations
from hearth.plans.common import parsed_listings
from hearth.sources.tables import read_table
from tests.helpers import rows_of


def test_price_changes(spark, odd_root):
    got = analytics.price_changes(spark, odd_root).toPandas()
    p = parsed_listings(spark, odd_root, keep=("crawled_at",)).toPandas()
    p = p[p.house_id.notna() & p.price.notna()].sort_values("seq")
    rows = []
    for hid, g in p.groupby("house_id"):
        prev = None
        for r in g.itertuples():
            if prev is not None and r.price != prev:
                pct = None if prev == 0 else 100.0 * (r.price - prev) / prev
                rows.append((hid, r.seq, r.crawled_at, int(prev), int(r.price), pct))
            prev = r.price
    want = pd.DataFrame(rows, columns=got.columns)
    assert rows_of(got) == rows_of(want)


def test_price_changes_with_tiny_buckets_matches(spark, odd_root):
    from hearth.operators.history import price_changes

    parsed = parsed_listings(spark, odd_root, keep=("crawled_at",))
    assert rows_of(price_changes(parsed, bucket_width=7).toPandas()) == rows_of(price_changes(parsed).toPandas())


def test_audit_sessions(spark, small_root):
    got = operations.audit_sessions(spark, small_root).toPandas()
    log = read_table(spark, small_root, "audit_log").toPandas()
    log = log[log.principal.notna()].sort_values(["principal", "event_time", "event_id"])
    rows = []
    for who, g in log.groupby("principal"):
        n, start, last, count = 0, None, None, 0
        for r in g.itertuples():
            if last is None or (r.event_time - last) > pd.Timedelta(minutes=30):
                if last is not None:
                    rows.append((who, n, start, last, count))
                n, start, count = n + 1, r.event_time, 0
            last = r.event_time
            count += 1
        rows.append((who, n, start, last, count))
    assert rows_of(got) == rows_of(pd.DataFrame(rows, columns=got.columns))


def test_effective_permissions(spark, small_root):
    got = operations.effective_permissions(spark, small_root).toPandas()
    pr = read_table(spark, small_root, "principals").toPandas()
    perms = read_table(spark, small_root, "permissions").toPandas()
    ids = set(pr.principal_id)
    members = {r.principal_id: [x for x in (r.role_ids if r.role_ids is not None else []) if x in ids] for r in pr.itertuples()}
    name = dict(zip(pr.principal_id, pr.name))
    rows = set()
    for r in pr.itertuples():
        if r.type == "DATABASE_ROLE":
            continue
        seen, todo = {r.principal_id}, [r.principal_id]
        while todo:
            for nxt in members[todo.pop()]:
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        for via in seen:
            for q in perms[perms.grantee_id == via].itertuples():
                rows.add((r.name, q.permission, q.state, q.class_desc, q.object_name, name[via]))
    assert rows_of(got) == rows_of(pd.DataFrame(sorted(rows, key=repr), columns=got.columns))


def test_backup_chain_check(spark, odd_root):
    got = operations.backup_chain_check(spark, odd_root).toPandas()
    sets = read_table(spark, odd_root, "backup_sets").toPandas()
    full = sets[(sets.type == "D") & sets.finished_at.notna()]
    rows = []
    for r in sets[sets.type == "I"].itertuples():
        cand = full[(full.database_name == r.database_name) & (full.started_at < r.started_at)]
        base = None
        if len(cand):
            top = cand[cand.started_at == cand.started_at.max()]
            base = int(top.media_set_id.max())
        rows.append((r.media_set_id, r.database_name, r.started_at, base))
    assert rows_of(got) == rows_of(pd.DataFrame(rows, columns=got.columns))


def test_entity_resolution(spark, small_root):
    got = analytics.address_entity_resolution(spark, small_root).toPandas()
    p = parsed_listings(spark, small_root).toPandas()

    def key(r):
        parts = [r.street, r.city, r.state]
        if any(x is None for x in parts):
            return None
        parts = [x.strip(" ").lower() for x in parts]
        return "|".join(parts) if all(parts) else None

    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    kept = []
    for r in p.itertuples():
        k = key(r)
        links = [("h", r.house_id)] if r.house_id is not None else []
        links += [("a", k)] if k is not None else []
        if not links:
            continue
        kept.append((r.seq, r.house_id))
        for node in links:
            a, b = find(("s", r.seq)), find(node)
            if a != b:
                parent[a] = b
    comp_min = {}
    for seq, _ in kept:
        root = find(("s", seq))
        comp_min[root] = min(comp_min.get(root, seq), seq)
    want = pd.DataFrame([(s, comp_min[find(("s", s))], h) for s, h in kept], columns=got.columns)
    assert rows_of(got) == rows_of(want)


def test_job_failure_streaks(spark, odd_root):
    from hearth.operators.opslogs import job_failure_streaks

    runs = read_table(spark, odd_root, "job_runs")
    got = job_failure_streaks(runs, 2).toPandas()
    r = runs.toPandas()
    pos = r.groupby(["job_id", "run_date", "run_time", "step_id"]).run_status.apply(lambda s: bool((s == 0).all()))
    rows = []
    for job, g in pos.groupby(level=0):
        streak = []
        for (j, d, t, s), failed in g.sort_index().items():
            if failed:
                streak.append((d, t))
            else:
                if len(streak) >= 2:
                    rows.append((job, *streak[0], *streak[-1], len(streak)))
                streak = []
        if len(streak) >= 2:
            rows.append((job, *streak[0], *streak[-1], len(streak)))
    assert rows_of(got) == rows_of(pd.DataFrame(rows, columns=got.columns))


def test_expired_differentials_boundary(spark):
    from hearth.operators.opslogs import expired_differentials

    as_of = dt.datetime(2026, 12, 31)
    sets = spark.createDataFrame(
        [
            (1, "db", "I", as_of - dt.timedelta(days=30, seconds=1), None, 1, "n", None),
            (2, "db", "I", as_of - dt.timedelta(days=30), None, 1, "n", None),
            (3, "DB", "D", as_of - dt.timedelta(days=90), None, 1, "n", None),
            (4, "DB", "i", as_of - dt.timedelta(days=90), None, 1, "n", None),
        ],
        read_table.__globals__["TABLE_SCHEMAS"]["backup_sets"],
    )
    assert [r.media_set_id for r in expired_differentials(sets, as_of, 30).collect()] == [1]


def test_entity_resolution_long_chain_and_singletons(spark):
    from hearth.operators.entity import address_entity_resolution

    # Made-up rows for the test: house k shares an address with house k + 1,
    # so 40 houses form one chain whose smallest seq sits at the far end.
    rows = []
    n = 40
    for k in range(n):
        rows.append((1000 - 2 * k, f"h{k}", f"{k} Elm St", "Springfield", "IL"))
        rows.append((999 - 2 * k, f"h{k + 1}", f"{k} Elm St", "Springfield", "IL"))
    rows += [(5000, None, " 1 Lone Rd ", "Nowhere", "ZZ"), (5001, "solo", None, None, None), (5002, None, "", "x", "y")]
    parsed = spark.createDataFrame(rows, "seq bigint, house_id string, street string, city string, state string")
    got = {r.seq: r.entity_id for r in address_entity_resolution(parsed).collect()}
    chain_min = min(r[0] for r in rows[: 2 * n])
    assert all(got[r[0]] == chain_min for r in rows[: 2 * n])
    assert got[5000] == 5000 and got[5001] == 5001
    assert 5002 not in got
