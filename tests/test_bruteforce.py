"""Jobs without reference SQL, against plain-Python computations over the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from tests import rules
from tests.compare import normalize
from tests.test_ingest import expected_scan
from txnscope import jobs


@pytest.fixture(scope="module")
def cleaned_rows(spark, data_root):
    d = str(data_root / "odd")
    return d, jobs.cleaned(spark, d).collect()


def _per_merchant(rows):
    n, s, a, sa, first = Counter(), Counter(), defaultdict(Decimal), defaultdict(Decimal), {}
    states = defaultdict(lambda: defaultdict(lambda: [0, Decimal(0), None]))
    for r in rows:
        m = r.merchant_id
        if m is None:
            continue
        n[m] += 1
        a[m] += r.amount
        if r.state == "Remitted":
            s[m] += 1
            sa[m] += r.amount
        first[m] = min(first.get(m, r.seq), r.seq)
        st = states[m][r.state]
        st[0] += 1
        st[1] += r.amount
        st[2] = r.seq if st[2] is None else min(st[2], r.seq)
    return n, s, a, sa, first, states


def test_merchant_stats_maps(spark, cleaned_rows):
    d, rows = cleaned_rows
    n, s, a, sa, _, states = _per_merchant(rows)
    got = {r.merchant_id: r for r in jobs.merchant_stats(spark, d).collect()}
    assert set(got) == set(n)
    for m, r in got.items():
        assert (r.total_txns, r.success_txns, r.total_amount, r.success_amount) == (n[m], s[m], a[m], sa[m])
        assert r.success_rate == round(s[m] / n[m] * 100, 2)
        assert dict(r.state_counts) == {k: v[0] for k, v in states[m].items()}
        assert dict(r.state_amounts) == {k: v[1] for k, v in states[m].items()}


def test_merchant_cards(spark, cleaned_rows):
    d, rows = cleaned_rows
    n, s, a, _, first, states = _per_merchant(rows)
    order = sorted(n, key=lambda m: first[m])
    got = {r.merchant_id: r for r in jobs.merchant_cards(spark, d).collect()}
    assert {m: r.position for m, r in got.items()} == {m: i for i, m in enumerate(order, start=1)}
    for m, r in got.items():
        ranked = sorted(states[m].items(), key=lambda kv: (-kv[1][0], kv[1][2]))
        assert [(x.state, x.n) for x in r.states] == [(k, v[0]) for k, v in ranked] + [("TOTAL", n[m])]
        assert (r.total_txns, r.success_txns, r.total_amount) == (n[m], s[m], a[m])


@pytest.fixture(scope="module")
def upload_case(spark, data_root):
    d = data_root / "odd"
    return d, expected_scan(d)


def test_headers_projection_and_union(spark, upload_case):
    d, (files, records, headers, status) = upload_case
    loaded = [f for f, (st, _) in status.items() if st == "loaded"]
    want_heads, want_present, want_union = {}, {}, Counter()
    for fid in loaded:
        seen = set()
        for pos, raw in enumerate(headers[fid], start=1):
            canon = rules.canonical(raw)
            kept = canon is not None and canon not in seen
            seen.add(canon)
            want_heads[(fid, pos)] = (raw, canon, kept)
        present = [c for c in rules.CANONICAL if c in seen]
        want_present[fid] = present
        index = {}
        for pos, raw in enumerate(headers[fid]):
            canon = rules.canonical(raw)
            if canon and canon not in index:
                index[canon] = pos
        for no, fields in records[fid]:
            want_union[normalize((fid, no, *[fields[index[c]] if c in index else None for c in rules.CANONICAL]))] += 1
    got_heads = {(r.file_id, r.position): (r.raw_header, r.canonical, r.kept) for r in jobs.normalize_headers(spark, str(d)).collect()}
    assert got_heads == want_heads
    got_present = {r.file_id: list(r.present) for r in jobs.project_required(spark, str(d)).collect()}
    assert got_present == want_present
    got_union = Counter(normalize(tuple(r)) for r in jobs.union_by_name(spark, str(d)).collect())
    assert got_union == want_union
