import pytest
from pyspark.sql import functions as F

from tabulon.operators.changes import decrypt_column
from tabulon.operators.quality import broken_rules
from tabulon.plans import lending
from tabulon.sources.tables import scan_table

from .oracle import assert_same


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_loan_cascade_matches_expected_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(lending.run_apply_loan_changes(spark, root), root, lending.APPLY_LOAN_CHANGES_SQL)


def test_replaying_the_log_changes_nothing(spark, odd):
    t = {n: scan_table(spark, odd, n) for n in ("members", "catalogue", "loans", "fines")}
    first = lending.apply_loan_changes(t["loans"], t["members"], t["catalogue"], t["fines"])
    fines1, cat1 = first["fines"].cache(), first["catalogue"].cache()
    second = lending.apply_loan_changes(t["loans"], t["members"], cat1, fines1)
    assert sorted(map(tuple, second["fines"].collect())) == sorted(map(tuple, fines1.collect()))
    assert sorted(map(tuple, second["catalogue"].collect())) == sorted(map(tuple, cat1.collect()))
    assert (sorted(map(tuple, second["loans_out"].collect()))
            == sorted(map(tuple, first["loans_out"].collect())))


def _sequential_outcomes(members, requests):
    """Apply requests one at a time in seq order, as a single-threaded baseline."""
    emails = {(m["email_address"] or "").rstrip(" ").lower() for m in members if m["email_address"]}
    names = {(m["user_name"] or "").rstrip(" ").lower() for m in members if m["user_name"]}
    ids = {m["member_id"] for m in members}
    next_id = max(ids) if ids else 0
    out, seen_emails, seen_names, last_update = {}, set(), set(), {}
    for r in sorted(requests, key=lambda r: r["seq"]):
        if r["action"] == "insert":
            e = r["email_address"].rstrip(" ").lower() if r["email_address"] is not None else None
            u = r["user_name"].rstrip(" ").lower() if r["user_name"] is not None else None
            if e is not None and (e in emails or e in seen_emails):
                outcome = "email_exists"
            elif u is not None and (u in names or u in seen_names):
                outcome = "user_name_exists"
            elif r["_invalid"]:
                outcome = "invalid"
            else:
                outcome = "inserted"
            if e is not None:
                seen_emails.add(e)
            if u is not None:
                seen_names.add(u)
            mid = None
            if outcome == "inserted":
                next_id += 1
                mid = next_id
            out[r["seq"]] = ("insert", mid, outcome)
        else:
            mid = r["member_id"]
            if mid not in ids:
                out[r["seq"]] = ("update", mid, "unknown_id")
            elif r["_invalid"]:
                out[r["seq"]] = ("update", mid, "invalid")
            else:
                if mid in last_update:
                    prev = last_update[mid]
                    out[prev] = ("update", mid, "superseded")
                last_update[mid] = r["seq"]
                out[r["seq"]] = ("update", mid, "updated")
    return {s: v for s, v in out.items()}


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_member_requests_match_sequential_application(spark, request, which):
    root = request.getfixturevalue(which)
    members = scan_table(spark, root, "members")
    reqs = scan_table(spark, root, "member_requests")
    key = "fedcba9876543210"
    out = lending.apply_member_requests(members, reqs, key)
    got = {r["seq"]: (r["action"], r["member_id"], r["outcome"]) for r in out["outcomes"].collect()}
    flagged = reqs.dropDuplicates(["seq"]).withColumn(
        "_invalid", F.size(broken_rules(lending.member_rules())) > 0).collect()
    want = _sequential_outcomes(members.distinct().collect(), flagged)
    assert got == want
    updated = [s for s, v in want.items() if v[2] in ("inserted", "updated")]
    changed_ids = [want[s][1] for s in updated]
    nxt = decrypt_column(out["members"].filter(F.col("member_id").isin(changed_ids)), "pwd", key)
    by_seq = {r["seq"]: r for r in flagged}
    stored = {r["member_id"]: r for r in nxt.collect()}
    for s in updated:
        assert stored[want[s][1]]["pwd"] == by_seq[s]["pwd"]
    raw = {r["member_id"]: r["pwd"] for r in out["members"].collect()}
    assert all(raw[want[s][1]] != by_seq[s]["pwd"] for s in updated)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_typed_load_counts_match_expected_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert_same(lending.run_load_library_tables(spark, root), root, lending.LOAD_LIBRARY_TABLES_SQL)


def test_snapshot_verifies_and_checksum_detects_changes(spark, odd):
    from tabulon.sources.snapshot import table_digest
    result = {r.table_name: r for r in lending.run_library_snapshot_manifest(spark, odd).collect()}
    assert set(result) == set(lending.SNAPSHOT_TABLES) and all(r.matches for r in result.values())
    fines = scan_table(spark, odd, "fines")
    base = table_digest(fines, "f").first().checksum
    shuffled = table_digest(fines.repartition(5).orderBy(F.rand(3)), "f").first().checksum
    assert shuffled == base
    repeated = table_digest(fines.unionByName(fines.limit(1)), "f").first().checksum
    altered = table_digest(fines.withColumn("amount_owed", F.when(F.col("fine_id") == F.lit(
        fines.agg(F.min("fine_id")).first()[0]), None).otherwise(F.col("amount_owed"))), "f").first().checksum
    assert len({base, repeated, altered}) == 3


def test_nightly_batch_verifies_its_snapshot(spark, odd):
    steps = lending.run_library_nightly_batch(spark, odd).collect()
    snaps = [r for r in steps if r.step == "snapshot"]
    assert len(snaps) == 4 and all(r.verified for r in snaps)
