
from helpers import records
from tidemark.plans import canal_views as cv


def rename(old, new):
    return {"database": "shop", "table": "tb_user", "type": "UPDATE", "es": 1, "ts": 2, "pkNames": ["user_id"],
            "data": [{"user_id": str(new), "username": "u"}], "old": [{"user_id": str(old)}]}


def walk(edges):
    out = {}
    for start in edges:
        seen, cur, hops = {start}, start, 0
        while cur in edges and edges[cur] not in seen:
            cur = edges[cur]
            seen.add(cur)
            hops += 1
        out[start] = (cur, hops)
    return out


def test_chains_and_cycles(spark):
    # A chain 1 -> 2 -> 3, a cycle 7 -> 8 -> 9 -> 7, and 5 renamed twice (only the last counts).
    pairs = [(1, 2), (2, 3), (7, 8), (8, 9), (9, 7), (5, 6), (5, 4)]
    recs = records(spark, [rename(a, b) for a, b in pairs])
    got = {r.user_id: (r.final_user_id, r.hops) for r in cv.key_rename_chains(recs).collect()}
    edges = {}
    for a, b in pairs:
        edges[a] = b
    assert got == walk(edges)
    assert got[1] == (3, 2) and got[7] == (9, 2) and got[5] == (4, 1)


def test_long_chain_and_cycle_with_tail(spark):
    # A made-up chain of 25 renames, and a tail 100 -> 101 running into the cycle 101 -> 102 -> 103 -> 101.
    pairs = [(i, i + 1) for i in range(10, 35)] + [(100, 101), (101, 102), (102, 103), (103, 101)]
    recs = records(spark, [rename(a, b) for a, b in pairs])
    got = {r.user_id: (r.final_user_id, r.hops) for r in cv.key_rename_chains(recs).collect()}
    assert got == walk(dict(pairs))
    assert got[10] == (35, 25) and got[100] == (103, 3) and got[102] == (101, 2)
