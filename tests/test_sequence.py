"""Chunked neighbour scans against a plain Python replay."""

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from tidemark.operators.sequence import default_chunk, next_value, previous_value, running_count

ROWS = st.lists(
    st.tuples(st.sampled_from([1, 2, 3]), st.integers(0, 1), st.integers(0, 40), st.booleans()),
    min_size=1, max_size=40, unique_by=lambda r: (r[0], r[1], r[2]),
)


def _expected(rows):
    prev, nxt, count, nxt_flag = {}, {}, {}, {}
    by_key = {}
    for k, p, o, flag in rows:
        by_key.setdefault(k, []).append((p, o, flag))
    for k, items in by_key.items():
        items.sort()
        seen = 0
        last = None
        for i, (p, o, flag) in enumerate(items):
            prev[(k, p, o)] = last
            if flag:
                last = o
                seen += 1
            count[(k, p, o)] = seen
            later = [q for q in items[i + 1:]]
            nxt[(k, p, o)] = later[0][1] if later else None
            flagged = [q for q in later if q[2]]
            nxt_flag[(k, p, o)] = flagged[0][1] if flagged else None
    return prev, nxt, count, nxt_flag


@settings(max_examples=12, deadline=None)
@given(ROWS)
def test_scans_match_replay(spark, rows):
    df = spark.createDataFrame(rows, "k int, p int, o int, flag boolean")
    order = ["p", "o"]
    chunk = default_chunk(order, size=4)
    out = previous_value(df, ["k"], order, F.col("o"), "prev", where=F.col("flag"), chunk=chunk)
    out = next_value(out, ["k"], order, F.col("o"), "nxt", chunk=chunk)
    out = running_count(out, ["k"], order, F.col("flag"), "n", chunk=chunk)
    out = next_value(out, ["k"], order, F.col("o"), "nxt_flag", where=F.col("flag"), chunk=chunk)
    prev, nxt, count, nxt_flag = _expected(rows)
    for r in out.collect():
        key = (r.k, r.p, r.o)
        assert r.prev == prev[key]
        assert r.nxt == nxt[key]
        assert r.n == count[key]
        assert r.nxt_flag == nxt_flag[key]
