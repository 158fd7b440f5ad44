"""Latest-write collapse against a brute-force statement, on generated logs."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stagecast.sources.store import latest_per_key

# Generated logs: (key, ingest_seq, payload), where rows equal in ingest_seq and key are copies.
logs = st.lists(
    st.tuples(st.sampled_from(["a", "b", "c", None]), st.integers(min_value=0, max_value=5)),
    min_size=0,
    max_size=30,
)


def brute_force(rows):
    best = {}
    for key, seq, payload in rows:
        if key not in best or seq > best[key][1]:
            best[key] = (key, seq, payload)
    return sorted(best.values(), key=repr)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(logs, st.integers(min_value=1, max_value=4))
def test_latest_per_key_equals_brute_force_and_is_idempotent(spark, log, partitions):
    rows = [(k, s, f"{k}-{s}") for k, s in log]  # a copy has the same payload for the same (key, seq)
    df = spark.createDataFrame(rows, "k STRING, ingest_seq BIGINT, v STRING").repartition(partitions)
    once = latest_per_key(df, ["k"])
    got = sorted((tuple(r) for r in once.collect()), key=repr)
    assert got == brute_force(rows)
    again = sorted((tuple(r) for r in latest_per_key(once.unionByName(df), ["k"]).collect()), key=repr)
    assert again == got
