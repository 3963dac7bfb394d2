"""Generated pages and totals checked against the brute-force reading."""

from __future__ import annotations

import datetime as dt
import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from encore import schemas
from encore.functions import listening_time_text
from encore.operators import contract, pages as page_ops
from tests import oracle
from tests.compare import assert_same_rows, spark_rows

# Made-up values for generated test pages: names, ids and play times of no real account.
names = st.one_of(st.none(), st.text(min_size=0, max_size=6), st.sampled_from([" Ünï ", "Жук", "名字", ""]))
stamps = st.one_of(
    st.none(),
    st.sampled_from(
        [
            "2025-01-01T10:00:00.000Z",
            "2025-01-01T10:00:05Z",
            "2025-01-01T10:00:00+00:00",
            "2025-13-45T10:00:00Z",
            "2025-01-01 10:00:00Z",
            "garbage",
        ]
    ),
)
durations = st.one_of(st.none(), st.integers(-2, 400_000), st.sampled_from(["180000", 1.5, True]))
artist = st.one_of(st.fixed_dictionaries({}, optional={"name": names, "id": names}), st.just("x"))
track = st.one_of(
    st.none(),
    st.just({}),
    st.fixed_dictionaries(
        {},
        optional={
            "id": names,
            "name": names,
            "duration_ms": durations,
            "artists": st.one_of(st.none(), st.lists(artist, max_size=3)),
            "restricted": st.booleans(),
        },
    ),
)
element = st.one_of(
    st.fixed_dictionaries({}, optional={"played_at": stamps, "track": track}),
    st.sampled_from(["not an object", 5, None]),
)
body = st.one_of(
    st.builds(lambda items, indent: json.dumps({"items": items, "next": None}, indent=indent, ensure_ascii=indent is None),
              st.lists(element, max_size=6), st.sampled_from([None, 2])),
    st.sampled_from(['{"error": {"status": 503}}', '{"items": [', '{"items": {}}', "[]", '{"items": []} x']),
)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.too_slow, HealthCheck.data_too_large])
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(1, 3)), body), min_size=1, max_size=25))
def test_generated_pages_flatten_like_the_brute_force_reading(spark, listed):
    rows = [(i, lid, dt.datetime(2025, 1, 2) + dt.timedelta(minutes=i), None, b) for i, (lid, b) in enumerate(listed)]
    df = spark.createDataFrame(rows, schemas.PLAY_PAGES)
    as_dicts = [dict(zip(["page_id", "listener_id", "fetched_at", "after_ms", "body"], r)) for r in rows]
    assert_same_rows(spark_rows(page_ops.read_play_pages(df)), oracle.read_play_pages(as_dicts), "status")
    flat = oracle.flatten_plays(as_dicts)
    assert_same_rows(spark_rows(page_ops.flatten_plays(df)), [oracle.batch_tuple(r) for r in flat], "flatten")
    tagged = contract.with_reasons(page_ops.flatten_plays(df))
    expected = [(*oracle.batch_tuple(r), tuple(oracle.reasons(r))) for r in flat]
    assert_same_rows(spark_rows(tagged), expected, "reasons")


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.too_slow])
@given(st.lists(st.integers(0, 2**62), min_size=1, max_size=50))
def test_listening_time_text_matches_integer_arithmetic(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "ms long")
    got = [r[0] for r in df.select(listening_time_text(F.col("ms"))).collect()]
    assert got == [f"{v // 3_600_000}h {(v % 3_600_000) // 60_000}m" for v in values]
