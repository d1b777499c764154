"""Property tests: array metrics equal the explode form, whatever the partitioning."""

from __future__ import annotations

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators import profile

SCHEMA = "l array<string>, o array<struct<k: int>>, g array<array<double>>"

strings = st.one_of(st.none(), st.text(alphabet="ab é ", max_size=6))
numbers = st.one_of(st.none(), st.floats(min_value=-1e6, max_value=1e6, allow_nan=False),
                    st.just(float("nan")))
rows = st.lists(st.tuples(
    st.one_of(st.none(), st.lists(strings, max_size=4)),
    st.one_of(st.none(), st.lists(st.one_of(st.none(), st.tuples(st.one_of(st.none(), st.integers(-5, 5)))),
                                  max_size=3)),
    st.one_of(st.none(), st.lists(st.one_of(st.none(), st.lists(numbers, max_size=3)), max_size=3)),
), max_size=12)


def brute_force(data):
    out = {}
    ls = [r[0] for r in data]
    elems = [e for v in ls if v is not None for e in v if e is not None]
    out["l"] = (len(data), sum(v is None for v in ls), max((len(e) for e in elems), default=None))
    os_ = [e for r in data if r[1] is not None for e in r[1]]
    out["o[].k"] = (len(os_), sum(e is None or e[0] is None for e in os_), None)
    inner = [a for r in data if r[2] is not None for a in r[2]]
    vals = [x for a in inner if a is not None for x in a if x is not None]
    out["g[]"] = (len(inner), sum(a is None for a in inner), None)
    stats = None
    if vals:
        has_nan = any(math.isnan(x) for x in vals)
        finite = [x for x in vals if not math.isnan(x)]
        stats = (min(finite) if finite else float("nan"),
                 float("nan") if has_nan else max(vals),
                 float("nan") if has_nan else sum(vals) / len(vals))
    return out, stats


def same(a, b):
    if a is None or b is None:
        return a is b
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, parts=st.integers(1, 4))
def test_array_metrics_equal_explode_form(spark, data, parts):
    df = spark.createDataFrame(data, SCHEMA).repartition(parts)
    got = {r.column_path: r for r in profile.quality_report(df).collect()}
    want, stats = brute_force(data)
    for path, (rc, nc, ml) in want.items():
        r = got[path]
        assert (r.row_count, r.null_count, r.max_length) == (rc, nc, ml), path
        assert 0.0 <= r.null_ratio <= 1.0
    g = got["g[]"]
    if stats is None:
        assert g.min_value is None and g.max_value is None and g.mean_value is None
    else:
        assert same(g.min_value, stats[0]) and same(g.max_value, stats[1]) and same(g.mean_value, stats[2])
