"""Statistics, shaping and schema tables against exact brute-force answers."""

from __future__ import annotations

import math
from collections import Counter

import pyarrow.parquet as pq
import pytest

from tests.compare import as_bag, diff
from tests.conftest import data_root
from tidemark import jobs
from tidemark.functions.naming import flat_name, nested_name
from tidemark.functions.ranks import nearest_rank_quantiles
from tidemark.operators import normalize, profile, shape, stats

FOLDERS = ["sf0.01", "odd"]


def table(folder):
    return pq.read_table(f"{folder}/company_records.parquet")


def scalar_names(t, keep=lambda typ: True):
    return [f.name for f in t.schema
            if not str(f.type).startswith(("struct", "list", "map")) and keep(str(f.type))]


def distinct_key(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    return repr(v)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_distinct_within_bound(spark, folder):
    path = f"{data_root()}/{folder}"
    t = table(path)
    got = {r.column_path: (r.approx_distinct, r.exact_nulls) for r in jobs.approx_distinct_profile(spark, path).collect()}
    assert set(got) == {flat_name(n) for n in scalar_names(t)}
    for n in scalar_names(t):
        values = t.column(n).to_pylist()
        d = len({distinct_key(v) for v in values if v is not None})
        est, nulls = got[flat_name(n)]
        assert nulls == sum(v is None for v in values)
        assert abs(est - d) <= 0.05 * d + 2, (n, est, d)


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_quantiles_within_rank_error(spark, folder):
    path = f"{data_root()}/{folder}"
    t = table(path)
    for r in jobs.approx_quantile_profile(spark, path).collect():
        raw = t.column(r.column_path.lower()).to_pylist()
        values = sorted(float(v) for v in raw if v is not None)
        assert r.n == len(values)
        ranks = [i + 1 for i, v in enumerate(values) if v == r.value]
        assert any(abs(k - r.q * r.n) <= 0.01 * r.n + 1 for k in ranks), (r, ranks[:3])


def test_sampled_report_bounds_and_repeatability(spark, sf001):
    t = table(sf001)
    n_rows = t.num_rows
    first = {r.column_path: r for r in jobs.sampled_quality_report(spark, sf001).collect()}
    second = {r.column_path: tuple(r) for r in jobs.sampled_quality_report(spark, sf001).collect()}
    assert {k: tuple(v) for k, v in first.items()} == second
    f = 0.05
    for n in scalar_names(t):
        r = first[flat_name(n)]
        assert abs(r.sample_rows - f * n_rows) <= 4 * math.sqrt(f * (1 - f) * n_rows)
        p = t.column(n).null_count / n_rows
        assert abs(r.null_ratio - p) <= 4 * math.sqrt(p * (1 - p) / r.sample_rows) + 1 / r.sample_rows


@pytest.mark.parametrize("folder", FOLDERS)
def test_duplicates_per_source(spark, folder):
    path = f"{data_root()}/{folder}"
    rows = table(path).to_pylist()
    per_source = {}
    for row in rows:
        key = tuple(distinct_key(v) for v in row.values())
        per_source.setdefault(row["_source"], []).append((row["_id"], key))
    want = []
    for s, items in per_source.items():
        full = Counter(k for _, k in items)
        ids = Counter(i for i, _ in items)
        variants = {}
        for i, k in items:
            variants.setdefault(i, set()).add(k)
        want.append((s, len(items), len(full), len(items) - len(full),
                     sum(1 for i, c in ids.items() if i is not None and c > 1),
                     sum(1 for i, v in variants.items() if i is not None and len(v) > 1)))
    got = [tuple(r) for r in jobs.duplicate_record_report(spark, path).collect()]
    assert as_bag(got) == as_bag(want), diff(got, want)


@pytest.mark.parametrize("folder", FOLDERS)
def test_explode_keeps_null_elements(spark, folder):
    path = f"{data_root()}/{folder}"
    want = []
    for row in table(path).to_pylist():
        for pos, el in enumerate(row["dirigeants"] or []):
            el = el or {}
            want.append((row["_id"], row["_file"], pos, el.get("nom"), el.get("prenoms"),
                         el.get("qualite"), el.get("annee_de_naissance")))
    got = [tuple(r) for r in jobs.explode_array(spark, path).collect()]
    assert as_bag(got) == as_bag(want), diff(got, want)


def test_select_by_pattern_and_catalog(spark, sf001):
    picked = jobs.select_by_pattern(spark, sf001)
    assert picked.columns == ["ANNEE_CATEGORIE_ENTREPRISE", "ANNEE_TRANCHE_EFFECTIF_SALARIE",
                              "DATE_CREATION", "DATE_FERMETURE", "DATE_MISE_A_JOUR"]
    assert shape.select_by_pattern(jobs.records(spark, sf001), "nothing").columns == []
    cat = {r.column_path: r for r in jobs.schema_catalog(spark, sf001).collect()}
    elus = cat["complements.collectivite_territoriale.elus[].nom"]
    assert (elus.normalized_path, elus.type_label, elus.is_leaf) == (
        "COMPLEMENTS.collectivite_territoriale.elus[].nom", "String", True)
    assert cat["dirigeants"].type_label == "Array<Struct>" and not cat["dirigeants"].is_leaf
    assert cat["capital_eur"].spark_type == "decimal(20,2)"
    assert cat["identifiants"].type_label == "MapType(StringType(), StringType(), True)"
    assert cat["coordonnees_historiques"].type_label == "Array<Array<Numeric>>"
    assert [r.ordinal for r in jobs.schema_catalog(spark, sf001).collect()] == list(range(1, len(cat) + 1))


def test_name_normalizers(spark):
    # Made-up column names for the test: separators, accents, a digit-only name.
    df = spark.createDataFrame([(1, 2, 3, 4, (5,))],
                               "`prix(€)` int, `a.b` int, `date de-création@x` int, `2020` int, "
                               "`s t` struct<`in ner`: int>")
    assert normalize.normalize_columns(df).columns == ["PRIX(€)", "A_B", "DATE_DE_CRÉATION_X", "2020", "S_T"]
    nested = normalize.normalize_nested(df)
    assert nested.columns == ["PRIX___", "A_B", "DATE_DE_CRÉATION_X", "2020", "S_T"]
    assert nested.schema["S_T"].dataType.fieldNames() == ["IN_NER"]
    assert nested.first()["S_T"]["IN_NER"] == 5
    for name in df.columns:
        assert flat_name(flat_name(name)) == flat_name(name)
        assert nested_name(nested_name(name)) == nested_name(name)
    clash = spark.createDataFrame([(1, 2)], "`a b` int, `a-b` int")
    with pytest.raises(ValueError, match="a b"):
        normalize.normalize_columns(clash)
    names = {r.original_name: (r.normalized, r.changed, r.collides)
             for r in normalize.column_name_map(clash).collect()}
    assert names == {"a b": ("A_B", True, True), "a-b": ("A_B", True, True)}


def test_nested_rename_keeps_null_structs(spark):
    df = spark.createDataFrame([((1, [(2,)]),), (None,)], "s struct<a: int, l: array<struct<b: int>>>")
    out = normalize.normalize_nested(df).collect()
    assert out[1]["S"] is None and out[0]["S"]["L"][0]["B"] == 2


def test_exact_quantiles_with_a_hot_group(spark):
    # Made-up values for the test: one group holds most rows.
    rows = [("hot", float(i % 997)) for i in range(5000)] + [("cold", float(i)) for i in range(7)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r.g, r.q): r.v for r in nearest_rank_quantiles(df, "g", "v", [0.5, 0.95], partitions=8).collect()}
    for g in ("hot", "cold"):
        vals = sorted(v for k, v in rows if k == g)
        for q in (0.5, 0.95):
            assert got[(g, q)] == vals[max(1, math.ceil(q * len(vals))) - 1]


def test_profile_of_handmade_nested_rows(spark):
    # Made-up rows for the test: NULL structs, NULL and empty arrays, NULL elements, NaN.
    schema = ("id bigint, s struct<x: string, t: struct<y: double>>, l array<string>, "
              "o array<struct<k: int, m: array<int>>>, g array<array<double>>")
    rows = [
        (1, ("ab", (1.5,)), ["x", None, "long"], [(1, [1, 2]), None], [[1.0, 2.0], None]),
        (2, None, None, [], None),
        (3, (None, None), [], [(None, None)], [[float("nan")], [], [3.0]]),
        (None, ("é", (2.0,)), [None], None, [None]),
    ]
    df = spark.createDataFrame(rows, schema)
    got = {r.column_path: r for r in profile.quality_report(df).collect()}
    assert list(got) == ["id", "s.x", "s.t.y", "l", "o[].k", "o[].m", "g[]"]
    assert (got["id"].row_count, got["id"].null_count, got["id"].min_exact, got["id"].mean_value) == (4, 1, "1", 2.0)
    assert (got["s.x"].null_count, got["s.x"].max_length) == (2, None)
    assert (got["s.t.y"].null_count, got["s.t.y"].array_depth) == (2, 0)
    assert (got["l"].row_count, got["l"].null_count, got["l"].max_length, got["l"].array_depth) == (4, 1, 4, 1)
    assert (got["o[].k"].row_count, got["o[].k"].null_count) == (3, 2)
    assert (got["o[].m"].row_count, got["o[].m"].null_count, got["o[].m"].min_value) == (3, 2, 1.0)
    g = got["g[]"]
    assert (g.row_count, g.null_count, g.array_depth, g.min_value) == (6, 2, 2, 1.0)
    assert math.isnan(g.max_value) and math.isnan(g.mean_value)
    counts = {r.level_path: r.row_count for r in profile.row_count(df).collect()}
    assert counts == {"": 4, "l[]": 4, "o[]": 3, "o[].m[]": 2, "g[]": 6, "g[][]": 4}
    empty = profile.quality_report(df.limit(0)).collect()
    assert all(r.row_count == 0 and r.null_ratio == 0.0 for r in empty)


def test_duplicates_tell_null_positions_apart(spark):
    # Made-up rows for the test: NULLs in swapped places are different rows; NaN equals NaN.
    rows = [("s", 1, None, "x", [None, "a"], float("nan")),
            ("s", 1, "x", None, [None, "a"], float("nan")),
            ("s", 1, None, "x", ["a", None], float("nan")),
            ("s", 1, None, "x", [None, "a"], float("nan")),
            ("s", 2, None, None, None, 1.0)]
    df = spark.createDataFrame(rows, "src string, id bigint, a string, b string, l array<string>, d double")
    got = tuple(stats.duplicate_record_report(df, "src", "id").first())
    assert got == ("s", 5, 4, 1, 1, 1)


def test_profile_by_source_equals_report_per_source(spark, sf001):
    recs = jobs.records(spark, sf001)
    by_source = jobs.profile_by_source(spark, sf001)
    for s in ("s01", "s03", "s24"):
        got = [tuple(r)[1:] for r in by_source.where(f"source = '{s}'").collect()]
        want = [tuple(r) for r in profile.quality_report(recs.where(f"_SOURCE = '{s}'")).collect()]
        if not want or want[0][4] == 0:
            assert got == []
            continue
        assert as_bag(got) == as_bag(want), diff(got, want)
    total = {r.column_path: r.row_count for r in jobs.quality_report(spark, sf001).collect() if r.array_depth == 0}
    summed = Counter()
    for r in by_source.collect():
        if r.array_depth == 0:
            summed[r.column_path] += r.row_count
    assert {k: summed[k] for k in total} == total
