"""Properties of cleaning, reports and histograms on generated flights."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tarmac.operators import cleaning, reports, stats

TEXT = (1, 2, 3, 4)
SCHEMA = "record_id long, UniqueCarrier string, TailNum string, Origin string, Dest string, ArrDelay int, DepDelay int"

# Generated codes mix ASCII letters and punctuation with accented letters, a NUL and blanks.
codes = st.one_of(st.none(), st.text(alphabet="ABé ö-#\x00\x7f", max_size=4))
delays = st.one_of(st.none(), st.integers(-60, 1900))
rows = st.lists(
    st.tuples(st.integers(1, 50), codes, codes, codes, codes, delays, delays), min_size=0, max_size=40
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _ascii(v):
    return v is None or all("\x01" <= ch <= "\x7f" for ch in v)


@SETTINGS
@given(data=rows)
def test_cleaning_properties(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    cleaned = cleaning.clean_records(df)
    got = Counter(map(tuple, cleaned.collect()))
    filled = [
        tuple((("0" if v is None else v) if i in TEXT else (0 if v is None else v)) for i, v in enumerate(r))
        for r in data
    ]
    want = Counter(r for r in filled if all(_ascii(r[i]) for i in TEXT))
    assert got == want
    assert Counter(map(tuple, cleaning.clean_records(cleaned).collect())) == got


@SETTINGS
@given(data=rows)
def test_ascii_filter_keeps_a_subset(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    kept = Counter(map(tuple, cleaning.ascii_filter(df).collect()))
    assert kept == Counter(r for r in data if all(_ascii(r[i]) for i in TEXT))


@SETTINGS
@given(data=rows)
def test_route_counts_add_up(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    by_route = Counter()
    for r in reports.delayed_counts(df, ["Origin", "Dest"]).collect():
        by_route[r.Origin] += r.n_delayed
    by_origin = {r.Origin: r.n_delayed for r in reports.delayed_counts(df, ["Origin"]).collect()}
    assert dict(by_route) == by_origin
    late = [r for r in data if r[5] is not None and r[5] > 0]
    want = {origin: sum(1 for r in late if r[3] == origin and r[6] is not None) for origin in {r[3] for r in late}}
    assert by_origin == want


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(-100, 3000)), min_size=1, max_size=60))
def test_histogram_counts_every_value_once(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "v int")
    rows = stats.histogram(df, ["v"], 30).collect()
    present = [v for v in values if v is not None]
    assert sum(r.n for r in rows) == len(present)
    if present and min(present) != max(present):
        assert len(rows) <= 31
        for v in present:
            assert any(r.lo < v <= r.hi for r in rows) or v <= rows[0].hi


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    sizes=st.lists(st.integers(min_value=1, max_value=40), min_size=1, max_size=3),
    chunk=st.integers(min_value=1, max_value=12),
    texts=st.lists(st.text(alphabet="ab ,\r", max_size=6), min_size=1, max_size=5),
)
def test_chunked_text_files_round_trip(spark, tmp_path_factory, sizes, chunk, texts):
    from tarmac.plans import exports

    # Made-up files of random lengths; lines cycle through random short texts.
    rows = [(f"f{i}.csv", n, texts[n % len(texts)]) for i, size in enumerate(sizes) for n in range(1, size + 1)]
    lines = spark.createDataFrame(rows, "file_name string, line_no int, line string")
    rules = spark.createDataFrame([(1, "b", "")], "rule_id int, old_text string, new_text string")
    out = str(tmp_path_factory.mktemp("chunks"))
    result = exports.replace_in_files(lines, rules, out, chunk_lines=chunk)
    want = Counter((1, f, n, line.replace("b", "")) for f, n, line in rows)
    assert Counter(tuple(r) for r in result.lines.collect()) == want
    assert Counter(tuple(r) for r in exports.read_replaced_files(spark, out, chunk_lines=chunk).collect()) == want
