"""The chunked ordered scans equal a plain sequential scan."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st

from talentflow.operators import prefix, records


def _sequential(rows):
    """Walk each file's lines in order, one at a time."""
    out = {}
    by_file = {}
    for f, n, fo, fi, blank in rows:
        by_file.setdefault(f, []).append((n, fo, fi, blank))
    for f, lines in by_file.items():
        state, count = False, 0
        for n, fo, fi, blank in sorted(lines):
            entry = state
            state = fi if entry else fo
            if not entry and not blank:
                count += 1
            out[(f, n)] = (entry, state, count)
    return out


@settings(max_examples=12, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 3), st.booleans(), st.booleans(), st.booleans()), min_size=1, max_size=40
    ),
    st.integers(1, 7),
)
def test_line_scan_matches_sequential(spark, lines, chunk):
    rows = []
    counters = {}
    for f, fo, fi, blank in lines:
        counters[f] = counters.get(f, 0) + 1
        rows.append((f, counters[f], fo, fi, blank))
    df = spark.createDataFrame(rows, "file_id long, line_no long, fo boolean, fi boolean, blank boolean")
    scanned = prefix.line_scan(prefix.with_chunk(df, "line_no", chunk), ["file_id"], "line_no", "fo", "fi", "blank")
    got = {(r["file_id"], r["line_no"]): (r["entry_state"], r["exit_state"], r["record_no"]) for r in scanned.collect()}
    assert got == _sequential(rows)


def test_previous_value_and_sequence(spark):
    rnd = random.Random(7)
    rows = [(k, s, f"v{rnd.randint(0, 3)}") for k in range(3) for s in rnd.sample(range(100), 20)]
    df = spark.createDataFrame(rows, "k long, s long, v string")
    for chunk in (1, 3, 1000):
        got = {(r["k"], r["s"]): r["prev"] for r in prefix.previous_value(df, ["k"], "s", "v", "prev", chunk).collect()}
        for k in range(3):
            seq = sorted((s, v) for kk, s, v in rows if kk == k)
            for i, (s, _) in enumerate(seq):
                assert got[(k, s)] == (seq[i - 1][1] if i else None)
    numbered = prefix.dense_sequence(df, ["k", "s"], "n", partitions=4).collect()
    assert sorted((r["k"], r["s"], r["n"]) for r in numbered) == [
        (k, s, i + 1) for i, (k, s, _) in enumerate(sorted(rows))
    ]


def test_records_do_not_depend_on_chunk_size(spark):
    # Made-up feed lines: quoted commas, doubled quotes, a record over three
    # lines, a stray quote inside a plain field, a blank line, a byte-order
    # mark and CR line ends.
    raw = [
        b'\xef\xbb\xbf1,"a, ""b"""\r',
        b"",
        b'2,"multi',
        b"",
        b'line",x',
        b",,",
        b'3,ab"c,"d"e',
        b'4,"x""',
        b'y",z',
    ]
    df = spark.createDataFrame([(9, i + 1, r) for i, r in enumerate(raw)], "file_id long, line_no long, raw binary")
    expected = [
        (1, 1, ["1", 'a, "b"']),
        (3, 2, ["2", "multi\n\nline", "x"]),
        (6, 3, ["", "", ""]),
        (7, 4, ["3", 'ab"c', "de"]),
        (8, 5, ["4", 'x"\ny', "z"]),
    ]
    for chunk in (1, 2, 3, 1 << 18):
        got = records.feed_records(df, chunk).orderBy("record_no").collect()
        assert [(r["line_no"], r["record_no"], r["fields"]) for r in got] == expected


@settings(max_examples=15, deadline=None)
@given(
    st.lists(
        st.lists(st.text(alphabet='a," \r', max_size=8), min_size=1, max_size=6),
        min_size=1,
        max_size=3,
    ),
    st.integers(1, 4),
)
def test_records_match_character_walk(spark, files, chunk):
    import brute

    rows = []
    for file_id, lines in enumerate(files, start=1):
        for line_no, text in enumerate(lines, start=1):
            rows.append((file_id, line_no, text.encode("utf-8")))
    df = spark.createDataFrame(rows, "file_id long, line_no long, raw binary")
    got = sorted(
        (r["file_id"], r["line_no"], r["record_no"], tuple(r["fields"]))
        for r in records.feed_records(df, chunk).collect()
    )
    expected = []
    for file_id, parsed in brute.records_by_file(rows).items():
        for record_no, (line_no, fields) in enumerate(parsed, start=1):
            expected.append((file_id, line_no, record_no, tuple(fields)))
    assert got == sorted(expected)


def test_dense_sequence_over_many_ranges(spark):
    rnd = random.Random(11)
    keys = rnd.sample(range(10**9), 20000)
    df = spark.createDataFrame([(k, k % 7) for k in keys], "k long, g long")
    got = prefix.dense_sequence(df, ["g", "k"], "n", partitions=16).collect()
    assert sorted((r["g"], r["k"], r["n"]) for r in got) == [
        (g, k, i + 1) for i, (g, k) in enumerate(sorted((k % 7, k) for k in keys))
    ]
