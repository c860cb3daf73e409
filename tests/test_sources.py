"""Staging of log lines, song files, event CSV files and value labels."""

import os

from conftest import data_dir
from pyspark.sql import functions as F

from starline.sources import event_csv as EC
from starline.sources import files as FS
from starline.sources import labels as LB
from starline.sources import songs as S


def test_json_paths_fill_columns_in_order(spark):
    df = spark.createDataFrame([("f", 0, '{"a": {"b": [10, 20]}, "c": "x"}'), ("f", 1, "oops")], "path string, line_no int, raw string")
    from starline.sources.json_lines import stage_json_paths

    out = stage_json_paths(df, ["path", "line_no"], ["$.a.b[1]", "$.c", "$.missing"], [("x", "int"), ("y", "string"), ("z", "string")]).collect()
    assert [(r.x, r.y, r.z) for r in out] == [(20, "x", None)]


def test_song_files(spark):
    # made-up song files: two records in one file, a missing key, year as text,
    # a truncated record, a record without song_id and a checksum file
    files = [
        ("song_data/A/a.json", '{"song_id": "S1", "title": "T", "year": "1997", "duration": 1.5}\n{"song_id": "S2", "title": "U", "extra": 1}'),
        ("song_data/A/b.json", '{"song_id": "S3", "title": "V", "duration": 2'),
        ("song_data/A/c.json", '{"title": "W"}\n\n'),
        ("song_data/A/.c.json.crc", "binary"),
    ]
    df = spark.createDataFrame(files, "path string, body string")
    staged = {r.song_id: r for r in S.stage_song_files(df).collect()}
    assert set(staged) == {"S1", "S2"}
    assert staged["S1"].year == 1997 and staged["S2"].year is None and staged["S2"].line == 1
    q = {(r.path, r.line): r.reason for r in S.song_quarantine(df).collect()}
    assert q == {("song_data/A/b.json", 0): "not_json", ("song_data/A/c.json", 0): "no_song_id"}


def test_event_csv_records(spark):
    header = ",".join(EC.EVENT_COLUMNS)
    # made-up event files: quoted commas, doubled quotes, a line break in a
    # field, CRLF line ends, a byte-order mark, blank and space-only artists
    rec1 = 'A "x",Logged In,Ann,F,0,Lee,1.5,free,"Town, ST",PUT,NextSong,1.0,5,"Say ""hi""",200,100,7'
    rec2 = '" ",Logged In,Bo,M,1,Kim,2.5,paid,Here,PUT,NextSong,1.0,5,"two\nlines",200,101,8'
    rec3 = ",Logged In,Cy,M,2,Day,,free,Here,GET,Home,1.0,5,,200,102,9"
    files = [
        ("event_data/a/2018-11-01-events.csv", "\ufeff" + header + "\r\n" + rec1 + "\r\n" + rec2 + "\r\n"),
        ("event_data/b/2018-11-02-events.csv", header + "\n" + rec3 + "\n" + rec1 + "\n"),
    ]
    df = spark.createDataFrame(files, "path string, body string")
    recs = EC.event_records(df).collect()
    assert len(recs) == 4
    extract = EC.event_csv_extract(df).collect()
    assert len(extract) == 3
    by_song = {r.song: r for r in extract}
    assert by_song['Say "hi"'].location == "Town, ST"
    assert by_song["two\nlines"].artist == " "


def test_quoted_csv_round_trip(spark, scratch_dir):
    from starline.operators.sinks import write_csv_quoted

    rows = [(" lead", "trail ", 'q"uote', "com,ma", None)]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string")
    write_csv_quoted(df, f"{scratch_dir}/out")
    back = FS.read_csv_tree(spark, f"{scratch_dir}/out", "a string, b string, c string, d string, e string")
    assert [tuple(r) for r in back.collect()] == rows
    text = "".join(open(os.path.join(f"{scratch_dir}/out", f)).read() for f in os.listdir(f"{scratch_dir}/out") if f.endswith(".csv"))
    assert '" lead"' in text


def test_json_tree_reads_every_depth(spark, scratch_dir):
    os.makedirs(f"{scratch_dir}/a/b/c", exist_ok=True)
    open(f"{scratch_dir}/a/one.json", "w").write('{"x": 1}\n')
    open(f"{scratch_dir}/a/b/c/two.json", "w").write('{"x": 2}\n{"x": 3}\n')
    open(f"{scratch_dir}/a/b/notes.txt", "w").write("not json\n")
    got = sorted(r.x for r in FS.read_json_tree(spark, f"{scratch_dir}/a", "x int").collect())
    assert got == [1, 2, 3]


def python_value_labels(lines):
    """A plain line-by-line reading of the label program, for comparison."""
    import re

    text = "\n".join(line.rstrip("\r") for line in lines)
    text = re.sub(r"/\*.*?\*/", " ", text, flags=re.S)
    out = {}
    fmt = None
    tokens = re.findall(r"(?i)\bvalue\s+[^\s;=]+|'(?:[^']|'')*'|;|=|[^\s=;']+", text)
    i = 0
    while i < len(tokens):
        t = tokens[i]
        if t.lower().startswith("value"):
            fmt = t.split(None, 1)[1]
        elif t == ";":
            fmt = None
        elif fmt and i + 2 < len(tokens) and tokens[i + 1] == "=" and tokens[i + 2].startswith("'"):
            if re.fullmatch(r"[0-9]+", t) or t.startswith("'"):
                def clean(s):
                    if s.startswith("'") and s.endswith("'"):
                        s = s[1:-1]
                    return s.replace("''", "'").strip(" \t")

                out[(fmt, clean(t))] = clean(tokens[i + 2])
                i += 3
                continue
        i += 1
    return out


def test_value_labels_match_a_plain_reading(spark):
    table = spark.read.parquet(f"{data_dir('sf0.001')}/label_text.parquet")
    lines = [r.raw for r in table.orderBy("line_no").collect()]
    want = python_value_labels(lines)
    got = {(r.format, r.code): r.label for r in LB.value_labels(table, chunk_lines=50).collect()}
    assert got == want
    assert {f for f, _ in got} == {"i94cntyl", "$i94prtl", "i94model", "i94addrl"}


def test_value_labels_edge_cases(spark):
    # a made-up label program
    program = [
        "/* header ; with a semicolon */",
        "  value i94cntyl",
        " 101 =  'FIRST'",
        " 102 =  'D''ARC'   /* 999 = 'in a comment' */",
        "/* a comment",
        "   103 = 'over two lines' */",
        " 101 =  'AGAIN' ;",
        "value $ports",
        "\t'CP '\t=\t'TOWN, ST      '",
        "\t'ZZ'\t=\t'LAST'",
        ";",
        " 104 = 'outside any block'",
    ]
    df = spark.createDataFrame([(i + 1, line + "\r") for i, line in enumerate(program)], "line_no int, raw string")
    got = {(r.format, r.code): r.label for r in LB.value_labels(df).collect()}
    assert got == {
        ("i94cntyl", "101"): "AGAIN",
        ("i94cntyl", "102"): "D'ARC",
        ("$ports", "CP"): "TOWN, ST",
        ("$ports", "ZZ"): "LAST",
    }
