"""CSV records against Python's csv module, over made-up files with broken quoting."""

import csv
import io
import random

import pytest

from chatsieve.sources import corpus as cs


csv.field_size_limit(1 << 24)


def csv_module(content, field="text"):
    header, *rows = [r or [""] for r in csv.reader(io.StringIO(content, newline=""))]
    at = header.index(field)
    return [row[at] if at < len(row) else "" for row in rows]


def parsed(spark, files):
    lines = [(name, i, line) for name, content in files.items() for i, line in enumerate(content.split("\n"))]
    df = spark.createDataFrame(lines, "file string, line_no long, line string").repartition(5)
    out = {}
    for r in sorted(cs.parse_csv_lines(df).collect()):
        out.setdefault(r.file, []).append(r.text)
    return out


@pytest.mark.parametrize("block", [2, 1 << 16])
def test_records_match_the_csv_module(spark, monkeypatch, block):
    monkeypatch.setattr(cs, "LINE_BLOCK", block)
    rng = random.Random(7)
    pieces = ['"', '"', '""', ",", ",", "a", " b", "\n", "\n", "\r\n"]
    files = {f"f{i}": "id,text\n" + "".join(rng.choices(pieces, k=rng.randint(1, 30))) + "x" for i in range(300)}
    wide = ",".join([f"c{i}" for i in range(70)] + ["text"])
    files |= {
        "stray": 'id,text\n1,5" gun\n2,b\n3,c',
        "crlf": 'id,text\r\n1,a\r\n2,"b\r\nc"\r\n3,"d"',
        "wide": f"{wide}\n" + "," * 70 + '"seventy, one"',
        "long": 'text\n"' + 'long ""text"", ' * 100_000 + '"',
    }
    got = parsed(spark, files)
    for name, content in files.items():
        assert [t or "" for t in got.get(name, [])] == csv_module(content), repr(content[:200])


def test_only_an_empty_field_without_quotes_is_null(spark):
    assert parsed(spark, {"f": 'text,id\n,1\n"",2\n" ",3'}) == {"f": [None, "", " "]}
