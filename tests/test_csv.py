"""Loading CSV files keeps every record, readable or not."""

import datetime

import pytest

from seriesflow.sources.csv import load_csv, quarantine

SCHEMA = "id bigint, day date, price double, note string, n int"

# Made-up records, some of them broken on purpose.
FILES = {
    "a.csv": 'id,day,price,note,n\n1,2024-01-31,1.5E5,"two\nlines, ""quoted""\r\n",3\n2,,," kept spaces ",\n3,2024-02-30,1,bad day,1\n4,2024-01-01,n/a,bad price,1\n',
    "b.csv": "id,day,price,note,n\n5,2024-01-01,2,back\\slash,1\n6,2024-01-01,2\n7,2024-01-01,2,x,1,more\nid,day,price,note,n\n8,2024-01-01,3,x,2.5\n",
    "c.csv": "id,day,price,note,n\n",
}


def test_every_record_is_loaded_or_kept_apart(spark, tmp_path):
    (tmp_path / "in").mkdir()
    for name, text in FILES.items():
        (tmp_path / "in" / name).write_bytes(text.encode())
    out = str(tmp_path / "out")
    rows = {r.id: tuple(r)[1:] for r in load_csv(spark, str(tmp_path / "in"), SCHEMA, out).collect()}
    assert rows == {
        1: (datetime.date(2024, 1, 31), 150000.0, 'two\nlines, "quoted"\r\n', 3),
        2: (None, None, " kept spaces ", None),
        5: (datetime.date(2024, 1, 1), 2.0, "back\\slash", 1),
    }
    bad = sorted(r[0] for r in quarantine(spark, out).collect())
    assert bad == ["3,2024-02-30,1,bad day,1", "4,2024-01-01,n/a,bad price,1", "6,2024-01-01,2", "7,2024-01-01,2,x,1,more", "8,2024-01-01,3,x,2.5", "id,day,price,note,n"]


def test_other_columns_are_refused(spark, tmp_path):
    (tmp_path / "a.csv").write_text("day,id,price,note,n\n2024-01-01,1,1,x,1\n")
    with pytest.raises(Exception, match="header"):
        load_csv(spark, str(tmp_path / "a.csv"), SCHEMA, str(tmp_path / "out")).count()
