"""CSV readers and writers keep text exactly and bind columns by header name."""

from brokerscope.sources.storage import inline_table, scan_csv_header, scan_csv_raw, scratch_path, write_csv


def test_header_binding_and_text_kept(spark, tmp_path):
    # A made-up export with the columns in another order and one extra column.
    path = tmp_path / "report.csv"
    path.write_text("sl,note,district_ten\n3,x,Quận 1 \n2,y,\n", encoding="utf-8")
    rows = scan_csv_header(spark, str(path)).collect()
    assert [tuple(r) for r in rows] == [("Quận 1 ", 3), (None, 2)]
    raw = scan_csv_raw(spark, str(path)).collect()
    assert [tuple(r) for r in raw][0] == ("sl", "note", "district_ten")


def test_write_then_read_round_trip(spark):
    # Made-up report rows: leading zeros, a trailing space, a comma, diacritics and a null.
    rows = [("0123", 1), ("Hà Đông ", 2), ("a, b", 3), (None, 4)]
    df = inline_table(spark, rows, "district_ten string, sl long")
    path = write_csv(df.coalesce(1), scratch_path(spark, "csv-round-trip"))
    back = sorted((tuple(r) for r in scan_csv_header(spark, path).collect()), key=lambda r: r[1])
    assert back == rows
