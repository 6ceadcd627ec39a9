"""CSV import: odd text comes through unchanged, and faulty records are kept apart with their reason."""

from __future__ import annotations

import datetime as dt

from shopmetrics.sources.csv_import import import_csv

HEADER = "review_id,order_id,review_score,review_comment_title,review_comment_message,review_creation_date,review_answer_timestamp"
# Made-up records: text with quotes, commas, breaks, backslashes and blanks, then damaged ones between good ones.
RECORDS = [
    'a,o1,5," ""so"", good\\ ","line\r\none\n\n""end""",2024-01-02,2024-01-03 04:05:06.123456', "b,o2,five,,,2024-01-02,2024-01-03 00:00:00",
    "c,o3", 'd,o4,3,"",,n/a,2024-01-03 00:00:00', "e,o5,4,,é 日本,2024-01-02 00:00:00,2024-01-03 00:00:00", "f,o6,1,,,,,extra,fields"]


def test_records_are_typed_or_kept_apart(spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "one.csv").write_bytes("\n".join([HEADER, *RECORDS]).encode())
    (tmp_path / "in" / "none.csv").write_text(HEADER + "\n")
    rows = {r.review_id: r for r in import_csv(spark, f"{tmp_path}/in", "shop_reviews", f"{tmp_path}/out").collect()}
    day, answered = dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)
    assert tuple(rows["a"]) == ("a", "o1", 5, ' "so", good\\ ', 'line\r\none\n\n"end"', day, dt.datetime(2024, 1, 3, 4, 5, 6, 123456), None)
    assert tuple(rows["b"]) == ("b", "o2", None, None, None, day, answered, "review_score")
    assert tuple(rows["c"]) == ("c", "o3", *[None] * 5, "fields")
    assert tuple(rows["d"]) == ("d", "o4", 3, None, None, None, answered, "review_creation_date")
    assert tuple(rows["e"]) == ("e", "o5", 4, None, "é 日本", day, answered, None)
    assert rows["f"].reason == "fields" and len(rows) == len(RECORDS)
    assert spark.read.parquet(f"{tmp_path}/out/typed/shop_reviews").count() == 2
    assert spark.read.parquet(f"{tmp_path}/out/quarantine/shop_reviews").count() == 4
