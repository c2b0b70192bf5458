import warnings

import pytest

from candlewick.sources.files import rebuild_dump_timeline


def test_missing_dump_files_are_reported_and_the_first_line_of_a_minute_counts(spark, tmp_path):
    folder, table = tmp_path / "dumps", str(tmp_path / "timeline")
    folder.mkdir()
    (folder / "AAA_1min_P1.txt").write_text("20240105 134500;1;2;0.5;1.5;10\n20240105 134600;1;2;0.5;1.5;\n\njunk\n")
    (folder / "AAA_1min_P2.csv").write_text("2024-01-05,13:45,9,9,9,9,9\n2024-01-05,13:46,9,9,9,9,9\n2024-01-06,9:05,3,3,3,3,3\n")
    (folder / "BBB_1min_P1.txt").write_text("")
    (folder / "CCC_1min_P9.txt").write_text("20240105 134500;1;1;1;1;1\n")
    with pytest.warns(UserWarning, match="missing dump files: 3, the first BBB_1min_P2"):
        report = rebuild_dump_timeline(spark, str(folder), ["P1", "P2"], table)
    rows = {(r.symbol, r.period): (r.found, r.lines, r.bars, r.first_ts and str(r.first_ts)) for r in report.collect()}
    assert rows == {("AAA", "P1"): (True, 4, 1, "2024-01-05 13:45:00"), ("AAA", "P2"): (True, 3, 1, "2024-01-06 09:05:00"),
                    ("BBB", "P1"): (True, 0, 0, None), ("BBB", "P2"): (False, 0, 0, None),
                    ("CCC", "P1"): (False, 0, 0, None), ("CCC", "P2"): (False, 0, 0, None)}
    assert [(r.symbol, r.close, r.file_name) for r in spark.read.parquet(table).orderBy("symbol", "ts").collect()] == [
        ("AAA", 1.5, "AAA_1min_P1.txt"), ("AAA", 3.0, "AAA_1min_P2.csv")]
    with pytest.raises(FileNotFoundError), warnings.catch_warnings():
        rebuild_dump_timeline(spark, str(folder), ["P7"], table)
