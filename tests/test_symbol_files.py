import pytest

from candlewick.sources import files


def test_each_load_replaces_the_one_before(spark, tmp_path):
    source, table = tmp_path / "in", str(tmp_path / "table")
    source.mkdir()
    (source / "AbC_1min.csv").write_text("date,open,high,low,close,volume\n2024-01-01 09:31:00,1.5,2,1,1.75,10\n"
                                         + "2024-01-01 09:31:00,1.5,2,1,1.75,10\n")
    (source / "XY_x_1min.csv").write_text("volume,close,low,high,open,date\n7,4,3,5,3.5,2024-01-02T00:00:01\n")
    (source / "AbC_1day.csv").write_text("date,open,high,low,close,volume\n2024-01-01,1,1,1,1,1\n")
    for _ in range(2):
        counts = files.load_symbol_files(spark, str(source), table)
        assert {r["symbol"]: r["loaded"] for r in counts.collect()} == {"AbC": 2, "XY": 1}
        rows = sorted(files.newest_load(spark, table).collect(), key=lambda r: r["date"])
        assert [(r["symbol"], r["open"], r["volume"], r["date"].second) for r in rows] == [
            ("AbC", 1.5, 10.0, 0), ("AbC", 1.5, 10.0, 0), ("XY", 3.5, 7.0, 1)]
    with pytest.raises(FileNotFoundError):
        files.load_symbol_files(spark, str(source), table, suffix="_5min.csv")
    assert files.newest_load(spark, table).count() == 3
