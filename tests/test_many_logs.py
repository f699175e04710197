"""Tests for reading many small synthetic log files."""

from heatrun.sources.folders import RunFolders
from tests.builders import write_run_file
from tests.support import collect_rows


def test_large_listing_reads_only_selected_files_without_in_list_filter(
    spark, tmp_path, capsys
):
    paths = [write_run_file(tmp_path, n % 2, f"{n}.csv", str(n)) for n in range(1200)]
    folders = RunFolders(spark, str(tmp_path))
    listing_df = folders.listing().where("series_id = 1")
    scan_df = folders.scan("binaryFile")
    for path in paths[::2]:
        path.unlink()
    expected = sorted((str(n).encode(),) for n in range(1, 1200, 2))
    selected_df = folders.read(listing_df)
    assert sorted(collect_rows(selected_df.select("body"))) == expected
    assert (
        sorted(
            collect_rows(
                scan_df.where(folders._may_be_among(listing_df, 600)).select("content")
            )
        )
        == expected
    )
    selected_df.explain("formatted")
    assert "INSET" not in capsys.readouterr().out
