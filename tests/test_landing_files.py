"""Landed files in day folders, some of them damaged."""

from crosstally.sources import landing_files


def test_damaged_files_are_found_below_the_top_folder(spark, tmp_path):
    folder = tmp_path / "processed" / "7" / "2026" / "04" / "01"
    spark.range(3).selectExpr("cast(id as string) ORDER_ID").coalesce(1).write.parquet(str(folder))
    (folder / "broken.parquet").write_bytes(b"made up for the test: no Parquet file")
    found = [r.file for r in landing_files.damaged_files(spark, [str(tmp_path / "processed")]).collect()]
    assert [f.rsplit("/", 1)[1] for f in found] == ["broken.parquet"]


def test_patterns_are_looked_up_without_listing_their_folders(spark, tmp_path):
    for merchant in (1, 2):
        (tmp_path / str(merchant) / "04").mkdir(parents=True)
    patterns = [f"{tmp_path}/*/04", f"{tmp_path}/*/05"]
    assert landing_files.existing(spark, patterns) == patterns[:1]
