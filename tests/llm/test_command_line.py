from tests.llm.test_warc import make_response
from tillbook.llm.__main__ import main
from tillbook.llm.warc import read_warc


def test_writes_all_report_rows(spark, small_dir, output_dir):
    main(["exact-duplicates", small_dir, output_dir], spark)
    documents = spark.read.parquet(f"{small_dir}/documents.parquet")
    assert spark.read.parquet(output_dir).count() == documents.count()


def test_archives_derivatives_by_type_and_reports_malformed_records(
    spark, tmp_path, output_dir, capsys
):
    # Synthetic input: one complete response and one truncated response.
    (tmp_path / "crawl.warc").write_bytes(
        make_response() + make_response(number=2)[:-9]
    )
    main(["derivatives", str(tmp_path / "crawl.warc"), output_dir], spark)
    for warc_type in ("metadata", "conversion"):
        [row] = read_warc(spark, f"{output_dir}/{warc_type}").collect()
        assert f"WARC-Type: {warc_type}".encode() in row.record
    assert "malformed" in capsys.readouterr().out
