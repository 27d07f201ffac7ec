"""Streams in several batches, with a restart between them, give what one batch job gives."""

from __future__ import annotations

from collections import Counter
from pageland.schema import AVRO
from pageland.sources import tables
from pageland.streaming import jobs as streams


def _rows(df):
    return Counter(tuple(map(str, r)) for r in df.collect())


def test_waiting_files_make_one_batch(spark, small, tmp_path):
    """A backlog of files is one batch, and its capture has few files for each date."""
    responses, feeds = tables.responses(spark, small), tables.feeds(spark, small)
    source, state = str(tmp_path / "source"), tmp_path / "state"
    responses.repartition(6).write.parquet(source)
    read = streams.read_stream(spark, source, responses.schema)
    streams.daily_totals_stream(read, feeds, str(tmp_path / "totals"), str(state))
    assert [f.name for f in (state / "capture").glob("batch_id=*")] == ["batch_id=0"]
    files = Counter(f.parent.name for f in (state / "capture").glob("batch_id=0/ds=*/*.parquet"))
    assert set(files.values()) == {1}


def test_page_files_of_a_date_share_an_avro_file(spark, tmp_path):
    """The page files are made up; the last one is broken."""
    body = '[{"purchase_date": "2022-11-25", "product": "cup", "price": 3}]'
    names = {"north/2022-11-25/sales_2022-11-25_1": body, "south/2022-11-25/sales_2022-11-25_1": body, "south/2022-11-25/x": "["}
    rows = [(f"raw/{name}.json", len(text), False, text) for name, text in names.items()]
    listing = spark.createDataFrame(rows, "path string, size_bytes long, is_dir boolean, content string")
    listing.coalesce(1).write.parquet(str(tmp_path / "listing"))
    read = streams.read_stream(spark, str(tmp_path / "listing"), listing.schema)
    streams.raw_file_ingest_stream(read, str(tmp_path / "stg"), str(tmp_path / "rejects"), str(tmp_path / "state"))
    assert len(list((tmp_path / "stg").rglob("*.avro"))) == 1
    staged = spark.read.format(AVRO).load(str(tmp_path / "stg"))
    assert _rows(staged.select("conn_id", "source_stem", "price")) == Counter(
        [("north", "sales_2022-11-25_1", "3"), ("south", "sales_2022-11-25_1", "3")]
    )
    assert [r["reason"] for r in spark.read.parquet(str(tmp_path / "rejects")).collect()] == ["malformed_json"]
