"""Export files on disk read into the shapes the jobs expect."""

from decimal import Decimal

import pytest
from ledgerlens.schemas import CONTRACTS as CONTRACT_COLUMNS
from ledgerlens.sources.files import read_export_csv, read_export_lines
from ledgerlens.sources.text import write_csv

# Made-up export files for the test: a header, two good rows, one short row, one blank line.
TRANSACTIONS = (
    "block_number,from_address,to_address,value,gas,gas_price,block_timestamp\n"
    "1,0xa,0xc1,20000000000000000001,21000,1000000000,1550102400\n"
    "2,0xb,,7,21000,1000000000,1551398400\r\n"
    "3,0xb,0xc2,5\n"
    "\n"
)
CONTRACTS = "address,is_erc20,is_erc721,block_number,block_timestamp\n0xc1,True,False,1,1550000000\n"


@pytest.fixture()
def export_dir(tmp_path):
    (tmp_path / "transactions").mkdir()
    (tmp_path / "contracts").mkdir()
    (tmp_path / "transactions" / "part-0.csv").write_text(TRANSACTIONS)
    (tmp_path / "contracts" / "part-0.csv").write_text(CONTRACTS)
    return str(tmp_path)


def test_lines_keep_their_file_prefix(spark, export_dir):
    lines = read_export_lines(spark, export_dir)
    names = {r.file_name for r in lines.select("file_name").distinct().collect()}
    assert names == {"transactions/part-0.csv", "contracts/part-0.csv"}
    assert lines.select("line_id").distinct().count() == lines.count() == 7


def test_headed_csv_reads_with_the_declared_schema(spark, export_dir):
    contracts = read_export_csv(spark, f"{export_dir}/contracts", "contracts").collect()
    assert [(r.address, r.is_erc20, r.is_erc721, r.block_number) for r in contracts] == [("0xc1", True, False, 1)]
    with pytest.raises(ValueError):
        read_export_csv(spark, export_dir, "nope")


# Keys made up for the test: white space, quotes, separators and line breaks.
ODD_KEYS = [" 0xa ", '0x"b"', "0xc,d", "0x\\e", "\t0xf", "0xg\nh", "0xi\r\nj", "0xk\r", "", '"', None]


def test_exported_keys_come_back_as_written(spark, tmp_path):
    rows = [(key, True, False, n, 1550000000) for n, key in enumerate(ODD_KEYS)]
    write_csv(spark.createDataFrame(rows, CONTRACT_COLUMNS).repartition(3), str(tmp_path / "out"), rows_per_file=2)
    read = read_export_csv(spark, str(tmp_path / "out"), "contracts", multiline=True)
    assert sorted(map(tuple, read.collect()), key=lambda r: r[3]) == rows


def test_a_line_break_in_a_key_fails_a_read_by_lines(spark, tmp_path):
    write_csv(spark.createDataFrame([("0xa\nb", True, False, 1, 1550000000)], CONTRACT_COLUMNS), str(tmp_path / "out"))
    with pytest.raises(Exception, match="MALFORMED|FAILFAST"):
        read_export_csv(spark, str(tmp_path / "out"), "contracts").select("address").collect()


def test_series_export_and_load_keep_time_and_digits(spark, tmp_path):
    from pyspark.sql import types as T

    from ledgerlens.sources.text import read_series, write_series

    df = spark.createDataFrame(
        [("2019-03", Decimal("1.000000000000000001"), 3), ("2019-01", Decimal("2.5"), 1)],
        "month string, value_eth decimal(38,18), n bigint",
    )
    path = str(tmp_path / "series")
    write_series(df, ["month", "value_eth"], path, time_col="month")
    schema = T.StructType([T.StructField("month", T.StringType()), T.StructField("value_eth", T.DecimalType(38, 18))])
    back = read_series(spark, path, schema, "month", "yyyy-MM").orderBy("month").collect()
    assert [(str(r.month), r.value_eth) for r in back] == [
        ("2019-01-01", Decimal("2.5")),
        ("2019-03-01", Decimal("1.000000000000000001")),
    ]
    with pytest.raises(ValueError):
        write_series(df, ["nope"], str(tmp_path / "x"))


def test_keyed_tsv_round_trip_keeps_odd_keys(spark, tmp_path):
    from pyspark.sql import types as T

    from ledgerlens.sources.text import read_keyed_tsv, write_keyed_tsv

    # Made-up keys for the test: quotes and a tab inside, as dirty exports can carry.
    rows = [('"0xabc"', 5), ('0x"mid', 6), ("a\tb", 7), ("cr\r", 8), (None, 9), ("0xplain", 10**30)]
    df = spark.createDataFrame([(k, Decimal(v)) for k, v in rows], "address string, total_wei decimal(38,0)")
    path = str(tmp_path / "tsv")
    write_keyed_tsv(df, "address", "total_wei", path)
    back = read_keyed_tsv(spark, path, "address", "total_wei", T.DecimalType(38, 0)).collect()
    assert sorted((r.address or "", r.total_wei) for r in back) == sorted((k or "", Decimal(v)) for k, v in rows)


def test_keyed_tsv_reader_fails_on_a_malformed_line(spark, tmp_path):
    from pyspark.sql import types as T

    from ledgerlens.sources.text import read_keyed_tsv

    folder = tmp_path / "bad"
    folder.mkdir()
    # Made-up malformed content for the test.
    (folder / "part-0.txt").write_text('"0xa"\t12\nno tab here\n')
    with pytest.raises(Exception, match="not a keyed TSV line"):
        read_keyed_tsv(spark, str(folder), "address", "total_wei", T.DecimalType(38, 0)).collect()


def test_lines_keep_their_file_name_in_a_folder_with_odd_characters(spark, tmp_path):
    from ledgerlens.sources.files import read_export_lines

    folder = tmp_path / "100% of +it"
    (folder / "transactions").mkdir(parents=True)
    (folder / "transactions" / "a b.csv").write_text("1,2\n3\n")
    names = [r.file_name for r in read_export_lines(spark, str(folder)).collect()]
    assert names == ["transactions/a b.csv"] * 2
    with pytest.raises(Exception, match="not below"):
        read_export_lines(spark, str(folder), root=str(tmp_path / "elsewhere")).collect()


def test_a_new_version_replaces_the_saved_one(spark, tmp_path):
    from ledgerlens.session import save_as, saved_path

    name = str(tmp_path / "report")
    for n in (5, 0, 3):
        save_as(spark.range(n), name)
        assert spark.read.schema("id long").parquet(saved_path(spark, name)).count() == n
