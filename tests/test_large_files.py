"""Verify that large raw files are read in parallel and validated as strictly as small ones. All data is synthetic."""

import csv
import json

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import assert_rows_equal, utc_timestamp, write_tables
from tillworks.plans.ingest import ingest_order_files
from tillworks.quality.drift import order_json_schema_drift
from tillworks.session import session_settings
from tillworks.sources.raw import read_csv, read_json_arrays

SCHEMA = "id BIGINT, note STRING, product STRUCT<quantity: BIGINT>"
NOTES = ["plain", None, 'a "quoted" \\', "]", "[", "}", "é😀", "},\n{"]
RECORDS = [
    {"id": n, "note": NOTES[n % len(NOTES)], "product": {"quantity": n}}
    for n in range(300)
]
LAYOUTS = {
    "indented": lambda records: json.dumps(records, indent=2, ensure_ascii=False)
    + "\n",
    "windows": lambda records: "\ufeff"
    + json.dumps(records, indent=4).replace("\n", "\r\n"),
    "record_per_line": lambda records: "[" + ",\n".join(map(json.dumps, records)) + "]",
    "one_line": lambda records: json.dumps(records, separators=(",", ":")),
}


@pytest.fixture(autouse=True)
def tiny_splits(spark):
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "997"}):
        yield


@pytest.fixture
def read(spark, tmp_path):
    def write_and_read_json(split_above: int = 2000, **files: str):
        for name, text in files.items():
            (tmp_path / f"{name}.json").write_bytes(text.encode())
        df = read_json_arrays(spark, str(tmp_path), SCHEMA, split_above=split_above)
        return df.select("id", "note", "product.quantity")

    return write_and_read_json


def flatten_records(records: list[dict]) -> list[tuple]:
    return [
        (record["id"], record["note"], record["product"]["quantity"])
        for record in records
    ]


def count_nonempty_partitions(df) -> int:
    return len({row[0] for row in df.select(spark_partition_id()).collect()})


@pytest.mark.parametrize("layout", LAYOUTS)
def test_large_json_array_is_split_across_partitions(read, layout):
    result_df = read(large=LAYOUTS[layout]([*RECORDS, {}, *RECORDS[:1]]))
    assert_rows_equal(
        result_df,
        [*flatten_records(RECORDS), (None, None, None), *flatten_records(RECORDS[:1])],
    )
    assert count_nonempty_partitions(result_df) > 10


@pytest.mark.parametrize("split_above", [2000, 10**9])
@pytest.mark.parametrize("layout", LAYOUTS)
def test_parses_nested_arrays_and_quoted_delimiters_with_and_without_splitting(
    read, layout, split_above
):
    parcels = [{"id": -1, "label": '\\"},{"['}, {"id": -2}]
    records = [{"parcels": parcels, **record, "note": "}, {},{"} for record in RECORDS]
    assert_rows_equal(
        read(split_above, large=LAYOUTS[layout](records)), flatten_records(records)
    )


def test_reads_directory_with_mixed_file_sizes_and_layouts(read):
    large_files = {name: serialize(RECORDS) for name, serialize in LAYOUTS.items()}
    result_df = read(
        **large_files, small=json.dumps(RECORDS[:2]), blank=f"[{' ' * 3000}]"
    )
    assert_rows_equal(
        result_df, flatten_records([*RECORDS * len(large_files), *RECORDS[:2]])
    )


@pytest.mark.parametrize(
    "damage",
    [
        lambda text: text[:-1],
        lambda text: text[:-4],
        lambda text: text + "\n" + text,
        lambda text: text.replace('"id": 150', '"id": "150"'),
        lambda text: text.replace('{"id": 150', 'null,\n{"id": 150'),
        lambda text: text + ",\n{",
        lambda text: text + "{",
        lambda text: text.replace("[", "[,\n", 1),
        lambda text: '"id": 1},\n{' + text,
    ],
    ids=[
        *(
            "cut_after_record",
            "cut_within_record",
            "two_arrays",
            "wrong_type",
            "null_element",
        ),
        *("separator_at_end", "brace_at_end", "comma_at_start", "array_opens_late"),
    ],
)
def test_malformed_large_file_raises_error(read, damage):
    with pytest.raises(Exception, match="large.json is not one"):
        read(large=damage(LAYOUTS["record_per_line"](RECORDS))).collect()


@pytest.mark.parametrize("name", ['Tea, "green"', "Tea\nloose"])
def test_csv_is_split_across_partitions_unless_multiline(spark, tmp_path, name):
    records = [(str(n), name) for n in range(1000)]
    with open(tmp_path / "products.csv", "w", newline="") as file:
        csv.writer(file).writerows([("id", "product"), *records])
    result_df = read_csv(spark, str(tmp_path), multi_line="\n" in name)
    assert_rows_equal(result_df, records)
    assert (count_nonempty_partitions(result_df) > 10) == ("\n" not in name)


def test_file_exceeding_variant_size_limit_is_parsed_per_record(spark, tmp_path):
    # A credit_card value that looks like a boolean forces ingestion to check the JSON type of each value.
    text = json.dumps([{"id": 1, "credit_card": "true", "padding": "x" * 10**6}] * 140)
    order_files = [
        {
            "file_name": "large.json",
            "landed_at": utc_timestamp("2024-01-01"),
            "file_text": text,
        }
    ]
    data_dir = write_tables(tmp_path, order_files=order_files)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "128m"}):
        assert_rows_equal(
            order_json_schema_drift(spark, data_dir).select("record_count"),
            [(140,)] * 3,
        )
        assert_rows_equal(
            ingest_order_files(spark, data_dir).groupBy("status").count(),
            [("read", 140)],
        )
