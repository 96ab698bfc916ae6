"""Compare error-tolerant ingestion with Python's standard library parsers. All malformed files are synthetic."""

import csv
import json
import random
import re
from collections import defaultdict
from datetime import timedelta
from pathlib import Path

import pytest
from pyarrow.fs import S3FileSystem

from tests.support import (
    assert_rows_equal,
    utc_timestamp,
    collect_rows,
    read_table_rows,
    write_tables,
)
from tillworks.defaults import RUN_TIME
from tillworks.plans.ingest import (
    apply_product_defaults,
    ingest_order_files,
    ingest_orders,
    ingest_product_files,
    ingest_products,
    land_raw_files,
)
from tillworks.quality.drift import DECLARED_FIELDS, order_json_schema_drift
from tillworks.schemas import RAW_ORDER_COLUMNS, RAW_PRODUCT_COLUMNS
from tillworks.session import session_settings
from tillworks.sources.landing import land_files, read_landed_files
from tillworks.sources.stores import build_s3_options

EDGE_CASE_JSON = [
    *(
        "",
        " ",
        "[]",
        " [\n] \n",
        "[{}]",
        "null",
        '"[]"',
        "7",
        '{"id": 1}',
        '{"id": 1}\n{"id": 2}\n',
    ),
    *(
        '[{"id": 1}',
        '[{"id": 1}]]',
        '[{"id": 1}] x',
        '[{"id": 1}][{"id": 2}]',
        '[{"id": 1}],[]',
        '[{"id": 1},]',
    ),
    *(
        '\ufeff[{"id": 1}]',
        "[{'id': 1}]",
        '[{"id": 01}]',
        '[{"note": NaN}]',
        '[{"note": "a\tb"}]',
    ),
    *(
        '[{"id":1}],"x":1',
        '[{"id":1}],"complete":true} junk',
        '[{"id":1}],"records":[{"id":2}]',
        '[{"id":1}],[{}]]} x',
    ),
    *('[{"id": 1}, null]', '[{"id": 1}, 2]', '[[{"id": 1}]]', '["{\\"id\\": 1}"]'),
    *(
        '[{"id": "1"}]',
        '[{"id": ""}]',
        '[{"id": 1.0}]',
        '[{"id": 1e2}]',
        '[{"id": true}]',
        f'[{{"id": {2**63}}}]',
    ),
    *(
        '[{"product": []}]',
        '[{"product": "{}"}]',
        '[{"product": {"quantity": "2"}}]',
        '[{"product": {}}]',
    ),
    *(
        '[{"credit_card": 1.0}]',
        '[{"credit_card": 1e2}]',
        '[{"credit_card": false}]',
        '[{"order_date": [1]}]',
    ),
    f'[{{"id": {-(2**63)}, "credit_card": {10**25}, "order_date": -5, "delivery_date": {10**45}}}]',
    '[{"id": "x", "id": 5, "ID": "y", "product": {"quantity": 1}, "product": {"product_id": 2, "product_id": 3}}]',
    '[{"id": 5, "id": "x"}]',
    '[{"credit_card": "true", "order_date": "1.5", "delivery_date": "[1]"}]',
    '[{"credit_card": " \\u00e9\\ud83d\\ude00\\"\\\\\\n", "product": null, "extra": {"id": "deep", "": [1.5]}}]',
    '[{"product.gift": true, "product": {"gift": false, "size": {"cm": 2}}, "": 1}]',
]
HEADER = ",".join(RAW_PRODUCT_COLUMNS)
EDGE_CASE_CSV = [
    *(
        "",
        "\n\r\n",
        "\ufeff",
        HEADER,
        HEADER.replace(",", ";") + "\n1;a;b;c;2\n",
        HEADER.upper() + "\n1,a,b,c,2\n",
    ),
    *(
        f"{HEADER},id\n1,a,b,c,2,3\n",
        f" {HEADER}\n1,a,b,c,2\n",
        "id,category,sub_category,product\n1,a,b,c\n",
    ),
    f'\ufeff\r\n\n{HEADER}\r\n1,"","a,b"," ""q"" \\",2\r\n\r\n2, a \r\n'
    + f'3,a,b,c,4,surplus\r\n,,,,\n{HEADER}\n4,"""",\\,😀,5',
    f'"price",x,x,"id",product,sub_category,category\n1,2,3,4,"{"long, " * 20_000}",6,7\n',
    f"{HEADER},description,stock_quantity\n"
    + "".join(
        f"1,a,b,c,2,fine,{stock}\n"
        for stock in ("", " 007 ", "-3", "2.0", "many", 2**31, '"5"')
    )
    + "1,a,b,c,2\n",
]


def generate_corrupted_json(count: int, seed: int = 1) -> list[str]:
    """Generate fuzzed copies of a valid JSON document by deleting, replacing or inserting one or two tokens."""
    record = {
        "id": 1,
        "credit_card": "tok_1",
        "order_date": None,
        "product": {"product_id": 2},
        "note": [0.5, "x"],
    }
    tokens = re.findall(r'"[^"]*"|[\w.]+|\S', json.dumps([record, record]))
    replacements = [
        *tokens,
        "",
        "",
        "true",
        "-7",
        "1e999",
        "1.0",
        "[]",
        "{}",
        '"\\q"',
        '"quantity"',
        str(2**63),
        "\n",
        '"',
    ]
    rng = random.Random(seed)
    documents = []
    for _ in range(count):
        mutated_tokens = list(tokens)
        for index in rng.sample(range(len(tokens)), rng.randint(1, 2)):
            mutated_tokens[index] = rng.choice(["", "", tokens[index]]) + rng.choice(
                replacements
            )
        documents.append("".join(mutated_tokens))
    return documents


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory, medium_dir) -> str:
    def prepend_edge_case_files(table_name: str, texts: list[str]) -> list[dict]:
        start = utc_timestamp("2020-01-01")
        edge_case_files = [
            {
                "file_name": f"odd_{index}",
                "landed_at": start + timedelta(minutes=index),
                "file_text": text,
            }
            for index, text in enumerate(texts)
        ]
        return edge_case_files + read_table_rows(medium_dir, table_name)

    return write_tables(
        tmp_path_factory.mktemp("drops"),
        order_files=prepend_edge_case_files(
            "order_files", EDGE_CASE_JSON + generate_corrupted_json(6000)
        ),
        product_files=prepend_edge_case_files("product_files", EDGE_CASE_CSV),
    )


def parse_json_array(text: str) -> list | None:
    try:
        value = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    return value if isinstance(value, list) else None


def extract_order_values(record) -> tuple | None:
    if not isinstance(record, dict) or not isinstance(
        record.get("product"), dict | None
    ):
        return None
    product = record.get("product") or {}
    int_values = [
        record.get("id"),
        record.get("customer_id"),
        product.get("product_id"),
        product.get("quantity"),
    ]
    string_values = [record.get(name) for name in RAW_ORDER_COLUMNS[2:5]]
    if not all(
        value is None or (type(value) is int and -(2**63) <= value < 2**63)
        for value in int_values
    ):
        return None
    if not all(value is None or type(value) in (str, int) for value in string_values):
        return None
    return (
        *int_values[:2],
        *(None if value is None else str(value) for value in string_values),
        *int_values[2:],
    )


def parse_csv_records(text: str) -> list[dict] | None:
    lines = [line for line in re.split("\r?\n", text.removeprefix("\ufeff")) if line]
    header, *rows = list(csv.reader(lines)) or [[]]
    if any(header.count(name) != 1 for name in RAW_PRODUCT_COLUMNS):
        return None
    records = [
        {name: value or None for name, value in zip(header, row, strict=False)}
        for row in rows
    ]
    return [dict.fromkeys(header) | record for record in records]


def test_order_files_are_fully_ingested_or_quarantined(spark, lake, data_dir):
    expected, rejected = [], []
    for file in read_table_rows(data_dir, "order_files"):
        records = parse_json_array(file["file_text"])
        parsed_rows = (
            [None]
            if records is None
            else [extract_order_values(record) for record in records]
        )
        if None in parsed_rows:
            expected.append((file["file_name"], "rejected", *[None] * 7))
            rejected.append((file["file_name"], file["file_text"]))
        else:
            expected += [(file["file_name"], "read", *row) for row in parsed_rows]
    assert_rows_equal(
        ingest_order_files(spark, data_dir, lake_root=lake.root), expected
    )
    assert_rows_equal(
        lake.quarantined("order_files")
        .filter("reason <> ''")
        .select("file_name", "file_text"),
        rejected,
    )


def test_product_columns_are_mapped_by_each_file_header(spark, lake, data_dir):
    expected, rejected = [], []
    for file in read_table_rows(data_dir, "product_files"):
        records = parse_csv_records(file["file_text"])
        if records is None:
            expected.append((file["file_name"], "rejected", *[None] * 5))
            rejected.append((file["file_name"], file["file_text"]))
        else:
            expected += [
                (file["file_name"], "read", *map(record.get, RAW_PRODUCT_COLUMNS))
                for record in records
            ]
    assert_rows_equal(
        ingest_product_files(spark, data_dir, lake_root=lake.root), expected
    )
    assert_rows_equal(
        lake.quarantined("product_files")
        .filter("reason <> ''")
        .select("file_name", "file_text"),
        rejected,
    )


@pytest.mark.parametrize(
    ("ingest", "quarantine", "texts"),
    [
        (ingest_orders, "order_files", EDGE_CASE_JSON + generate_corrupted_json(300)),
        (ingest_products, "product_files", EDGE_CASE_CSV),
    ],
    ids=["orders", "products"],
)
def test_split_ingestion_matches_whole_file_ingestion(
    spark, lake, ingest, quarantine, texts
):
    files_df = spark.createDataFrame(
        [(str(i), text) for i, text in enumerate(texts)],
        "file_name string, file_text string",
    )
    land_files(files_df, lake.raw("drops"))
    whole_file_rows = collect_rows(ingest(lake, lake.raw("drops"), RUN_TIME))
    rejected = collect_rows(lake.quarantined(quarantine).drop("reason"))
    assert_rows_equal(
        ingest(lake, lake.raw("drops"), RUN_TIME, split_above=10), whole_file_rows
    )
    assert_rows_equal(lake.quarantined(quarantine).drop("reason"), rejected)


def test_stock_default_applies_only_when_column_is_missing(spark, data_dir):
    def parse_stock_quantity(record: dict) -> int | None:
        text = record.get("stock_quantity", "0") or ""
        return (
            int(text)
            if re.fullmatch(" *[+-]?[0-9]+ *", text) and -(2**31) <= int(text) < 2**31
            else None
        )

    expected = [
        (
            file["file_name"],
            record["id"],
            parse_stock_quantity(record),
            record.get("description"),
            RUN_TIME,
        )
        for file in read_table_rows(data_dir, "product_files")
        for record in parse_csv_records(file["file_text"]) or []
    ]
    assert_rows_equal(apply_product_defaults(spark, data_dir), expected)


def test_schema_drift_lists_every_field_and_type(spark, data_dir):
    json_type_names = {
        type(None): "null",
        bool: "boolean",
        str: "string",
        list: "array",
        dict: "object",
    }
    field_occurrences = defaultdict(list)
    for file in read_table_rows(data_dir, "order_files"):
        for record in parse_json_array(file["file_text"]) or []:
            if isinstance(record, dict):
                product = (
                    record["product"] if isinstance(record.get("product"), dict) else {}
                )
                fields = [
                    *record.items(),
                    *((f"product.{name}", value) for name, value in product.items()),
                ]
                for field in {
                    (path, json_type_names.get(type(value), "number"))
                    for path, value in fields
                }:
                    field_occurrences[field].append(
                        (file["landed_at"], file["file_name"])
                    )
    expected = [
        (
            path,
            json_type,
            len(files),
            len(set(files)),
            min(files)[0],
            path in DECLARED_FIELDS,
        )
        for (path, json_type), files in field_occurrences.items()
    ]
    assert_rows_equal(order_json_schema_drift(spark, data_dir), expected)


def test_special_file_names_round_trip_without_path_traversal(spark, tmp_path):
    file_names = [
        "plain.json",
        "_hidden",
        ".dotted",
        "..",
        "../up",
        "a b+c%41",
        "x:y*[1]",
        "é😀.gz",
        "a._COPYING_",
        "k=v",
    ]
    files = [(name, name[1:] * 2) for name in [*file_names, "e"]]
    files_df = spark.createDataFrame(files, "file_name string, file_text string")
    land_files(files_df, str(tmp_path / "drop zone"))
    assert [path.name for path in tmp_path.iterdir()] == ["drop zone"]
    assert Path(tmp_path, "drop zone", "plain.json").exists()
    assert_rows_equal(
        read_landed_files(spark, str(tmp_path / "drop zone")).select(files_df.columns),
        files_df,
    )


def test_landing_rerun_uploads_only_missing_or_changed_files(spark, lake, tmp_path):
    files = {"same": "\ufeff[]\r\n", "empty": "", "damaged": "[{}]"}
    data_dir = write_tables(
        tmp_path / "data",
        order_files=[
            {"file_name": name, "file_text": text} for name, text in files.items()
        ],
    )
    initial_listing = land_raw_files(spark, data_dir, lake_root=lake.root).collect()
    Path(lake.raw("orders"), "damaged").write_text("[{]}")
    mtimes_before = {
        name: Path(lake.raw("orders"), name).stat().st_mtime_ns for name in files
    }
    assert_rows_equal(
        land_raw_files(spark, data_dir, lake_root=lake.root), initial_listing
    )
    assert [
        name
        for name in files
        if Path(lake.raw("orders"), name).stat().st_mtime_ns != mtimes_before[name]
    ] == ["damaged"]


def test_landing_uses_session_filesystem_config(spark, tmp_path):
    files_df = spark.createDataFrame(
        [("a.json", "[]")], "file_name string, file_text string"
    )
    with session_settings(
        spark, {"fs.viewfs.mounttable.shop.link./lake": tmp_path.as_uri()}
    ):
        land_files(files_df, "viewfs://shop/lake/orders")
        assert_rows_equal(
            read_landed_files(spark, "viewfs://shop/lake/orders").select(
                files_df.columns
            ),
            files_df,
        )
    assert (tmp_path / "orders" / "a.json").read_text() == "[]"


def test_s3_options_use_session_endpoint_and_credentials():
    # The endpoint and credentials are dummy values.
    s3a_conf = {
        "fs.s3a.endpoint": "store.example:9000",
        "fs.s3a.endpoint.region": "somewhere",
        "fs.s3a.connection.ssl.enabled": "false",
        "fs.s3a.path.style.access": "true",
        "fs.s3a.access.key": "general",
        "fs.s3a.bucket.shop.access.key": "own",
        "fs.s3a.secret.key": "made-up",
    }
    expected = {
        "endpoint_override": "store.example:9000",
        "region": "somewhere",
        "scheme": "http",
    }
    assert S3FileSystem(**build_s3_options(s3a_conf.get, "shop")) == S3FileSystem(
        access_key="own", secret_key="made-up", **expected
    )
