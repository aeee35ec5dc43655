"""Tests for parsing JSON and CSV source files and ingesting them into bronze.

All file contents here, including the malformed ones, are synthetic test data.
"""

import gzip

import pytest

from revloom.plans import ingest
from revloom.sources import records
from revloom.sources.bronze import SchemaError, check_schemas
from revloom.sources.literals import create_local_df
from tests.rows import collect_sorted, source


def parsed_lines(spark, raw_lines, *columns):
    lines_df = create_local_df(
        spark, [(text, text) for text in raw_lines], "text string, raw_line string"
    )
    return {
        row[0]: row[1:]
        for row in collect_sorted(records.parse_event_lines(lines_df), "text", *columns)
    }


def files(spark, **contents):
    rows = [(name.replace("_", "."), text) for name, text in contents.items()]
    return create_local_df(spark, rows, "file_name string, file_text string")


def test_event_fields_preserve_raw_json_text(spark):
    expected = {
        '{"amount": 12.50}': "12.50",
        '{"amount":-1E+3,"tax":1}': "-1E+3",
        '{"amount": 123456789012345678901234567890}': "123456789012345678901234567890",
        '{"amount": true}': "true",
        '{"amount": [1,"a"]}': '[1,"a"]',
        '\t{"amount": " \\u00e9\\n\\"x\\" "} \r': ' é\n"x" ',
        '{"amount": [1.50, 1e3]}': "[1.50, 1e3]",
        '{"amount":{"amount":1.50,"x":2.50} , "tax":null}': '{"amount":1.50,"x":2.50}',
        '{"amount": {"a": [ {"b": "]}\\" \\u00e9"},\t[] ]}}': '{"a": [ {"b": "]}\\" \\u00e9"},\t[] ]}',
        '{"page": [], "amount": "[1.0]"}': "[1.0]",
        '{"amount": [1], "amount": 2.50}': "2.50",
        '{"\\u0061mount": 1.50}': "1.50",
        '{"amount":%s}' % ("[" * 99 + "]" * 99): "[" * 99 + "]" * 99,
        '{"amount":[%s0]}' % ("1.0, " * 50_000): "[%s0]" % ("1.0, " * 50_000),
        '{"amount": ""}': "",
        '{"amount": 1.0, "amount": 2.0}': "2.0",
        '{"amount": 1, "amount": null}': None,
        '{"Amount": 1}': None,
        '{"order": {"amount": 1}}': None,
        '{"page": ",\\"amount\\":1,"}': None,
        "{}": None,
    }
    assert parsed_lines(spark, expected, "amount", "is_corrupt") == {
        text: (amount, False) for text, amount in expected.items()
    }


def test_line_is_corrupt_unless_single_json_object(spark):
    malformed_lines = [
        '{"user_id": "a"',
        '{"user_id": "a",}',
        '{"user_id": "a"} more',
        '{"user_id": "a"}{"user_id": "b"}',
        '{"user_id": "a"},{"user_id": "b"}',
        '{"user_id": "a"}],[{"user_id": "b"}',
        '{"user_id": "a"}]]}',
        '{"user_id":"a"}]],"parts":[[{"user_id":"b"}',
        '{"user_id": "a", "page": [1,]}',
        '{"user_id": "a", "amount": NaN}',
        '{"user_id": "a", "amount": 01}',
        "{'user_id': 'a'}",
        '[{"user_id": "a"}]',
        "[]",
        "null",
        '"text"',
        "7",
        "plain text",
    ]
    assert parsed_lines(
        spark, [*malformed_lines, "", " \t\r"], "user_id", "is_corrupt"
    ) == dict.fromkeys(malformed_lines, (None, True))


def test_subscription_files_parse_as_json_or_ndjson(spark):
    files_df = files(
        spark,
        array_json='[\n {"user_id": "a", "price": 9.90},\n {"user_id": "a"}\n]',
        single_json='{\n"user_id": "b"\n}',
        cut_json='[{"user_id": "c"}, {"user_id"',
        mixed_json='[{"user_id": "d"}, 5]',
        holed_json='[{"user_id": "d"}, null]',
        nested_json='[{"user_id": "g", "price": {"net":\n 1.10}}, {}, {"price": 2.20}]',
        none_json="[]",
        blank_json=" \n",
        lines_ndjson='{"user_id": "e"}\r\n\r\n[{"user_id": "f"}]\n',
    )
    assert collect_sorted(
        records.parse_subscription_files(files_df),
        "file_name",
        "user_id",
        "price",
        "is_corrupt",
    ) == [
        ("array.json", "a", "9.90", False),
        ("array.json", "a", None, False),
        ("cut.json", None, None, True),
        ("holed.json", None, None, True),
        ("lines.ndjson", "e", None, False),
        ("lines.ndjson", None, None, True),
        ("mixed.json", None, None, True),
        ("nested.json", "g", '{"net":\n 1.10}', False),
        ("nested.json", None, "2.20", False),
        ("nested.json", None, None, False),
        ("single.json", "b", None, False),
    ]


def test_csv_fields_are_unquoted_and_otherwise_unchanged(spark):
    lines = [
        "\ufeffdate,channel,spend",
        'a,"Search, ""brand""", 5 ',
        "",
        'b,,""',
        "c,back\\slash,null",
        "#d,x,1",
    ]
    files_df = files(
        spark,
        spend_csv="\r\n".join([*lines, "too,few", "too,many,of,", "," * 30_000, " "]),
    )
    assert collect_sorted(records.parse_spend_files(files_df).drop("file_name")) == [
        ("#d", "x", "1", False),
        ("a", 'Search, "brand"', " 5 ", False),
        ("b", None, None, False),
        ("c", "back\\slash", "null", False),
        *[(None, None, None, True)] * 4,
    ]


def test_load_from_disk_supports_overwrite_and_append(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    (landing_dir / "a b+c.ndjson").write_text(
        '{"user_id": "a", "timestamp": "t"}\nbroken\n'
    )
    (landing_dir / "packed.ndjson.gz").write_bytes(gzip.compress(b'{"user_id": "b"}\n'))
    raw_df = ingest.read_delivery(spark, "raw_events", str(landing_dir))

    for _ in range(2):
        table = ingest.load(warehouse, "raw_events", raw_df)
    assert collect_sorted(
        table.read(), "file_name", "user_id", "event_time", "is_corrupt"
    ) == [
        ("a b+c.ndjson", "a", "t", False),
        ("a b+c.ndjson", None, None, True),
        ("packed.ndjson.gz", "b", None, False),
    ]
    ingest.load(warehouse, "raw_events", raw_df, append=True)
    assert collect_sorted(warehouse.source("raw_events"), "user_id") == [
        ("a",),
        ("a",),
        ("b",),
        ("b",),
    ]


def test_json_and_ndjson_subscriptions_load_from_same_directory(
    spark, warehouse, tmp_path
):
    (tmp_path / "old.json").write_text('[\n{"user_id": "a"},\n{"user_id": "b"}\n]')
    (tmp_path / "new.ndjson").write_text('{"user_id": "c"}\n{"user_id": "d"}\n')
    raw_df = ingest.read_delivery(spark, "raw_subscriptions", f"{tmp_path}/*json")
    loaded_df = ingest.load(warehouse, "raw_subscriptions", raw_df).read()
    assert collect_sorted(loaded_df, "user_id", "is_corrupt") == [
        (user, False) for user in "abcd"
    ]


def test_csv_file_is_split_across_partitions(spark, tmp_path):
    lines = [f'2026-01-01," a, ""{i}""", 5' for i in range(300)]
    (tmp_path / "spend.csv").write_text(
        "\r\n".join(["\ufeffdate,channel,spend", *lines, "", "too,few"]), "utf-8"
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 2_000)
    raw_df = ingest.read_delivery(session, "marketing_spend", str(tmp_path))
    assert raw_df.rdd.getNumPartitions() > 3
    expected = sorted(("2026-01-01", f' a, "{i}"', " 5", False) for i in range(300))
    assert collect_sorted(records.parse_spend_files(raw_df).drop("file_name")) == [
        *expected,
        (None, None, None, True),
    ]


def test_schema_evolution_does_not_rewrite_existing_files(spark, warehouse):
    lines_df = create_local_df(
        spark,
        [("f", '{"user_id": "a", "device": "phone"}')],
        "file_name string, raw_line string",
    )
    initial_files = set(
        ingest.load(warehouse, "raw_events", lines_df, load_number=1)
        .read()
        .inputFiles()
    )
    evolved_df = ingest.load(
        warehouse,
        "raw_events",
        lines_df,
        append=True,
        added_fields=["device"],
        load_number=2,
    ).read()
    assert collect_sorted(evolved_df, "load_number", "user_id", "device") == [
        (1, "a", None),
        (2, "a", "phone"),
    ]
    assert initial_files < set(evolved_df.inputFiles())


def test_schema_check_reports_every_missing_or_mistyped_field(spark):
    spend_df = source(spark, "marketing_spend")
    check_schemas({"marketing_spend": spend_df.selectExpr("*", "1 as added")})
    with pytest.raises(
        SchemaError,
        match="marketing_spend.channel is missing, marketing_spend.spend is int",
    ):
        check_schemas(
            {"marketing_spend": spend_df.selectExpr("spend_date", "1 as spend")}
        )
