"""Test parsing raw JSON into typed columns. All records, including corrupt ones, are synthetic."""

import json
import random

import pytest

from playmart.operators.constraints import LoadRefused
from playmart.sources import json_files
from playmart.sources.records import build_default_mapping, parse_records
from playmart.warehouse import Table
from tests.support import create_df, to_sorted_rows

SAMPLE_TABLE = Table(
    "things", {"name": "string", "small": "int", "big": "bigint", "real": "double"}
)

VALID_VALUE_CASES = [
    ("small", '"39"', 39),
    ("small", "12.0", 12),
    ("small", '"12.000"', 12),
    ("small", "1.2e1", 12),
    ("small", '"1200E-2"', 12),
    ("small", "-0.0", 0),
    ("small", '"-0"', 0),
    ("small", "-2147483648", -(2**31)),
    ("small", '""', None),
    ("small", "null", None),
    ("big", "1540919166796.0", 1540919166796),
    ("big", "9223372036854775807", 2**63 - 1),
    ("big", "9223372036854775807.0", 2**63 - 1),
    ("big", '"-9223372036854775808"', -(2**63)),
    ("big", "9007199254740993.00", 2**53 + 1),
    ("real", "7", 7.0),
    ("real", '"-0.1"', -0.1),
    ("real", "0.30000000000000004", 0.1 + 0.2),
    ("real", "1e300", 1e300),
    ("real", "1" + "0" * 50, 1e50),
    ("real", '""', None),
    ("name", '""', ""),
    ("name", '" 007 "', " 007 "),
    ("name", '"null"', "null"),
    ("name", r'"a\"b\\c\né🎵"', 'a"b\\c\né🎵'),
    ("name", "1999", "1999"),
    ("name", "12.0", "12.0"),
    *(
        ("name", text, text)
        for text in ("1.10", "20190201.0", "1e999", "-1E999", "-0", "1e2")
    ),
    ("name", "3.14159265358979323846", "3.14159265358979323846"),
    ("name", r'"1.10 \"2.0\\"', '1.10 "2.0\\'),
    ("name", '[1.50,{"a1":"2.50","b":-3e0}]', '[1.50,{"a1":"2.50","b":-3e0}]'),
    ("name", "true", "true"),
    ("name", '{"z":1,"a":[2,null]}', '{"z":1,"a":[2,null]}'),
    ("name", "null", None),
]

NON_NUMERIC_VALUES = [
    '"abc"',
    "true",
    "[1]",
    "{}",
    '" 1"',
    r'"1\n"',
    '"+1"',
    '"01"',
    '"1."',
    '"1,0"',
]
INVALID_VALUE_CASES = [
    *((column, value) for column in ("small", "real") for value in NON_NUMERIC_VALUES),
    ("small", "1.7"),
    ("small", '"0.5"'),
    ("small", "2147483648"),
    ("small", '"1e-40"'),
    ("small", "1.00000000000000000000000001"),
    ("big", "9223372036854775808"),
    ("big", "1e19"),
    ("big", '"1e999999999"'),
    ("real", '"NaN"'),
    ("real", '"Infinity"'),
    ("real", '"1d"'),
    ("real", "1e999"),
]

MALFORMED_RECORDS = [
    '{"name": "cut',
    '{"name": "a"',
    '{"name": "a"}{"name": "b"}',
    '{"name": "a"} {"name": "b"}',
    '{"name": "a"},{"name": "b"}',
    '{"name": "a"},',
    '{"name": "a"} trailing',
    '{"name": "a"}]}',
    '{"name": "a"}}',
    '{}],"list":[{},{"name": "b"}',
    '{"name": "a",}',
    "{'name': 'a'}",
    '{name: "a"}',
    '{"name": "raw\ttab"}',
    r'{"name": "\x41"}',
    r'{"other": "\x41"}',
    '{"other": [1, }',
    '{"real": NaN}',
    '{"small": 01}',
    '{"small": 1} // note',
    '[{"name": "a"}]',
    "[]",
    '"text"',
    '""',
    "12",
    "null",
    " ",
]


def typed(spark, texts, table=SAMPLE_TABLE, paths=None):
    lines = [("f.json", line_no, text) for line_no, text in enumerate(texts)]
    raw_df = create_df(spark, "file_path string, line_no bigint, text string", lines)
    return (
        parse_records(raw_df, table, paths or build_default_mapping(table))
        .orderBy("line_no")
        .collect()
    )


def test_valid_values_are_cast_to_column_types(spark):
    rows = typed(
        spark, [f'{{"{column}": {value}}}' for column, value, _ in VALID_VALUE_CASES]
    )
    assert {row.outcome for row in rows} == {"loaded"}
    assert [
        (c, value, row[c])
        for row, (c, value, _) in zip(rows, VALID_VALUE_CASES, strict=True)
    ] == VALID_VALUE_CASES


def test_invalid_values_are_flagged(spark):
    rows = typed(
        spark, [f'{{"{column}": {value}}}' for column, value in INVALID_VALUE_CASES]
    )
    assert [
        (row.bad_column, value) for row, (_, value) in zip(rows, INVALID_VALUE_CASES)
    ] == INVALID_VALUE_CASES
    assert {row.outcome for row in rows} == {"bad_value"}


def test_record_must_be_a_single_valid_json_object(spark):
    outcomes = {
        row.text: (row.outcome, row.bad_column)
        for row in typed(spark, MALFORMED_RECORDS)
    }
    assert outcomes == dict.fromkeys(MALFORMED_RECORDS, ("malformed", None))


def test_malformed_detection_matches_python_json_on_fuzzed_records(spark):
    def is_json_object(text):
        try:
            return isinstance(json.loads(text), dict)
        except ValueError:
            return False

    rng, texts = random.Random(0), []
    valid_json = r'{"name": "a\"\u00e9", "small": -1.0e1, "x": [{"y": null}, true, []], "real": "2"}'
    for _ in range(20_000):
        text = valid_json
        for _ in range(rng.randint(1, 3)):
            pos = rng.randrange(len(text) + 1)
            num_removed = rng.choice([0, 1, 1, 5, 100])
            text = (
                text[:pos]
                + rng.choice(["", *'{}[]",:\\ 0-.e\t'])
                + text[pos + num_removed :]
            )
        texts.append(text)
    rows = typed(spark, texts)
    assert [
        row.text
        for row in rows
        if (row.outcome == "malformed") == is_json_object(row.text)
    ] == []
    assert {row.outcome for row in rows} == {"loaded", "bad_value", "malformed"}


def test_reports_first_invalid_column_in_schema_order(spark):
    (row,) = typed(spark, ['{"real": "x", "big": "y"}'])
    assert row.bad_column == "big"


def test_blank_lines_are_skipped_and_keys_are_case_sensitive(spark):
    (row,) = typed(
        spark, ["", " \t\r\n", ' \n{"Name": "a", "SMALL": "x", "bi\\u0067": 5}\n']
    )
    assert (row.outcome, row.name, row.small, row.big) == ("loaded", None, None, 5)


def test_mapping_is_positional_and_extracts_nested_values(spark):
    paths = ["$['a.b c']", "$['a']['b'][1]", "$.a.n", "$['a']['b'][7]"]
    texts = [
        '{"a.b c": "x", "a": {"b": [1, "2"], "n": 3.0}}',
        '{"a": 5}',
        '{"a": {"n": 1}} junk',
    ]
    assert [(*row[-4:], row.outcome) for row in typed(spark, texts, paths=paths)] == [
        ("x", 2, 3, None, "loaded"),
        (None, None, None, None, "loaded"),
        (None, None, None, None, "malformed"),
    ]


def test_nested_values_follow_top_level_casting_rules(spark):
    paths = [f"$['in'][0]['{name}']" for name in SAMPLE_TABLE.columns]
    cases = [*VALID_VALUE_CASES, *INVALID_VALUE_CASES]
    rows = typed(
        spark,
        [f'{{"in": [{{"{case[0]}": {case[1]}}}]}}' for case in cases],
        paths=paths,
    )
    assert [
        (c, value, row[c]) for row, (c, value, _) in zip(rows, VALID_VALUE_CASES)
    ] == VALID_VALUE_CASES
    assert [row.bad_column for row in rows] == [None] * len(VALID_VALUE_CASES) + [
        c for c, _ in INVALID_VALUE_CASES
    ]


def test_paths_may_repeat_or_differ_only_in_case(spark):
    (row,) = typed(
        spark, ['{"n": 1, "N": 2}'], paths=["$['n']", "$['N']", "$['n']", "$['N']"]
    )
    assert row[-4:] == ("1", 2, 1, 2.0)


@pytest.mark.parametrize(
    "paths", [["$['a']"] * 3, ["$['a']"] * 5, ["$['a']"] * 3 + ["a"]]
)
def test_invalid_mapping_is_rejected(spark, paths):
    with pytest.raises(LoadRefused, match="mapping"):
        typed(spark, [], paths=paths)


@pytest.mark.parametrize("text", ["", "[]", '{"paths": []}', '{"jsonpaths": [1]}'])
def test_malformed_mapping_file_is_rejected(spark, tmp_path, text):
    (tmp_path / "mapping.json").write_text(text)
    with pytest.raises(LoadRefused):
        json_files.read_mapping(spark, str(tmp_path / "mapping.json"))


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path, settings):
    settings(
        {"spark.sql.files.maxPartitionBytes": 200, "spark.sql.files.openCostInBytes": 1}
    )
    lines = [
        (line_no, f"line {line_no}" if line_no % 7 else "") for line_no in range(1, 300)
    ]
    (tmp_path / "deep").mkdir()
    for name, content in {"deep/long.json": lines, "short.json": lines[:3]}.items():
        (tmp_path / name).write_text("".join(f"{text}\n" for _, text in content))
    numbered_df = json_files.read_numbered_lines(spark, str(tmp_path))
    assert to_sorted_rows(numbered_df.select("line_no", "text")) == sorted(
        lines + lines[:3]
    )
