"""Tests for file sources, sinks and the CLI. Inputs are synthetic, some deliberately malformed."""

import datetime as dt
import os
import uuid

import pyarrow as pa
import pytest

from tabloom.cli import main
from tabloom.errors import MissingColumnsError
from tabloom.operators.deliveries import RecordSchema
from tabloom.operators.nested import flatten_json
from tabloom.operators.xml_cells import CellRules, flatten_xml
from tabloom.plans import flatten_files, pets
from tabloom.session import create_literal_df
from tabloom.sinks.csv import write_csv, write_flat_csv
from tabloom.sources import files
from tests.support.checks import (
    assert_same_rows,
    list_part_files,
    read_csv_output,
    rows_of,
    stopping,
)

HEADER = "id,room_id/id,noted_date,temp,out/in"
PETS_JSON = '{"pets": [{"name": "Rex", "birthYear": 2019, "favFoods": ["<b>ham</b>", "a,\\nb"]}, {}]}'
FOODS_XML = '<n><food><name>Rye, dark </name><calories total="90"/></food><food><salt>1</salt></food></n>'


@pytest.fixture
def put(tmp_path):
    def write_file(name, content):
        path = tmp_path / name
        path.parent.mkdir(exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
        return str(path)

    return write_file


def read_output_text(folder):
    return b"".join(path.read_bytes() for path in list_part_files(folder)).decode()


def test_csv_round_trips_with_minimal_quoting(spark, tmp_path):
    rows = [("#1", 'q"x', None, "a,b"), (" a\\ ", "c\r\nd", "e\nf", "g\rh")]
    input_df = create_literal_df(spark, rows, "w string, x string, y string, z string")
    round_trip_df = write_csv(input_df, str(tmp_path))
    assert (
        read_output_text(tmp_path)
        == 'w,x,y,z\n#1,"q""x",,"a,b"\n a\\ ,"c\r\nd","e\nf","g\rh"\n'
    )
    assert_same_rows(round_trip_df, rows)


def test_every_flat_csv_file_starts_with_sorted_header(spark, tmp_path):
    numbers_df = (
        spark.range(0, 40, numPartitions=4)
        .filter("id >= 10")
        .selectExpr("id AS z", "'' AS a")
    )
    write_flat_csv(numbers_df, str(tmp_path))
    header, records = read_csv_output(tmp_path)
    assert header == ["a", "z"]
    assert sorted(records) == [("", str(number)) for number in range(10, 40)]

    write_flat_csv(numbers_df.filter("z < 0"), str(tmp_path))
    assert read_output_text(tmp_path) == "a,z\r\n"
    write_flat_csv(numbers_df.filter("z = 10").select("a"), str(tmp_path))
    assert read_csv_output(tmp_path) == (["a"], [("",)])


@pytest.mark.parametrize(
    "arrange",
    [
        lambda df: df,
        lambda df: df.coalesce(1),
        lambda df: df.orderBy("a").limit(8),
        lambda df: df.repartition(20, "a"),
    ],
    ids=["local", "one partition", "limited", "mostly empty partitions"],
)
def test_flat_csv_has_single_header_regardless_of_query_plan(spark, tmp_path, arrange):
    local_df = spark.createDataFrame(pa.table({"b": ["x\ny"] * 8, "a": range(8)}))
    write_flat_csv(arrange(local_df), str(tmp_path))
    header, records = read_csv_output(tmp_path)
    assert (header, sorted(records)) == (
        ["a", "b"],
        [(str(n), "x\ny") for n in range(8)],
    )


@pytest.mark.parametrize("multiline", [True, False])
def test_csv_columns_are_resolved_by_name(spark, put, multiline):
    path = put("in.csv", "\N{BOM}temp,fw.version,id\r\nNA,1,007\r\n")
    df = files.read_csv(spark, path, ["id"], multiline)
    assert rows_of(df.select("id", "temp")) == [("007", None)]
    with pytest.raises(MissingColumnsError):
        files.read_csv(spark, path, ["noted_date"], multiline)


@pytest.mark.parametrize("multiline", [True, False])
def test_short_csv_records_are_padded_and_long_records_raise(spark, put, multiline):
    short_df = files.read_csv(
        spark, put("short.csv", 'a,b,c\n"1,2,3,4"\n5,6,7\n'), (), multiline
    )
    assert rows_of(short_df) == [("1,2,3,4", None, None), ("5", "6", "7")]
    long_df = files.read_csv(
        spark, put("long.csv", "a,b,c\n1,2,3,4\n5,6,7\n"), (), multiline
    )
    with pytest.raises(Exception, match="too many cells"):
        long_df.count()


def test_flattens_json_with_custom_schema(spark, put):
    schema = RecordSchema(scalars=("no",), lists=("items",))
    document = '{"orders":\n[{"no": 1.50, "items": [4, 4]}, {}]}'
    docs_df = files.read_json_documents(
        spark, put("in.json", document), "orders", schema
    )
    flat_df = flatten_json(docs_df, "records", ["no"], "items", "item").select(
        "no", "item"
    )
    assert_same_rows(flat_df, [("1.50", "4"), ("1.50", "4"), ("", "")])
    with pytest.raises(Exception, match="cut.json"):
        files.read_json_documents(
            spark, put("cut.json", document[:-3]), "orders", schema
        ).collect()


def test_xml_is_decoded_with_declared_encoding(spark, put, tmp_path):
    names = {
        "ISO-8859-1": "Crème",
        "windows-1251": "Борщ",
        "UTF-16": "寿司",
        "utf-8": "Käse",
    }
    for encoding, name in names.items():
        text = f"<?xml version='1.0' encoding='{encoding}'?><r><p><a>{name}</a></p></r>"
        put(f"in/{encoding}.xml", text.encode(encoding))
    flat_df = flatten_xml(
        files.read_xml_records(spark, str(tmp_path / "in"), "p"), CellRules()
    )
    assert {row.cells["a"] for row in flat_df.collect()} == set(names.values())
    unknown_encoding_path = put(
        "unknown.xml", '<?xml version="1.0" encoding="no-such"?><r/>'
    )
    assert files.read_deliveries(spark, unknown_encoding_path).first().body is None


def test_empty_file_is_counted_and_rejected(spark, put, tmp_path, capsys):
    put("pets/good one%20+.json", PETS_JSON)
    put("pets/no bytes%20+.json", "")
    assert (
        main(
            [
                "flatten",
                "--pets",
                str(tmp_path / "pets"),
                "--out",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    (rejected_row,) = spark.read.parquet(str(tmp_path / "out/pets_refused")).collect()
    assert (rejected_row.file_path.rpartition("/")[2], rejected_row.body) == (
        "no bytes%20+.json",
        "",
    )
    assert "1 of 2 files refused" in capsys.readouterr().out


def test_flattens_xml_with_custom_row_tag(spark, put):
    text = '<r><part><size w=" 1 "/><s u="g"> 01.50 </s><box/></part></r>'
    rules = CellRules(attributes={"size": ("w", "h")}, groups=("box",))
    flat_df = flatten_xml(
        files.read_xml_records(spark, put("in.xml", text), "part"), rules
    )
    assert flat_df.first().cells == {"size_w": " 1 ", "size_h": "", "s": "01.50"}
    with pytest.raises(Exception, match="cut.xml"):
        files.read_xml_records(spark, put("cut.xml", text[:-3]), "part").collect()


def test_xml_external_entities_are_not_resolved(spark, put):
    doctype = f'<!DOCTYPE r [<!ENTITY e SYSTEM "file://{put("other.txt", "leak")}">]>'
    records_df = files.read_xml_records(
        spark, put("in.xml", f"{doctype}<r><p><a>&e;</a></p></r>"), "p"
    )
    assert flatten_xml(records_df, CellRules()).first().cells == {"a": ""}


def test_flatten_command(spark, put, tmp_path, capsys):
    put("pets/good.json", PETS_JSON)
    put("pets/not-utf8.json", b'{"pets": [{"name": "\xff"}]}')
    out_dir = tmp_path / "new" / "out"
    input_args = [
        "--pets",
        str(tmp_path / "pets"),
        "--nutrition",
        put("foods.xml", FOODS_XML),
    ]
    for _ in range(2):
        assert main(["flatten", *input_args, "--out", str(out_dir)]) == 0

    assert read_csv_output(out_dir / "pets_flat") == (
        ["birthYear", "favFood", "name", "photo", "species"],
        [
            ("2019", "<b>ham</b>", "Rex", "", ""),
            ("2019", "a,\nb", "Rex", "", ""),
            ("",) * 5,
        ],
    )
    assert list_part_files(out_dir / "nutrition_flat")[-1].read_bytes() == (
        b'calories_fat,calories_total,name,salt\r\n,90,"Rye, dark",\r\n,,,1\r\n'
    )
    assert (
        spark.read.parquet(str(out_dir / "pets_refused"))
        .first()
        .file_path.endswith("not-utf8.json")
    )
    assert "pets_flat: 3 rows; 1 of 2 files refused" in capsys.readouterr().out


def test_pets_write_failure_does_not_affect_nutrition_output(spark, put, tmp_path):
    json_df, xml_df = (
        files.read_deliveries(spark, put(*args))
        for args in [("a", PETS_JSON), ("b", FOODS_XML)]
    )
    with stopping(pets, "write_pets_csv"):
        flatten_files.flatten_files(json_df, xml_df, str(tmp_path / "out"))
    assert len(read_csv_output(tmp_path / "out/nutrition_flat")[1]) == 2


def test_analyse_then_load_commands(spark, put, tmp_path):
    records = [f"{day},Hall,{day}-1-2024 9:00,{day}, IN " for day in range(1, 22)]
    raw_path = put(
        "raw.csv", "\n".join([HEADER, *records, "x,Yard,1-1-2024 9:00,60,Out"])
    )
    out_dir = tmp_path / "out"
    table_name = f"readings_{uuid.uuid4().hex}"
    assert main(["analyse", raw_path, "--out", str(out_dir), "--days", "2"]) == 0
    assert (
        read_output_text(out_dir / "hottest_2")
        == "date,temp\n2024-01-01,30.5\n2024-01-21,21.0\n"
    )
    assert (
        read_output_text(out_dir / "coldest_2")
        == "date,temp\n2024-01-02,2.0\n2024-01-03,3.0\n"
    )
    clean_records = [f"{day},Hall,2024-01-{day:02},{day}.0,in" for day in range(2, 21)]
    assert read_output_text(out_dir / "clean").splitlines() == [HEADER, *clean_records]

    load_args = ["load", str(out_dir / "clean"), "--table", table_name]
    assert main([*load_args, "--mode", "incremental", "--as-of", "2024-01-21"]) == 0
    assert spark.table(table_name).count() == 3
    assert main([*load_args, "--backfill", "2024-01-01", "2024-01-03"]) == 0
    assert spark.table(table_name).count() == 5
    assert main([*load_args, "--mode", "full", "--split"]) == 0
    assert main(["export", "--table", table_name, "--out", str(out_dir)]) == 0
    assert len(read_csv_output(out_dir / "readings")[1]) == 19


def test_invalid_outdoor_reading_fails_strict_run_before_writing(spark, put, tmp_path):
    raw_path = put(
        "raw.csv",
        f"{HEADER}\n1,Hall,1-1-2024 9:00,20,In\n2,Yard,1-1-2024 9:00,84F,Out\n",
    )
    out_dir = tmp_path / "out"
    assert main(["analyse", raw_path, "--out", str(out_dir)]) == 1
    assert not out_dir.exists()

    assert (
        main(["analyse", raw_path, "--out", str(out_dir), "--on-bad", "quarantine"])
        == 0
    )
    quarantine_df = spark.read.parquet(str(out_dir / "quarantine"))
    assert rows_of(quarantine_df) == [
        ("2", "Yard", "1-1-2024 9:00", "84F", "Out", "bad_temp", 1)
    ]
    assert len(read_csv_output(out_dir / "clean")[1]) == 1

    assert (
        main(["analyse", raw_path, "--out", str(out_dir), "--on-bad", "refuse-file"])
        == 0
    )
    assert read_output_text(out_dir / "clean") == f"{HEADER}\n"


def test_flatten_lines_command(spark, put, tmp_path):
    jsonl_path = put(
        "pets.jsonl", '{"name": "Rex"}\r\n{"name": \n{"favFoods": ["a", "b"]}\n'
    )
    assert main(["flatten-lines", jsonl_path, "--out", str(tmp_path)]) == 0
    flat_df, quarantine_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("pets_flat", "quarantine")
    )
    assert_same_rows(
        flat_df.select("name", "fav_food"), [("Rex", ""), ("", "a"), ("", "b")]
    )
    assert rows_of(quarantine_df.select("line_id", "body")) == [(1, '{"name": ')]


def test_watch_command_processes_each_file_once(spark, put, tmp_path):
    for name in ("first", "second"):
        put(f"inbox/{name}.json", PETS_JSON)
        assert (
            main(
                [
                    "watch",
                    "pets",
                    str(tmp_path / "inbox"),
                    "--out",
                    str(tmp_path / "out"),
                ]
            )
            == 0
        )
    assert spark.read.parquet(str(tmp_path / "out/rows")).count() == 6


def test_watch_command_reingests_file_corrected_in_place(spark, put, tmp_path):
    for mtime, body in enumerate(["", PETS_JSON[:-2], PETS_JSON]):
        os.utime(put("inbox/pets [1].json", body), (mtime, mtime))
        assert (
            main(
                [
                    "watch",
                    "pets",
                    str(tmp_path / "inbox"),
                    "--out",
                    str(tmp_path / "out"),
                ]
            )
            == 0
        )
    rejected_df = spark.read.parquet(str(tmp_path / "out/refused"))
    assert_same_rows(rejected_df.select("body"), [("",), (PETS_JSON[:-2],)])
    assert spark.read.parquet(str(tmp_path / "out/rows")).count() == 3


def test_query_command(spark, tables_root, tmp_path):
    data_dir = str(tables_root / "sf0.001")
    assert main(["query", "lookback_coverage", data_dir, "--out", str(tmp_path)]) == 0
    assert spark.read.parquet(str(tmp_path / "lookback_coverage")).count() == 15
