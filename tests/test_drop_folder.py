"""Tests for incremental drop folder ingestion. Files are synthetic, some deliberately malformed."""

import codecs
import os
import uuid
from unittest import mock

import pytest
from pyspark.sql.functions import col

from tabloom.cli import main
from tabloom.functions.encodings import decode_xml
from tabloom.operators.lookup import BROADCAST_SETTING
from tabloom.plans.drop_folder import land_folder, landing_table
from tabloom.session import create_literal_df, settings
from tabloom.sources.files import read_folder
from tests.support.checks import assert_same_rows, get_physical_plan, rows_of

CSV = "\ufeffid,room_id/id,noted_date,temp,out/in\r\na,Küche,1-2-2024 3:04,20,in\r\n"


def make_xml(encoding, name="Crème"):
    return f'<?xml version="1.0" encoding="{encoding}"?>\r\n<r>{name}</r>'


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "drop [1]").mkdir()
    return tmp_path / "drop [1]"


@pytest.fixture
def table(spark, tmp_path):
    return landing_table(spark, str(tmp_path / "landed"))


def deliver(folder, name, content, at=1_700_000_000):
    (folder / name).parent.mkdir(parents=True, exist_ok=True)
    (folder / name).write_bytes(content)
    os.utime(folder / name, (at, at))


def test_xml_decoding_prefers_bom_over_declaration(spark):
    cases = [
        (make_xml("ISO-8859-1").encode("latin-1"), make_xml("ISO-8859-1")),
        (make_xml("ISO-8859-1").encode("utf-8-sig"), make_xml("ISO-8859-1")),
        (
            make_xml("Shift_JIS", "寿司").encode("shift_jis"),
            make_xml("Shift_JIS", "寿司"),
        ),
        (codecs.BOM_UTF16_BE + "<r/>".encode("utf-16-be"), "<r/>"),
        (make_xml("UTF-16").encode("utf-16"), make_xml("UTF-16")),
        (make_xml("UTF-16LE").encode("utf-16-le"), make_xml("UTF-16LE")),
        (make_xml("UTF-32").encode("utf-32"), make_xml("UTF-32")),
        (make_xml("UTF-8").encode("latin-1"), None),
        (make_xml("no-such").encode(), None),
        (make_xml("UTF-16").encode("utf-16")[:-1], None),
        (codecs.BOM_UTF8, ""),
        (b"", ""),
        (None, None),
    ]
    files_df = create_literal_df(spark, cases, "content binary, text string")
    assert rows_of(files_df.select("content", decode_xml(col("content")))) == cases


def test_lands_every_file_with_validation_status(folder, table, caplog):
    latin_xml = make_xml("ISO-8859-1")
    invalid_csv = CSV.replace(",20,", ",68F,")
    files = {
        "sensors/a/day=1/b c%20.csv": (CSV.encode(), CSV, "accepted"),
        "sensors/spoiled.csv": (invalid_csv.encode(), invalid_csv, "bad_values"),
        "sensors/wide.csv": (CSV.encode("utf-16"), None, "undecodable"),
        "pets/deep/no bytes%20+.json": (b"", "", "empty"),
        "pets/cut.json": (b'{"pets": [', '{"pets": [', "malformed"),
        "pets/latin.json": (latin_xml.encode("latin-1"), None, "undecodable"),
        "nutrition/latin.xml": (latin_xml.encode("latin-1"), latin_xml, "accepted"),
        "nutrition/bytes.xml": (b"<r>\xff</r>", None, "undecodable"),
    }
    for name, (content, *_) in files.items():
        deliver(folder, name, content)
    deliver(folder, "pets/.uploading.json", b"{")

    landed_df = land_folder(str(folder), table)
    assert_same_rows(
        landed_df.select(
            "source", "file_path", "run_no", "size_bytes", "body", "accepted", "status"
        ),
        [
            (*name.split("/", 1), 1, len(content), body, status == "accepted", status)
            for name, (content, body, status) in files.items()
        ],
    )
    assert landed_df.filter("accepted = (detail IS NULL)").count() == len(files)
    assert "refused 1 file(s) in pets as empty" in caplog.text


@pytest.mark.parametrize("broadcast_bytes", ["0", "1000000"])
def test_reingests_file_only_when_content_changes(
    spark, folder, table, broadcast_bytes
):
    def run_ingestion():
        with settings(spark, {BROADCAST_SETTING: broadcast_bytes}):
            return sorted(
                rows_of(land_folder(str(folder), table).select("run_no", "file_path"))
            )

    for name in ("touched", "edited", "emptied"):
        deliver(folder, f"pets/{name}", b'{"a": 1}')
    assert len(run_ingestion()) == 3

    deliver(folder, "pets/touched", b'{"a": 1}', at=1_800_000_000)
    deliver(folder, "pets/edited", b'{"a": 2}')
    deliver(folder, "pets/emptied", b"")
    deliver(folder, "sensors/touched", b'{"a": 1}', at=1)
    assert run_ingestion() == [(2, "edited"), (2, "emptied"), (2, "touched")]
    assert run_ingestion() == []

    deliver(folder, "pets/edited", b'{"a": 1}')
    assert (run_ingestion(), table.read().count()) == ([(3, "edited")], 7)


def test_retry_after_interrupted_write_creates_no_duplicates(
    folder, table, tmp_path, capsys
):
    command = ["land", str(folder), "--location", table.path]
    assert main(command) == 0
    deliver(folder, "pets/a.json", b"")
    land_folder(str(folder), table)
    # Simulate a run that was killed after writing its files but before committing.
    (tmp_path / "landed/part=1/_SUCCESS").unlink()
    assert main(command) == 0
    assert rows_of(table.read().select("run_no", "file_path")) == [(1, "a.json")]
    assert "1 files landed, 1 of them refused" in capsys.readouterr().out


def test_missing_folder_raises(folder, table):
    with pytest.raises(FileNotFoundError):
        land_folder(str(folder / "absent"), table)


def test_modification_time_filter_is_pushed_down(spark, folder):
    deliver(folder, "a", b"a")
    recent_df = read_folder(spark, str(folder)).filter(
        "modified_at >= timestamp_micros(1)"
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        assert "GreaterThanOrEqual(modificationTime" in get_physical_plan(recent_df)


def test_py4j_call_count_does_not_scale_with_file_count(spark, tmp_path):
    def count_py4j_calls(name, file_count):
        for i in range(file_count):
            deliver(tmp_path / name, f"pets/{i % 7}/{i}.json", b"{}" * (i % 2))
        table = landing_table(spark, str(tmp_path / f"{name} landed"))
        client = spark.sparkContext._gateway._gateway_client
        with mock.patch.object(
            client, "send_command", wraps=client.send_command
        ) as mock_send:
            landed_df = land_folder(str(tmp_path / name), table)
        status_counts_df = landed_df.groupBy("status").count()
        assert_same_rows(
            status_counts_df,
            [("accepted", file_count // 2), ("empty", file_count // 2)],
        )
        return sum(call.args[0].startswith("c\n") for call in mock_send.call_args_list)

    baseline_calls = count_py4j_calls("few", 14)
    assert 0 < count_py4j_calls("many", 1000) < baseline_calls + 100


def test_large_files_are_not_truncated(folder, table):
    bodies = {f"{i}.xml": f"<r>{str(i) * 900_000}</r>" for i in range(16)}
    for name, body in bodies.items():
        deliver(folder, f"nutrition/{name}", body.encode())
    landed_df = land_folder(str(folder), table).filter("accepted")
    assert dict(rows_of(landed_df.select("file_path", "body"))) == bodies


def test_remote_and_local_filesystems_land_same_rows(spark, tmp_path):
    mount_table = uuid.uuid4().hex
    drop_dir = tmp_path / "drop"
    viewfs_conf = {f"fs.viewfs.mounttable.{mount_table}.link./drop": drop_dir.as_uri()}
    local_table, remote_table = (
        landing_table(spark, str(tmp_path / name)) for name in ("one", "other")
    )

    def run_ingestion():
        land_folder(str(drop_dir), local_table)
        with settings(spark, viewfs_conf):
            land_folder(f"viewfs://{mount_table}/drop", remote_table)

    for name in (
        "a",
        "b/c/d",
        "_day=1/e",
        "_temporary/f",
        "b/.g/h",
        "_i",
        "j._COPYING_",
    ):
        deliver(drop_dir, f"pets/{name}", b"{}")
    (drop_dir / "sensors/nothing").mkdir(parents=True)
    run_ingestion()
    deliver(drop_dir, "pets/a", b"")
    deliver(drop_dir, "nutrition/k", make_xml("UTF-16").encode("utf-16"), at=1.5)
    run_ingestion()
    assert_same_rows(local_table.read(), remote_table.read())
    assert_same_rows(
        local_table.read().select("run_no", "file_path"),
        [(1, "a"), (1, "b/c/d"), (1, "_day=1/e"), (2, "a"), (2, "k")],
    )
