"""Sources and sinks round-trip exactly; corrupt input fails instead of being skipped."""

import io
import json
import os
import zipfile

import pytest
from pyspark.errors import PySparkException
from py4j.protocol import Py4JJavaError

from rxsupply import schemas
from rxsupply.sources import csv_staging
from rxsupply.sources.json_docs import _iter_results, read_json_envelope, read_zipped_json

# Made-up contact texts with commas, doubled quotes, line breaks, edge spaces and non-ASCII letters.
AWKWARD = [
    (1, 1, 'Acme, Inc. "Supply" desk\n1-800-000-0000'),
    (2, 1, "  padded  "),
    (3, 2, ""),
    (4, 2, None),
    (5, 3, "Ärztehaus; line one\r\nline two, \"quoted\""),
    (6, 3, "\\N-looking but real"),
    (7, 4, "x" * 5000),
]


def test_csv_staging_round_trip_keeps_every_value(spark, scratch):
    df = spark.createDataFrame(AWKWARD, schemas.SHORTAGE_CONTACTS)
    path = os.path.join(scratch, "contacts")
    csv_staging.write_csv(df, path)
    back = csv_staging.read_csv(spark, path, schemas.SHORTAGE_CONTACTS)
    report = csv_staging.roundtrip_report("shortage_contacts", df, back).first()
    assert (report["rows_written"], report["rows_read"], report["rows_differing"]) == (7, 7, 0)


def test_csv_keeps_leading_zero_codes(spark, scratch):
    df = spark.createDataFrame([("0002-4312", "007", "desc", None)], schemas.RAW_NDC_PACKAGING)
    path = os.path.join(scratch, "pkg")
    csv_staging.write_csv(df, path)
    assert csv_staging.read_csv(spark, path, schemas.RAW_NDC_PACKAGING).first()[:2] == ("0002-4312", "007")


def test_csv_read_fails_on_malformed_rows(spark, scratch):
    path = os.path.join(scratch, "bad")
    os.makedirs(path)
    with open(os.path.join(path, "part.csv"), "w") as fh:
        fh.write("contact_id,shortage_id,contact_info\n\"not a number\",\"1\",\"x\"\n")
    with pytest.raises((PySparkException, Py4JJavaError)):
        csv_staging.read_csv(spark, path, schemas.SHORTAGE_CONTACTS).collect()


NOTICE_DDL = "record_no bigint, package_ndc string, company_name string, therapeutic_category array<string>"


def _write_json(folder, name, records):
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w", encoding="utf-8") as fh:
        json.dump({"meta": {"n": len(records)}, "results": records}, fh, ensure_ascii=False, indent=2)


def test_json_envelope_reads_each_result_with_file_and_position(spark, scratch):
    # Made-up notice records; one omits fields, one has a quote, a line break and accents.
    _write_json(scratch, "a.json", [{"record_no": 1, "package_ndc": "0001-01", "company_name": 'Acmé "Labs"\nWest'},
                                    {"record_no": 2}])
    _write_json(scratch, "b.json", [{"record_no": 3, "therapeutic_category": ["Oncology", "Urology"]}])
    got = sorted(tuple(r) for r in read_json_envelope(spark, scratch, NOTICE_DDL).collect())
    assert got == [
        ("a.json", 0, 1, "0001-01", 'Acmé "Labs"\nWest', None),
        ("a.json", 1, 2, None, None, None),
        ("b.json", 0, 3, None, None, ["Oncology", "Urology"]),
    ]


def test_json_document_without_results_fails_the_job(spark, scratch):
    _write_json(scratch, "a.json", [])
    assert read_json_envelope(spark, scratch, NOTICE_DDL).count() == 0
    with open(os.path.join(scratch, "b.json"), "w") as fh:
        fh.write('{"meta": {"n": 0}}')
    with pytest.raises((PySparkException, Py4JJavaError), match="no results in b.json"):
        read_json_envelope(spark, scratch, NOTICE_DDL).collect()


def _write_zip(folder, name, records, meta_first=True):
    os.makedirs(folder, exist_ok=True)
    doc = {"meta": {"n": len(records)}, "results": records} if meta_first else {"results": records, "meta": {}}
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as archive:
        archive.writestr(name.replace(".zip", ".json"), json.dumps(doc))
    with open(os.path.join(folder, name), "wb") as fh:
        fh.write(buf.getvalue())


DIR_DDL = f"record_no bigint, product_ndc string, finished boolean, packaging array<{schemas.PACKAGE_STRUCT}>"


def test_zipped_json_reads_records_in_order(spark, scratch):
    # Made-up directory records.
    _write_zip(scratch, "one.zip", [{"record_no": 5, "product_ndc": "0002-4312", "finished": True,
                                     "packaging": [{"package_ndc": "0002-4312-01", "description": "1 VIAL"}]},
                                    {"record_no": 6}])
    _write_zip(scratch, "two.zip", [{"record_no": 7, "product_ndc": " 0003-1 "}], meta_first=False)
    got = sorted(tuple(r) for r in read_zipped_json(spark, scratch, DIR_DDL).collect())
    assert got[0][:5] == ("one.zip", 0, 5, "0002-4312", True)
    assert got[0][5][0]["package_ndc"] == "0002-4312-01" and got[0][5][0]["marketing_start_date"] is None
    assert got[1] == ("one.zip", 1, 6, None, None, None)
    assert got[2] == ("two.zip", 0, 7, " 0003-1 ", None, None)


def test_corrupt_archive_fails_the_job(spark, scratch):
    _write_zip(scratch, "good.zip", [{"record_no": 1}])
    # Deliberately corrupted archive bytes, made up for this test.
    with open(os.path.join(scratch, "bad.zip"), "wb") as fh:
        fh.write(b"PK\x03\x04 this is not a zip archive")
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_zipped_json(spark, scratch, DIR_DDL).collect()


def test_table_helpers_append_count_materialize_and_bind_parameters(spark, scratch):
    from rxsupply.sources.tables import append_table, create_tables, materialize, read_table

    created = create_tables(spark, os.path.join(scratch, "published"))
    assert set(created) == set(schemas.TABLES) and all(df.count() == 0 for df in created.values())
    assert created["shortage_contacts"].schema == spark.createDataFrame([], schemas.SHORTAGE_CONTACTS).schema

    path = os.path.join(scratch, "contacts")
    df = spark.createDataFrame(AWKWARD, schemas.SHORTAGE_CONTACTS)
    assert append_table(df, path, batch_rows=2) == 7
    assert append_table(df.limit(3), path) == 3
    assert spark.read.parquet(path).count() == 10
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) >= 5

    rebuilt = materialize(spark.read.parquet(path).where("contact_id <= 2"), scratch, "small")
    assert rebuilt.count() == 4
    # A value that would break a spliced query is bound as a parameter instead.
    hostile = "x' OR '1'='1"
    got = read_table(spark, path, "SELECT count(*) AS n FROM source_table WHERE contact_info = :v", {"v": hostile})
    assert got.first()["n"] == 0
    got = read_table(spark, path, "SELECT count(*) AS n FROM source_table WHERE shortage_id = :s", {"s": 1})
    assert got.first()["n"] == 4


@pytest.mark.parametrize(
    "text",
    ['{"results": [{"a": 1}', '{"results": [{"a": 1}]', '{"results": [{"a": 1} {"a": 2}]}', '{"results": [{"a": 1},]}', '{"meta": 1}', "{}", "", '{"results": []} x', '{"results": 5}'],
)
def test_damaged_documents_are_refused(text):
    with pytest.raises(ValueError):
        list(_iter_results(text))


def test_records_keep_their_text_and_order():
    text = ' { "meta" : {"n": [1, 2]}, "results" : [ {"a": "]"} , {"b": [ ]}\n], "more": null } '
    assert list(_iter_results(text)) == ['{"a": "]"}', '{"b": [ ]}']
    assert list(_iter_results('{"results": []}')) == []


def test_csv_tells_null_from_texts_like_its_token(spark, scratch):
    texts = [None, "", "\\N", "\\\\N", "\\\\\\N", "N", "\\N\n", "a\\N"]
    df = spark.createDataFrame([(i, i, t) for i, t in enumerate(texts)], schemas.SHORTAGE_CONTACTS)
    path = os.path.join(scratch, "tokens")
    csv_staging.write_csv(df, path)
    back = {r[0]: r[2] for r in csv_staging.read_csv(spark, path, schemas.SHORTAGE_CONTACTS).collect()}
    assert [back[i] for i in range(len(texts))] == texts
