"""Single CSV files hold the whole table in order, and the manifest describes them."""

import os
import tempfile
import zlib

from cohortflow import queries
from cohortflow.functions.checksums import joined_crc32
from cohortflow.plans.extract import published_outputs, stage_outputs
from cohortflow.schemas import OUTPUT_ORDER
from cohortflow.settings import ExtractOptions
from cohortflow.sinks import upload_package
from cohortflow.sinks.upload_package import write_upload_package


def test_joined_checksums():
    parts = [b"", b"abc\n", bytes(range(256)) * 999, b"x"]
    expected = zlib.crc32(b"head" + b"".join(parts))
    assert joined_crc32(b"head", [(zlib.crc32(p), len(p)) for p in parts]) == expected


def test_package_files_and_manifest(spark, data_root, monkeypatch):
    monkeypatch.setattr(upload_package, "ROWS_PER_PART", 300)  # several parts for each table
    c = queries._ctx(spark, os.path.join(data_root, "sf0.001"))
    outputs = published_outputs(c.inputs, c.maps, c.settings, ExtractOptions(as_of=queries.AS_OF, mapping="crosswalk"))
    staged = stage_outputs(spark, outputs, tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/staged")
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    folder, files = write_upload_package(spark, staged, target)
    again, repeated = write_upload_package(spark, staged, target)
    figures = {r.file_name: tuple(r)[1:] for r in files.collect()}
    assert figures == {r.file_name: tuple(r)[1:] for r in repeated.collect()} and folder != again
    uploaded = {n for n in os.listdir(f"{folder}/upload") if not n.startswith(".")}
    names = ["LocalPatientSummary.csv", "LocalPatientClinicalCourse.csv", "LocalPatientObservations.csv"]
    assert uploaded == {*names, "manifest.csv"}
    for name, (rows, size, checksum) in figures.items():
        place = "upload" if name in names else "private"
        with open(f"{folder}/{place}/{name}", "rb") as file:
            content = file.read()
        assert (len(content), zlib.crc32(content)) == (size, checksum)
        assert content.endswith(b"\n") and content.count(b"\n") == rows + 1
    with open(f"{folder}/upload/manifest.csv") as file:
        lines = file.read().splitlines()
    assert lines[0] == "file_name,rows,bytes,crc32"
    assert {line.split(",")[0]: tuple(map(int, line.split(",")[1:])) for line in lines[1:]} == {n: figures[n] for n in names}
    observations = staged["patient_observations"].orderBy(*OUTPUT_ORDER["patient_observations"])
    with open(f"{folder}/upload/LocalPatientObservations.csv") as file:
        assert file.read().splitlines()[1:] == [",".join(map(str, r)) for r in observations.collect()]


def test_empty_table_is_a_header_line(spark):
    empty = spark.createDataFrame([], "siteid string, patient_num bigint, study_num bigint")
    folder, files = write_upload_package(spark, {"patient_mapping": empty}, tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    with open(f"{folder}/private/LocalPatientMapping.csv") as file:
        assert file.read() == "siteid,patient_num,study_num\n"
    assert files.first().rows == 0
