"""Test that WARC archives are written, normalised and read back byte for byte."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from collections import Counter

import pytest

from tests.llm.made_up import edge_case_documents, collect_row_counts
from tillwise.llm.shared_files import open_folder, published
from tillwise.llm.warc import normalise_archives, read_index, read_records
from tillwise.llm.warc_export import write_archives
from tillwise.llm.warc_format import format_record
from tillwise.sources.tables import create_local_dataframe


def round_trip(spark, rows, folder, **options):
    pages_df = create_local_dataframe(
        spark, rows, "page_id bigint, url string, html string"
    )
    raw_dir = str(folder / "whole files")
    normalised_dir = str(folder / "mémbers")
    write_archives(
        pages_df.selectExpr("*", "1 key", "2 text").repartition(3), raw_dir, **options
    )
    assert (
        normalise_archives(spark, raw_dir, normalised_dir)
        .dropna(subset="error")
        .isEmpty()
    )
    return read_records(read_index(spark, normalised_dir), normalised_dir)


@pytest.mark.parametrize(("least", "fixture"), [(0, "spark"), (10, "as_if_large")])
def test_round_trip_preserves_all_pages(spark, tmp_path, request, least, fixture):
    request.getfixturevalue(fixture)
    nested_record = format_record({"WARC-Type": "response"}, b"x\r\n\r\n").decode()
    rows = [
        (i, f"http://example.org/{i}", ["tiny", nested_record][i % 2]) for i in range(9)
    ]
    rows += [
        (i, None if text else "a\r\nWARC-Type: b é", text)
        for i, text in edge_case_documents()
    ]
    expected = Counter()
    for page_id, _, text in rows:
        payload = (text or "").encode()
        same_payload_ids = {
            i for i, _, other in rows if (other or "") == (text or "")
        } - {None}
        metadata = (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        if len(payload) >= least and page_id != max(same_payload_ids, default=None):
            expected[*metadata, "revisit", max(same_payload_ids), None] += 1
        else:
            expected[*metadata, "response", None, payload] += 1

    records_df = round_trip(spark, rows, tmp_path, min_revisit_bytes=least)
    columns = (
        "page_id payload_bytes payload_digest record_type refers_to payload".split()
    )
    assert collect_row_counts(records_df, *columns) == expected
    assert {("about:blank",), ("a%0D%0AWARC-Type:%20b%20%C3%A9",)} < set(
        collect_row_counts(records_df, "url")
    )


def test_writes_one_gzip_member_per_record_and_reports_corruption(spark, tmp_path):
    rng = random.Random(0)
    blocks = [b"", *(rng.randbytes(size) for size in (10, 3_000_000, 200_000))]
    records = [format_record({"WARC-Type": "resource"}, block) for block in blocks]
    # The last three archives are intentionally corrupt.
    archives = {
        "whole.warc.gz": (gzip.compress(b"".join(records), 1), 4, False),
        "split.warc.gz": (
            b"".join(gzip.compress(record, 1) for record in records),
            4,
            False,
        ),
        "cut.warc.gz": (gzip.compress(b"".join(records), 1)[:-1000], 3, True),
        "long.warc.gz": (
            gzip.compress(records[0] + records[1].replace(b": 10", b": 7")),
            1,
            True,
        ),
        "other.warc.gz": (b"not gzip", 0, True),
    }
    source, target = tmp_path / "in", tmp_path / "out"
    source.mkdir()
    for name, (data, *_) in archives.items():
        (source / name).write_bytes(data)

    reports = normalise_archives(spark, str(source), str(target)).collect()
    index = sorted(
        read_index(spark, str(target)).select("archive", "offset", "length").collect()
    )
    assert len(reports) == len(archives)
    for name, n_records, n_bytes, error in reports:
        data = (target / name).read_bytes()
        assert (n_records, bool(error), n_bytes) == (*archives[name][1:], len(data))
        members = [
            data[offset : offset + length]
            for archive, offset, length in index
            if archive == name
        ]
        assert list(map(gzip.decompress, members)) == records[:n_records]
    with pytest.raises(FileExistsError):
        normalise_archives(spark, str(source), str(target))


def test_failed_write_attempt_leaves_no_visible_output(spark, tmp_path):
    source = tmp_path / "in"
    target = str(tmp_path / "out")
    source.mkdir()
    folder = open_folder(source.as_uri())
    archive_bytes = gzip.compress(format_record({"WARC-Type": "resource"}, b"payload"))
    with pytest.raises(ConnectionError), published(folder, "part.warc.gz") as file:
        file.write(archive_bytes[:20])
        raise ConnectionError("the executor is lost")
    assert not (source / "part.warc.gz").exists()

    for _ in range(2):
        with published(folder, "part.warc.gz") as file:
            file.write(archive_bytes)
    reports_df = normalise_archives(spark, str(source), target)
    assert collect_row_counts(reports_df, "archive", "n_records", "error") == {
        ("part.warc.gz", 1, None): 1
    }


def test_round_trip_handles_empty_input(spark, tmp_path):
    assert round_trip(spark, [], tmp_path).count() == 0
