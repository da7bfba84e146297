"""Tests for license scanning. All copyright holders are fictional."""

import hashlib
import textwrap
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from reelwright.llm.license_texts import LICENSE_TEXTS
from reelwright.llm.licenses import read_licenses, scan_licenses
from reelwright.llm.queries import license_scan
from tests.llm.corpora import EDGE_CASE_DOCUMENTS, with_clashing_columns
from tests.support import assert_no_python_execution, assert_rows

SAMPLE_NOTICES = {
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "Released under the MIT License.": "MIT",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
}

# Location of the official license texts on Debian-based systems.
SYSTEM_LICENSES = Path("/usr/share/common-licenses")


def test_matches_reformatted_licenses_but_not_modified_terms(texts):
    mit = LICENSE_TEXTS["MIT"]
    bsd = LICENSE_TEXTS["BSD-3-Clause"]
    apache = LICENSE_TEXTS["Apache-2.0"]
    bulleted = bsd.replace("1.", "*").replace("2.", "*").replace("3.", "*")
    cases = [
        (f"MIT License\n\nCopyright (c) 2031 Quill & Sons\n{mit}", "MIT"),
        (mit.upper().replace('"', "“").replace("\n", "\r\n"), "MIT"),
        (textwrap.indent("\n".join(mit.split()), " // "), "MIT"),
        (mit.replace("sublicense", "sub-licence").replace(" and ", " & "), "MIT"),
        (f"© 2030 Quill\nAll rights reserved.\n{bulleted}", "BSD-3-Clause"),
        (bsd.replace("COPYRIGHT HOLDER OR", "COPYRIGHT\nOWNER OR"), "BSD-3-Clause"),
        (f"# Copyright [yyyy] [name]{apache}".replace("http:", "https:"), "Apache-2.0"),
        (mit.replace("free of charge", "for a fee"), None),
        (f"{mit}\nIt may not be used on Sundays.", None),
        ("Copyright 2031 Quill", None),
    ]
    result = scan_licenses(texts([text for text, _ in cases])).select(
        "doc_id", "license"
    )
    assert_rows(result, enumerate(license for _, license in cases))


def test_matches_license_with_holder_name_in_clauses(texts):
    bsd_with_holder = (
        LICENSE_TEXTS["BSD-3-Clause"]
        .replace("the copyright holder nor", "Quill & Sons, Inc. nor")
        .replace("THE COPYRIGHT HOLDERS AND", "QUILL AND")
        .replace("THE COPYRIGHT HOLDER OR", "QUILL OR")
    )
    rows = [
        f"Copyright Quill and other contributors\n{bsd_with_holder}",
        f"Words.\n{' '.join(LICENSE_TEXTS['MIT'].split())}",
        bsd_with_holder.replace("BE LIABLE", "NOT BE HELD LIABLE"),
    ]
    result = scan_licenses(texts(rows)).select("doc_id", "license", "notices")
    assert_rows(result, [(0, "BSD-3-Clause", []), (1, None, ["MIT"]), (2, None, [])])


@pytest.mark.skipif(
    not SYSTEM_LICENSES.is_dir(), reason="needs the system's licence texts"
)
def test_matches_long_licenses_by_digest(texts):
    names = [
        "Apache-2.0",
        "CC0-1.0",
        "GFDL-1.3",
        "GPL-3",
        "LGPL-3",
        "MPL-1.1",
        "MPL-2.0",
    ]
    cases = [
        ((SYSTEM_LICENSES / name).read_text(), name.replace("-3", "-3.0"))
        for name in names
    ]
    apache = cases[0][0]
    cases += [
        (
            apache.replace("[yyyy] [name of copyright owner]", "2031 Quill").upper(),
            "Apache-2.0",
        ),
        (apache.partition("APPENDIX")[0], "Apache-2.0"),
        (apache.partition("END OF TERMS")[0], "Apache-2.0"),
        (apache.replace("irrevocable", "revocable"), None),
    ]
    result = scan_licenses(texts([text for text, _ in cases])).select(
        "doc_id", "license"
    )
    assert_rows(result, enumerate(license for _, license in cases))


def test_preserves_duplicate_rows_across_partitions(spark):
    notice = lit("Words.\nReleased under the MIT License.").alias("text")
    documents = spark.range(3000, numPartitions=7).select(
        lit(1).alias("doc_id"), notice
    )
    result = scan_licenses(documents).groupBy("doc_id", "license", "notices").count()
    assert_rows(result, [(1, None, ["MIT"], 3000)])


def test_notices_match_only_whole_lines(texts):
    rows = [
        "Words.\n// SPDX-License-Identifier: MPL-2.0\nreleased under the MIT licence\nMore words.",
        "This was never released under the MIT License.",
    ]
    result = scan_licenses(texts(rows)).select("doc_id", "license", "notices")
    assert_rows(result, [(0, None, ["MIT", "MPL-2.0"]), (1, None, [])])


def test_scans_sample_without_python_udfs(spark, sample_dir, sample_rows):
    result = license_scan(spark, sample_dir)
    assert_no_python_execution(result)
    notice_lines = {
        row["doc_id"]: SAMPLE_NOTICES.keys() & row["text"].split("\n")
        for row in sample_rows
    }
    expected = [
        (doc_id, sorted(map(SAMPLE_NOTICES.get, lines)))
        for doc_id, lines in notice_lines.items()
    ]
    assert any(notices for _, notices in expected)
    assert_rows(result.select("doc_id", "notices"), expected)


def test_scans_edge_case_rows_against_custom_license_directory(
    spark, odd_documents, tmp_path
):
    (tmp_path / "Short-1.0.txt").write_text("Copyright 2031 Quill\nTwo, words!")
    (tmp_path / "Blank.txt").write_text("...")
    result = scan_licenses(
        with_clashing_columns(odd_documents), read_licenses(spark, str(tmp_path))
    )
    expected = [
        (row[0], "Short-1.0" if row[0] == 6 else None) for row in EDGE_CASE_DOCUMENTS
    ]
    assert_rows(result.select("doc_id", "license"), expected)
    digests = {row.doc_id: row.digest for row in result.collect()}
    assert digests[1] == digests[2] == hashlib.sha256(b"").hexdigest()
    assert digests[6] == hashlib.sha256(b"twowords").hexdigest()


def test_empty_input_returns_no_licenses(no_documents):
    assert scan_licenses(no_documents).collect() == []
