"""Test licence scanning. The copyright holders and the custom licence are fictional."""

import hashlib
import re
import textwrap
from pathlib import Path

import pytest

from cohortloom.llm.jobs import document_licences
from cohortloom.llm.licence_texts import standard_licences
from cohortloom.llm.licences import _SPELLINGS, load_known_licences, scan_licences
from tests.llm.corpus import edge_case_rows, uses_python_workers
from tests.support import assert_rows_equal

MIT = next(text for licence, text in standard_licences() if licence == "MIT")
BSD = next(text for licence, text in standard_licences() if licence == "BSD-3-Clause")
# Location and file names of the common licences on Debian-based systems.
SYSTEM_TEXTS = Path("/usr/share/common-licenses")
SYSTEM_NAMES = {"GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-3": "LGPL-3.0"}


def test_matches_equivalent_variants_but_not_modified_terms(spark, corpus):
    commented_mit = "\r\n".join(f" * {line}" for line in textwrap.wrap(MIT.upper(), 31))
    british_mit = (
        MIT.replace("sublicense", "sub-licence")
        .replace(" and ", " & ")
        .replace('"', "”")
    )
    bsd_with_holder = re.sub(
        "(?i)the copyright holders?", "Acme Labs", re.sub(r"\n\d\.", "\n *", BSD)
    )
    modified_mit = MIT.replace("free of", "fees or")
    notice = "Copyright (c) 2020 J. Doe, Acme Inc. and others"
    cases = [
        (f"{notice}. Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0", ["CC-BY-NC-4.0"]),
        (" ".join(f"MIT License {notice} {MIT}".split()), "MIT", ["MIT"]),
        (
            f"Copyright 2020 Acme Inc. Commercial use is forbidden.\n{MIT}",
            None,
            ["MIT"],
        ),
        (
            f"{notice}\nAll rights reserved.\n{bsd_with_holder}",
            "BSD-3-Clause",
            ["BSD-3-Clause"],
        ),
        (
            f"# Tool\n{modified_mit}\n## Licence{MIT}\n## Parts\n{BSD}",
            None,
            ["BSD-3-Clause", "MIT"],
        ),
        (f"# Tool\n{modified_mit}\n## Usage", None, []),
        ("x\n// SPDX-License-Identifier: GPL-3.0-or-later", None, ["GPL-3.0-or-later"]),
        ("SPDX-License-Identifier: GPL-2.0-only", "GPL-2.0-only", ["GPL-2.0-only"]),
        (MIT, "MIT", ["MIT"]),
        (f"/* Copyright (c) 2019 Jo Doe\r\n{commented_mit}\r\n */", "MIT", ["MIT"]),
        (
            f"The MIT Licence\n\n© 2001-2004 Acme\n(C) 2020 Other\n{british_mit}",
            "MIT",
            ["MIT"],
        ),
        (MIT.replace("The above copyright", "The above\ncopyright"), "MIT", ["MIT"]),
        (MIT.replace("hereby granted", "hereby not granted"), None, []),
        (MIT + "Use it for good, not evil.", None, []),
        ("Intro.\n \nLicensed under\nCC BY-NC 4.0.\n\nBye.", None, ["CC-BY-NC-4.0"]),
        (
            "x\nReleased under the MIT License.\n# SPDX-License-Identifier: ISC",
            None,
            ["ISC", "MIT"],
        ),
        ("This is not released under the MIT License.", None, []),
        ("Copyright 2020 Acme. All rights reserved.", None, []),
    ]
    result = scan_licences(
        corpus(list(enumerate(row[0] for row in cases))), load_known_licences(spark)
    )
    assert_rows_equal(
        result.select("doc_id", "licence", "licences"),
        [(n, *row[1:]) for n, row in enumerate(cases)],
    )
    assert not uses_python_workers(result)


@pytest.mark.skipif(not SYSTEM_TEXTS.is_dir(), reason="the system has no licence texts")
def test_matches_long_licences_by_digest(spark, corpus):
    rows, expected = [], []
    for name in (
        "Apache-2.0",
        "CC0-1.0",
        "GFDL-1.3",
        "LGPL-2.1",
        "MPL-2.0",
        *SYSTEM_NAMES,
    ):
        text = (SYSTEM_TEXTS / name).read_text()
        licence = SYSTEM_NAMES.get(name, name)
        expected += [(len(rows), licence, True), (len(rows) + 1, None, True)]
        rows += [
            (len(rows), text, licence),
            (len(rows) + 1, f"Intro\n{text}\n\nBye", licence),
        ]
    result = scan_licences(
        corpus([row[:2] for row in rows]), load_known_licences(spark)
    ).collect()
    assert_rows_equal(
        [
            (n, full_match, rows[n][2] in matches)
            for n, _, full_match, matches, _ in result
        ],
        expected,
    )


def test_digests_match_reference_normaliser(spark, small_dir):
    def compute_digest(text: str) -> str:
        notice_pattern = (
            r"copyright (\(c\) )?\d{4}.*?(\.(?=\s)|$)(\W*all rights reserved)?"
        )
        text = re.sub(notice_pattern, "", text.lower(), flags=re.MULTILINE)
        for variant, canonical in _SPELLINGS.items():
            text = text.replace(variant, canonical)
        return hashlib.sha256("".join(filter(str.isalnum, text)).encode()).hexdigest()

    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    expected = [(doc.doc_id, compute_digest(doc.text)) for doc in docs]
    assert_rows_equal(
        document_licences(spark, small_dir).select("doc_id", "digest"), expected
    )


def test_edge_cases_do_not_match_and_ties_use_smallest_licence_id(corpus, table):
    known_licences = [
        ("B", "Share it."),
        ("A", "share it"),
        ("A", "SHARE IT"),
        ("C", "?"),
        ("D", None),
        (None, "x"),
    ]
    rows = [*edge_case_rows(), (1, "Share, it!"), (1, "Share, it!")]
    result = scan_licences(
        corpus(rows), table("licence string, text string", *known_licences)
    ).collect()
    assert sum(row.copies for row in result) == len(rows)
    matched = [row for row in result if row.licences]
    assert_rows_equal(
        matched, [(1, hashlib.sha256(b"shareit").hexdigest(), "A", ["A", "B"], 2)]
    )
    assert (
        scan_licences(corpus([]), table("licence string, text string")).collect() == []
    )


def test_loads_custom_licences_from_directory(spark, corpus, tmp_path):
    (tmp_path / "Custom-1.0.txt").write_text(
        "The copyright holder\nauthorizes this.\n\nNo warranty."
    )
    docs = corpus([(1, "The Copyright\nOwner authorises this; no warranty")])
    assert (
        scan_licences(docs, load_known_licences(spark, str(tmp_path))).first().licence
        == "Custom-1.0"
    )


def test_job_detects_all_licence_notices(spark, sample_dir):
    notices = {
        "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0",
        "All rights reserved.": "LicenseRef-All-Rights-Reserved",
        "Released under the MIT License.": "MIT",
    }
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    expected = [
        (d.doc_id, [notices[line] for line in notices if line in d.text.split("\n")])
        for d in docs
    ]
    assert any(licences for _, licences in expected)
    assert_rows_equal(
        document_licences(spark, sample_dir).select("doc_id", "licences"), expected
    )
