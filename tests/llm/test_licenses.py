import random
import textwrap
from pathlib import Path

import pytest

from tests.builders import make_df
from tests.llm.corpus import documents
from trialmart.llm import known_licenses, licenses, queries
from trialmart.llm.licenses import builtin_catalogue, build_catalogue, scan_licenses

LICENSE_TEXTS_SCHEMA = "license_id STRING, text STRING"
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def get_license_text(license_id: str) -> str:
    return next(text for name, text in known_licenses.texts() if name == license_id)


def scan(spark, texts, catalogue=None) -> list[tuple]:
    results = (
        scan_licenses(documents(spark, enumerate(texts)), catalogue)
        .orderBy("doc_id")
        .collect()
    )
    return [(row.license_id, row.licenses, row.terms) for row in results]


def test_full_text_match_ignores_formatting_but_not_wording_changes(spark):
    mit = get_license_text("MIT")
    bsd = get_license_text("BSD-3-Clause")
    # The copyright holders are fictional.
    reformatted = [
        f"The MIT Licence (MIT)\r\n\r\nCopyright (c) 2020 Example Org\r\n© Someone Else\r\n{mit.upper()}",
        textwrap.indent(
            f"Copyright The Example Authors\n{textwrap.fill(mit, 22)}", " * "
        ),
        mit.replace('"', "“")
        .replace("sublicense", "sub-licence")
        .replace(" and ", " & "),
    ]
    assert scan(spark, reformatted) == [("MIT", ["MIT"], "permissive")] * 3

    bsd_variant = f"Copyright 1999, Example Org.\nAll rights reserved.\n{bsd.replace('HOLDER OR', 'OWNER OR')}"
    modified = [
        mit.replace("free of charge", "for a fee"),
        f"{mit} Use it for good only.",
        mit[:-30],
    ]
    assert scan(spark, [bsd_variant, *modified]) == [
        ("BSD-3-Clause", ["BSD-3-Clause"], "permissive"),
        *[(None, [], None)] * 3,
    ]


def test_detects_notices_anywhere_and_reports_strictest_terms(spark):
    header = textwrap.indent(
        textwrap.fill(get_license_text("GPL-3.0-or-later"), 50), "# "
    )
    assert scan(
        spark,
        [
            "Some prose here.\n" * 60_000 + "Released under the MIT License.",
            "Licensed under CC BY-NC 4.0.\nText.\n// SPDX-License-Identifier: GPL-2.0-or-later",
            f"import os\n#\n{header}\n#\nprint()",
            "Text.\nAll rights reserved.",
            "It was never released under the MIT License.\nLicensed under the Apache License, Version 9.9.",
        ],
    ) == [
        (None, ["MIT"], "permissive"),
        (None, ["CC-BY-NC-4.0", "GPL-2.0-or-later"], "noncommercial"),
        (None, ["GPL-3.0-or-later"], "copyleft"),
        (None, ["LicenseRef-All-Rights-Reserved"], "proprietary"),
        (None, [], None),
    ]


def test_ignores_only_years_and_holders_in_copyright_lines(spark):
    mit = get_license_text("MIT").strip()
    reserved_id = "LicenseRef-All-Rights-Reserved"
    single_line_mit = " ".join(mit.split())
    mit_match = ("MIT", ["MIT"], "permissive")
    # The copyright holders are fictional.
    cases = {
        "© 2021 Example. Licensed under CC BY-NC 4.0.": (
            "CC-BY-NC-4.0",
            ["CC-BY-NC-4.0"],
            "noncommercial",
        ),
        "Copyright 2020 Example Org. All rights reserved.": (
            None,
            [reserved_id],
            "proprietary",
        ),
        "Copyright 2020 Example Org. Licensed under the MIT License.": mit_match,
        "Copyright 2020 J. R. Example <no@example.org>, released under the MIT License": mit_match,
        "Copyright 2020 Example, Inc. and others. All rights reserved.\nLicensed under the MIT License.": mit_match,
        f"Copyright 2020 Example Org. {single_line_mit}": mit_match,
        f"Copyright 2020 Example Org. {mit}": mit_match,
        f"Copyright (c) 2020 Example Org. Commercial use is forbidden.\n\n{mit}": (
            None,
            [],
            None,
        ),
        f"Copyright (c) 2020 Example Org, commercial use is forbidden.\n{single_line_mit}": (
            None,
            ["MIT"],
            "unrated",
        ),
        "Text.\n© Example; SPDX-License-Identifier: GPL-2.0-only\nText.": (
            None,
            ["GPL-2.0-only"],
            "copyleft",
        ),
    }
    assert scan(spark, cases) == list(cases.values())


def test_scan_matches_brute_force_comparison(spark):
    def normalize(lines):
        return "".join(
            filter(str.isalnum, "".join(lines).lower().replace("&", "and"))
        ).replace("licenc", "licens")

    # Synthetic licenses. `stripped_lines` maps each input line to its text with the copyright statement removed.
    custom_licenses = {
        "A": "Share and enjoy.",
        "B": "Share and enjoy. This license ends.",
        "C": "Keep out",
    }
    stripped_lines = {
        line: line
        for line in [
            "SHARE & enjoy",
            "# this licence ends!",
            "Keep out.",
            "Keep",
            "out",
            "",
            "--",
        ]
    }
    stripped_lines |= {
        "Copyright 2020 Example Org": "",
        "© Example. Keep out": "Keep out",
    }
    rng = random.Random(0)
    texts = [rng.choices(list(stripped_lines), k=rng.randint(1, 5)) for _ in range(400)]
    expected = []
    for lines in ([stripped_lines[line] for line in text] for text in texts):
        breaks = [
            -1,
            *(n for n, line in enumerate(lines) if not normalize(line)),
            len(lines),
        ]
        passages = [
            lines,
            *lines,
            *(lines[low + 1 : high] for low, high in zip(breaks, breaks[1:])),
        ]
        full_match = next(
            (
                name
                for name, text in custom_licenses.items()
                if normalize(text) == normalize(lines)
            ),
            None,
        )
        expected.append(
            (
                full_match,
                [
                    name
                    for name, text in custom_licenses.items()
                    if normalize(text) in map(normalize, passages)
                ],
            )
        )
    actual = scan(
        spark,
        map("\n".join, texts),
        build_catalogue(make_df(spark, LICENSE_TEXTS_SCHEMA, custom_licenses.items())),
    )
    assert [row[:2] for row in actual] == expected


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(),
    reason="this system has no copies of the published licences",
)
def test_digests_match_published_license_texts(spark):
    files = {
        name: name.removesuffix(".0") if "GPL" in name else name
        for name in known_licenses.LICENSE_DIGESTS
    }
    files["Artistic-1.0-Perl"] = "Artistic"
    actual = scan(
        spark, [(SYSTEM_LICENSES_DIR / name).read_text() for name in files.values()]
    )
    assert [license_id for license_id, _, _ in actual] == list(files)


def test_each_catalogue_digest_maps_to_one_license(spark):
    assert (
        builtin_catalogue(spark)
        .distinct()
        .groupBy("digest")
        .count()
        .filter("count > 1")
        .collect()
        == []
    )


def test_handles_edge_case_rows_with_catalogue_too_large_to_broadcast(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(licenses, "MAX_BROADCAST_DIGESTS", 0)
    catalogue = build_catalogue(
        make_df(
            spark,
            LICENSE_TEXTS_SCHEMA,
            [("B", "Do as you like"), ("A", "do as you like!"), ("C", None)],
        )
    )
    rows = [
        (1, None),
        (2, ""),
        (3, "..."),
        (None, "DO AS\nYOU LIKE"),
        (4, "Do as you like."),
        (4, "Do as you like."),
    ]
    result_df = (
        scan_licenses(documents(spark, rows), catalogue)
        .orderBy("doc_id")
        .select("doc_id", "license_id", "terms")
    )
    assert result_df.collect() == [
        (None, "A", "unrated"),
        *((n, None, None) for n in (1, 2, 3)),
        (4, "A", "unrated"),
    ]


def test_handles_empty_input(spark):
    assert scan(spark, []) == []


def test_query_detects_all_notices_in_sample_data(spark, sample_dir):
    family_by_keyword = {
        "MIT License": "MIT",
        "Apache": "Apache",
        "General Public": "GPL",
        "CC BY": "CC",
        "rights res": "Lic",
    }
    texts = dict(
        queries.read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    licenses_by_doc = dict(
        queries.document_licenses(spark, sample_dir)
        .select("doc_id", "licenses")
        .collect()
    )
    assert licenses_by_doc.keys() == texts.keys()
    assert any(licenses_by_doc.values())
    for doc_id, text in texts.items():
        families = sorted(
            family for keyword, family in family_by_keyword.items() if keyword in text
        )
        assert all(
            name.startswith(family)
            for name, family in zip(licenses_by_doc[doc_id], families, strict=True)
        )
