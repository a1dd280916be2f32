from netsluice.llm.license_texts import TEMPLATES
from netsluice.llm.licenses import find_licenses
from tests.llm.corpora import (
    documents,
    make_documents_df,
    edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows

MIT_LICENSE_TEXT = max(
    (template.text for template in TEMPLATES if template.license == "MIT"), key=len
)


def test_detects_every_template_embedded_in_prose(spark):
    comment_blocks = [
        template.text.upper().replace("\n", "\n * ") for template in TEMPLATES
    ]
    texts = [
        f"😀 {generate_text(i)}\n{text}\n{generate_text(-i - 1)}"
        for i, text in enumerate(comment_blocks)
    ]
    result = (
        find_licenses(make_documents_df(spark, documents(texts)))
        .orderBy("doc_id")
        .collect()
    )
    for row, template, text in zip(result, TEMPLATES, comment_blocks, strict=True):
        assert [(notice.license, notice.similarity) for notice in row.notices] == [
            (template.license, 1)
        ], text
        assert row.text[row.notices[0].start : row.notices[0].end] == text.rstrip("./")


def test_wording_disambiguates_licenses_with_similar_compression_scores(spark):
    cases = {
        "Released under the BSD License.": [],
        "Licensed under the Apache License, Version 1.1": [],
        "She lost her driving license and all her rights.": [],
        "This work is licensed under the GNU General Public License, version 2.": [
            "GPL-2.0"
        ],
        "Licensed under CC BY-NC-SA 4.0.": ["CC-BY-NC-SA-4.0"],
        "All rights reserved. Released under the MIT License.": [
            "LicenseRef-Proprietary",
            "MIT",
        ],
        MIT_LICENSE_TEXT.replace("without restriction", "with restriction"): [],
    }
    rows = documents(cases) + edge_case_rows()
    assert_same_rows(
        find_licenses(make_documents_df(spark, rows)).select("doc_id", "licenses"),
        [(row[0], cases.get(row[1], [])) for row in rows],
    )


def test_reports_modified_wording_and_detects_all_consecutive_notices(spark):
    modified_text = MIT_LICENSE_TEXT.replace("free of charge", "for a fee").replace(
        "merge, ", ""
    )
    repeated_text = f"{MIT_LICENSE_TEXT}\nAll rights reserved.\n" * 40
    modified_row, repeated_row = (
        find_licenses(
            make_documents_df(spark, documents([modified_text, repeated_text]))
        )
        .orderBy("doc_id")
        .collect()
    )
    [notice] = modified_row.notices
    assert (notice.license, notice.missing, notice.added) == (
        "MIT",
        ["free of charge", "merge"],
        ["for a fee"],
    )
    assert [(n.license, n.similarity) for n in repeated_row.notices] == [
        ("MIT", 1),
        ("LicenseRef-Proprietary", 1),
    ] * 40


def test_detects_verbatim_notice_with_low_compression_gain(spark):
    # In these generated texts, the notice's template gives almost no compression gain.
    cases = [(1961, 6), (4120, 5), (4563, 8)]
    texts = [
        f"{generate_text(seed, length)}\nAll rights reserved.\n{generate_text(seed + 1, length)}"
        for seed, length in cases
    ]
    result = find_licenses(make_documents_df(spark, documents(texts))).collect()
    assert [row.licenses for row in result] == [["LicenseRef-Proprietary"]] * len(texts)
