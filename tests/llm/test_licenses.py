"""Tests for patience alignment and license detection."""

from itertools import combinations, pairwise, permutations, product
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from linkloom.llm import jobs
from linkloom.llm.license_templates import (
    ALL_RIGHTS_RESERVED,
    LICENSE_NAMES,
    Template,
    standard_templates,
)
from linkloom.llm.licenses import LicenseScanner, find_licenses
from linkloom.llm.patience import align, longest_increasing_subsequence
from tests.llm.helpers import (
    index_by_key,
    create_documents_df,
    replace_words,
    generate_text,
    read_table_by_key,
    evaluate_column,
    words,
)


def get_full_license_text(license_id):
    return max(
        (
            template.text
            for template in standard_templates()
            if template.license == license_id
        ),
        key=len,
    )


def get_license_notices():
    spdx_tags = [
        Template(identifier, f"SPDX-License-Identifier: {identifier}")
        for identifier in LICENSE_NAMES
    ]
    return [
        template for template in standard_templates() if not template.is_name
    ] + spdx_tags


def names(matches):
    return [match["license"] for match in matches]


@given(st.permutations(range(8)))
def test_longest_increasing_subsequence_matches_brute_force(values):
    subsequence = longest_increasing_subsequence(list(enumerate(values)))
    assert all(
        prev[0] < curr[0] and prev[1] < curr[1] for prev, curr in pairwise(subsequence)
    )
    assert not any(
        list(longer) == sorted(longer)
        for longer in combinations(values, len(subsequence) + 1)
    )


@given(st.text("abcdef", max_size=30), st.text("abcdef", max_size=30))
def test_alignments_pair_equal_words_in_order(left, right):
    pairs = align(left, right)
    assert all(left[i] == right[j] for i, j in pairs)
    assert all(
        prev[0] < curr[0] and prev[1] < curr[1] for prev, curr in pairwise(pairs)
    )
    assert align(left, left) == [(n, n) for n in range(len(left))]


def test_alignment_anchors_on_unique_words_then_matches_repeated_words():
    pairs = align(
        "the mat the cat sat on the rug".split(), "the cat sat on the mat".split()
    )
    assert pairs == [(0, 0), (3, 1), (4, 2), (5, 3), (6, 4)]


def test_distinguishes_each_template_from_similar_licenses(spark):
    templates = get_license_notices()
    texts = [
        f"{generate_text(n, 40)}\n{template.text}\n{generate_text(-n, 40)}"
        for n, template in enumerate(templates)
    ]
    for template, matches in zip(
        templates, evaluate_column(spark, texts, find_licenses("text")), strict=True
    ):
        assert [(match["license"], match["coverage"]) for match in matches] == [
            (template.license, 1)
        ]


def test_detects_license_bodies_without_notices(spark):
    clauses = {
        "Apache-2.0": "Grant of Patent License",
        "CC0-1.0": "Public License Fallback",
        "GPL-2.0": "TERMS AND CONDITIONS FOR COPYING",
        "GPL-3.0": "Conveying Non-Source Forms",
        "LGPL-2.1": "work that uses the Library",
        "LGPL-3.0": "Combined Libraries",
        "MPL-2.0": "Distribution of a Larger Work",
        "Unlicense": "relinquishment in perpetuity",
    }
    bodies = [
        get_full_license_text(name)
        .split("END OF TERMS")[0]
        .split("Exhibit A - Source")[0]
        for name in clauses
    ]
    for name, body, matches in zip(
        clauses,
        bodies,
        evaluate_column(spark, bodies, find_licenses("text")),
        strict=True,
    ):
        assert names(matches) == [name]
        assert clauses[name] in body[matches[0]["start"] : matches[0]["end"]]


def assert_found_in_order(spark, notices, texts):
    for expected, matches in zip(
        notices, evaluate_column(spark, texts, find_licenses("text")), strict=True
    ):
        assert names(sorted(matches, key=lambda match: match["start"])) == [
            template.license for template in expected
        ]


def test_detects_consecutive_licenses(spark):
    templates = get_license_notices()
    full_templates = [template for template in templates if "\n" in template.text]
    notices = [
        *permutations(full_templates, 2),
        full_templates,
        *(Random(n).sample(templates, 3) for n in range(300)),
    ]
    assert_found_in_order(
        spark,
        notices,
        ["\n\n".join(template.text for template in sequence) for sequence in notices],
    )


def test_detects_consecutive_similar_licenses_with_edits(spark):
    similar_templates = [
        Template(name, get_full_license_text(name))
        for name in ("BSD-2-Clause", "BSD-3-Clause", "ISC", "MIT")
    ]
    notices = list(permutations(similar_templates))
    token_lists = [
        " ".join(
            template.text.replace(",", ", anyway,", 4) for template in sequence
        ).split()
        for sequence in notices
    ]
    assert_found_in_order(
        spark,
        notices,
        [
            replace_words(tokens, range(n, len(tokens), 25), n)
            for n, tokens in enumerate(token_lists)
        ],
    )


def test_handles_edited_and_edge_case_texts(spark):
    mit_words = get_full_license_text("MIT").split()
    interleaved_text = " ".join(
        f"{word} {generate_text(n, 3)}" for n, word in enumerate(mit_words)
    )
    cases = {
        None: [],
        "": [],
        replace_words(mit_words, range(0, len(mit_words), 9), 0): ["MIT"],
        "# "
        + get_full_license_text("BSD-2-Clause")
        .upper()
        .replace("\n", "\n# ")
        .replace('"', "”"): ["BSD-2-Clause"],
        " ".join(mit_words[:80]): [],
        " ".join(reversed(mit_words)): [],
        interleaved_text: [],
        get_full_license_text("ISC") * 3: ["ISC"],
        f"All rights reserved. {get_full_license_text('MIT')}": [
            "MIT",
            ALL_RIGHTS_RESERVED,
        ],
        f"All rights reserved. {generate_text(0, 100_000)} ALL RIGHTS RESERVED": [
            ALL_RIGHTS_RESERVED
        ]
        * 2,
        "Distributed under the MIT license": ["MIT"],
        "Released under the Artistic License. Some rights reserved.": [],
    }
    assert list(
        map(names, evaluate_column(spark, list(cases), find_licenses("text")))
    ) == list(cases.values())


def scan(texts, templates=None):
    return (
        LicenseScanner(templates or standard_templates(), 0.8)
        .scan(pa.array(texts))
        .to_pylist()
    )


def test_handles_qualifiers_and_license_expressions():
    cases = {
        "Licensed under CC BY-NC-SA 3.0": ["CC-BY-NC-SA-3.0"],
        "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 3.0 Unported": [
            "CC-BY-NC-SA-3.0"
        ],
        "SPDX-License-Identifier: CC-BY-NC-SA-3.0": ["CC-BY-NC-SA-3.0"],
        "// SPDX-License-Identifier: MIT OR Apache-2.0": ["MIT", "Apache-2.0"],
        "/* SPDX-License-Identifier: (GPL-2.0-or-later WITH Some-note) AND EUPL-1.2 */": [
            "GPL-2.0",
            "EUPL-1.2",
        ],
        "SPDX-License-Identifier: MIT-0 for the code and the text": ["MIT-0"],
        "License: MIT": ["MIT"],
        "All rights reserved.\nLicense: MIT": ["MIT", ALL_RIGHTS_RESERVED],
        '{"license": "ISC", "name": "mit"}': ["ISC"],
        "Licence: Apache License, Version 2.0 or GPLv3+.": ["Apache-2.0", "GPL-3.0"],
        "License: MIT, noncommercial. Driving license: none. License: MIT Press edition": [],
        "Licensed under GPLv3": ["GPL-3.0"],
        "Licensed under the MIT-0 License": ["MIT-0"],
        "Licensed under CC BY-ND-SA 4.0": [],
        "Licensed under CC BY 4.0 (non-commercial use only)": [],
        "Licensed under the GNU Lesser General Public License, version 2": [],
        "This part is not licensed under the MIT License": [],
        "Released under the MIT License. Non-commercial users get help for free.": [
            "MIT"
        ],
    }
    assert dict(zip(cases, map(names, scan(list(cases))), strict=True)) == cases


def test_restricted_notices_never_match_more_permissive_licenses():
    spellings = {
        "NC": ["NC", "NonCommercial", "Non Commercial"],
        "ND": ["ND", "NoDerivs", "No Derivatives"],
    }
    for restriction, variants in spellings.items():
        prefixes = [
            "Licensed under CC BY",
            "Released under a Creative Commons Attribution",
        ]
        suffixes = ["", "-SA", "-ND"]
        parts = product(
            [*prefixes, "License: CC-BY"],
            variants,
            suffixes,
            ["2.1", "3.0", "4.0 International License"],
        )
        actual = scan(
            [
                f"{prefix}-{variant}{suffix} {version}"
                for prefix, variant, suffix, version in parts
            ]
        )
        assert any(actual) and all(
            restriction in name for matches in actual for name in names(matches)
        )


def test_pruned_scan_matches_brute_force_alignment():
    rng, common_words = Random(0), words("common", 12)
    bodies = [
        rng.sample(words(n, n // 2) + rng.choices(common_words, k=n - n // 2), n)
        for n in (5, 9, 14, 20)
    ]

    def perturb(body):
        edits = [
            lambda word: [word],
            lambda _: [],
            lambda word: [word, *rng.choices(common_words, k=2)],
        ]
        return [
            token for word in body for token in rng.choices(edits, [7, 1, 1])[0](word)
        ]

    def contains_license(text, body):
        windows = (
            text[start : start + size]
            for start in range(len(text))
            for size in range(2 * len(body) + 1)
        )
        return any(
            len(align(window, body)) >= 0.8 * len(body)
            for window in windows
            if len(window) >= 0.8 * len(body)
        )

    noise = [rng.choices(common_words + words("noise", 12), k=n % 9) for n in range(60)]
    texts = [
        [
            *prefix,
            *perturb(rng.choice(bodies)),
            *words(0, 9),
            *perturb(rng.choice(bodies)),
        ]
        for prefix in noise
    ]
    actual = scan(
        [" ".join(text) for text in texts],
        [Template(body[0] + body[-1], " ".join(body)) for body in bodies],
    )
    expected = [
        {body[0] + body[-1] for body in bodies if contains_license(text, body)}
        for text in texts
    ]
    assert [set(names(matches)) for matches in actual] == expected
    assert 60 < sum(map(len, expected)) < 110


def test_preserves_duplicate_rows_and_extra_columns(spark):
    docs = create_documents_df(spark, ["License: MIT"] * 2).selectExpr(
        "text", "'own' AS license"
    )
    assert [
        (row[0], names(row[1]))
        for row in docs.select("license", find_licenses("text")).collect()
    ] == [("own", ["MIT"])] * 2


def test_reports_span_and_coverage_for_custom_template(spark):
    text = "İ 👩 Vorwort. Nur für den eigenen privaten Gebrauch! Ende"
    template = Template("private", "nur für den rein privaten Gebrauch")
    [[match]] = evaluate_column(spark, [text], find_licenses("text", [template]))
    assert (
        text[match["start"] : match["end"]] == "Nur für den eigenen privaten Gebrauch"
    )
    assert match["coverage"] == pytest.approx(5 / 6)


def test_license_scan_job(spark, sample_dir):
    notices = {
        "GNU General Public License, version 3": "GPL-3.0",
        "Licensed under the Apache License, Version 2.0": "Apache-2.0",
        "All rights reserved": ALL_RIGHTS_RESERVED,
        "Released under the MIT License": "MIT",
        "Licensed under CC BY-NC 4.0": "CC-BY-NC-4.0",
    }
    actual = index_by_key(jobs.license_scan(spark, sample_dir))
    for doc_id, doc in read_table_by_key(sample_dir, "documents").items():
        expected = {
            license_id
            for notice, license_id in notices.items()
            if f"{notice}." in doc["text"]
        }
        assert set(names(actual[doc_id]["matches"])) >= expected
        if "licens" not in doc["text"].lower() and "rights" not in doc["text"]:
            assert actual[doc_id] == {
                "doc_id": doc_id,
                "license": None,
                "coverage": None,
                "matches": [],
            }
