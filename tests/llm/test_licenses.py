"""Test license detection on small synthetic repositories."""

import math
import random
import re
import textwrap
from collections import Counter
from itertools import pairwise

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_runs_in_the_jvm,
    documents,
    random_text,
)
from tillwatch.llm.license_templates import PROPRIETARY, standard_templates
from tillwatch.llm.licenses import UNRECOGNISED, scan_licenses
from tillwatch.sources.workspace import create_small_dataframe

SCHEMA = "doc_id bigint, repo string, path string, text string"


def scan(spark, files, *options):
    rows = [(doc_id, *file) for doc_id, file in enumerate(files)]
    scanned_df = scan_licenses(documents(spark, rows, SCHEMA), *options)
    assert_runs_in_the_jvm(scanned_df)
    return scanned_df.orderBy("doc_id").collect()


def test_detects_headers_license_files_and_inline_notices(spark):
    notices = {}
    for name, text in standard_templates(spark).collect():
        notices[name] = max(text, notices.get(name, ""), key=len)

    def build_header(name, prefix):
        text = f"Copyright (c) 2019 Some One. All rights reserved.\n\n{notices[name]}"
        return "".join(
            f"{prefix} {line}\n" for line in re.findall(r".{1,60}(?:\s|$)|\n", text)
        )

    cases = [
        ("a.py", build_header("BSD-3-Clause", "#") + "import os", "BSD-3-Clause"),
        ("b.c", f"/*\n{build_header('BSD-2-Clause', ' *')} */\nint x;", "BSD-2-Clause"),
        ("c.js", build_header("GPL-2.0", "//"), "GPL-2.0"),
        ("d.js", build_header("GPL-3.0", "//"), "GPL-3.0"),
        ("e.rs", "// SPDX-License-Identifier: MPL-2.0\nfn main() {}", "MPL-2.0"),
        (
            "LICENSE.md",
            f"MIT License\n\n{notices['MIT']}\n\n{random_text(1, 200)}",
            "MIT",
        ),
        (
            "f.txt",
            f"{random_text(2, 30_000)}.\nLicensed under CC BY-NC 4.0.",
            "CC-BY-NC-4.0",
        ),
        ("g.txt", "So. RELEASED!! UNDER!! THE!! MIT!! LICENCE.!! Bye.", "MIT"),
        ("h.txt", "Copyright 2020 Some One. All rights reserved.", PROPRIETARY),
        ("i.txt", "He lost his driving license under the bridge.", None),
        ("license.py", random_text(3, 100), None),
    ]
    actual = scan(spark, [(path, path, text) for path, text, _ in cases])
    assert [row.license for row in actual] == [name for _, _, name in cases]


def test_inherits_from_nearest_license_file(spark, as_if_large):
    mit = "Released under the MIT License."
    apache = "Licensed under the Apache 2.0 license."
    cases = {
        ("r", "LICENSE", mit): ("MIT", False, "LICENSE"),
        ("r", "src/deep/er/a.py", "code"): ("MIT", True, "LICENSE"),
        ("r", "src/b.py", f"# {apache}"): ("Apache-2.0", False, "src/b.py"),
        ("r", "src/c.py", "code"): ("MIT", True, "LICENSE"),
        ("r", "lib/COPYING", apache): ("Apache-2.0", False, "lib/COPYING"),
        ("r", "./lib//x/d.py", "code"): ("Apache-2.0", True, "lib/COPYING"),
        ("r", "library/e.py", "code"): ("MIT", True, "LICENSE"),
        ("r", "odd/LICENSE", "Ask first."): (UNRECOGNISED, False, "odd/LICENSE"),
        ("r", "odd/f.py", "code"): (UNRECOGNISED, True, "odd/LICENSE"),
        ("other", "lib/g.py", "code"): (None, None, None),
        (None, "LICENSE-MIT", mit): ("MIT", False, "LICENSE-MIT"),
        (None, "LICENSE-APACHE", apache): ("Apache-2.0", False, "LICENSE-APACHE"),
        **{
            (None, None, text): ("Apache-2.0 AND MIT", True, "LICENSE-APACHE")
            for text in EDGE_CASE_TEXTS
        },
    }
    actual = scan(spark, [*cases] * 2)
    assert [(r.license, r.inherited, r.license_path) for r in actual] == [
        *cases.values()
    ] * 2


def test_similarity_matches_reference_tf_idf_cosine(spark):
    templates = [("one", "the red red license"), ("two", "the blue license here")]
    text = "the red license the red thing"

    def count_terms(passage):
        return Counter([*passage.split(), *map(" ".join, pairwise(passage.split()))])

    doc_freqs = Counter(
        term for _, template in templates for term in count_terms(template)
    )
    idf = {term: math.log(1 + 2 / count) for term, count in doc_freqs.items()}
    default_idf = (
        sum(idf[term] * count for term, count in doc_freqs.items()) / doc_freqs.total()
    )

    def to_unit_vector(passage):
        weights = {
            t: (1 + math.log(n)) * idf.get(t, default_idf)
            for t, n in count_terms(passage).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosine = sum(
        weight * to_unit_vector(text).get(term, 0)
        for term, weight in to_unit_vector(templates[0][1]).items()
    )
    templates_df = create_small_dataframe(
        spark, templates, "license string, text string"
    )
    (row,) = scan(spark, [("r", "a", text)], templates_df)
    assert (row.license, row.similarity) == ("one", pytest.approx(cosine, abs=1e-6))


def test_every_template_matches_itself(spark):
    templates = standard_templates(spark).collect()
    formats = [("LICENSE", "{}"), ("a.py", "# {}\nimport os"), ("b.txt", "{}")]
    files = [
        (path, path, fmt.format(text)) for path, fmt in formats for _, text in templates
    ]
    actual = [
        (row.license, row.similarity, row.inherited) for row in scan(spark, files)
    ]
    assert actual == [(name, pytest.approx(1), False) for name, _ in templates] * len(
        formats
    )


def test_notice_without_license_keywords_overrides_directory_license(spark):
    cases = [
        ("LICENSE", "Released under the MIT License.", "MIT"),
        ("a.txt", "CC BY-NC 4.0", "CC-BY-NC-4.0"),
        (
            "b.txt",
            f"{random_text(1, 200)}. Available under CC BY-SA 4.0.",
            "CC-BY-SA-4.0",
        ),
        ("c.txt", "Distributed under the terms of the GPLv3.", "GPL-3.0"),
    ]
    actual = scan(spark, [("r", path, text) for path, text, _ in cases])
    assert [(row.license, row.inherited) for row in actual] == [
        (name, False) for *_, name in cases
    ]


def test_ordinary_word_does_not_match_license_name(spark):
    cases = [
        ("a.txt", "Nein. Mit.", None),
        ("b.py", "# MIT", "MIT"),
        ("LICENSE", "mit", "MIT"),
    ]
    actual = scan(spark, [(path, path, text) for path, text, _ in cases])
    assert [row.license for row in actual] == [name for *_, name in cases]


def test_no_false_negatives_at_or_above_threshold(spark):
    rng = random.Random(0)
    words = random_text(0, 16).split()
    templates = [
        (f"made-up-{n}", " ".join(rng.choices(words[:12], k=2 + n))) for n in range(6)
    ]
    templates_df = create_small_dataframe(
        spark, templates, "license string, text string"
    )
    files = [
        ("r", "a", " ".join(rng.choices(words, k=rng.randint(1, 7))))
        for _ in range(1_000)
    ]
    expected = [
        row
        for row in scan(spark, files, templates_df, 0.0)
        if (row.similarity or 0) >= 0.5
    ]
    assert len(expected) > 20
    assert [
        row for row in scan(spark, files, templates_df, 0.5) if row.license
    ] == expected


def test_detects_line_wrapped_notices_at_any_position(spark):
    notices = dict(
        sorted(standard_templates(spark).collect(), key=lambda row: len(row.text))
    )
    copyright_line = "Copyright 2019 Some One. All rights reserved."
    body = random_text(1, 400)
    footer = random_text(2, 9)

    def build_layouts(notice):
        wrapped = textwrap.fill(notice, 76)
        block_comment, line_comment = (
            textwrap.indent(f"{copyright_line}\n{wrapped}", prefix)
            for prefix in (" * ", "# ")
        )
        return [
            f"<?php\n/*\n{block_comment}\n */\n{body}",
            f"import os\n{line_comment}\n{body}",
            f"{body}\n\n{wrapped}",
            f"{body}\n{wrapped}",
            f"{body}. {wrapped}\n{footer}".replace("\n", "\r\n"),
        ]

    names = ["MIT", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0", "AGPL-3.0", "LGPL-2.1"]
    cases = [(name, text) for name in names for text in build_layouts(notices[name])]
    actual = scan(spark, [("r", "a", text) for _, text in cases])
    assert [row.license for row in actual] == [name for name, _ in cases]
    assert min(row.similarity for row in actual) > 0.8


def test_empty_table(spark):
    assert scan(spark, []) == []
