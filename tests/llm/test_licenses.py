"""Tests for license scanning on synthetic file trees, and for cosine similarity against a dense reference."""

import math
import textwrap
from collections import Counter

import pytest

from tests.comparing import sorted_rows
from tests.llm.corpora import documents, generate_text, records, count_by_columns
from tests.networks import create_df
from voltfare.llm.license_templates import LICENSE_TEXTS
from voltfare.llm.licenses import match_templates, scan_licenses

FILES_SCHEMA = "doc_id bigint, path string, text string"


def header(license_id):
    license_text = textwrap.fill(" ".join(LICENSE_TEXTS[license_id].split()), 76)
    comment = textwrap.indent(
        f"Copyright (c) 2019 Example Corp.\nAll rights reserved.\n\n{license_text}",
        "# ",
    )
    return f"{comment}\n\nimport os"


def test_files_use_declared_license_or_inherit_from_nearest_directory(
    spark, without_broadcasts
):
    notices = {
        "Released under the MIT License.": "MIT",
        "This work is licensed under the GNU General Public Licence, version 3.": "GPL-3.0",
        "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
        "// SPDX-License-Identifier: GPL-2.0": "GPL-2.0",
        "Copyright 2020 Example Corp. All rights reserved.": "LicenseRef-All-Rights-Reserved",
    }
    text_with_title = "Apache License\nVersion 2.0, January 2004\n\n" + generate_text(
        2, 300
    )
    cases = [
        ("app/LICENSE", LICENSE_TEXTS["MIT"], "MIT", "stated"),
        ("app/main.py", "print(1)", "MIT", "inherited"),
        ("./app//a/b/c/deep.py", generate_text(1, 60_000), "MIT", "inherited"),
        ("app/license.py", "def check_license(): pass", "MIT", "inherited"),
        (
            "app/notes.txt",
            "You need a driving licence and the owner's permission.",
            "MIT",
            "inherited",
        ),
        ("app/vendor/COPYING.txt", text_with_title, "Apache-2.0", "stated"),
        ("app/vendor/lib/empty.c", "", "Apache-2.0", "inherited"),
        ("app/vendor2/null.c", None, "MIT", "inherited"),
        ("app/custom/LICENSE.md", "Ask us first.", "NOASSERTION", "stated"),
        ("app/custom/code.c", "int x;", "NOASSERTION", "inherited"),
        (
            "dual/LICENSE-A",
            "GNU General Public License, version 3",
            "GPL-3.0",
            "stated",
        ),
        (
            "dual/LICENSE-B",
            "GNU General Public License, version 3",
            "GPL-3.0",
            "stated",
        ),
        ("dual/code.c", "int x;", "GPL-3.0", "inherited"),
        ("apple/main.py", "print(1)", None, None),
        (None, "Released under the MIT License.", "MIT", "stated"),
        (None, None, None, None),
        (
            "apple/denied.py",
            "# This is not licensed under the MIT License.",
            None,
            None,
        ),
        (
            "apple/moved.py",
            "No longer released under the GPL-2.0; released under the MIT License.",
            "MIT",
            "stated",
        ),
        *((f"app/{name}.py", header(name), name, "stated") for name in LICENSE_TEXTS),
        *(
            (f"app/{name}.txt", f"{generate_text(3, 99)}\n{line}", name, "stated")
            for line, name in notices.items()
        ),
    ]
    cases.append(cases[1])
    files_df = documents(
        spark,
        [(len(path) if path else None, path, text) for path, text, _, _ in cases],
        FILES_SCHEMA,
    )
    result = records(scan_licenses(files_df), "license")
    assert count_by_columns(result, "path", "license", "license_origin") == Counter(
        (case[0], *case[2:]) for case in cases
    )
    license_paths = {row["path"]: row["license_path"] for row in result}
    assert license_paths["app/vendor/lib/empty.c"] == "app/vendor/COPYING.txt"
    assert license_paths["dual/code.c"] == "dual/LICENSE-A"


def test_sparse_cosine_similarity_matches_dense_reference(spark):
    templates = {f"L{n}": generate_text(n, 30, "a b c") for n in range(4)}
    passages = {n: generate_text(10 + n, 12, "a b c") for n in range(8)}

    def count_terms(text):
        words = text.split()
        return Counter([*words, *map(" ".join, zip(words, words[1:]))])

    def compute_tfidf(text):
        doc_freq = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        weights = {
            t: (1 + math.log(n)) * (1 + math.log(5 / (1 + doc_freq[t])))
            for t, n in count_terms(text).items()
        }
        return Counter(
            {
                term: weight / math.hypot(*weights.values())
                for term, weight in weights.items()
            }
        )

    passages_df = create_df(spark, "passage bigint, text string", passages.items())
    matches = match_templates(
        passages_df, create_df(spark, "license string, text string", templates.items())
    )
    matches = sorted_rows(matches, "passage", "cosine", "license")
    assert len(matches) == len(passages)
    for passage_id, cosine, license_id in matches:
        vector = compute_tfidf(passages[passage_id])
        best = max(
            (sum(vector[t] * w for t, w in compute_tfidf(text).items()), key)
            for key, text in templates.items()
        )
        assert (cosine, license_id) == (pytest.approx(best[0]), best[1])


def test_empty_input_returns_no_rows(spark):
    assert records(scan_licenses(documents(spark, [], FILES_SCHEMA))) == []
