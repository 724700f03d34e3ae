import math
import re
import textwrap
from collections import Counter

import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import LARGE_DATA_CONF, collect_sorted_rows
from tillhouse.llm.license_templates import (
    APACHE_HEADER,
    BSD_2_TEXT,
    BSD_3_TEXT,
    MIT_TEXT,
    TEMPLATES,
)
from tillhouse.llm.licenses import (
    UNRECOGNISED,
    compute_prefix_similarities,
    scan_licenses,
    compute_template_similarities,
)
from tillhouse.runtime.session import settings

FILE_SCHEMA = "doc_id long, path string, text string"
# The copyright holder is fictional.
COPYRIGHT_NOTICE = "Copyright (c) 2020 Example Works\nAll rights reserved.\n\n"
GPL_OPENING = (
    "   GNU GENERAL PUBLIC LICENSE\n   Version 2, June 1991\n\n"
    + generate_text(1, 2000)
)


def scan_file_tree(spark, tree, *columns):
    files_df = create_documents_df(
        spark,
        [(doc_id, *file) for doc_id, file in enumerate(tree.items())],
        FILE_SCHEMA,
    )
    return {
        path: values
        for path, *values in collect_sorted_rows(
            scan_licenses(files_df), "path", *columns
        )
    }


def test_similarities_match_reference_tfidf_cosine(spark):
    templates = {
        "a": "free to use and free to share",
        "b": "use only with written consent, version 2.1",
        "c": "free",
    }
    passages = [
        "Free to USE, free to keep",
        "written consent: version 2.1!",
        "nothing in common",
    ]

    def count_terms(text):
        words = re.findall(r"\d+(?:\.\d+)*|\w+", text.lower())
        return Counter([*words, *map(" ".join, zip(words, words[1:]))])

    def compute_tfidf(text):
        doc_freq = Counter(
            term for template in templates.values() for term in count_terms(template)
        )
        idf = {term: 1 + math.log(4 / (1 + count)) for term, count in doc_freq.items()}
        weights = {
            term: (1 + math.log(count)) * idf.get(term, 1)
            for term, count in count_terms(text).items()
        }
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    cosines = {
        (passage_id, name): sum(
            weight * compute_tfidf(template).get(term, 0)
            for term, weight in compute_tfidf(text).items()
        )
        for passage_id, text in enumerate(passages)
        for name, template in templates.items()
    }
    similarities_df = compute_template_similarities(
        create_documents_df(spark, enumerate(passages), "passage long, text string"),
        create_documents_df(
            spark,
            [*templates.items(), ("c", "free"), ("d", None)],
            "license string, text string",
        ),
    )
    expected = {pair: cosine for pair, cosine in cosines.items() if cosine}
    assert {
        row[:2]: row[2]
        for row in collect_sorted_rows(
            similarities_df, "passage", "license", "similarity"
        )
    } == pytest.approx(expected)


def test_prefix_similarities_match_scoring_each_prefix_separately(spark):
    lines = textwrap.wrap(f"{BSD_3_TEXT} {generate_text(6, 40)}", 78)
    templates_df = create_documents_df(spark, TEMPLATES, "license string, text string")
    prefixes = [(line, " ".join(lines[: line + 1])) for line in range(len(lines))]
    reference_df = compute_template_similarities(
        create_documents_df(spark, prefixes, "passage long, text string"), templates_df
    )
    expected = sorted(
        collect_sorted_rows(
            reference_df.filter("similarity >= 0.6"), "passage", "license", "similarity"
        )
    )
    actual_df = compute_prefix_similarities(
        create_documents_df(
            spark, [(0, "\n".join(lines))], "passage long, text string"
        ),
        templates_df,
        0.6,
    )
    assert expected
    assert sorted(collect_sorted_rows(actual_df, "line", "license", "similarity")) == [
        pytest.approx(row) for row in expected
    ]


def test_identifies_license_of_every_template(spark):
    tree = {
        f"{name}/{index}/LICENSE": text for index, (name, text) in enumerate(TEMPLATES)
    }
    assert scan_file_tree(spark, tree, "license") == {
        path: [path.split("/")[0]] for path in tree
    }


def test_detects_notices_across_formats_and_positions(spark):
    cases = {
        "a.py": (
            textwrap.indent(COPYRIGHT_NOTICE + APACHE_HEADER, "# ", lambda _: True)
            + "\nprint(1)\n",
            "Apache-2.0",
        ),
        "b.c": (f"/*\n{COPYRIGHT_NOTICE}{BSD_3_TEXT}\n*/\nint main;", "BSD-3-Clause"),
        "c.c": (f"/*\n{COPYRIGHT_NOTICE}{BSD_2_TEXT}", "BSD-2-Clause"),
        "d.rs": ("// SPDX-License-Identifier: LGPL-2.1\nfn main() {}", "LGPL-2.1"),
        "e.txt": (f"{LONG_TEXT}\nLicensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"),
        "f.txt": (
            "This work is licensed under the GNU General Public License, version 3.\nMore.",
            "GPL-3.0",
        ),
        "g.txt": (
            "(c) 2020 Example Works. All rights reserved.",
            "LicenseRef-Proprietary",
        ),
        "h.txt": (
            "The baker lost a driving license under the bridge on the way to the market.",
            None,
        ),
        "i/COPYING": (GPL_OPENING, "GPL-2.0"),
        "k.txt": (
            f"{generate_text(2)} Released under the MIT License. {generate_text(3)}",
            "MIT",
        ),
        "j/license.py": ("def check(): pass", None),
    }
    actual = scan_file_tree(
        spark, {path: text for path, (text, _) in cases.items()}, "license"
    )
    assert actual == {path: [name] for path, (_, name) in cases.items()}


def test_detects_wrapped_headers_without_comment_markers_in_long_texts(spark):
    before, after, cases = (
        generate_text(4, 1000),
        generate_text(5, 1000),
        {"LICENSE": (APACHE_HEADER, "Apache-2.0")},
    )
    for name in ("MIT", "BSD-2-Clause", "BSD-3-Clause", "ISC", "GPL-2.0", "GPL-3.0"):
        license_text = max(
            (text for license_id, text in TEMPLATES if license_id == name), key=len
        )
        paragraphs = [
            textwrap.fill(paragraph, 78) for paragraph in license_text.split("\n\n")
        ]
        parts = [before, COPYRIGHT_NOTICE.strip(), *paragraphs, after]
        layouts = [
            "\n\n".join(parts),
            "\n".join(parts).replace("\n", "\r\n"),
            " ".join(parts).replace("\n", " "),
        ]
        cases |= {
            f"{name}/{index}.txt": (text, name) for index, text in enumerate(layouts)
        }
    cases["split cue.txt"] = (
        f"{before} All rights\n  reserved. {after}",
        "LicenseRef-Proprietary",
    )
    actual = scan_file_tree(
        spark,
        {path: text for path, (text, _) in cases.items()},
        "license",
        "similarity",
        "license_path",
    )
    assert actual == {
        path: [name, pytest.approx(1), path] for path, (_, name) in cases.items()
    }


def test_files_inherit_from_nearest_license_file(spark):
    tree = {
        "p/LICENSE.md": COPYRIGHT_NOTICE + MIT_TEXT,
        "p/a/b/deep.txt": "text",
        "p/own.txt": "Released under the ISC License.",
        "p/vendor/LICENSE": BSD_2_TEXT,
        "p//vendor/./x/y.txt": "text",
        "p/vendored/z.txt": "text",
        "p/odd/LICENSE": "Ask first.",
        "p/odd/w.txt": "text",
        "tie/LICENSE-MIT": MIT_TEXT,
        "tie/LICENSE-APACHE": APACHE_HEADER,
        "tie/t.txt": "text",
        "top.txt": "text",
    }
    with settings(spark, LARGE_DATA_CONF):
        actual = scan_file_tree(spark, tree, "license", "origin", "license_path")
    assert actual["p/LICENSE.md"] == ["MIT", "license_file", "p/LICENSE.md"]
    assert (
        actual["p/a/b/deep.txt"]
        == actual["p/vendored/z.txt"]
        == ["MIT", "inherited", "p/LICENSE.md"]
    )
    assert actual["p/own.txt"] == ["ISC", "header", "p/own.txt"]
    assert actual["p//vendor/./x/y.txt"] == [
        "BSD-2-Clause",
        "inherited",
        "p/vendor/LICENSE",
    ]
    assert actual["p/odd/w.txt"] == [UNRECOGNISED, "inherited", "p/odd/LICENSE"]
    assert actual["tie/t.txt"] == ["Apache-2.0", "inherited", "tie/LICENSE-APACHE"]
    assert actual["top.txt"] == [None, None, None]


def test_edge_case_rows(spark):
    rows = [
        (None, "LICENSE", MIT_TEXT),
        (1, "a", None),
        (2, "b", ""),
        (2, "b", ""),
        (3, None, "x"),
        (4, "", "x"),
    ]
    rows += [(5, "c/LICENSE", None), (6, None, "Released under the MIT License.")]
    actual = collect_sorted_rows(
        scan_licenses(
            with_conflicting_columns(create_documents_df(spark, rows, FILE_SCHEMA))
        ),
        "doc_id",
        "license",
    )
    assert actual == [
        (doc_id, {3: None, 5: UNRECOGNISED}.get(doc_id, "MIT")) for doc_id, *_ in rows
    ]


def test_empty_table(spark):
    assert scan_licenses(create_documents_df(spark, [], FILE_SCHEMA)).count() == 0
