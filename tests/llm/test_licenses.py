import math
import random
import re
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pytest

from shelfline.llm import jobs, licenses
from shelfline.llm.license_templates import NO_LICENSE_GRANTED, TEMPLATES
from shelfline.llm.licenses import default_templates, scan_licenses
from tests.llm.corpus import (
    frame,
    prose,
    count_rows_by,
    with_conflicting_columns,
    write_folder,
)
from tests.support.plans import watching_writes
from tests.support.tables import collect_rows

FILE_SCHEMA = pa.schema(
    {"doc_id": pa.int64()} | dict.fromkeys(("repo", "path", "text"), pa.string())
)
# The copyright holders and files are fictional test data.
NOTICE = "Copyright 2020 Example Ltd.\nAll rights reserved.\n\n"
GPL_HEADER = re.sub(r"(?m)^|(?<=,) ", "\n# ", TEMPLATES["GPL-3.0"][-1])
BSD_FILE = NOTICE + TEMPLATES["BSD-3-Clause"][1]
LONG_TEXT = f"{prose(2, 30_000)}\nLicensed under CC BY-NC 4.0."
MIT_LINE = "Released under the MIT Licence."

# Input (repo, path, text) followed by the expected (license, origin, license_path).
CASES = [
    ("r", "LICENSE", NOTICE + TEMPLATES["MIT"][1], "MIT", "license_file", "LICENSE"),
    ("r", "a.py", "print()", "MIT", "inherited", "LICENSE"),
    ("r", "x/y/z/b.py", None, "MIT", "inherited", "LICENSE"),
    (
        "r",
        "lib/COPYING.txt",
        BSD_FILE,
        "BSD-3-Clause",
        "license_file",
        "lib/COPYING.txt",
    ),
    ("r", "./lib//deep/c.py", "", "BSD-3-Clause", "inherited", "lib/COPYING.txt"),
    ("r", "library/d.py", "a license to fish", "MIT", "inherited", "LICENSE"),
    (
        "r",
        "lib/e.py",
        f"{GPL_HEADER}\n{prose(1, 500)}",
        "GPL-3.0",
        "header",
        "lib/e.py",
    ),
    (
        "r",
        "own/License.md",
        "Ask us first.",
        "NOASSERTION",
        "license_file",
        "own/License.md",
    ),
    ("r", "own/license.py", "pass", "NOASSERTION", "inherited", "own/License.md"),
    ("r", "tie/LICENSE-B", TEMPLATES["MIT"][0], "MIT", "license_file", "tie/LICENSE-B"),
    ("r", "tie/LICENSE-A", TEMPLATES["MIT"][0], "MIT", "license_file", "tie/LICENSE-A"),
    ("r", "tie/f.py", "", "MIT", "inherited", "tie/LICENSE-A"),
    ("r", None, "", None, None, None),
    ("s", "a.py", "print()", None, None, None),
    (
        "s",
        "b.c",
        "// SPDX-License-Identifier: LGPL-2.1\nint x;",
        "LGPL-2.1",
        "header",
        "b.c",
    ),
    ("s", "c.txt", LONG_TEXT, "CC-BY-NC-4.0", "header", "c.txt"),
    ("s", "d.txt", "x\n" * 20_000 + NOTICE, NO_LICENSE_GRANTED, "header", "d.txt"),
    ("s", "e.txt", TEMPLATES["BSD-2-Clause"][1], "BSD-2-Clause", "header", "e.txt"),
    (
        "s",
        "f.txt",
        "Licensed under the Elastic License, Version 2.0.",
        None,
        None,
        None,
    ),
    (
        "s",
        "g.txt",
        "Licensed under CC BY-NC-ND 4.0.",
        "CC-BY-NC-ND-4.0",
        "header",
        "g.txt",
    ),
    ("s", "h.txt", "Licensed under CC BY-NC 3.0.", None, None, None),
    ("s", "i.txt", GPL_HEADER.replace("version 3", "version 4"), None, None, None),
    ("s", "j.txt", "Licensed under the Apache License, Version 1.1.", None, None, None),
    (
        "s",
        "k.txt",
        f"Copyright (c) 2019-2020 Jo Doe Ltd. {MIT_LINE}",
        "MIT",
        "header",
        "k.txt",
    ),
    ("t", "LICENSE", None, "NOASSERTION", "license_file", "LICENSE"),
    (None, "LICENSE", MIT_LINE, "MIT", "license_file", "LICENSE"),
    (None, "a.py", "", None, None, None),
    (None, None, MIT_LINE, "MIT", "header", None),
]


@pytest.fixture(scope="module")
def scanned(spark):
    rows = [
        dict(zip(FILE_SCHEMA.names, (n % 5 or None, *case)))
        for n, case in enumerate(CASES)
    ] * 2
    files_df = with_conflicting_columns(
        frame(spark, rows, FILE_SCHEMA), "license", "folder", "match", "term"
    )
    return collect_rows(scan_licenses(files_df, default_templates(spark)))


def test_detects_declared_and_inherited_licenses(scanned):
    actual = count_rows_by(scanned, "repo", "path", "license", "origin", "license_path")
    assert actual == {(repo, path, *expected): 2 for repo, path, _, *expected in CASES}


class BruteForceMatcher:
    """Score every passage against every template by TF-IDF cosine, without prefiltering."""

    def __init__(self):
        self.texts = [
            (name, text)
            for name, texts in TEMPLATES.items()
            for text in (*texts, f"SPDX-License-Identifier: [[{name}]]")
        ]
        license_terms = {
            (name, term) for name, text in self.texts for term in self.terms(text)
        }
        self.users = Counter(term for _, term in license_terms)
        self.units = [self.unit(self.weights(text)) for _, text in self.texts]

    def words(self, text: str) -> list[str]:
        return re.findall(
            r"[a-z]+|\d+(?:\.\d+)?", text.lower().replace("licence", "license")
        )

    def terms(self, text: str) -> Counter:
        words = self.words(text)
        return Counter([*words, *zip(words, words[1:])])

    def weights(self, text: str) -> dict:
        return {
            term: (1 + math.log(n))
            * (1 + math.log((1 + len(TEMPLATES)) / (1 + self.users[term])))
            for term, n in self.terms(text).items()
        }

    def unit(self, weights: dict) -> dict:
        return {
            term: weight / math.hypot(*weights.values())
            for term, weight in weights.items()
        }

    def matches(self, passage: str):
        weights = self.weights(passage)
        normalized_text = f" {' '.join(self.words(passage))} "
        for (name, text), unit_vector in zip(self.texts, self.units):
            dot_product = sum(
                weight * unit_vector.get(term, 0) for term, weight in weights.items()
            )
            cosine = dot_product and dot_product / math.hypot(*weights.values())
            required_phrases = (
                " ".join(self.words(part))
                for part in re.findall(r"\[\[(.*?)\]\]", text)
            )
            if cosine >= 0.6 and all(
                f" {phrase} " in normalized_text for phrase in required_phrases
            ):
                yield name == NO_LICENSE_GRANTED, round(-dot_product, 9), name, round(
                    cosine, 6
                )

    def best(self, text: str, is_license_file: bool) -> tuple | None:
        passages = [*text.split("\n"), *text.split("\n\n"), *[text] * is_license_file]
        candidates = [match for passage in passages for match in self.matches(passage)]
        return min(
            candidates, default=(2, 0, "NOASSERTION", None) if is_license_file else None
        )


@pytest.mark.parametrize(
    "bound_terms", [licenses.MAX_BOUND_TERMS, 0], ids=["bounded", "by joins"]
)
def test_scores_and_inheritance_match_brute_force(spark, monkeypatch, bound_terms):
    # Add synthetic noise to the notices so that many score near the threshold.
    matcher = BruteForceMatcher()
    rng = random.Random(0)
    files = {}
    for index in range(250):
        words, noise_rate = rng.choice(matcher.texts)[1].split(), rng.uniform(0, 0.5)
        replacements = [*prose(index, 20).split(), *words[:3], "a\nb", "c\n\nd"]
        notice = " ".join(
            rng.choice(replacements) if rng.random() < noise_rate else w for w in words
        )
        name = "LICENSE" if index % 25 == 0 else str(index)
        folders = rng.choices("abc", k=rng.randint(1, 3))
        files["/".join([*folders, name])] = f"{prose(index, 30)}\n\n{notice}"
    declared_licenses = {
        path: matcher.best(text, path.endswith("LICENSE"))
        for path, text in files.items()
    }

    monkeypatch.setattr(licenses, "MAX_BOUND_TERMS", bound_terms)
    rows = [
        dict(zip(FILE_SCHEMA.names, (n, "r", *file)))
        for n, file in enumerate(files.items())
    ]
    result = collect_rows(
        scan_licenses(frame(spark, rows, FILE_SCHEMA), default_templates(spark))
    )
    for row in result:
        ancestor_paths = (
            str(folder / "LICENSE") for folder in Path(row["path"]).parents
        )
        license_path = next(
            filter(declared_licenses.get, [row["path"], *ancestor_paths]), None
        )
        expected = declared_licenses[license_path][2:] if license_path else (None, None)
        assert row["license_path"] == license_path
        assert (row["license"], row["cosine"]) == pytest.approx(expected, abs=1e-6)
    assert (
        len(result) == len(files) and min(count_rows_by(result, "origin").values()) > 5
    )


def test_system_licenses_are_identified_or_marked_noassertion(spark):
    name_overrides = {"Artistic": "NOASSERTION", "BSD": "BSD-3-Clause"}
    paths = [
        path
        for path in Path("/usr/share/common-licenses").glob("*")
        if not path.is_symlink()
    ]
    if not paths:
        pytest.skip("this system keeps no licence texts")
    rows = [
        dict(doc_id=0, repo=path.name, path="LICENSE", text=path.read_text())
        for path in paths
    ]
    for row in collect_rows(
        scan_licenses(frame(spark, rows, FILE_SCHEMA), default_templates(spark))
    ):
        name = name_overrides.get(row["repo"]) or re.sub(
            r"(-\d)$", r"\1.0", row["repo"]
        )
        assert row["license"] == (name if name in TEMPLATES else "NOASSERTION")


def test_filters_non_license_text_before_materializing(spark, sample):
    docs_df = spark.read.parquet(f"{sample}/documents.parquet")
    files_df = docs_df.selectExpr("doc_id", "source AS repo", "'a' AS path", "text")
    text_sizes = []

    def record_text_size(df) -> None:
        if "text" in df.columns:
            text_sizes.append(df.selectExpr("sum(octet_length(text))").first()[0])

    record_text_size(files_df)
    with watching_writes(record_text_size):
        scan_licenses(files_df, default_templates(spark))
    assert 0 < max(text_sizes[1:]) < text_sizes[0] / 100


def test_scores_all_notices_similar_to_a_template(spark):
    # The in-house license terms are fictional.
    custom_terms = "Weitergabe nur mit schriftlicher Zustimmung."
    notices = {
        "CC-BY-NC 4.0": "CC-BY-NC-4.0",
        "CC0 1.0 Universal": "CC0-1.0",
        custom_terms: "House",
    }
    texts = {
        f"{name}.txt": f"{prose(3, 50)}\n{notice}" for notice, name in notices.items()
    }
    rows = [
        dict(zip(FILE_SCHEMA.names, (n, "r", *file)))
        for n, file in enumerate((texts | {"LICENSE": MIT_LINE}).items())
    ]
    custom_template_df = spark.range(1).selectExpr("'House'", f"'{custom_terms}'")
    result_df = scan_licenses(
        frame(spark, rows, FILE_SCHEMA),
        default_templates(spark).union(custom_template_df),
    )
    header_licenses = count_rows_by(
        collect_rows(result_df.filter("origin = 'header'")), "path", "license"
    )
    assert header_licenses == {(f"{name}.txt", name): 1 for name in notices.values()}


def test_handles_empty_input(spark, tmp_path):
    assert not jobs.file_licenses(
        spark, write_folder(tmp_path, files=FILE_SCHEMA.empty_table())
    ).count()
