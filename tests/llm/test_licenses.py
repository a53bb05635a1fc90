"""Test detection of license texts and notices embedded in synthetic documents."""

import random
import re
from itertools import pairwise

from scorekit.llm import queries
from scorekit.llm.license_templates import LICENSE_TEXTS, iter_standard_templates
from scorekit.llm.licenses import scan_licenses
from scorekit.sources.tables import create_dataframe
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    to_multiset,
    documents,
    get_executed_plan,
    generate_text,
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"


def collect_licenses(spark, texts) -> list:
    doc_texts = [
        f"{generate_text(i, 40)}.\n{text}\n{generate_text(i + 500, 40)}"
        for i, text in enumerate(texts)
    ]
    return [
        row.licenses
        for row in sorted(
            scan_licenses(documents(spark, enumerate(doc_texts))).collect()
        )
    ]


def test_each_template_matches_only_its_own_license(spark):
    names, _, texts = zip(*iter_standard_templates())
    assert collect_licenses(spark, texts) == [[name] for name in names]


def test_handles_modified_commented_and_adjacent_licenses(spark):
    cases = {
        LICENSE_TEXTS["MIT"].replace(
            "THE AUTHORS OR COPYRIGHT HOLDERS", "Example Widgets Ltd"
        ): ["MIT"],
        LICENSE_TEXTS["Apache-2.0"]
        .replace("\n", "\n// ")
        .replace("License", "LICENCE"): ["Apache-2.0"],
        "Copyright 2020 Example. All rights reserved. Released under the MIT License.": [
            ALL_RIGHTS_RESERVED,
            "MIT",
        ],
        LICENSE_TEXTS["MIT"][:200]: [],
        "The license of the fishermen was under the table, all rights considered.": [],
    }
    assert collect_licenses(spark, cases) == list(cases.values())


def test_length_filtering_matches_brute_force(spark):
    rng = random.Random(0)
    vocabulary = [f"w{i}" for i in range(60)]
    templates = {
        f"t{size:02}": vocabulary[:size] for size in (4, 7, 10, 16, 25, 40, 60)
    }
    texts = []
    for _ in range(150):
        words = vocabulary[rng.randrange(3) : rng.randrange(5, 60)]
        if len(words) > 8 and rng.random() < 0.5:
            words[rng.randrange(2, len(words) - 2)] = "other"
        texts.append(words)

    def find_matches(words):
        bigrams = set(pairwise(words))
        for name, template in templates.items():
            dice = (
                2
                * len(bigrams & set(pairwise(template)))
                / (len(bigrams) + len(template) - 1)
            )
            if dice >= 0.8:
                yield name, dice

    def find_best_match(words):
        parts = [part.split() for part in " ".join(words).split("other")]
        matches = list(find_matches(words)) or [
            match for part in parts for match in find_matches(part)
        ]
        return max(sorted(matches), key=lambda match: match[1], default=(None, None))

    rows = [(name, None, " ".join(words)) for name, words in templates.items()]
    templates_df = create_dataframe(
        spark,
        [*rows, rows[0], ("none", "x", None)],
        "license string, category string, text string",
    )
    actual = scan_licenses(
        documents(spark, enumerate(map(" ".join, texts))), templates_df
    ).collect()
    assert [(row.license, row.dice) for row in sorted(actual)] == [
        find_best_match(words) for words in texts
    ]


def test_handles_edge_case_rows(spark):
    notice = "Released under the MIT License."
    licensed = [
        (None, notice),
        (903, notice),
        (903, notice),
        (1, f"{generate_text(1, 100_000)} {notice}"),
    ]
    result_df = scan_licenses(documents(spark, [*EDGE_CASE_DOCUMENTS, *licensed]))
    expected = [(row[0], None) for row in EDGE_CASE_DOCUMENTS] + [
        (row[0], "MIT") for row in licensed
    ]
    assert to_multiset(result_df.select("doc_id", "license")) == to_multiset(expected)
    assert scan_licenses(documents(spark, [])).count() == 0


def test_detects_sample_notices_without_python_udfs(spark, sample_dir):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    result_df = queries.license_scan(spark, sample_dir)
    actual = {row.doc_id for row in result_df.collect() if row.license}
    assert actual == {
        doc.doc_id for doc in docs if re.search("License|rights reserved", doc.text)
    }
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(result_df)
    )
