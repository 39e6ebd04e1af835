import numpy as np

from hitmeter.llm.licenses import BAND, TEMPLATES, align, license_scan


def found(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id: [(x.license, x.coverage, texts[r.doc_id][x.start : x.end]) for x in r.licenses] for r in license_scan(docs).collect()}


def test_whole_and_edited_templates_are_found_with_their_spans(spark):
    mit = TEMPLATES["MIT"]
    edited = mit.replace("free of charge", "at no charge").replace("sublicense, ", "")
    texts = [f"Some code.\n{mit}\nMore text.", "é " * 300 + edited.upper() + " end", f"{mit} between {mit}", None, "", "no license at all", "MIT"]
    result = found(spark, texts)
    assert result[0] == [("MIT", 1.0, mit.rstrip("."))]
    [(name, coverage, span)] = result[1]
    assert name == "MIT" and 0.9 < coverage < 1 and span == edited.upper().rstrip(".")
    assert [r[0] for r in result[2]] == ["MIT", "MIT"]
    assert all(result[i] == [] for i in (3, 4, 5, 6))


def test_notices_in_real_texts(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    found = {(r.doc_id, r.license) for r in license_scan(docs).selectExpr("doc_id", "inline(licenses)").where("coverage = 1").collect()}
    expected = {(r.doc_id, name) for r in docs.where("text is not null").collect() for name, text in TEMPLATES.items() if text in r.text}
    assert expected and expected <= found


def test_versions_and_variants_get_their_own_names(spark):
    header = (
        "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as "
        "published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    )
    texts = {
        "This work is licensed under the GNU General Public License, version 2.": "GPL-2.0 (notice)",
        "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0 (notice)",
        header.format("program", "General", "2"): "GPL-2.0-or-later",
        header.format("library", "Lesser General", "2.1"): "LGPL-2.1-or-later",
        header.format("program", "Affero General", "3"): "AGPL-3.0-or-later",
        "GNU GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007": "GPL-3.0 (title)",
        "Licensed under CC BY-NC 3.0.": "CC-BY-NC-3.0 (notice)",
        "Licensed under CC BY 4.0.": "CC-BY-4.0 (notice)",
        "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License": "CC-BY-SA-4.0",
        TEMPLATES["BSD-2-Clause"]: "BSD-2-Clause",
        TEMPLATES["BSD-3-Clause"].replace("the copyright holder", "Example Works"): "BSD-3-Clause",
        "Licensed under the Apache License, Version 1.1": None,
    }
    result = found(spark, list(texts))
    assert [[r[0] for r in result[i]] for i in range(len(texts))] == [[name] if name else [] for name in texts.values()]


def test_alignment_is_as_good_as_the_longest_common_subsequence():
    draw = np.random.default_rng(5)
    for _ in range(50):
        template, words = draw.integers(0, 6, 12), draw.integers(0, 6, 14)
        best = np.zeros((13, 15), int)
        for i, j in np.ndindex(12, 14):
            near = abs(j - i) <= BAND
            best[i + 1, j + 1] = max(best[i, j + 1], best[i + 1, j], best[i, j] + 1 if near and template[i] == words[j] else 0)
        assert align(template, words, 0)[0] == best[-1, -1]


def test_no_documents_have_no_licenses(spark):
    assert license_scan(spark.createDataFrame([], "doc_id long, text string, licenses int")).count() == 0
