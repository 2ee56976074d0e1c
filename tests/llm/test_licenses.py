import pytest

from guildbook.llm import queries
from guildbook.llm.license_templates import Template
from guildbook.llm.licenses import scan_licenses
from guildbook.llm.words import ALPHANUMERIC
from tests.llm.corpus import (
    collect_by_id,
    documents,
    generate_text,
    with_clashing_columns,
    split_words,
)

FAMILIES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}
BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are"
    " permitted provided that the following conditions are met"
)


def collect_matched_templates(df):
    return {
        row.doc_id: [match.template for match in row.matches] for row in df.collect()
    }


def test_finds_all_occurrences_of_license_family_names(spark, sample_export, tmp_path):
    edge_cases = [
        "MIT_license, mit\nLICENSE; Apache-License",
        "ends with mit",
        "license starts this one, submit license, general public licenses",
        "GNU Lesser General Public License",
        "license " * 5000 + "mit license",
        None,
    ]
    docs = queries.read_table(spark, sample_export, "documents").drop("n_chars")
    docs = docs.union(
        documents(spark, [(-1 - n, text) for n, text in enumerate(edge_cases)])
    )
    docs.coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    rows_by_id = collect_by_id(queries.license_scan(spark, str(tmp_path)))
    for doc in docs.collect():
        words = split_words(doc.text, ALPHANUMERIC)
        matches = {
            start: label
            for phrase, label in FAMILIES.items()
            for start in range(len(words))
            if words[start : start + len(phrase.split())] == phrase.split()
        }
        row = rows_by_id[doc.doc_id]
        labels = sorted(set(matches.values()))
        position_range = min(matches, default=None), max(matches, default=None)
        assert row[1:6] == (len(words), len(matches), *position_range, ",".join(labels))
        assert set(labels) <= set(row.labels.split(","))
        assert 0 <= row.score <= 1 and bool(row.score) == bool(row.labels)
    assert rows_by_id[-4].labels == "gpl,lgpl"


def test_matching_tolerates_edits_only_outside_key_phrases(spark):
    texts = [
        f"{generate_text(30, 1)} {BSD} {generate_text(30, 2)}",
        BSD.replace(
            "with or without modification", "with or without any kind of change"
        ),
        BSD.replace("are permitted", "are not permitted"),
        " ".join(reversed(BSD.split())),
        BSD.replace("modification", generate_text(40, 3)),
    ]
    result = scan_licenses(documents(spark, texts))
    assert collect_matched_templates(result) == {
        0: ["bsd-grant"],
        1: ["bsd-grant"],
        2: [],
        3: [],
        4: [],
    }
    exact, edited = (
        row.matches[0] for row in result.filter("doc_id < 2").sort("doc_id").collect()
    )
    assert (exact.first_word, exact.end_word, exact.score) == (
        30,
        30 + len(BSD.split()),
        1,
    )
    assert 0.6 < edited.score < 1


def test_rare_words_have_higher_weight(spark):
    template = Template("t", "t", "[own terms] common unusual")
    texts = ["own terms common x", "own terms x unusual", *["common"] * 50]
    rows_by_id = collect_by_id(scan_licenses(documents(spark, texts), [template]))
    assert rows_by_id[0].matches[0].score < rows_by_id[1].matches[0].score


def test_handles_edge_cases(spark):
    long_text = generate_text(200_000, 4) + " MIT License"
    rows = [
        (1, None),
        (2, ""),
        (None, "mit license", None, None),
        (3, long_text),
        (3, long_text),
    ]
    result = scan_licenses(with_clashing_columns(documents(spark, rows)))
    assert result.count() == 5
    assert collect_matched_templates(result) == {
        1: [],
        2: [],
        None: ["mit-name"],
        3: ["mit-name"],
    }
    assert scan_licenses(documents(spark, [])).collect() == []


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrases"):
        scan_licenses(documents(spark, []), [Template("t", "t", "no brackets")])
