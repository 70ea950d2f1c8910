"""Tests for the license scan against a brute-force comparison of every block with every template."""

import re
from random import Random

import pytest

from tests.helpers import get_physical_plan, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, apply_random_edits, prose
from vitalspark.llm.license_scan import LicenseCatalog, scan_licenses
from vitalspark.llm.license_templates import LICENSE_KEYWORDS, LICENSE_TEMPLATES


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )


def brute_force_scan(text: str | None, catalog: LicenseCatalog) -> tuple:
    words = tokenize_words(text)
    mentions = [
        (position, label)
        for position in range(len(words))
        for phrase, label in LICENSE_KEYWORDS.items()
        if words[position : position + len(phrase.split())] == phrase.split()
    ]
    matches = []
    for start in range(0, max(len(words) - catalog.stride, 1), catalog.stride):
        block = set(words[start : start + 2 * catalog.stride])
        for label, template in catalog.word_sets():
            if 100 * len(template & block) >= catalog.percent * len(template):
                matches.append((start, label, len(template & block) / len(template)))
    return len(words), mentions, sorted(matches)


@pytest.mark.parametrize("percent", [50, 90, 100])
def test_filtered_scan_matches_brute_force(spark, percent):
    rng = Random(percent)
    catalog = LicenseCatalog(percent=percent)
    notices = [text.split() for texts in LICENSE_TEMPLATES.values() for text in texts]
    texts = [
        " ".join(
            prose(rng, rng.randint(0, 200))
            + apply_random_edits(rng, notice, n_edits)
            + prose(rng, n_edits * 30)
        )
        for notice in notices
        for n_edits in (0, 1, 2, 5)
    ]
    texts += [
        " ".join(prose(rng, 20_000))
        + " MIT_License, mit\nLICENSE; MİT license; mit licenseé",
        *EDGE_CASE_TEXTS,
    ]
    scanned_df = scan_licenses(make_documents(spark, texts), catalog)
    actual = [
        (
            row["n_words"],
            [(mention["word"], mention["label"]) for mention in row["mentions"]],
            [
                (match["word"], match["label"], match["containment"])
                for match in row["matches"]
            ],
        )
        for row in rows(scanned_df, "doc_id")
    ]
    assert actual == [brute_force_scan(text, catalog) for text in texts]
    assert not re.search("Python|Cartesian|NestedLoop", get_physical_plan(scanned_df))


def test_most_specific_license_takes_precedence_per_row(spark):
    texts = [
        "Licensed under CC BY-NC 4.0.",
        "Licensed under CC BY 4.0.",
        "under the GNU Lesser General Public License",
    ]
    actual = rows(
        scan_licenses(make_documents(spark, texts, [1, 1, None])), "doc_id", "n_words"
    )
    labels = [
        {match["label"] for match in row["matches"] if not match["outranked"]}
        for row in actual
    ]
    assert labels == [{"lgpl"}, {"cc-by"}, {"cc-by-nc"}]


def test_empty_input(spark):
    assert scan_licenses(make_documents(spark, [])).count() == 0


def test_rejects_template_too_long_for_block():
    with pytest.raises(ValueError, match="48 words"):
        LicenseCatalog(templates={"long": ["word " * 49]})
