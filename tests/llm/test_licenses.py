"""Tests for licence scanning on synthetic documents with embedded licence text."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hazecast.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from hazecast.llm.licenses import TemplateIndex, align_template, scan_licenses, winnow
from tests.llm.corpora import documents, generate_text

LICENSE_INDEX = TemplateIndex(COMMON_LICENSES, min_coverage=0.75)


def plain(template: LicenseTemplate) -> str:
    return template.text.replace("[", "").replace("]", "")


def notice(license: str) -> str:
    return next(
        plain(template) for template in COMMON_LICENSES if template.license == license
    )


def scan(*texts: str) -> list[list[tuple]]:
    results = LICENSE_INDEX.scan(pa.array(texts)).to_pylist()
    return [
        [
            (match["license"], match["coverage"], text[match["start"] : match["stop"]])
            for match in matches
        ]
        for text, matches in zip(texts, results)
    ]


def test_each_template_matches_only_itself():
    texts = [
        f"{generate_text(30, n, 'east')}\n{plain(template)}\n{generate_text(9, n)}"
        for n, template in enumerate(COMMON_LICENSES)
    ]
    assert scan(*texts) == [
        [(template.license, 1, plain(template).rstrip("."))]
        for template in COMMON_LICENSES
    ]


def test_edited_notice_matches_with_partial_coverage():
    words = notice("MIT").upper().replace("/", " ").split()
    edited_words = [
        *words[:10],
        "kindly",
        "and",
        "gladly",
        *words[10:40],
        *words[44:60],
        "zzz",
        *words[61:],
    ]
    text = "\n * ".join(edited_words)
    assert scan(f"/* {text} */") == [
        [("MIT", (len(words) - 5) / len(words), text.rstrip("."))]
    ]


def whole(license: str) -> str:
    templates = (template for template in COMMON_LICENSES if template.name == "text")
    return {template.license: plain(template).rstrip(".") for template in templates}[
        license
    ]


@pytest.mark.parametrize(
    "license, ending",
    [
        ("MIT", "DEALINGS IN THE SOFTWARE"),
        ("BSD-3-Clause", "POSSIBILITY OF SUCH DAMAGE"),
        ("LGPL-3.0", "that version for the\nLibrary"),
        ("CC0-1.0", "this CC0 or use of the Work"),
        ("Apache-2.0", "END OF TERMS AND CONDITIONS"),
    ],
)
def test_match_spans_full_license_text(license, ending):
    text = whole(license)[: whole(license).index(ending)] + ending
    assert scan(f"{generate_text(20, 1)}\n{text}.\n{text}.") == [
        [(license, 1, text)] * 2
    ]


def test_long_license_matches_across_deleted_and_inserted_paragraphs():
    words = whole("GPL-3.0").split()
    text = " ".join(
        [*words[:2000], *words[2500:4000], generate_text(300, 1), *words[4000:]]
    )
    assert scan(text) == [
        [("GPL-3.0", pytest.approx(1 - 500 / len(words), abs=0.01), text)]
    ]
    assert scan(" ".join(words[:2000])) == [[]]


def test_long_license_does_not_match_related_variants():
    # Synthetic variants that differ from the real texts only in the licence's name or elements.
    affero = whole("GPL-3.0").replace("GNU General", "GNU Affero General")
    non_commercial = whole("CC-BY-SA-4.0").replace(
        "Attribution and", "Attribution, NonCommercial, and"
    )
    detected = {
        license for matches in scan(affero, non_commercial) for license, *_ in matches
    }
    assert detected.isdisjoint({"GPL-3.0", "CC-BY-SA-4.0"})


def test_ignores_similar_phrases_and_fragments():
    texts = (
        "Released under the XYZ License.",
        "All rights",
        "reserved",
        notice("MIT")[:200],
        generate_text(999, 1),
    )
    assert scan(*texts) == [[]] * 5


def test_reports_repeated_and_adjacent_matches():
    (matches,) = scan("All rights reserved. " * 3 + "Licensed under CC BY-NC 4.0.")
    assert [license for license, *_ in matches] == ["All-Rights-Reserved"] * 3 + [
        "CC-BY-NC-4.0"
    ]


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 3), max_size=12)] * 2)
def test_wide_band_alignment_matches_full_smith_waterman(template, words):
    scores = np.zeros((len(template) + 1, len(words) + 1), int)
    for i, j in np.ndindex(len(template), len(words)):
        diagonal_score = scores[i, j] + (2 if template[i] == words[j] else -1)
        scores[i + 1, j + 1] = max(
            0, diagonal_score, scores[i, j + 1] - 1, scores[i + 1, j] - 1
        )
    assert (
        align_template(template, [False] * 12, words, range(-12, 13)).score
        == scores.max()
    )


def test_winnowing_selects_sparse_hashes_covering_every_window():
    positions = winnow(np.random.default_rng(0).permutation(1000), 4)
    assert np.diff([-1, *positions, 1000]).max() <= 4 and len(positions) < 450


def test_handles_edge_case_rows_and_custom_templates(spark):
    long_text = f"{generate_text(200_000, 1)} For our eyes only"
    rows = [(1, None), (2, ""), (3, long_text), (None, "FOR our eyes, only"), (2, "")]
    results = scan_licenses(
        documents(spark, rows), [LicenseTemplate("Own", "mark", "for our eyes only")]
    ).collect()
    assert [row.licenses for row in results] == [[], [], ["Own"], ["Own"], []]
    assert results[2].matches[0].stop == len(long_text)
    with pytest.raises(ValueError, match="needs 3 words"):
        scan_licenses(
            documents(spark, rows), [LicenseTemplate("Own", "mark", "too short")]
        )


def test_reports_first_of_identical_templates():
    templates = [
        LicenseTemplate(name, "mark", "for our eyes only") for name in ("Zeta", "Alpha")
    ]
    ((match,),) = (
        TemplateIndex(templates, 0.75).scan(pa.array(["for our eyes only"])).to_pylist()
    )
    assert match["license"] == "Zeta"


def test_fingerprint_candidates_have_high_recall_against_exhaustive_alignment():
    rng, hits = random.Random(0), []
    for template in COMMON_LICENSES:
        words = re.findall(r"[^\W_]+", plain(template).lower())[:120]
        index = TemplateIndex(
            [LicenseTemplate("Own", "text", " ".join(words))], min_coverage=0.75
        )
        for edit_rate in (0.05, 0.1, 0.2, 0.3):
            edits = [[[word], [], ["zzz"], [word, "zzz"]] for word in words]
            sampled_edits = (
                rng.choices(options, (3 / edit_rate - 3, 1, 1, 1))[0]
                for options in edits
            )
            edited_words = ["before", *sum(sampled_edits, []), "after"]
            alignment = align_template(
                words,
                [False] * 120,
                edited_words,
                range(-len(words), len(edited_words)),
            )
            if alignment.matched >= 0.75 * len(words):
                hits.append(len(index.scan(pa.array([" ".join(edited_words)]))[0]) > 0)
    assert len(hits) > 200 and np.mean(hits) >= 0.95
