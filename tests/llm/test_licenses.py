import re

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tillbook.llm.license_templates import LICENSE_TEMPLATES
from tillbook.llm.licenses import choose_lsh_params, scan_licenses

MIT_GRANT = LICENSE_TEMPLATES["MIT"][-1]


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


def brute_force_containment(texts, templates):
    matches = {}
    for doc_id, doc_shingles in enumerate(map(shingles, texts)):
        for name, variants in templates.items():
            containment = max(
                len(shingles(v) & doc_shingles) / len(shingles(v)) for v in variants
            )
            if containment >= 0.8:
                matches[doc_id, name] = containment
    return matches


def collect_license_matches(docs, *args):
    return {
        (r.doc_id, r.license): r.containment
        for r in scan_licenses(docs, *args).collect()
    }


def replace_every_nth_word(text, n):
    return " ".join("xx" if i % n == 3 else word for i, word in enumerate(text.split()))


def test_detects_every_template_variant_at_any_offset(spark):
    variants = [
        variant
        for license_variants in LICENSE_TEMPLATES.values()
        for variant in license_variants
    ]
    texts = [*EDGE_CASE_TEXTS, generate_text(0, 30_000) + "\nALL RIGHTS, reserved!"]
    for i, variant in enumerate(variants):
        texts += [
            variant,
            f"{generate_text(i, 480 + i)} {variant} {generate_text(-i, i)}",
        ]
    docs = with_conflicting_columns(
        documents(spark, texts), "license", "words", "shingles", "at"
    )
    assert collect_license_matches(docs) == brute_force_containment(
        texts, LICENSE_TEMPLATES
    )


def test_applies_containment_threshold_to_edited_licenses(spark):
    templates = {"MIT": [MIT_GRANT]}
    texts = [
        f"{generate_text(n, 50)} {replace_every_nth_word(MIT_GRANT, n)} {generate_text(n, 9)}"
        for n in range(4, 40)
    ]
    expected = brute_force_containment(texts, templates)
    assert 0 < len(expected) < len(texts)
    assert collect_license_matches(documents(spark, texts), templates) == expected


def test_scattered_license_phrases_do_not_match(spark):
    words = MIT_GRANT.split()
    phrases = (" ".join(words[start : start + 10]) for start in range(0, len(words), 8))
    text = f" {generate_text(1, 200)} ".join(phrases)
    assert brute_force_containment(
        [text], LICENSE_TEMPLATES
    ) and not collect_license_matches(documents(spark, [text]))


def test_duplicate_rows_null_ids_and_empty_tables(spark):
    docs = documents(spark, ["Released under the MIT License."] * 3, ids=[1, 1, None])
    assert sorted(str(row.doc_id) for row in scan_licenses(docs).collect()) == [
        "1",
        "None",
    ]
    assert collect_license_matches(documents(spark, [])) == {}


@pytest.mark.parametrize("similarity", [0.2, 0.25, 0.6, 0.9])
def test_lsh_uses_fewest_bands_that_meet_false_negative_rate(similarity):
    num_bands, hashes_per_band = choose_lsh_params(similarity, 1e-4)
    assert (
        (1 - similarity**hashes_per_band) ** num_bands
        <= 1e-4
        < (1 - similarity**hashes_per_band) ** (num_bands - 1)
    )


def test_rejects_template_shorter_than_one_shingle(spark):
    with pytest.raises(ValueError, match="at least 3 words"):
        scan_licenses(documents(spark, []), {"Short": ["two words"]})


def test_physical_plan_has_no_python_operators(spark):
    plan = (
        scan_licenses(documents(spark, ["a b c"]))._jdf.queryExecution().executedPlan()
    )
    assert not re.search("Python|Pandas|Arrow|ExistingRDD", plan.toString())
