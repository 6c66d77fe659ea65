"""Tests for secret candidates, features and the random forest. All credentials are fake."""

import random
import re
import string

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, make_doc, documents, make_random_text
from tests.support import get_physical_plan, collect_sorted_rows
from tradehouse.llm import secret_scan

FINDING_SCHEMA = (
    "value string, path string, before string, after string, is_secret boolean"
)


def finding(seed: int) -> tuple:
    """Build a labelled finding. Each false positive differs from a secret in one respect only."""
    rng = random.Random(seed)
    value = "".join(
        rng.choices(string.ascii_letters + string.digits, k=rng.randint(20, 40))
    )
    words = "".join(rng.sample(["garden", "kettle", "window", "planet", "silver"], 4))
    return [
        (value, "app/config.py", 'api_key = "', '"', True),
        (value, "src/client.js", "password=", " ", True),
        (value, "app/config.py", 'checksum = "', '"', False),
        (value, "tests/fixtures/login.py", 'api_key = "', '"', False),
        (words, "app/config.py", 'api_key = "', '"', False),
        ("x" * len(value), "src/client.js", "password=", " ", False),
    ][seed % 6]


def test_candidates_have_exact_offsets(spark):
    values = ["hunter2!x", "p4ss-w0rd", "QUJDREVGR0hJSktMTU5PUA==", "0123456789abcdef"]
    text = "😀 PASSWORD: '{}' note: nothing db://app:{}@host {}\n{}".format(*values)
    rows = [
        make_doc(1, text),
        make_doc(1, text),
        make_doc(None, f"{make_random_text(0, 50_000)}\x00key=abcdef", None),
    ]
    candidates_df = secret_scan.find_candidates(documents(spark, rows))
    assert collect_sorted_rows(candidates_df, "doc_id", "start", "value") == [
        (None, len(rows[2]["text"]) - 6, "abcdef"),
        *((1, text.index(value), value) for value in values),
    ]
    assert collect_sorted_rows(
        candidates_df.where("value = 'p4ss-w0rd'"), "before", "after"
    ) == [("' note: nothing db://app:", "@host ")]


def test_builds_expected_features_for_finding(spark):
    row = ("myGarden42Kettle", "docs/setup.md", "secret_id: ", " (example)", None)
    features = secret_scan.build_features(["garden", "gard", "kettle"])
    actual = (
        spark.createDataFrame([row], FINDING_SCHEMA)
        .withColumns(features)
        .first()
        .asDict()
    )
    expected = {
        "length": 16,
        "dictionary_coverage": 0.75,
        "letter_digit_changes": 2 / 16,
    }
    expected |= {"sample_path": True, "settings_path": False, "secret_name": True}
    assert actual.items() >= (expected | {"stand_in_nearby": True}).items()


def test_common_words_use_document_frequency(spark):
    rows = [
        make_doc(n, "Kettle, the garden " + "planet " * 9 * (n < 2)) for n in range(6)
    ]
    assert secret_scan.find_common_words(documents(spark, rows + EDGE_CASE_ROWS)) == [
        "garden",
        "kettle",
    ]


def test_random_forest_keeps_unseen_secrets_and_rejects_false_positives(spark):
    incomplete_rows = [
        (None, None, None, None, True),
        ("value", None, None, None, None),
    ]
    labelled_df = spark.createDataFrame(
        [*map(finding, range(600)), *incomplete_rows], FINDING_SCHEMA
    )
    held_out = {seed: finding(seed) for seed in range(600, 720)}
    rows = [
        make_doc(
            seed, f"garden kettle window planet silver {before}{value}{after} end", path
        )
        for seed, (value, path, before, after, _) in held_out.items()
    ]
    scanned_df = secret_scan.scan_secrets(
        documents(spark, rows + EDGE_CASE_ROWS), labelled_df
    )
    predictions = dict(collect_sorted_rows(scanned_df, "doc_id", "is_secret"))
    assert predictions == {seed: example[-1] for seed, example in held_out.items()} | {
        2**63 - 1: False
    }
    assert not re.search("Python|Pandas|Arrow", get_physical_plan(scanned_df))


@pytest.mark.parametrize(
    "rows", [[], [make_doc(1, "token=abcdefgh")]], ids=["no rows", "no labels"]
)
def test_keeps_all_candidates_without_labels(spark, rows):
    scanned_df = secret_scan.scan_secrets(
        documents(spark, rows), spark.createDataFrame([], FINDING_SCHEMA)
    )
    assert collect_sorted_rows(scanned_df) == [(1, 6, 8, "abc", 1.0, True)] * len(rows)
