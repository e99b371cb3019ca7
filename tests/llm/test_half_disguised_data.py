"""Identifiers of which only a part is disguised. All are made up for the tests."""

import pytest

from orderlake.llm import personal_data


def found(text):
    return [(s["kind"], text[s["start"] : s["end"]], s["plain"]) for s in personal_data.spans(text)]


@pytest.mark.parametrize("address", ["jo.smith at example.com", "jo_s at mail.example.org", "smith42 at example.com"])
def test_at_before_a_plain_host_is_found_behind_a_local_part(address):
    assert found(f"Write to {address}, please") == [("email", address, False)]


@pytest.mark.parametrize("text", ["look at example.com", "in 2024 at example.com", "books etc. at example.com", "jo.smith at noon"])
def test_at_in_prose_is_no_address(text):
    assert found(text) == []


def test_the_longer_disguised_identifier_stands_beside_the_plain_one():
    assert found("john (dot) smith@example.com") == [("email", "john (dot) smith@example.com", False), ("email", "smith@example.com", True)]
    assert found("+49 30 1234567 eight nine") == [("phone", "+49 30 1234567", True), ("phone", "+49 30 1234567 eight nine", False)]


def test_disguised_identifiers_are_held_against_the_plain_ones_they_touch():
    parts = ["a (dot) b@example.com", "c@example.com", "d at example dot org", "ｅ@example.com", "+49 30 1234567 eight nine", "+49 30 7654321"]
    text = "; ".join(parts[i * i % 7 % 6] for i in range(60))
    plain, hidden = personal_data.plain_spans(text), personal_data.disguised_spans(text)

    def stays(a, kind, b):
        touched = [(x, y) for x, k, y in plain if k == kind and x < b and a < y]
        return all(a <= x and y <= b and (x, y) != (a, b) for x, y in touched)

    want = sorted([(a, k, b, True) for a, k, b in plain] + [(a, k, b, False) for a, k, b in hidden if stays(a, k, b)])
    assert [(s["start"], personal_data.KINDS.index(s["kind"]), s["end"], s["plain"]) for s in personal_data.spans(text)] == want
