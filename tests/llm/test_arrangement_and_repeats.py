"""Rearranged texts, fingerprint groups and periodic runs against plain-Python versions of
their rules, on rows made up here."""

from __future__ import annotations

import re
from hashlib import sha256
from itertools import combinations, product
from random import Random

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tidemark.llm import fingerprints, middle_filling, word_runs
from tidemark.llm.queries import periodic_runs

RANDOM = Random(11)
SCHEMA = "doc_id long, text string, output string, code long, fingerprint string, runs int, component string"
PARTS = ["a", "the", "Ing", " ", "\n", "é", "漢", "😀", "1", "<", "P>", "<S", "\x0b", "\xa0", "\x1c", "_"]
BIG = 1152921504606846977  # above 2^53: a float would round it
TEXTS = [None, "", " \n", "word", "two words", "x" * 5000, "see <S> here", "é" * 300, "the cat sat " * 40,
         *("".join(RANDOM.choice(PARTS) for _ in range(RANDOM.randint(1, 60))) for _ in range(150)), "a b c " * 4000]


@pytest.fixture(scope="module")
def docs(spark):
    """Null and empty texts, ids that a float can't hold, a repeated row, columns named like results."""
    rows = [(BIG + i, t, "x", 1, "f", 2, "c") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[4], (None, "no id", None, None, None, None, None)], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def rearranged(doc_id: int | None, text: str) -> tuple:
    """n, form, prefix_chars, middle_chars and output by the definition."""
    units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest, n = sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest(), len(units)
    h = [int(digest[8 * i:8 * i + 8], 16) for i in range(4)]
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 90:
        return n, "plain", None, None, text
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if h[3] % 100 < 20:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_rearranged_texts_follow_the_definition_and_can_be_restored(docs, empty):
    found = {r["doc_id"]: r for r in middle_filling.fill_in_middle(docs).collect()}
    assert len(found) == len(TEXTS) + 1
    for doc_id, text in [*((BIG + i, t or "") for i, t in enumerate(TEXTS)), (None, "no id")]:
        row, (n, form, prefix, middle, output) = found[doc_id], rearranged(doc_id, text)
        assert (row["n"], row["form"], row["prefix_chars"], row["middle_chars"], row["output"]) == (n, form, prefix, middle, output)
        assert row["output_sha256"] == sha256(output.encode()).hexdigest()
        assert row["restored_sha256"] == sha256(text.encode()).hexdigest()
    assert {r["form"] for r in found.values()} == {"plain", "psm", "spm"}
    assert middle_filling.fill_in_middle(docs, texts=False).columns == [
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    assert middle_filling.fill_in_middle(empty).count() == 0


def test_marks_next_to_their_own_beginnings_are_told_apart():
    for text in map("".join, product(["<", "P>", "<S", ">", "a"], repeat=4)):
        data = text.encode()
        if not any(mark in data for mark in middle_filling.MARKS):
            for form in ("psm", "spm"):
                for cuts in combinations(range(len(data) + 1), 2):
                    assert middle_filling.restore(middle_filling.rearrange(data, form, cuts).text(), form).text() == data


def plain_fingerprint(text: str | None) -> int:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0D]+", lower)
    hashes = [xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(codes: dict[int, int], radius: int) -> dict[int, int]:
    """Smallest id that links between all pairs lead to."""
    first = {i: i for i in codes}
    links = [(i, j) for i, j in combinations(codes, 2) if (codes[i] ^ codes[j]).bit_count() <= radius]
    for _ in codes:
        for i, j in links:
            first[i] = first[j] = min(first[i], first[j])
    return first


def test_fingerprints_and_their_groups_follow_the_definition(docs, empty):
    want = {BIG + i: plain_fingerprint(t) for i, t in enumerate(TEXTS)}
    found = fingerprints.group_documents(docs).collect()
    assert len(found) == len(TEXTS) + 2
    first = groups(want, 2)
    for row in found:
        if row["doc_id"] is not None:
            assert row["fingerprint"] % (1 << 64) == want[row["doc_id"]] and row["component_id"] == first[row["doc_id"]]
    assert fingerprints.group_documents(empty).count() == 0


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_links_connect_what_all_pairs_would(spark, radius):
    codes = [RANDOM.getrandbits(64) for _ in range(8)]
    for _ in range(90):
        flipped = sum(1 << b for b in RANDOM.sample([0, 1, 2, 3, 62, 63], RANDOM.randint(1, 4)))
        codes.append(RANDOM.choice(codes) ^ flipped)
    signed = {c - (1 << 64) if c >> 63 else c: c for c in codes}
    table = spark.createDataFrame([(c,) for c in signed], "code long")
    links = [(r["a"], r["b"]) for r in fingerprints.link_fingerprints(table, radius).collect()]
    assert all((signed[a] ^ signed[b]).bit_count() <= radius for a, b in links)
    first = {c: c for c in signed}
    for _ in signed:
        for a, b in links:
            first[a] = first[b] = min(first[a], first[b])
    assert first == groups(signed, radius)


def plain_runs(words: list[str], least_length: int, least_repeats: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of each run, by comparing the words with themselves at every distance."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words)):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least_length, least_repeats * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


@pytest.mark.parametrize("least", [(6, 4), (2, 2), (4, 3)])
def test_runs_equal_brute_force(least):
    for _ in range(700):
        texts = []
        for _ in range(RANDOM.randint(1, 4)):
            words = [RANDOM.choice("aabc") for _ in range(RANDOM.randint(0, 30))]
            texts.append(words + words[-RANDOM.randint(1, 5):] * RANDOM.randint(0, 5))
        found = word_runs.runs_of_texts([" ".join(t).encode() for t in texts], *least)
        assert [runs for runs, _, _ in found] == [plain_runs(t, *least) for t in texts]


def test_collapsed_texts_keep_each_phrase_once(spark, docs, empty):
    rows = {r["doc_id"]: r for r in word_runs.collapse_runs(docs).collect()}
    for i, text in enumerate(TEXTS):
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        runs = plain_runs(words, 6, 4) if len(words) < 1000 else [(0, 12000, 3)]
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        row = rows[BIG + i]
        assert [tuple(r) for r in row["runs"]] == runs and row["n_words"] == len(words)
        assert row["collapsed"] == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert word_runs.collapse_runs(empty).count() == 0


def test_the_longest_run_is_reported(spark):
    rows = [(1, "x a a a a a a b b b b b b c d c d c d c d"), (2, "no run at all"), (3, None)]
    found = {r["doc_id"]: r for r in periodic_runs(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[1][1:6] == (3, 13, 8, 2, 4000)
    assert found[1]["runs_sha256"] == sha256(b"1,6,1\n7,6,1\n13,8,2\n").hexdigest()
    assert found[1]["collapsed_sha256"] == sha256(b"x a b c d").hexdigest()
    assert found[2][1:6] == found[3][1:6] == (0, None, None, None, None)
    assert found[3]["runs_sha256"] == found[3]["collapsed_sha256"] == sha256(b"").hexdigest()
