"""The text operators against brute force, round trips and hand-made cases.
All texts are made up for the tests."""

import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from tokenizers import Tokenizer

from orderlake.llm import (
    bpe,
    decontaminate,
    edit_distance,
    frames,
    lines,
    main_text,
    near_bits,
    nearest,
    personal_data,
    quality,
    simhash,
    substrings,
    token_counts,
)

SCHEMA = "doc_id long, text string, n_tokens string, score string, fp string"
ODD = [
    "",
    None,
    " \n\t ",
    "<|endoftext|>ends here<|startoftext|>",
    "ΣΑΣ İstanbul é \x1c a\x1db",
    "日本語 text 123 ٣٤",
    "it's I'VE don't't",
    "x" * 3000,
    "á ́b",
    "same again",
    "same again",
]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts with repeated and null ids, and columns named like results."""
    ids = [*range(len(ODD) - 2), 3, None]
    return spark.createDataFrame([(i, t, "x", None, "y") for i, t in zip(ids, ODD)], SCHEMA)


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def docs(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


def words(draw, count, vocabulary=400):
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(count))


def test_encoding_and_decoding_equal_the_library(odd, library):
    rows = bpe.encode_texts(odd).collect()
    got = Counter((r.doc_id, tuple(np.frombuffer(r.token_ids, "<u4").tolist()), r.decoded) for r in rows)
    want = Counter()
    for r in odd.collect():
        ids = library.encode(r.text or "", add_special_tokens=False).ids
        want[(r.doc_id, tuple(ids), library.decode(ids, skip_special_tokens=False))] += 1
    assert got == want


def test_token_counts_equal_the_library(odd, library):
    got = Counter((r.doc_id, r.n_tokens) for r in token_counts.count_tokens(odd).collect())
    assert got == Counter((r.doc_id, len(library.encode(r.text or "", add_special_tokens=False).ids)) for r in odd.collect())


@pytest.mark.parametrize("chunk, overlap", [(40, 3), (100, 10), (1000, 50)])
def test_spliced_chunks_give_the_tokens_of_the_whole_text(library, chunk, overlap):
    draw = random.Random(chunk)
    text = " ".join("".join(draw.choices("abcé,'", k=draw.randint(1, 90))) for _ in range(60))
    want = [a for a, _ in library.encode(text, add_special_tokens=False).offsets]
    assert token_counts.token_starts(library, text, chunk, overlap).tolist() == want


def test_fingerprint_follows_its_definition():
    text = "The  Cat\tsat on the cat sat ON the mat"
    parts = [w.decode() for w in text.encode().lower().split()]
    hashes = [xxhash.xxh64_intdigest(" ".join(parts[i : i + 3]), 42) for i in range(len(parts) - 2)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) % (1 << 64) == want
    assert simhash.fingerprint("Two Words") % (1 << 64) == xxhash.xxh64_intdigest("two words", 42)
    assert simhash.fingerprint(" \n") == 0


@pytest.mark.parametrize("most", [4096, 4])
def test_close_fingerprints_are_linked_as_by_brute_force(spark, monkeypatch, most):
    draw = np.random.default_rng(5)
    centers = draw.integers(0, 1 << 63, 6, dtype=np.uint64)
    flips = (np.uint64(1) << draw.integers(0, 63, (300, 3), dtype=np.uint64)).sum(axis=1, dtype=np.uint64)
    values = np.unique(np.concatenate([centers[draw.integers(0, 6, 300)] ^ flips, draw.integers(0, 1 << 63, 50, dtype=np.uint64)])).view(np.int64)
    groups = near_bits.candidate_groups(spark.createDataFrame([(int(v),) for v in values], "fp long"), most=most)
    found = {r.node: r.component for r in frames.components(simhash.close_links(groups, 3)).collect()}
    close = np.bitwise_count(values.view(np.uint64)[:, None] ^ values.view(np.uint64)) <= 3
    root = near_bits.joined(len(values), *np.nonzero(close))
    assert {int(v): int(values[root == r].min()) for v, r in zip(values, root) if (root == r).sum() > 1} == found


def test_long_chains_of_links_are_one_component(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.component for r in frames.components(links).collect()}
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_near_duplicates_keep_one_of_each_group(spark, odd):
    text = words(random.Random(1), 400)
    rows = docs(spark, [text, "something else entirely", text + " ", None, ""])
    assert sorted(r.doc_id for r in simhash.keep_one_of_each_group(rows).collect()) == [0, 1, 3]
    assert simhash.near_duplicates(odd).count() == len(ODD)


def test_edit_distance_equals_the_full_table():
    draw = random.Random(3)
    for _ in range(1500):
        a, b = ("".join(draw.choices("abc", k=draw.randint(0, 12))) for _ in range(2))
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        most = draw.randint(0, 12)
        assert edit_distance.within_edits(a, b, most) == (row[-1] <= most)


def test_similarity_of_texts_is_that_of_the_distance_table():
    draw = random.Random(8)
    for _ in range(500):
        a = words(draw, draw.randint(1, 12), 50).split(" ")
        b = [draw.choice(a) if draw.random() < 0.2 else x for x in a][draw.random() < 0.3 :]
        a, b = " ".join(a), " ".join(b)
        most = int(0.2 * max(len(a), len(b)) + 1e-9)
        assert edit_distance.similar(a, b, 0.8) == edit_distance.within_edits(a, b, most)


def test_pairs_compared_together_are_judged_like_single_ones():
    draw = random.Random(15)
    a, b = ["", "", "x", "long " * 500], ["", "y", "x", "long " * 490]
    for _ in range(400):
        text = [draw.choice("abcdé ") for _ in range(draw.choice((1, 5, 40, 200)))]
        a.append("".join(text))
        for place in draw.choices(range(len(text)), k=draw.randrange(len(text) // 3 + 1)):
            text[place] = draw.choice(("", "b", "日 c"))
        b.append("".join(text))
    found = edit_distance.similar_pairs(a, b, 0.8).tolist()
    assert found == [edit_distance.similar(x, y, 0.8) for x, y in zip(a, b)] and 0 < sum(found) < len(a)


def test_far_pairs_leave_the_distance_tables_early(monkeypatch):
    monkeypatch.setattr(edit_distance, "CHECKED", 8)
    draw, passage = random.Random(18), "one passage that many lines have in common"
    a = ["".join(draw.choices("abcde ", k=draw.randrange(5, 120))) for _ in range(600)]
    b = ["".join(draw.choices("abcde ", k=len(x))) if i % 2 else "".join(draw.choice("xyz") if draw.random() < 0.2 else c for c in x) for i, x in enumerate(a)]
    a, b = ([x + passage * (i % 3) for i, x in enumerate(side)] for side in (a, b))
    found = edit_distance.similar_pairs(a, b, 0.8).tolist()
    assert found == [edit_distance.similar(x, y, 0.8) for x, y in zip(a, b)] and 100 < sum(found) < 500


def test_repeated_lines_keep_their_first_occurrence(spark, odd):
    draw = random.Random(4)
    a, b, c, d = (words(draw, 300, 5000) for _ in range(4))
    changed = a.replace(a.split()[150], "other", 1)
    rows = docs(spark, [f"{a}\n{b}\n\n--", f"{a.upper()}!\n{c}", f"{changed}\n{d}", a, "--\n--", None, "", f"{d}\n{d}"])
    kept = {r.doc_id: r.text for r in lines.without_repeated_lines(rows).collect()}
    assert kept == {0: f"{a}\n{b}\n\n--", 1: c, 2: d, 4: "--\n--", 5: None, 6: ""}
    assert lines.without_repeated_lines(odd).columns == odd.columns


def test_lines_with_one_or_two_other_words_are_repeats(spark):
    draw = random.Random(12)
    texts = []
    for i in range(120):
        line = [f"w{draw.randrange(1000, 9999)}" for _ in range((10, 17, 32, 60)[i % 4])]
        texts.append(" ".join(line))
        for place in draw.sample(range(len(line)), 1 + i // 4 % 2):
            line[place] = "other"
        texts.append(" ".join(line))
    kept = {r.doc_id for r in lines.without_repeated_lines(docs(spark, texts)).collect()}
    assert kept >= set(range(0, 240, 2)) and len(kept) <= 122


def test_simhashes_tell_changed_lines_from_others_with_common_words():
    draw = random.Random(16)

    def near(others):
        """Share of line pairs with so many of 50 words in place of each other whose SimHashes are near."""
        texts = []
        for _ in range(400):
            line = [f"w{draw.randrange(1000, 9999)}" for _ in range(50)]
            texts += [" ".join(line).encode(), " ".join(line[others:] + [f"w{draw.randrange(1000, 9999)}" for _ in range(others)]).encode()]
        bits = np.stack(lines.Lines(texts).simhashes(), axis=-1).reshape(400, 2, -1)
        return (np.bitwise_count(bits[:, 0] ^ bits[:, 1]).sum(axis=-1) <= lines.FAR).mean()

    assert near(10) > 0.99 and near(40) < 0.1


def test_groups_of_many_lines_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(lines, "MOST", 4)
    line = words(random.Random(13), 40, 5000)
    rows = docs(spark, [f"{line} end{i}" for i in range(15)])
    assert [r.doc_id for r in lines.without_repeated_lines(rows).collect()] == [0]


def _plain(text):
    patterns = (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
    )
    found = []
    for kind, pattern in enumerate(patterns):
        for m in re.finditer(pattern, text):
            digits = [int(c) for c in m[0] if c.isdigit()]
            luhn = sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits[::-1]))
            good = (True, kind != 1 or all(int(p) < 256 for p in m[0].split(".")), 14 <= len(digits) <= 19 and luhn % 10 == 0, 10 <= len(digits) <= 15)
            if good[kind]:
                found.append((m.start(), kind, m.end()))
    return sorted(found)


def test_plain_personal_data_equals_the_patterns():
    draw = random.Random(6)  # made-up fragments of identifiers
    parts = ["a@b.c", "@", "a", ".", "-", "+", "1", "23", "4111 1111 1111 1111", " ", "255", "(", "é", "x@y", "+49 30 1234567 8", "b" * 70]
    for _ in range(8000):
        text = "".join(draw.choices(parts, k=draw.randint(0, 14)))
        assert personal_data.plain_spans(text) == _plain(text)


@pytest.mark.parametrize(
    "text, kind, place",  # made-up identifiers
    [
        ("mail jo.e (at) example (dot) com now", "email", "jo.e (at) example (dot) com"),
        ("jo at mail dot example dot org", "email", "jo at mail dot example dot org"),
        ("on plus four nine three zero one two three four five six", "phone", "plus four nine three zero one two three four five six"),
        ("j​oe@exаmple.com", "email", "j​oe@exаmple.com"),
        ("a ４１１１ 1111 1111 1111", "card", "４１１１ 1111 1111 1111"),
    ],
)
def test_disguised_personal_data_is_found_in_place(text, kind, place):
    (span,) = personal_data.spans(text)
    assert (span["kind"], text[span["start"] : span["end"]], span["plain"]) == (kind, place, False)


def test_plain_prose_holds_no_disguised_data(odd):
    assert personal_data.spans("We met at noon. One dot is at the end, look at example.com") == []
    assert personal_data.find_personal_data(odd).count() == len(ODD)


def test_benchmark_questions_are_found_with_other_values(spark, odd):
    question = "Yesterday Anna bought 12 apples and 5 pears, then gave 12 apples to her brother who lives 30 km away from the town"
    broken = "bought 12 apples and 5 pears, then gave 13 apples"  # ten words, but the values no longer repeat
    items = spark.createDataFrame([(1, question), (2, "too short"), (3, None)], "item_id long, text string")
    rows = docs(spark, ["Before that. " + question.replace("12", "40").replace("30 km", "7 mi"), "Nothing of it here", None, "", broken])
    assert [(r.doc_id, r.item_id) for r in decontaminate.contaminated(rows, items).collect()] == [(0, 1)]
    assert decontaminate.without_benchmark(rows, items).count() == 4
    assert decontaminate.contaminated(odd, items.limit(0)).count() == 0


@pytest.mark.parametrize("crowded", [500, 1])
def test_repeated_passages_are_removed_as_by_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(substrings, "CROWDED", crowded)
    draw = random.Random(8)
    base = words(draw, 90)
    texts = ["a " * 36, "a " * 35, "b c " * 40, None, "", base, base, "new " + base[60:300], words(draw, 60), base[200:] + " end", "z " * 34]
    split = [(t or "").encode().split() for t in texts]
    seen = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    got = {r.doc_id: r for r in substrings.remove_repeats(docs(spark, texts)).collect()}
    for i, w in enumerate(split):
        gone = {k for j in range(len(w) - 34) if seen[tuple(w[j : j + 35])] > 1 for k in range(j, j + 35)}
        kept = b" ".join(x for k, x in enumerate(w) if k not in gone).decode()
        assert (got[i].n_words, got[i].n_removed, got[i].kept) == (len(w), len(gone), kept)


def test_single_short_texts_have_windows_only_from_the_full_length_on():
    for count in range(38):
        owner, at, many, _ = substrings._super_kmers([words(random.Random(count), count).encode()], 35)
        assert many.sum() == max(0, count - 34) and len(owner) == len(at) == len(many)


def test_quality_is_learned_from_labels_that_are_not_held_out(spark, odd):
    draw = random.Random(9)
    texts = [words(draw, 150) if i % 3 else words(draw, 150).upper().replace(" ", "!! ") for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(240)], "doc_id long, quality int")
    rows = quality.scored(docs(spark, texts), labels).withColumn("held_out", quality.held_out()).where("held_out").collect()
    assert len(rows) > 20 and all((r.score >= 0.3) == (r.doc_id % 3 > 0) for r in rows)
    scores = [r.score for r in quality.scored(odd, labels.limit(0)).collect()]
    assert Counter(scores) == {0.5: len(ODD) - 3, 0.0: 3}


def test_nearest_vectors_equal_a_full_comparison(spark):
    draw = np.random.default_rng(10)
    vectors = [draw.normal(0, 1, 8).round(1).tolist() for _ in range(120)]
    vectors[3], vectors[10], vectors[20], vectors[30] = None, [1.0, None], [float("nan")] * 8, vectors[31]
    rows = spark.createDataFrame([(i, v, 1) for i, v in enumerate(vectors)] + [(None, [1.0], 2)], "vec_id long, embedding array<double>, rank int")
    got = {(r.query_id, r["rank"]): (r.vec_id, r.score) for r in nearest.nearest(rows, rows.vec_id % 10 == 0).collect()}
    whole = {i: np.floor(256 * np.array(v)).astype(int) for i, v in enumerate(vectors) if i not in (3, 10, 20)}
    want = {}
    for q in (i for i in whole if i % 10 == 0):
        order = sorted((-int(whole[q] @ w), i) for i, w in whole.items() if i != q)[:5]
        want |= {(q, n): (i, -s) for n, (s, i) in enumerate(order, 1)}
    assert got == want
    assert nearest.nearest(rows.limit(0), rows.vec_id % 10 == 0).count() == 0


def test_main_text_leaves_out_what_surrounds_it(spark):
    page = (
        "<html><head><title>T</title></head><body><header>Shop</header><nav><a>Home</a></nav><article><h1>One &amp; all</h1>"
        "<p>First <b>bold</b>\n line<br>next<p>See <a href='x>y'>this</a>.<aside>Buy now</aside><div class='user-comments'>Nice!</div>"
        "<script>if (a<b) {}</script><ul><li>item</ul></article><div class=ad>Cheap shoes for everyone in town today</div><footer>End</footer>"
    )
    rows = spark.createDataFrame([(1, "u", page), (2, None, None), (None, "v", ""), (2, "w", "plain &lt;text&gt;")], "page_id long, url string, html string")
    got = {(r.page_id, r.url): r.text for r in main_text.extract_main_text(rows).collect()}
    assert got == {(1, "u"): "One & all\nFirst bold line next\nSee this.\nitem", (2, None): "", (None, "v"): "", (2, "w"): "plain <text>"}


def test_main_text_is_found_without_a_marked_article():
    page = "<body><div id='sidebar'>many words in the side bar of the page</div><div><h2>Title</h2><p>One two three four.</p><form>Name</form><p>Five six.</p></div>"
    assert main_text.main_text(page, main_text.USUAL) == "Title\nOne two three four.\nFive six."


@pytest.mark.parametrize(
    "apply",
    [
        bpe.encode_texts,
        token_counts.count_tokens,
        simhash.keep_one_of_each_group,
        lines.without_repeated_lines,
        personal_data.personal_data_report,
        substrings.remove_repeats,
    ],
)
def test_empty_tables_give_empty_results(odd, apply):
    assert apply(odd.limit(0)).count() == 0
