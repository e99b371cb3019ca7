"""The dataset manifest against a plain recursive tree. All rows are made up."""

from hashlib import sha256

import pytest

from orderlake.llm import manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, n_now long, root string"


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def up(nodes, place):
    """Root of a list of nodes, and the siblings of the one at ``place``."""
    siblings = []
    while len(nodes) > 1:
        pair = nodes[place // 2 * 2 : place // 2 * 2 + 2]
        siblings += [(place % 2, pair[1 - place % 2])] if len(pair) == 2 else [(0, "")]
        nodes, place = [h(*nodes[i : i + 2]) for i in range(0, len(nodes), 2)], place // 2
    return nodes[0], siblings


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda n: (n is not None, (n or "").encode()))
    trees = {n: sorted(groups[n], key=lambda r: r[0]) for n in names}
    tops = [up([leaf(r[:5]) for r in trees[n]], 0)[0] for n in names]
    found = []
    for i, name in enumerate(names):
        for j, row in enumerate(trees[name]):
            subroot, own = up([leaf(r[:5]) for r in trees[name]], j)
            root, above = up(tops, i)
            node = leaf((*row[:3], row[5], row[4]))
            for right, other in own + above:
                node = h(other, node) if right else h(node, other)
            found.append((row[0], leaf(row[:5]), subroot, root, h(*(s for _, s in own + above)), node, node == root))
    return found


@pytest.mark.parametrize("levels", [1, 3, 10])
def test_every_column_equals_a_plain_tree(spark, levels):
    rows = [(i, f"s{i % 3}", ["en", "de", None, "é"][i % 7 % 4], i * 2, f"tëxt {i}\n" * (i % 4), i * 2 + (i % 5 == 0), "x") for i in range(61)]
    rows += [(900, None, "zz", None, None, None, None), (-5, "", "en", 7, "", 7, ""), (901, "a", "", 1, "b" * 100_000, 2, "y")]
    got = manifest.checked_rows(spark.createDataFrame(rows, SCHEMA).repartition(5), {"n_chars": "n_now"}, levels=levels).collect()
    assert sorted(map(tuple, got)) == sorted(expected(rows))
    assert {r.doc_id for r in got if not r.verified} == {r[0] for r in rows if r[3] != r[5]}


def test_single_and_repeated_rows_and_an_empty_table(spark):
    one = (1, "a", "en", 3, "abc", 3, "r")
    assert list(map(tuple, manifest.checked_rows(spark.createDataFrame([one], SCHEMA)).collect())) == expected([one])
    twice = manifest.checked_rows(spark.createDataFrame([one, one], SCHEMA)).collect()
    assert sorted(map(tuple, twice)) == sorted(expected([one, one]))
    assert manifest.checked_rows(spark.createDataFrame([], SCHEMA)).count() == 0
