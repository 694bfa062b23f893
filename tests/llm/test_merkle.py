"""The manifest's digests and proofs against a plain tree in Python."""

import hashlib
import zlib

import pytest

from touchline.llm import merkle, queries

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, tree string, digest string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf_of(row):
    def field(value):
        return "-" if value is None else f"{len(str(value).encode())}:{value}"
    doc_id, text, lang, source, n_chars = row[:5]
    return h(*map(field, (doc_id, source, lang, n_chars, text)))


def climb(leaves):
    """The root, and for each leaf the (left, right) digests of every level."""
    paths, members, nodes = [[] for _ in leaves], [[k] for k in range(len(leaves))], leaves
    while len(nodes) > 1:
        runs = [range(k, min(k + 8, len(nodes))) for k in range(0, len(nodes), 8)]
        for run in runs:
            for k in run:
                for leaf in members[k]:
                    paths[leaf].append(("".join(nodes[run[0]:k]), "".join(nodes[k + 1:run[-1] + 1])))
        members = [[leaf for k in run for leaf in members[k]] for run in runs]
        nodes = [h(*(nodes[k] for k in run)) for run in runs]
    return nodes[0], paths


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf_of(r))):
        groups.setdefault(row[2], []).append(row)
    names = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    grown = [climb([leaf_of(r) for r in groups[g]]) for g in names]
    root, tops = climb([subroot for subroot, _ in grown])
    out = []
    for name, (subroot, paths), top in zip(names, grown, tops):
        for row, path in zip(groups[name], paths):
            path = path + top
            changed = row[0] is not None and zlib.crc32(str(row[0]).encode()) % 3 == 0 and row[1] is not None
            small = "".join(c.lower() if "A" <= c <= "Z" else c for c in row[1]) if changed else row[1]
            node = leaf_of((row[0], small, *row[2:]))
            for left, right in path:
                node = h(left, node, right)
            out.append((row[0], leaf_of(row), subroot, root, h(*(a + b for a, b in path)), node, node == root))
    return sorted(out, key=str)


def run(spark, folder, rows):
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    return sorted((tuple(r) for r in queries.dataset_manifest(spark, folder).collect()), key=str)


def test_equals_a_plain_tree_with_nulls_repeats_and_clashing_columns(spark, scratch_dir):
    rows = [(k, f"Text {k} Été" if k % 7 else None, "en" if k % 3 else "dé", "web", k, "x", "y") for k in range(150)]
    rows += [(500, "Alone", "fr", None, None, None, None), (501, "", None, "web", 0, "", ""), (None, "No id", None, None, 1, "", "")]
    rows += [rows[4], rows[4], (4, "other text", "en", "web", 3, "", ""), (600, "LONG " * 200_000, "en", "web", 1, "", "")]
    found = run(spark, scratch_dir, rows)
    assert found == expected(rows)
    assert {verified for *_, verified in found} == {True, False}


@pytest.mark.parametrize("count", [0, 1, 8, 9, 65])
def test_one_group_of_any_size(spark, scratch_dir, count):
    rows = [(k, f"T{k}", "en", "web", 2, "", "") for k in range(count)]
    assert run(spark, scratch_dir, rows) == (expected(rows) if rows else [])


def test_any_change_of_a_row_changes_its_digest(spark):
    rows = spark.createDataFrame([("ab", "c"), ("a", "bc"), (None, "abc"), ("-", "abc"), ("", "abc")], "a string, b string")
    assert rows.select(merkle.row_digest(rows.a, rows.b)).distinct().count() == 5
