"""Merkle paths against a plain tree over the same rows."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import functions as F

from rollfeat.llm import manifest


def _hash(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def _plain_tree(leaves):
    """The root, and each leaf's neighbours on its way up."""
    proofs, places, nodes = [[] for _ in leaves], list(range(len(leaves))), list(leaves)
    while len(nodes) > 1:
        for i, place in enumerate(places):
            if place ^ 1 < len(nodes):
                proofs[i].append(nodes[place ^ 1])
            places[i] = place // 2
        nodes = [_hash(*nodes[i:i + 2]) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


def _plain(rows):
    """{(lang, id): (subroot, root, proof)} of rows (id, lang, leaf)."""
    langs = sorted({lang for _, lang, _ in rows}, key=lambda v: (v is not None, (v or "").encode()))
    trees = {lang: sorted((i, leaf) for i, other, leaf in rows if other == lang) for lang in langs}
    built = {lang: _plain_tree([leaf for _, leaf in trees[lang]]) for lang in langs}
    root, tops = _plain_tree([built[lang][0] for lang in langs])
    return {(lang, i): (built[lang][0], root, _hash(*proof, *top))
            for lang, top in zip(langs, tops) for (i, _), proof in zip(trees[lang], built[lang][1])}


def _found(df):
    steps = F.col("steps")
    return df.withColumns({"proof": manifest.proof_digest(steps), "folded": manifest.fold(F.col("leaf"), steps)}).collect()


def test_paths_equal_a_plain_tree(spark):
    sizes = {None: 3, "": 1, "a": 1024, "b": 1025, "ä": 2, "z": 2500}
    rows = [(k * 977 - 40_000, lang, _hash(str(lang), str(k))) for lang, size in sizes.items() for k in range(size)]
    leaves = spark.createDataFrame(rows, "doc_id long, lang string, leaf string").withColumns({"size": F.lit(1), "tree": F.lit(2)})
    found, plain = _found(manifest.merkle_paths(leaves.repartition(5))), _plain(rows)
    assert len(found) == len(rows)
    for r in found:
        assert (r.subroot, r.root, r.proof) == plain[r.lang, r.doc_id] and r.folded == r.root and (r["size"], r.tree) == (1, 2)


def test_altered_repeated_and_nameless_rows(spark):
    rows = [(1, "a", _hash("1")), (1, "a", _hash("1")), (2, "a", _hash("2")), (2, "a", _hash("other")), (None, "a", _hash("3")), (4, None, _hash("4"))]
    found = _found(manifest.merkle_paths(spark.createDataFrame(rows, "doc_id long, lang string, leaf string")))
    first = min(_hash("2"), _hash("other"))
    plain = _plain([(1, "a", _hash("1")), (2, "a", first), (4, None, _hash("4"))])
    assert len(found) == len(rows)
    for r in found:
        if r.doc_id is None:
            assert r.root is None and r.folded is None
        else:
            assert (r.subroot, r.root, r.proof) == plain[r.lang, r.doc_id]
            assert (r.folded == r.root) == (r.doc_id != 2 or r.leaf == first)


def test_leaf_keeps_values_apart(spark):
    row = spark.createDataFrame([("a", "é", None, "")], "a string, b string, c string, d string").select(
        manifest.leaf_hash(*map(F.col, "abcd"))).first()
    assert row[0] == _hash("1:a2:é-0:")


def test_manifest_of_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, lang string, n_chars long, text string")
    assert manifest.dataset_manifest(docs).collect() == []


def test_documents_table(spark, small_dir):
    found = manifest.dataset_manifest_job(spark, small_dir).collect()
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").collect()
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    plain = _plain([(d.doc_id, d.lang, _hash(*(field(d[c]) for c in manifest.COLUMNS))) for d in docs])
    assert {(r.lang, r.doc_id): (r.subroot, r.root) for r in found} == {k: v[:2] for k, v in plain.items()}
