"""URL rules, languages, near-duplicates, vectors and archives on rows made up for the tests."""

import io
import random
import zipfile

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import functions as F

from entitygraph.llm import archives, languages, near_duplicates, shingles, vectors
from entitygraph.llm.components import connected_components
from entitygraph.llm.url_filter import Rule, judge_url, url_host, url_path
from entitygraph.llm.vectors import link_vectors


def test_url_rules(spark):
    rules = [Rule("org", "/", "allow"), Rule("x.org", "/a", "block"), Rule("y.net", "", "block"), Rule("z.com", "/a*b/", "block")]
    urls = {
        "http://org/": "org/", "HTTP://Q.X.ORG/ab?x": "x.org/a", "http://borg/": None, "http://y.net": "y.net",
        "http://y.nets": None, "http://a/.x.org/a": None, "x.org/a": None, None: None, "": None,
        "http://z.com/a/long/b/": "z.com/a*b/", "http://z.com/ab": None, "http://é.org/" + "p" * 9000: "org/",
    }
    table = spark.createDataFrame([(url,) for url in urls], "url string")
    judged = table.select("url", judge_url(url_host(F.col("url")), url_path(F.col("url")), rules).alias("j"))
    assert {row["url"]: row["j"]["rule"] for row in judged.collect()} == urls


def test_languages_held_out(spark):
    draw = random.Random(3)
    stems = {"aa": "lo mi ra tu".split(), "bb": "gek zun fip wost".split()}
    text = lambda lang: " ".join("".join(draw.choices(stems[lang], k=draw.randint(1, 4))) for _ in range(20))
    rows = [(lang, text(lang)) for lang in stems for _ in range(60)]
    model = languages.train(spark.createDataFrame(rows + [(None, "x"), ("aa", None)], "lang string, text string"), F.col("text"), F.col("lang"))
    new = [(lang, text(lang)) for lang in stems for _ in range(30)] + [("und", None), ("und", ""), ("und", "12 !"), ("und", "½ ² Ⅷ ③")]
    table = spark.createDataFrame(new, "lang string, text string")
    found = table.select("lang", languages.identify(F.col("text"), model).alias("f")).collect()
    assert all(row["lang"] == row["f"]["lang"] and 0 <= row["f"]["score"] <= 1 for row in found)


def test_languages_of_many_copies_are_learned(spark):
    copied = {"aa": "lomi ratu mira", "bb": "gekzun fipwost", "cc": "hadde vöxli"}
    rows = [(lang, text) for lang, text in copied.items() for _ in range(400)] + [("dd", f"sprok{i} quen") for i in range(40)]
    table = spark.createDataFrame(rows, "lang string, text string")
    model = languages.train(table, F.col("text"), F.col("lang"), docs_per_language=4)
    found = table.distinct().select("lang", languages.identify(F.col("text"), model).alias("f")).collect()
    assert all(row["lang"] == row["f"]["lang"] for row in found)
    # Copies neither add to a language's words nor take the place of other texts.
    once = languages.train(table.distinct(), F.col("text"), F.col("lang"), docs_per_language=4)
    assert model == once


def test_terms_of_a_model_are_not_fetched_as_rows(spark, monkeypatch):
    rows = [("x", f"{a}{b} word") for a in "abcdefgh" for b in "ijklmnop"] + [("y", "other words")]
    docs = spark.createDataFrame(rows, "lang string, text string")
    fetched, collect = [], type(docs).collect

    def watched(frame):
        fetched.append(collect(frame))
        return fetched[-1]

    monkeypatch.setattr(type(docs), "collect", watched)
    model = languages.Classifier(languages.train(docs, F.col("text"), F.col("lang")))
    assert max(map(len, fetched)) <= 2
    assert len(model.words) == 64 + 3 and model.languages == ["x", "y"]
    assert model.predict(["ai word", "other"])[0] == ["x", "y"]


def test_near_duplicates_match_brute_force(spark):
    draw = random.Random(7)
    base = [" ".join(f"w{draw.randrange(500)}" for _ in range(80)) for _ in range(12)]
    texts = [None, "", "!", "one", "one", "One."]
    for text in base:
        words = text.split()
        texts.append(text)
        for edits in (0, 1, 2, 5, 30):
            changed = list(words)
            for _ in range(edits):
                changed[draw.randrange(80)] = "new"
            texts.append(" ".join(changed))
    # One large group whose texts are near the limit, so that not all of them are linked directly.
    texts += [" ".join("own" if i in (n % 40, 40 + n % 39) else f"c{i}" for i in range(80)) for n in range(60)]
    rows = [(i, text, "x") for i, text in enumerate(texts)] + [(None, "one", "x")]
    table = spark.createDataFrame(rows, "doc_id long, text string, bucket string")
    root = list(range(len(texts)))
    near = shingles.similarities([a or "" for a in texts for _ in texts], [b or "" for _ in texts for b in texts])
    for i, j in zip(*np.nonzero(near.reshape(len(texts), -1) >= 0.8)):
        low, high = sorted((root[i], root[j]))
        root = [low if r == high else r for r in root]
    found = near_duplicates.mark_duplicates(spark, table, F.col("doc_id"), F.col("text")).collect()
    assert {row["doc_id"]: row["group_id"] for row in found} == dict(enumerate(root)) | {None: 3}
    assert sum(row["kept"] for row in found) == len(set(root))
    kept = near_duplicates.drop_duplicates(spark, table, F.col("doc_id"), F.col("text"))
    assert kept.columns == table.columns and {row["doc_id"] for row in kept.collect()} == set(root)


def test_texts_of_a_large_group_are_hardly_copied(spark):
    def dealt(groups):
        rows = [(1, row, grp) for row, grp in enumerate(groups)] + [(2, 0, 5), (2, 1, 5)]
        members = spark.createDataFrame(rows, "bucket long, row long, grp long")
        return near_duplicates.deal_blocks(near_duplicates.open_members(members)).toPandas()

    # One outsider meets each part of the large group, whose texts are not copied.
    assert len(dealt([7] * 5000 + [9])) == 5000 + 20
    groups = [7] * 700 + [8] * 300 + [9] * 20
    blocks = dealt(groups)
    met = {(a, b) for _, block in blocks.groupby(["i", "j"]) for a in block["row"] for b in block["row"]}
    assert set(blocks["bucket"]) == {1}
    assert all((a, b) in met for a in range(len(groups)) for b in range(a) if groups[a] != groups[b])


def test_components(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, 101), (100, 101), (7, 7)] + [(200, i) for i in range(201, 230)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {i: 0 for i in range(51)} | {100: 100, 101: 100} | {i: 200 for i in range(200, 230)}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_vectors(spark):
    random_numbers = np.random.default_rng(5)
    vectors = random_numbers.normal(size=(40, 8))
    vectors = np.concatenate([vectors, vectors + random_numbers.normal(size=(40, 8)) * 0.12, vectors[:5]])
    odd = [None, [], [0.0] * 8, [float("nan")] * 8, [1.0] * 7 + [None]]
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)] + [(90 + i, v, 1) for i, v in enumerate(odd)] + [(99, vectors[0].tolist(), None)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    found = {row["vec_id"]: row["n_links"] for row in link_vectors(spark, table, F.col("vec_id"), F.col("embedding"), F.col("label"), 0.98).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (np.arange(85)[:, None] % 2 == np.arange(85) % 2)
    assert found == dict(enumerate(near.sum(axis=1) - 1)) | {i: 0 for i in (90, 91, 92, 93, 94, 99)}


def test_vectors_in_several_cells(spark):
    numbers = np.random.default_rng(11)
    # Points along an arc, so that many links cross from one cell to another, and others far from it.
    angles = np.sort(numbers.uniform(0, 1.5, 150))
    arc = np.stack([np.cos(angles), np.sin(angles), *numbers.normal(size=(2, 150)) * 0.05], axis=1)
    vectors = np.concatenate([arc, numbers.normal(size=(150, 4))])
    table = spark.createDataFrame([(i, v.tolist(), 0) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1)[:, None]
    near = unit @ unit.T >= 0.995
    root = np.arange(300)
    while (lower := np.where(near, root, 300).min(axis=1)).tolist() != root.tolist():
        root = lower
    found = link_vectors(spark, table, F.col("vec_id"), F.col("embedding"), F.col("label"), 0.995, per_pivot=15).collect()
    assert {row["vec_id"]: (row["n_links"], row["component_id"]) for row in found} == dict(enumerate(zip(near.sum(axis=1) - 1, root)))


def test_vectors_in_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_VALUES", 6 * 20)
    numbers = np.random.default_rng(3)
    points = numbers.normal(size=(240, 6))
    points[120:] = points[:120] + numbers.normal(size=(120, 6)) * 0.1
    labels = np.arange(240) % 120 % 3
    rows = [(i, v.tolist(), f"label {label}") for i, (v, label) in enumerate(zip(points, labels))]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label string")
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    near = (unit @ unit.T >= 0.98) & (labels[:, None] == labels)
    found = link_vectors(spark, table, F.col("vec_id"), F.col("embedding"), F.col("label"), 0.98, per_pivot=25).collect()
    assert {row["vec_id"]: row["n_links"] for row in found} == dict(enumerate(near.sum(axis=1) - 1))


def test_vectors_far_from_all_pivots_are_not_multiplied():
    numbers = np.random.default_rng(4)
    points = numbers.normal(size=(1000, 64))
    batch = pd.DataFrame({"family": 7, "size": 64, "label": 1, "key": range(1000), "n": 1, "vector": list(points)})
    pivots = {(7, 64): points[:100] / np.linalg.norm(points[:100], axis=1)[:, None]}
    placed = pd.concat(vectors.assign_cells(iter([batch]), pivots, 0.2))
    assert len(placed) == 1000
    assert all(own > max(earlier, default=-1) for own, *earlier in placed["cells"])


def test_archives(spark):
    long_page = "<p>" + "é" * 200
    pages = [(1, "http://a/ b", long_page), (2, None, long_page), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (None, "u", "x")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string")
    path = f"{spark.sparkContext.getCheckpointDir()}/archives"
    archives.write_packages(table, F.col("page_id"), F.col("url"), F.col("html"), path)
    found = archives.read_packages(spark, path).collect()
    assert len(found) == 6
    by_id = {row["record_id"]: row for row in found}
    assert by_id["urn:page:2"]["refers_to"] == "urn:page:1" and by_id["urn:page:2"]["size"] == 403
    assert bytes(by_id["urn:page:1"]["payload"]).decode() == long_page
    assert [r["record_id"] for r in found if r["record_type"] == "revisit"] == ["urn:page:2"]


def test_paths_are_named_as_arrow_knows_them():
    names = ["file:/a/b", "file:///a/b", "s3a://bucket/a", "s3n://bucket/a", "s3://bucket/a", "hdfs://host/a"]
    assert [archives.arrow_path(name) for name in names] == ["file:///a/b"] * 2 + ["s3://bucket/a"] * 3 + ["hdfs://host/a"]


def test_large_directories_are_read():
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        for i in range(66_000):
            package.writestr(zipfile.ZipInfo(str(i)), b"%d" % i)
    reader = pa.PythonFile(file, "r")
    members = archives.read_directory(reader)
    assert len(members) == 66_000
    assert archives.read_at(reader, archives.data_start(reader, members[-1]), members[-1].size) == b"65999"
