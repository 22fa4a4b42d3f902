"""Text operators against brute force, exact round trips and held-out rows; all texts are made up for the tests."""

import hashlib
import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from pulmo.llm import edit_fingerprints, hilbert_shards, jaccard_join, mixing, nearest_vectors, packing, quality
from pulmo.llm import queries, secrets, tables, toxicity, url_rules

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def _words(draw, n):
    return " ".join(draw.choice(["tree", "Stone", "river", "ash", "owl", "gate", "moss", "é", "lamp"], n))


@pytest.fixture(scope="module")
def docs(spark):
    """Random texts with copies, near copies, nulls, empty and one-word texts, and a long one."""
    draw = np.random.default_rng(3)
    texts = [_words(draw, int(n)) for n in draw.integers(1, 400, 60)]
    near = []
    for text in texts[:25]:
        words = text.split()
        words[len(words) // 2] = "changed"
        near.append(" ".join(words))
    texts += near + texts[:10] + texts[3:4] * 20 + [None, "", " \n ", "one", "one", "ONE", _words(draw, 20_000)]
    rows = [(i, t, "en", None if i % 11 == 0 else f"s{i % 3}", None if t is None else len(t)) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).repartition(5).cache()


def _sets(rows, n):
    found = {}
    for row in rows:
        words = [w.lower() for w in WORD.findall(row["text"] or "")]
        width = min(n, len(words))
        found[row["doc_id"]] = {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()
    return found


@pytest.mark.parametrize("n,percent", [(3, 90), (5, 80), (2, 50)])
def test_similar_groups_equal_all_pairs(docs, n, percent):
    sets = _sets(docs.collect(), n)
    near = {a: {b for b in sets if a != b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])}
            for a in sets}
    least = {}
    for start in sorted(sets):
        front = [start]
        while front:
            at = front.pop()
            if at not in least:
                least[at] = start
                front += near[at]
    for row in jaccard_join.similar_groups(docs, n, percent).collect():
        key = row["doc_id"]
        assert (row["n_shingles"], row["n_links"], row["component_id"]) == (len(sets[key]), len(near[key]), least[key])


@pytest.mark.parametrize("percent", [80, 90])
def test_matching_sets_share_a_signature(percent):
    draw, scheme = np.random.default_rng(percent), jaccard_join.PartEnum(percent)
    for size in [1, 5, 9, 12, 20, 33, 60, 150, 700, 3000] * 8:
        union = draw.integers(0, 2**63, size, dtype=np.uint64)
        cut = size - -(-size * percent // 100)
        split = draw.integers(0, cut + 1)
        one, other = union[split:], np.concatenate([union[:split], union[cut:]])
        assert set(scheme.signatures(one).tolist()) & set(scheme.signatures(other).tolist())


@pytest.mark.parametrize("size", [20, 24, 30, 60, 300])
def test_unrelated_sets_share_no_signature(size):
    draw, scheme = np.random.default_rng(size), jaccard_join.PartEnum(80)
    signed = [set(scheme.signatures(draw.integers(0, 2**63, size, dtype=np.uint64)).tolist()) for _ in range(300)]
    assert len(set().union(*signed)) == sum(map(len, signed))


def test_repeated_sets_keep_their_groups_apart():
    rows = [(signature, node) for signature, pair in enumerate([(1, 2), (3, 4), (5, 6)]) for node in pair * 2]
    signature, node = np.array(rows + [(9, 2), (9, 1), (10, 7), (11, 8), (11, 8)]).T
    groups, met = {}, jaccard_join.meetings(signature.astype(np.uint64), node)
    for group, node in zip(*met):
        groups.setdefault(group, []).append(node)
    assert sorted(groups.values()) == [[1, 2], [3, 4], [5, 6]]


@pytest.mark.parametrize("sets", [1, 40, 3_000])
def test_packed_signatures_come_back(sets):
    draw = np.random.default_rng(sets)
    signature, node = draw.integers(0, 2**64, 3_000, dtype=np.uint64), draw.integers(0, sets, 3_000)
    back, nodes = jaccard_join.unpack(*jaccard_join.pack(signature, node))
    told = signature & np.uint64(2 ** (8 * jaccard_join.TOLD) - 1)
    assert sorted(zip(back.tolist(), nodes.tolist())) == sorted(zip(told.tolist(), node.tolist()))


def test_groups_do_not_depend_on_buckets(docs, monkeypatch):
    one = sorted(map(tuple, jaccard_join.similar_groups(docs).collect()))
    monkeypatch.setattr(jaccard_join, "GATHERED", 1_000)
    assert sorted(map(tuple, jaccard_join.similar_groups(docs).collect())) == one


def test_short_sets_are_near_their_matches_only():
    draw = np.random.default_rng(5)
    for size in (4, 20, 31, 32, 38, 39, 200):
        one = np.sort(draw.integers(0, 2**63, size, dtype=np.uint64))
        match = one[:-(-size * 80 // 100)]
        others = [np.sort(draw.integers(0, 2**63, n, dtype=np.uint64)) for n in (20, 31, 35, 200)]
        near = jaccard_join._may_match([jaccard_join.sketch(s, 80) for s in (one, match, *others)], 80)
        assert near(np.arange(1, 6), 0).tolist() == [True] + [False] * 4
        assert near(np.arange(6), 1).tolist() == [True, True] + [False] * 4


def test_no_match_at_half_likeness_is_ruled_out():
    draw, links = np.random.default_rng(6), 0
    for _ in range(1000):
        union = draw.integers(0, 2**64, 100, dtype=np.uint64)
        pair = [jaccard_join.sketch(np.sort(s), 50) for s in (union[:75], union[25:])]
        batch = pa.RecordBatch.from_pydict({"group": [1, 1], "node": [1, 2], "sketch": pair})
        links += sum(b.num_rows for b in jaccard_join._likely(50)(iter([batch])))
    assert links == 1000


def test_components_of_paths_and_rings(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 102), (102, 101), (101, 100), (7, 7)]
    found = {r["node"]: r["component"] for r in tables.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}


def test_hilbert_neighbours_touch(spark):
    grid = spark.range(512).select(*[F.shiftright("id", 3 * i).bitwiseAND(7).cast("int").alias(f"x{i}") for i in range(3)])
    index = hilbert_shards.hilbert_index([F.col(c) for c in grid.columns], 3)
    path = [tuple(r)[:-1] for r in grid.select("*", index.alias("h")).orderBy("h").collect()]
    assert len(set(path)) == 512
    assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(path, path[1:]))


def test_shards_are_even_and_gapless(docs):
    rows = hilbert_shards.hilbert_shards(docs.drop("text"), ["source", "n_chars"], 7, ["doc_id"]).collect()
    slots = [sorted(r["slot"] for r in rows if r["shard"] == s) for s in range(7)]
    assert all(s == list(range(len(s))) for s in slots)
    assert max(map(len, slots)) - min(map(len, slots)) <= 1 and len(rows) == docs.count()


def test_edited_texts_and_fingerprints(docs):
    texts = [r["text"] or "" for r in docs.orderBy("doc_id").collect()]
    rows = edit_fingerprints.compare_edits(docs).orderBy("doc_id").collect()
    assert len(rows) == len(texts)
    for i, row in enumerate(rows):
        cut = len(texts[i]) // 4
        edited = texts[i][:len(texts[i]) - cut] + texts[(i + 1) % len(texts)][:cut]
        assert row["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert len({(t, r["fingerprint"]) for t, r in zip(texts, rows)}) == len(set(texts))
    others = [r for i, r in enumerate(rows) if r["n_chars"] > 100 and texts[i] != texts[(i + 1) % len(texts)]]
    assert np.mean([r["near_edited"] > r["near_next"] for r in others]) > 0.95


def test_mix_meets_its_targets(spark):
    draw = np.random.default_rng(9)
    rows = [(i, "abc"[min(int(i) % 7, 2)], int(draw.integers(1, 50))) for i in range(3000)] + [(3000, None, 0)]
    table = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix_sources(table, "source", "size", ["doc_id"]).toPandas()
    by = mixed.assign(taken=mixed.copies * mixed["size"]).groupby("source").agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert ((by.taken - by.target).abs() <= 150).all() and (by.target <= 3 * by.source_size).all()
    assert by.target.sum() == pytest.approx(mixed["size"].sum()) and mixed.copies.between(0, 3).all()


def test_nearest_vectors_find_the_true_ones(spark):
    draw = np.random.default_rng(1)
    vectors = [draw.standard_normal(16).tolist() for _ in range(600)] + [[1.0] * 16] * 5
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0] * 3]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<double>")
    found = nearest_vectors.nearest_vectors(table, F.col("vec_id") % 50 == 0).toPandas()
    data = np.array(vectors)
    unit, hits = data / np.linalg.norm(data, axis=1)[:, None], []
    for query in range(0, len(vectors), 50):
        score = unit @ unit[query]
        score[query] = -2
        true = np.lexsort((np.arange(len(score)), -score.round(12)))[:5]
        rows = found[found.query_id == query]
        assert rows["rank"].tolist() == [1, 2, 3, 4, 5]
        hits.append(len(set(rows.vec_id) & set(true)))
    assert np.mean(hits) >= 4.5
    few = nearest_vectors.nearest_vectors(table.where("vec_id in (0, 3, 9)"), F.col("vec_id") == 0)
    assert few.count() == 2


def test_packing_round_trip(docs):
    path = queries.tokenizer_path()
    pieces = packing.number_sequences(packing.split_documents(docs, path)).orderBy("doc_id", "start").collect()
    ids = {}
    for piece in pieces:
        assert piece["start"] == len(ids.get(piece["doc_id"], b"")) // 4 and piece["length"] in [1 << b for b in range(12)]
        ids[piece["doc_id"]] = ids.get(piece["doc_id"], b"") + bytes(piece["ids"])
    whole = Tokenizer.from_file(path)
    for row in docs.collect():
        wanted = whole.encode(row["text"] or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(ids[row["doc_id"]], "<u4").tolist() == wanted
    assert sorted(p["sequence_id"] for p in pieces) == list(range(len(pieces)))


def test_words_are_encoded_as_in_their_text():
    texts = ["a  b", "  a", "a \n", "it's\n \n b", "x   y", "<|endoftext|> a<|endoftext|>", "", " ", "日本 語\u00a0 ñ"]
    whole = Tokenizer.from_file(queries.tokenizer_path())
    found = packing.WordTokenizer(queries.tokenizer_path()).ids(texts)
    assert [np.frombuffer(x, "<u4").tolist() for x in found] == [whole.encode(t, add_special_tokens=False).ids for t in texts]


def test_held_out_accuracy(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet")
    for scored, label, least in ((queries.score_toxicity, "toxic", 0.9), (queries.score_quality, "quality", 0.95)):
        held = scored(spark, tables_dir).where("held_out").join(labels, "doc_id")
        assert held.agg(F.avg((F.col("predicted") == F.col(label)).cast("int"))).first()[0] >= least


def test_labelled_sample_keeps_its_size(spark):
    """Copies of a text are drawn one by one, and a very small share still draws rows."""
    for copied in range(8):
        docs = spark.createDataFrame([(i, f"text {copied}", 0) for i in range(2000)], "doc_id long, text string, label int")
        assert 350 < toxicity.labelled_texts(docs.drop("label"), docs.drop("text"), most_rows=500).count() < 650
    many = spark.range(4_000_000).select(F.col("id").alias("doc_id"), F.lit(1).alias("label"))
    assert 0 < toxicity.drawn(many, 4).count() < 20


def test_models_without_both_labels(spark):
    none = spark.createDataFrame([], "text string, label int")
    assert toxicity.fit_toxicity(none).score("any") < 0.5
    assert quality.fit_quality(quality.with_statistics(none, ["label"])) is None


def test_secret_spans(spark):
    key = "0123456789abcdef" * 2
    text = f"é api_key: '{key}' and AKIA{'Q7' * 9} password=abc"
    rows = spark.createDataFrame([(text,), (None,)], "text string")
    spans = rows.select(secrets.secret_spans(F.col("text"), None).alias("s"), "text")
    first, empty = spans.select("s", secrets.masked(F.col("text"), F.col("s")).alias("m")).collect()
    assert [(s["kind"], text[s["start"]:s["end"]]) for s in first["s"]] == [
        ("assign", f"api_key: '{key}"), ("hex", key), ("access", "AKIA" + "Q7" * 9)]
    assert first["m"] == "é [secret]' and [secret] password=abc" and empty["s"] == [] and empty["m"] is None


def test_random_strings_are_told_from_identifiers(spark):
    draw = np.random.default_rng(4)
    make = lambda: "".join(draw.choice(list(secrets.SYMBOLS[:62]), 32))
    names = lambda: "_".join(draw.choice(["load", "table", "value", "read", "index", "count"], 5))
    samples = [(make(), True) for _ in range(2000)] + [(names(), False) for _ in range(2000)]
    model = secrets.fit_random_strings(spark.createDataFrame(samples, "value string, random boolean"))
    assert all(model.random(make()) for _ in range(50)) and not any(model.random(names()) for _ in range(50))


def test_url_parts_and_rules(spark):
    urls = ["http://A.Example.NET/en/1?x#y", "https://net?q", "x://b.net/", "https://example.com/de/", None, "plain", "a://c.org/fr"]
    host, path = url_rules.host_and_path(F.col("url"))
    rows = spark.createDataFrame([(u,) for u in urls], "url string").select(host.alias("h"), path.alias("p"))
    found = rows.select("h", "p", url_rules.listed_rule(F.col("h"), F.col("p"), queries.URL_RULES)).collect()
    assert [tuple(r) for r in found] == [
        ("a.example.net", "/en/1", "example.net/en/"), ("net", "", None), ("b.net", "/", "net/"),
        ("example.com", "/de/", "example.com/de/"), ("", "", None), ("", "", None), ("c.org", "/fr", None)]


def test_mined_rules_judge_like_the_listed_ones(spark):
    rows = [(i, f"http://s{i}.{'net' if i % 2 else 'org'}/{'shop' if i % 3 else 'fr'}/{i}") for i in range(300)]
    rules = {"net/shop/": "block", "org/fr/": "allow", "org/shop/": "allow"}
    judged = url_rules.judge_urls(spark.createDataFrame(rows, "page_id long, url string"), rules)
    assert judged.count() == 300 and judged.where("rule is null").select("verdict").distinct().count() == 1


def test_empty_tables(spark):
    none = spark.createDataFrame([], DOCS)
    assert jaccard_join.similar_groups(none).count() == 0
    assert edit_fingerprints.compare_edits(none).count() == 0
    assert mixing.mix_sources(none, "source", "n_chars", ["doc_id"]).count() == 0
    assert hilbert_shards.hilbert_shards(none, ["source", "n_chars"], 4, ["doc_id"]).count() == 0
    assert packing.number_sequences(packing.split_documents(none, queries.tokenizer_path())).count() == 0
    assert url_rules.judge_urls(none.select("doc_id", F.col("text").alias("url")), queries.URL_RULES).count() == 0
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert nearest_vectors.nearest_vectors(vectors, F.col("vec_id") == 0).count() == 0


def test_one_row_of_similar_ones_stays(spark):
    draw = np.random.default_rng(8)
    one, other, third = (" ".join(map(str, draw.integers(0, 10**6, 60))) for _ in range(3))
    rows = [(1, one), (2, one + " more"), (2, other), (3, third), (3, third), (None, third), (None, one), (4, None), (4, None)]
    table = spark.createDataFrame([(i, t, "en", "s", 1) for i, t in rows], DOCS)
    kept = [(r["doc_id"], r["text"]) for r in corpus_pipeline.drop_similar(spark, table, "").collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (2, other), (3, third), (4, None), (4, None)], key=str)


def test_pipeline_keeps_columns_and_clean_rows(spark, docs, tmp_path):
    labels = docs.select("doc_id", F.lit(1).alias("quality"), F.lit(0).alias("toxic"))
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = tables.write_once(stage(spark, kept, str(tmp_path)))
        assert kept.columns == docs.columns
        if name == "toxicity":
            assert kept.count() == docs.count()
    assert corpus_pipeline.run(spark, str(tmp_path)).where("length > 0").count() > 0
