"""The corpus operators on small rows against plain versions of the same rules.

All texts, pages, vectors and credentials here are made up for the tests.
"""

import hashlib
import random
import re
import time
from base64 import b32encode
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from tenantdns.llm import extraction, mixing, neighbours, packing, passages, quality, secrets, sharding, simhash, warc
from tenantdns.llm.common import words
from tenantdns.plans.workspace import run_folder
from tests.conftest import spark

__all__ = ["spark"]
#: Frequent words by language, to build texts of.
COMMON = {"de": "der die und in den von zu das mit ist".split(), "en": "the of and to a in that is was for".split(),
          "es": "de la que el en y los se un las".split(), "fr": "de la le et les des en un que une".split()}
DOCS = "doc_id long, text string, lang string, source string"


def prose(seed, n=60, of=400):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(of)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, null and empty texts, null ids and sources, a repeated row and a long text."""
    rows = [(i, prose(i), "en", f"s{i % 3}") for i in range(30)]
    rows += [(40, prose(1), "en", "s0"), (41, prose(2) + " end", "en", "s0"), (42, None, None, None), (43, "", "en", None),
             (None, prose(3), "xx", "s1"), (44, "a b", "de", "s2"), (44, "a b", "de", "s2"), (45, prose(9, 30_000), "fr", "s1"),
             (46, prose(5, 8) + " " + prose(5, 8) + " " + prose(6, 9), "en", "s1")]
    return spark.createDataFrame(rows, DOCS)


def split(text):
    return [w for w in re.split("[ \t-\r]+", text or "") if w]


def test_shards_number_rows_without_gaps_and_grow_into_the_new_one(docs):
    rows = sharding.assign_shards(docs.withColumn("slot", F.lit("x")), "doc_id", 4).collect()
    assert len(rows) == docs.count()
    for shard in range(4):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert all(r["grown_shard"] in (r["shard"], 4) for r in rows)
    assert sharding.assign_shards(docs.limit(0), "doc_id", 4).count() == 0


def test_archives_give_back_every_page(spark, tmp_path):
    html = ["<p>one</p>", "<p>one</p>", None, "", "x" * 100_000, "<p>ü\r\n\r\nWARC/1.1</p>"] + [f"<p>page {i}</p>" * 20 for i in range(40)]
    rows = [(i, None if i == 3 else f"http://h/{i}\r\nX: 1", h) for i, h in enumerate(html)] + [(0, "http://h/0", "<p>one</p>")] * 2
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = run_folder(spark, "warc-test")
    got = warc.read_archives(warc.write_archives(pages, folder, archive_bytes=2000), folder).collect()
    assert Counter(int(r["page"]) for r in got) == Counter(r[0] for r in rows)
    assert sorted(r["payload"] for r in got if r["record_type"] == "response") == sorted({(h or "").encode() for h in html})
    for r in got:
        body = (html[int(r["page"])] or "").encode()
        assert (r["payload_digest"], r["payload_bytes"]) == (b32encode(hashlib.sha1(body).digest()).decode(), len(body))
        first = min(i for i, h in enumerate(html) if (h or "").encode() == body)
        assert r["refers_to"] == (None if r["record_type"] == "response" else str(first))
    assert warc.write_archives(pages.limit(0), run_folder(spark, "warc-empty")).count() == 0


def test_packing_places_every_word_once_within_its_sequence(docs):
    rows = packing.pack_documents(docs, "doc_id", F.size(words(F.col("text"))), lengths=(64, 256, 1024)).collect()
    assert sum(r["size"] for r in rows) == sum(len(split(r["text"])) for r in docs.collect())
    held = {}
    for r in rows:
        held.setdefault((r["sequence"], r["sequence_length"]), []).append((r["sequence_offset"], r["size"]))
    for (_, length), parts in held.items():
        at = 0
        for offset, size in sorted(parts):
            assert offset == at
            at += size
        assert at <= length and (length == 64 or at > length // 4)


def plain_targets(sizes, weights, share, most):
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, free, left = {}, set(order), share * sum(sizes.values())
    while free:
        unit = left / sum(weight[s] for s in free)
        full = {s for s in free if unit * weight[s] > most * sizes[s]}
        if not full:
            return target | {s: unit * weight[s] for s in free}
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        free -= full
    return target


@pytest.mark.parametrize("sizes", [{"a": 1000, "b": 10, "c": 300, None: 50}, {"a": 5}, {"a": 0, "b": 7, "c": 90, "d": 90},
                                   {"a": 300, "b": 100, "c": 200}])
def test_source_targets_match_repeated_sharing(spark, sizes):
    df = spark.createDataFrame(list(sizes.items()), "source string, size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(df, (3.0, 1.0, 2.0), 1.5, 2.0).collect()}
    assert got == pytest.approx(plain_targets(sizes, (3.0, 1.0, 2.0), 1.5, 2.0))


def test_mix_emits_each_document_as_often_as_stated(docs):
    size = F.size(words(F.col("text")))
    copies = {(r["doc_id"], r["text"]): r["mix_copies"] for r in mixing.with_copies(docs, size).collect()}
    emitted = Counter((r["doc_id"], r["text"]) for r in mixing.mix_sources(docs, size).collect())
    repeated = Counter((r["doc_id"], r["text"]) for r in docs.collect())
    assert emitted == Counter({k: n * repeated[k] for k, n in copies.items() if n})


def test_quality_counts_match_plain_ones(docs):
    for r in quality.judge_quality(quality.with_features(docs)).select("text", "quality.*").collect():
        tokens = split(r["text"])
        windows = [tuple(tokens[i:i + 8]) for i in range(len(tokens) - 7)]
        n = Counter(windows)
        repeated = {k for i, w in enumerate(windows) if n[w] > 1 for k in range(i, i + 8)}
        assert (r["n_words"], r["word_chars"], r["n_repeat_words"]) == (len(tokens), sum(map(len, tokens)), len(repeated))
        assert r["base_failed"] == (len(tokens) < 20 or 100 * len(repeated) > 30 * len(tokens))


def test_text_of_symbols_is_unlike_its_language(spark):
    rows = [(i, " ".join(["the"] * 9 + [f"word{c}" for c in "abcdefgh"] + [prose(i, 120)]), "en", "s") for i in range(20)]
    rows += [(99, " ".join(f"%{i}$#&*" for i in range(150)), "en", "s")]
    judged = quality.judge_quality(quality.with_features(spark.createDataFrame(rows, DOCS)))
    assert {r["doc_id"] for r in judged.where("NOT quality.kept").collect()} == {99}


def test_text_without_common_words_is_unlike_its_language(spark):
    rows = []
    for k, (lang, common) in enumerate(COMMON.items()):
        # One word in eight is a common one; the last text of each language has none.
        rows += [(100 * k + i, " ".join(f"{prose(100 * k + i + j, 7)} {common[j % 10]}" for j in range(40)), lang, "s") for i in range(20)]
        rows += [(100 * k + 99, prose(k, 200), lang, "s")]
    judged = quality.judge_quality(quality.with_features(spark.createDataFrame(rows, DOCS)))
    assert {r["doc_id"] for r in judged.where("NOT quality.kept").collect()} == {99, 199, 299, 399}


def test_common_words_are_those_that_most_texts_hold(spark):
    rows = [(i, f"The {COMMON['en'][i % 10]} THE 7th word, " * 3 + prose(i, 100) + " topic" * (200 if i == 3 else 0), "en", "s") for i in range(20)]
    rows += [(50, "short " * 20, "en", "s"), (51, None, "en", "s"), (52, "rare " * 200, "xx", "s"), (53, "none " * 200, None, "s")]
    rows += [(60 + i, " ".join(f"a{chr(97 + j)}" for j in range(26)) + " " + prose(i, 100), "zz", "s") for i in range(10)]
    found = {r["language"]: r["common"] for r in quality.common_words(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {"en": ["the", *sorted(set(COMMON["en"]) - {"the"})], "zz": [f"a{chr(97 + j)}" for j in range(10)]}


def plain_fingerprint(text):
    tokens = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in split(text)]
    if not tokens:
        return 0
    shingles = [" ".join(tokens[i:i + 4]) for i in range(max(1, len(tokens) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_quality_stage_passes_columns_of_any_name(docs):
    named = docs.withColumn("features", F.lit("f")).withColumn("quality", F.lit(7)).withColumn("ref_chars", F.lit("r"))
    kept = corpus_pipeline.keep_good_documents(docs.sparkSession, named, "")
    assert kept.columns == named.columns
    assert {tuple(r) for r in kept.select("features", "quality", "ref_chars").collect()} == {("f", 7, "r")}


def test_fingerprints_and_components_match_all_pairs(docs):
    rows = simhash.with_components(docs).collect()
    prints = [plain_fingerprint(r["text"]) for r in rows]
    assert [r["fingerprint"] for r in rows] == [f"{p:016x}" for p in prints]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and label[i] != label[j]:
                label = [label[j] if x == label[i] else x for x in label]
    for i, r in enumerate(rows):
        ids = [s["doc_id"] for j, s in enumerate(rows) if label[j] == label[i] and s["doc_id"] is not None]
        assert r["component_id"] == min(ids, default=None)
    assert simhash.one_of_each(docs).count() == len(set(label))


@pytest.mark.parametrize("flips,n", [(0, 500), (3, 900), (6, 900)])
def test_split_tries_connect_what_all_pairs_connect(spark, flips, n):
    rng = np.random.default_rng(flips)
    bits = rng.integers(0, 2**63, 12 if flips else n).astype(np.uint64)[rng.integers(0, 12, n) if flips else np.arange(n)]
    for _ in range(flips):
        bits = bits ^ (np.uint64(1) << rng.integers(0, 64, n).astype(np.uint64))
    bits = np.unique(bits)
    df = spark.createDataFrame([(int(b),) for b in bits.view(np.int64)], "fingerprint long")
    links = simhash.near_links(df, part_size=20).collect()
    found, expected = np.arange(len(bits)), np.arange(len(bits))
    at = {int(b): i for i, b in enumerate(bits.view(np.int64))}
    if links:
        simhash._join(found, np.array([at[r["a"]] for r in links]), np.array([at[r["b"]] for r in links]))
    simhash._join(expected, *np.nonzero(np.triu(np.bitwise_count(bits[:, None] ^ bits[None, :]) <= 4, 1)))
    assert (found == expected).all()


def test_repeated_passages_go_and_the_first_stays(spark):
    shared = " ".join(f"Unit {prose(100 + i, 9)}." for i in range(6))
    rows = [(1, f"{prose(1)}. {shared} {prose(2)}.", "en", "s"), (2, f"{prose(3)}.\n{shared}\n{prose(4)}.", "en", "s"),
            (None, shared.upper(), "en", "s"), (4, prose(5), "en", "s"), (5, None, "en", "s"), (6, "", "en", "s")]
    df = spark.createDataFrame(rows, DOCS)
    spans = {r["doc_id"]: r for r in passages.repeated_passages(df).collect()}
    assert set(spans) == {2, None} and spans[2]["first_key"] == 1
    assert rows[1][1][spans[2]["start"]:spans[2]["end"]] == shared
    left = {r["doc_id"]: r["text"] for r in passages.remove_repeated_passages(df).collect()}
    assert left == {1: rows[0][1], 2: rows[1][1].replace(shared, ""), None: "", 4: rows[3][1], 5: None, 6: ""}


def test_passages_cut_out_of_sentences_are_found(spark):
    shared = [f"{prose(300 + i, 20)}. {prose(400 + i, 12)}. {prose(500 + i, 18)}" for i in range(60)]
    rows = [(i + 60 * k, f"{prose(600 + i + 60 * k, 9)} {s} {prose(800 + i + 60 * k, 9)}.", "en", "s") for k in (0, 1) for i, s in enumerate(shared)]
    found = {r["doc_id"]: r["first_key"] for r in passages.repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {i + 60: i for i in range(60)}


def test_every_shared_passage_of_fifty_words_is_found(spark):
    rng = random.Random(12)

    def text(n):
        return [f"w{rng.randrange(10**6)}" + rng.choice(["", "", "", "", "", ".", "\n", ","]) for _ in range(n)]

    rows, planted = [], {}
    for i in range(150):
        words = text(rng.randrange(0, 120))
        if i > 20:
            source = rng.choice([r for r in rows if r[0] < 20 and len(r[1]) >= 50] or rows)
            at = rng.randrange(0, len(source[1]) - 49) if len(source[1]) >= 50 else 0
            passage = source[1][at:at + rng.randrange(50, 70)]
            if len(passage) >= 50:
                planted[i] = (source[0], len(words), len(passage))
                words = words + [w.upper() for w in passage] + text(rng.randrange(0, 60))
        rows.append((i, words))
    found = {}
    for r in passages.repeated_passages(spark.createDataFrame([(i, "  ".join(w), None, None) for i, w in rows], DOCS)).collect():
        found.setdefault(r["doc_id"], []).append(r)
    assert len(planted) > 100 and set(found) == set(planted)
    for i, (source, before, size) in planted.items():
        (run,) = found[i]
        since = len("  ".join(rows[i][1])[:run["start"]].split())
        assert run["first_key"] == source
        assert before <= since and since + run["n_words"] <= before + size and run["n_words"] >= size - 28


def test_lists_and_unspaced_scripts_are_compared_too(spark):
    items = "\n".join(prose(200 + i, 2) for i in range(30))
    signs = "".join(chr(0x4e00 + 37 * i) for i in range(80))
    rows = [(1, f"{prose(1)}\n{items}", "en", "s"), (2, f"one\n{items}", "en", "s"), (3, signs, "zh", "s"), (4, signs, "zh", "s")]
    left = {r["doc_id"]: r["text"] for r in passages.remove_repeated_passages(spark.createDataFrame(rows, DOCS)).collect()}
    assert left == {1: rows[0][1], 2: "one\n", 3: signs, 4: ""}


def test_page_text_leaves_out_everything_but_the_article():
    page = """<html class="sidebar"><head><title>t</title><style>p{}</style></head><body><nav><a>menu</a></nav>
      <header>Site</header><div class="cookie-notice">We use cookies</div><article><h1>Head &amp; line</h1>
      <p>First <b>bold</b>\n text<p>Second<br>line<div class=ad>Buy</div><p>No.</p><form>Mail?</form></article>
      <section id="comments"><p>Nice post, thank you for writing it all down</p></section><footer>(c)</footer><script>x("</p>")</script>"""
    assert extraction.main_text(page) == "Head & line\nFirst bold text\nSecond line\nNo."
    assert extraction.main_text(None) == extraction.main_text("") == extraction.main_text("<nav>a</nav>") == ""
    soup = "<div><a>Home</a><a>News</a></div>" * 6 + "<div><p>" + "long text " * 30 + "</p><p>short</p></div>" + "<div><a>x</a></div>" * 6
    assert extraction.main_text(soup) == ("long text " * 30).strip() + "\nshort"


def test_article_of_paragraphs_in_boxes_of_their_own_stays_whole():
    menu = "<div><a>Home</a><a>News</a></div>" * 6
    for sizes in ((400, 500, 600, 300, 900, 450), (300, 3000, 300)):
        paragraphs = [("text " * size)[:size - 1] + "." for size in sizes]
        boxes = "".join(f"<div><p>{p}</p></div>" for p in paragraphs)
        assert extraction.main_text(boxes) == extraction.main_text(f"{menu}<div>{boxes}</div>{menu}") == "\n".join(paragraphs)


def test_wrappers_named_after_a_part_of_the_page_keep_the_article():
    text = ("text " * 60).strip()
    for page in ('<div class="content has-sidebar">{}<div class="sidebar">Side</div></div>', '<div id="page" class="no-sidebar"><article>{}</article></div>',
                 '<div class="widget"><main>{}<p class="share">Share</p></main></div><div id="comments">Nice post</div>',
                 '<div class="sidebar-layout">{}</div><div class="comments">Nice post</div>'):
        assert extraction.main_text(page.format(f"<p>{text}</p>")) == text


def test_secret_scan_on_held_out_findings_and_masking(spark):
    model = secrets.train(secrets.labelled_findings(spark))
    held_out = secrets.with_features(secrets.labelled_findings(spark, 5000).exceptAll(secrets.labelled_findings(spark)))
    right = model.transform(held_out).agg(F.avg((F.col("prediction") == F.col("secret")).cast("int"))).first()[0]
    assert right > 0.95
    rows = [(1, "use password=5f3a9c01be7742d6aa now, password=5f3a9c01be7742d6aa again", "en", "s"), (2, "plain words", "en", "s"),
            (3, None, "en", "s"), (4, "see https://www.example.com/news/article/2024 for more", "en", "s")]
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(spark.createDataFrame(rows, DOCS), model).collect()}
    assert masked == {1: "use password=[secret] now, password=[secret] again", 2: rows[1][1], 3: None, 4: rows[3][1]}


def test_every_secret_in_a_word_is_masked(spark):
    # These credentials are made up for the test.
    a, b = "5f3a9c01be7742d6aa90", "9be1c7742d6aa05f3a11"
    texts = [f'{{"api_key":"{a}","token":"{b}","user":"bob"}}', f"see https://h.example.com/reset?token={a}&v=1", f"token={a}<br>",
             "postgres://app:hunter2secret@db:5432/main", " a password=hunter2secret9\n\nb", "token=QwxZkjVyhpLmNoRtAbCd", "password: hunter2secret9 c",
             "sort key=name and keep the key: remember 4845168114407329"]
    rows = spark.createDataFrame([(i, t, "en", "s") for i, t in enumerate(texts)], DOCS)
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(rows, secrets.train(secrets.labelled_findings(spark))).collect()}
    hidden = re.compile(f"{a}|{b}|hunter2secret9?|QwxZkjVyhpLmNoRtAbCd")
    assert masked == {i: hidden.sub("[secret]", t) for i, t in enumerate(texts)}


def test_nearest_neighbours_against_all_pairs(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(1500, 16)) * rng.uniform(0.5, 2, size=(1500, 1))
    vectors[100:160] = vectors[7]
    odd = [(9001, None), (9002, [0.0] * 16), (9003, [float("nan")] * 16), (9004, [None] * 16)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)] + odd, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest_neighbours(df, df.where("vec_id % 20 = 0"), k=10, shard_rows=600).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], r["score"]))
    hits = 0
    for q in range(0, 1500, 20):
        score = vectors @ vectors[q]
        best = [i for i in np.lexsort((np.arange(1500), -score.round(9))) if i != q][:10]
        assert len(got[q]) == 10 and all(s == pytest.approx(score[i]) for i, s in got[q])
        hits += len(set(best) & {i for i, _ in got[q]})
    assert set(got) == set(range(0, 1500, 20)) and hits >= 0.9 * 10 * len(got)


# --- rows and columns that operators must take ------------------------------------------

def test_secrets_of_forms_unlike_the_training_rows(spark):
    """All credentials here are made up for the test."""
    secret = {"curl -u bob:Tr0ub4dor3x https://api.example.com/v1": "Tr0ub4dor3x", "Hi, my password is Sunfl0wer9921 thanks": "Sunfl0wer9921",
              "the wifi password is: horse77battery": "horse77battery", "log in as bob with password k1tt3nZ99": "k1tt3nZ99",
              "git clone https://bob:s3cr3tpw99@git.example.com/x.git": "s3cr3tpw99", '{"client_secret": "8f3b2a91c7d64e5fb0a1"}': "8f3b2a91c7d64e5fb0a1"}
    harmless = ["key=customer_id2 in the table", "<img src=data:image/png;base64,iVBORw0KGgoAAAANSUhEUgAAAAUAAAAFCAYAAACNbyblAAAAHElEQVQI12P4",
                "integrity=sha384-oqVuAfXRKap7fdgcCY5uykM6R9GqQ8K3uxy9rx7HNQlGYl1kPzQho1wx4JwY8wC", "the password is required for login",
                "the password is case sensitive", "ETag: 33a64df551425fcc55e4d42a148795d9f25f89d4", "the author:johnson2020 wrote", "phone +49-30-1234567-89012",
                "https://www.example.com/articles/2024/05/how-to-reset-a-password-quickly", "order number 1234567890123456 shipped"]
    rows = [(i, text, "en", "s") for i, text in enumerate([*secret, *harmless])]
    found = secrets.find_secrets(spark.createDataFrame(rows, DOCS), secrets.train(secrets.labelled_findings(spark)))
    assert {(r["doc_id"], r["secret"]) for r in found.collect()} == set(enumerate(secret.values()))


CLASHES = ("row", "first", "kept_row", "ref_chars", "ref_common", "spans_of_row", "secrets_of_row", "char_distance_", "word", "value", "of_row_", "key", "digest")


def operators(spark):
    """What keeps the columns of documents, pipeline stages included."""
    model = secrets.train(secrets.labelled_findings(spark))
    return [simhash.with_components, simhash.one_of_each, passages.remove_repeated_passages, lambda d: secrets.mask_secrets(d, model),
            lambda d: quality.judge_quality(quality.with_features(d)), lambda d: mixing.mix_sources(d, F.size(words(F.col("text")))),
            lambda d: sharding.assign_shards(d, "doc_id", 4), *[lambda d, s=stage: s(spark, d, "") for _, stage in corpus_pipeline.STAGES[:-1]]]


def test_extra_columns_pass_every_operator_unchanged_and_empty_tables_too(spark, docs):
    wide = docs.withColumns({name: F.lit(f"own {name}") for name in CLASHES})
    for operator in operators(spark):
        rows = operator(wide).select(*CLASHES).distinct().collect()
        assert [tuple(r) for r in rows] == [tuple(f"own {name}" for name in CLASHES)]
        assert operator(wide.limit(0)).count() == 0
    assert packing.pack_documents(wide.limit(0), "doc_id", F.length("text")).count() == 0


def test_packing_keeps_large_ids_beside_null_ones(spark):
    rows = spark.createDataFrame([(None, 5), (2**60 + 1, 7), (-3, 0)], "doc_id long, size long")
    packed = packing.pack_documents(rows, "doc_id", F.col("size"))
    assert packed.schema["doc_id"].dataType.simpleString() == "bigint"
    assert {(r["doc_id"], r["size"]) for r in packed.collect()} == {(None, 5), (2**60 + 1, 7), (-3, 0)}


def all_packings(sizes, lengths):
    """The least cost over every way to put the sizes into sequences."""
    def place(i, bins):
        if i == len(sizes):
            return sum(packing.sequence_cost(min(x for x in lengths if x >= b)) for b in bins)
        return min(place(i + 1, [*bins[:j], b + sizes[i], *bins[j + 1:]]) for j, b in enumerate([*bins, 0]) if b + sizes[i] <= lengths[-1])
    return place(0, [])


def test_packing_comes_near_the_least_cost():
    rng, lengths = random.Random(8), (512, 1024, 2048)
    for _ in range(30):
        sizes = [rng.randrange(1, 1500) for _ in range(6)]
        fitted = packing.pack_sizes(np.array(sizes), lengths)[2]
        assert sum(packing.sequence_cost(int(x)) for x in fitted) <= 1.35 * all_packings(sizes, lengths)


def test_many_archives_are_read_by_many_tasks(spark):
    pages = spark.createDataFrame([(i, f"http://h/{i}", f"<p>{i}</p>") for i in range(40)] + [(7, "http://other", "<p>7</p>")] * 2,
                                  "page_id long, url string, html string").repartition(12)
    folder = run_folder(spark, "warc-many")
    archives = warc.write_archives(pages, folder, archive_bytes=100, sample_bytes=1)
    read = warc.read_archives(archives, folder)
    assert read.rdd.getNumPartitions() == archives.count() > 10
    assert read.count() == 42
    assert warc.shared_path(spark, "/some/folder") == "file:/some/folder"
    assert len({warc.record_id("7", url, "ab", 0) for url in (None, "http://h/7", "http://other")}) == 3


def test_only_whole_names_mark_asides():
    text = "plain words of an article that go on for a while, " * 5
    kept = f'<p>{text}</p><section class="related-work"><p>seen</p></section><p id="social-history">told</p><div class="share-price-table">42</div>'
    gone = '<div class="related-posts">no</div><ul class="socialLinks"><li>no</li></ul><div id="ad-1">no</div>'
    assert extraction.main_text(f"<article>{kept}{gone}</article>").split("\n")[1:] == ["seen", "told", "42"]


def test_forms_around_a_page_and_headings_before_the_text_stay():
    text = "plain words of an article that go on for a while, " * 5
    menu = "<nav><a>one</a><a>two</a></nav>"
    assert extraction.main_text(f"<form>{menu}<div><p>{text}</p><p>{text}</p></div></form>") == "\n".join([text.strip()] * 2)
    assert extraction.main_text(f"{menu}<h1>Title</h1><div><p>{text}</p><p>{text}</p></div><form>Search</form>").split("\n")[0] == "Title"


def test_a_megabyte_of_stray_end_tags_takes_no_time():
    start = time.process_time()
    assert extraction.main_text("<i>" * 100 + "<p>x</p>" + "</b>" * 250_000) == "x"
    assert time.process_time() - start < 5
