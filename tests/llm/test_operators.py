"""The corpus operators on small rows made up for the tests, odd ones included."""

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidelog.llm import (
    decontamination,
    language,
    licenses,
    link_trust,
    main_text,
    neighbours,
    packing,
    secrets,
    toxicity,
)

WORDS = [a + b for a in "ba ko li mu ne so tu vi".split() for b in "ran den fol gip hest jam".split()]


def prose(seed, n):
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base = prose(1, 200)
    rows = [(1, base), (2, base), (3, base + " end"), (4, prose(2, 200)), (5, None), (6, ""), (7, "one"), (7, "one"), (None, base), (8, prose(3, 9000))]
    return spark.createDataFrame([(i, t, "x", "s", "clash") for i, t in rows], "doc_id long, text string, lang string, source string, rank string")


def sets(text, width):
    words = (text or "").encode().lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_packing_is_whole_and_gapless(docs):
    path = packing.default_tokenizer()
    encode = packing.encoder(path)
    rows = packing.pack(docs, path).collect()
    places, tokens = {}, {}
    for r in rows:
        assert 0 < r["length"] <= 1024
        places.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        tokens[r["doc_id"]] = tokens.get(r["doc_id"], 0) + r["length"]
    for parts in places.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 1024
    long = next(r["text"] for r in docs.collect() if r["doc_id"] == 8)
    ids = encode(long) + (2).to_bytes(4, "little")
    assert tokens[8] == len(ids) // 4 and tokens[5] == tokens[6] == 1
    for r in rows:
        if r["doc_id"] == 8:
            assert r["ids_crc32"] == zlib.crc32(ids[4 * r["start"] : 4 * (r["start"] + r["length"])])


def test_rank_files_give_the_ids_of_the_tokenizer(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    encode = packing.encoder(packing.default_tokenizer())
    for text in [prose(4, 50), "a  b \n\n c ", "é ü 漢字 <|endoftext|> it's 12", ""]:
        assert np.frombuffer(encode(text), "<u4").tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_texts_of_white_space_are_packed():
    from tokenizers import Tokenizer

    path = packing.default_tokenizer()
    encode, same = packing.encoder(path), Tokenizer.from_file(path.replace(".tiktoken", ".json"))
    for text in ("\n" * 1_000_000 + "a", " " * 2_000_000 + "b"):
        assert np.frombuffer(encode(text), "<u4").tolist() == same.encode(text, add_special_tokens=False).ids


def test_plan_places_every_piece():
    rng = random.Random(5)
    counts = {length: rng.randint(1, 50) for length in rng.sample(range(1, 65), 30)}
    used = {}
    for length, low, high, first, each, offset in packing.plan(counts, 64):
        for rank in range(low, high):
            used.setdefault(first + (rank - low) // each, []).append((offset + (rank - low) % each * length, length))
    assert sum(map(len, used.values())) == sum(counts.values())
    assert all(sum(n for _, n in parts) <= 64 for parts in used.values())
    bins = []  # best fit, one piece at a time
    for length in sorted((k for k, n in counts.items() for _ in range(n)), reverse=True):
        free = min((b for b in bins if b >= length), default=None)
        bins.append((64 if free is None else free) - length)
        if free is not None:
            bins.remove(free)
    assert len(used) == len(bins)


def test_leaks_are_found_under_edits(spark, docs):
    item = prose(20, 30)
    edited = item.replace("n ", "m ", 4).upper()
    rows = spark.createDataFrame([(50, prose(21, 80) + " " + item + "."), (51, "x, " + edited + " y"), (52, prose(22, 300))], "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, None), (3, "tiny")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_items(rows.union(docs.select("doc_id", "text")), items).collect()}
    assert found == {(50, 1), (51, 1)}
    assert [r["doc_id"] for r in decontamination.without_items(rows, items).collect()] == [52]
    assert decontamination.without_items(docs, items.limit(0)).count() == docs.count()


def test_short_items_are_found_as_whole_words(spark):
    items = spark.createDataFrame([(1, "What is 2+2?"), (2, "ox"), (3, "?!"), (4, "OX"), (5, prose(5, 30))], "item_id long, text string")
    texts = {1: "So: what is 2 + 2? Ox", 2: "boxes", 3: "ox", 4: "an ox.", 5: None, 6: prose(5, 30), 7: "what is 2 ", 8: "2 what"}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["start"], r["end"]) for r in decontamination.find_items(docs, items).collect()}
    assert {f for f in found if f[0] != 6} == {(1, 1, 4, 17), (1, 2, 19, 21), (1, 4, 19, 21), (3, 2, 0, 2), (3, 4, 0, 2), (4, 2, 3, 5), (4, 4, 3, 5)}
    assert {f[1] for f in found if f[0] == 6} == {5}
    assert {r["doc_id"] for r in decontamination.without_items(docs, items).collect()} == {2, 5, 7, 8}


def test_quoted_parts_of_long_items_are_leaks(spark):
    item = prose(23, 120)
    half = item[: len(item) // 2].rsplit(" ", 1)[0]
    texts = [f"{prose(24, 60)} {half}. {prose(25, 60)}", f"x {half.replace('n ', 'm ', 3)} y", f"x {item} y", prose(26, 300)]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    found = {r["doc_id"]: r for r in decontamination.find_items(rows, items).collect()}
    assert {k: r["edits"] for k, r in found.items()} == {0: 0, 1: 3, 2: 0} and decontamination.find_items(rows, items).count() == 3
    quote = texts[0][found[0]["start"] : found[0]["end"]]
    assert quote in half and len(quote) > len(half) - decontamination.STEP
    assert [r["doc_id"] for r in decontamination.without_items(rows, items).collect()] == [3]


def test_secrets_are_judged_by_their_owners(spark):
    # Invented credentials.
    key, shared = "0123456789abcdef0", "feedfacefeedface1"
    rows = [(1, f'token = "{key}" é', "a")] + [(k, f"x {shared}", f"o{k}") for k in range(2, 9)] + [(9, None, None), (9, "password: short", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {(r["doc_id"], r["spans"], r["n_live"], r["n_examples"]) for r in secrets.scan(docs, "source", "doc_id").collect()}
    assert (1, "assign:0:26,hex:9:26", 2, 0) in found and (2, "hex:2:19", 0, 1) in found and (9, "", 0, 0) in found
    masked = {r["text"] for r in secrets.mask(docs, "source", "doc_id").collect()}
    assert '[SECRET]" é' in masked and f"x {shared}" in masked and None in masked and len(found) == 9


def test_opaque_tokens_that_few_owners_share_are_live(spark):
    # Invented credentials.
    few, many = "Zq7RtB2mXw9LkPs4VnHd", "Yw3KcN8pJf5TgMx6QbRe"
    rows = [(k, f"x {few} y", f"o{k}") for k in range(2)] + [(k, f"x {many} y", f"o{k}") for k in range(2, 8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: (r["spans"], r["n_live"], r["n_examples"]) for r in secrets.scan(docs, "source", "doc_id").collect()}
    assert found == {k: ("opaque:2:22", int(k < 2), int(k >= 2)) for k in range(8)}
    masked = {r["doc_id"]: r["text"] for r in secrets.mask(docs, "source", "doc_id").collect()}
    assert masked == {k: "x [SECRET] y" if k < 2 else f"x {many} y" for k in range(8)}


def test_values_in_very_many_repositories_are_examples(spark):
    # Invented credentials: one in many repositories of two owners, one in few, and one that a single owner repeats.
    rows = [(k, "x 0123456789abcdef0" if k < 100 else "x feedfacefeedface1", f"s{k % 2}") for k in range(150)]
    rows += [(k, "x 0feedfacefeedface", "alone") for k in range(150, 300)]
    docs = spark.createDataFrame([(*r, "clash", "clash", "clash", "clash") for r in rows],
                                 "doc_id long, text string, source string, digest string, live string, of_id string, row string")
    found = secrets.mask(docs, "source", "doc_id")
    assert found.columns == docs.columns and found.where("digest = 'clash' AND live = 'clash' AND of_id = 'clash' AND row = 'clash'").count() == 300
    assert {r["doc_id"]: r["text"] for r in found.collect()} == {k: text if k < 100 else "x [SECRET]" for k, text, _ in rows}


def test_spans_of_texts_with_very_many_matches(spark):
    # Invented credentials.
    text = " ".join(f"é {k:016x}" for k in range(3000))
    row = secrets.scan(spark.createDataFrame([(1, text)], "doc_id long, text string").withColumn("source", F.lit("s")), "source", "doc_id").first()
    assert row["spans"].split(",") == [f"hex:{k * 19 + 2}:{k * 19 + 18}" for k in range(3000)]


def test_language_and_toxicity_learn(spark, docs):
    kinds = {"aa": "der und nicht ein", "bb": "the and not one"}
    rows = [(k, " ".join(random.Random(k).choices(kinds[c].split(), k=20)) + (" vile" if k % 5 == 0 else ""), c, int(k % 5 == 0))
            for k in range(400) for c in [("aa", "bb")[k % 2]]]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    model = language.train(labelled)
    out = {r["doc_id"]: r for r in language.identify(labelled.union(spark.createDataFrame([(-1, None, None, 0), (-2, "12 !", None, 0)], labelled.schema)), model).collect()}
    assert sum(out[k]["lang_pred"] == c for k, _, c, _ in rows) >= 396
    assert out[-1]["lang_pred"] == out[-2]["lang_pred"] == "und"
    assert language.train(labelled.limit(0)) is None and language.identify(docs, None).count() == docs.count()
    chain = toxicity.train(labelled, ["toxic"])
    assert {r["doc_id"] for r in toxicity.classify(labelled, chain).where("is_toxic").collect()} == {k for k, *_, t in rows if t}
    assert toxicity.classify(docs, chain).where("is_toxic").isEmpty()


def test_notices_are_told_apart(spark, docs):
    rows = spark.createDataFrame([(1, "x\nLicensed under CC BY-NC 4.0. y"), (2, "RELEASED under the MIT license"), (3, None)], "doc_id long, text string")
    found = [(r["doc_id"], r["license"], r["start"], r["end"]) for r in licenses.find_notices(rows).collect()]
    assert found == [(1, "CC-BY-NC-4.0", 2, 29), (2, "MIT", 0, 30)]
    assert licenses.find_notices(docs).isEmpty()


def test_short_notices_and_common_licences_are_found(spark):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation".format
    texts = {
        "some words\nAll rights reserved.\nand more words": ["LicenseRef-All-Rights-Reserved"],
        "# SPDX-License-Identifier: MIT\nimport os, sys": ["MIT"],
        "# SPDX-License-Identifier: MIT-0\nimport os, sys": ["MIT-0"],
        "// SPDX-License-Identifier: GPL-2.0-or-later\nint main": ["GPL-2.0-or-later"],
        gnu(""): ["GPL"], gnu("Lesser "): ["LGPL"], gnu("Affero "): ["AGPL"],
        "x This is free and unencumbered software released into the public domain. All rights reserved": ["Unlicense", "LicenseRef-All-Rights-Reserved"],
        "all rights are reserved": [],
    }
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {k: [] for k in range(len(texts))}
    for r in licenses.find_notices(rows).collect():
        found[r["doc_id"]].append(r["license"])
    assert list(found.values()) == list(texts.values())


def test_neighbours_recall(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 32))
    rows = [(k, v.tolist()) for k, v in enumerate(vectors)] + [(5000, None), (5050, [0.0] * 32), (5100, [float("nan")] * 32), (5001, [1.0, None])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest_neighbours(frame).collect():
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3000, 50):
        near = unit @ unit[q]
        near[q] = -2
        hits += len(found[q] & set(np.argsort(-near)[:5].tolist()))
    assert set(found) == set(range(0, 3000, 50)) and hits >= 0.9 * 5 * 60


def test_every_vector_is_found_where_there_are_few(spark):
    vectors = np.random.default_rng(5).normal(size=(5, 64))
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)] + [(9, [1.0, 2.0])], "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["vec_id"]) for r in neighbours.nearest_neighbours(frame, every=1).collect()}
    assert found == {(a, b) for a in range(5) for b in range(5) if a != b}


def test_neighbours_recall_in_small_tables(spark):
    vectors = np.random.default_rng(4).normal(size=(500, 64))
    frame = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {(r["query_id"], r["vec_id"]) for r in neighbours.nearest_neighbours(frame, every=1).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit @ unit.T - 3 * np.eye(500)
    true = {(q, int(v)) for q in range(500) for v in np.argsort(-near[q])[:5]}
    assert len(found & true) >= 0.9 * len(true)


def test_pages(spark):
    frame = "<div class=x1>same words on all pages</div>"
    page = "<nav>menu</nav>{}<article><h1>T {}</h1><p>One &amp; <b>two<p>three\n four</article><div class=comments><article>me</article></div>"
    rows = [(k, f"http://H{k % 2}.org/en/{k}?q", page.format(frame, k)) for k in range(20)]
    rows += [(90 + k, f"http://plain.org/{k}", f"{frame}<div id=b>text {k}</div><script>x</script>") for k in range(12)]
    rows += [(200, None, None), (201, "nothing", ""), (202, "http://bad.net/", '<a href="http://h.com/x">l</a>'), (203, "http://friend.com/", '<a href="//bad.net/">l</a>')]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r["page_id"]: r["text"] for r in main_text.extract(pages).collect()}
    assert texts[3] == "T 3\n\nOne & two\n\nthree four" and texts[95] == "text 5" and texts[200] == texts[201] == ""
    verdicts = {r["page_id"]: r for r in link_trust.judge(pages).collect()}
    assert (verdicts[0]["host"], verdicts[0]["path"], verdicts[0]["rule"]) == ("h0.org", "/en/0", None)
    assert verdicts[202]["rule"] == "net/" and verdicts[202]["verdict"] == "block"
    assert verdicts[203]["verdict"] == "block" and verdicts[200]["verdict"] == "allow" and verdicts[200]["host"] == ""


def test_frame_goes_however_many_pages_the_host_has(spark):
    box = "<div class=x1>same words in a box</div>"
    rows = [(k, f"http://large.org/{k}", f"{box if k < 9 else ''}<div id=b>text {k}</div>") for k in range(500)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in main_text.extract(pages).collect()} == {k: f"text {k}" for k in range(500)}


def test_article_text_stays_whatever_its_markup_says():
    keep = [
        '<div style="overflow:hidden"><p>Text.</p></div>', '<p data-hidden="false">Text.</p>', '<body class="has-sidebar"><p>Text.</p></body>',
        '<div class="content with-sidebar"><p>Text.</p></div>', '<article class="post comments-open"><p>Text.</p></article>',
        '<body class="menu"><p>Text.</p></body>', '<p><span class="notice">Te</span>xt.</p>', '<p><b class="ad">T</b>ext<i class="ad">.</i></p>']
    drop = ['<p hidden>No.</p>', '<div class="site-footer x"><p>No.</p></div>', '<p><span class="notice">No.</span></p>', '<div aria-hidden="true">No.</div>',
            '<div id="comments"><article>No.</article></div>', '<nav class="has-items">No.</nav>']
    assert [main_text.main_text(page, set()) for page in keep] == ["Text."] * len(keep)
    assert [main_text.main_text(f"<p>Text.</p>{page}", set()) for page in drop] == ["Text."] * len(drop)


def test_distrust_weighs_a_hosts_own_links(spark):
    link = '<a href="http://{}/">l</a>'.format
    rows = [(0, "http://bad.net/", "")] + [(k, f"http://h{k}.com/", link("bad.net") + link("good.com") * (k % 2)) for k in range(1, 41)]
    rows += [(50, "http://far.com/", link("h2.com")), (51, "http://good.com/", link("else.com"))]
    rows += [(52, "http://large.com/", link("bad.net") + "".join(link(f"x{k}.com") for k in range(500)))]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r["host"]: r for r in link_trust.judge(pages).collect()}
    assert {host for host, r in found.items() if r["verdict"] == "allow"} == {"good.com", "large.com"}
    # The same scores by a plain version.
    links = {r[1][7:-1]: {h.split("/")[0] for h in r[2].split("http://")[1:]} for r in rows}
    hosts = set(links).union(*links.values())
    distrust = dict.fromkeys(hosts, 0.0)
    for _ in range(100):
        distrust = {h: (h == "bad.net") + 0.85 * sum(distrust[t] for t in links.get(h, ())) / max(1, len(links.get(h, ()))) for h in hosts}
    assert all(abs(r["distrust"] - distrust[h]) < 0.01 for h, r in found.items())


def test_rules_judge_linked_hosts_without_pages(spark):
    rows = [(1, "http://a.com/", '<a href="http://bad.net/x">l</a>'), (2, "http://b.com/", '<a href="http://de.example.com/de/">l</a>')]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r["page_id"]: r["verdict"] for r in link_trust.judge(pages).collect()} == {1: "block", 2: "allow"}
