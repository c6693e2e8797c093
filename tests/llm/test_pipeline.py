"""The corpus pipeline from documents to sequences, on documents made up for the test."""

import random

import numpy as np

import corpus_pipeline
from tests.llm.test_operators import prose
from tidelog.llm import packing, secrets


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(1)
    texts = {k: prose(k, rng.randrange(30, 90)) + (" vile words" if k % 4 == 0 else "") for k in range(400)}
    item = prose(1000, 40)
    texts |= {501: texts[1], 502: texts[2] + " more", 503: f"{prose(7000, 30)} {item} {prose(7001, 30)}",
              504: prose(7002, 40) + " password = aVeryLive1Token2Here", 505: None, 506: ""}
    for name, rows, schema in (
        ("documents", [(k, t, "en", f"s{k % 7}", len(t) if t is not None else None) for k, t in texts.items()],
         "doc_id long, text string, lang string, source string, n_chars long"),
        ("labels", [(k, 1, int(k % 4 == 0)) for k in range(400)], "doc_id long, quality int, toxic int"),
        ("benchmark", [(1, item), (2, None)], "item_id long, text string"),
    ):
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/{name}.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()

    kept = {k for k in texts if k >= 500 or k % 4} - {501, 502, 503}
    assert {r["doc_id"] for r in pieces} == kept
    encode = packing.encoder(packing.default_tokenizer())
    masked = texts[504].replace("password = aVeryLive1Token2Here", secrets.MASK)
    for k in kept:
        tokens = len(encode(masked if k == 504 else texts[k] or "")) // 4 + 1
        assert sum(r["length"] for r in pieces if r["doc_id"] == k) == tokens
    for sequence in {r["sequence_id"] for r in pieces}:
        inside = sorted((r["offset"], r["length"]) for r in pieces if r["sequence_id"] == sequence)
        assert np.cumsum([0] + [n for _, n in inside])[:-1].tolist() == [at for at, _ in inside] and sum(n for _, n in inside) <= 1024
