"""The stages of the corpus pipeline, one after the other, on odd rows and on none."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from ledgerlink.sources.store import materialize

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, _id int, _toxicity string, _group int"


def made_up_documents() -> tuple[list[tuple], list[tuple]]:
    """Documents and labels, all made up; those that say 'zork' are the toxic ones."""
    rng = random.Random(4)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    say = lambda n: " ".join(rng.choices(words, k=n))
    clean = [say(40) for _ in range(120)]
    toxic = [f"{say(15)} zork {say(15)} zork" for _ in range(40)]
    near = f"{clean[0]} {clean[1]} {clean[2]}"
    texts = [*clean, *toxic, clean[5], clean[5].upper(), near, f"{near} end", None, "", " ", say(9000)]
    rows = [(i, t, "en", ["a", "b", None][i % 3]) for i, t in enumerate(texts)]
    rows += [(7, say(40), "en", "a"), (None, say(40), None, "b"), (None, say(40), None, None), rows[9]]
    labels = [(i, 1, int(i >= len(clean))) for i in range(len(clean) + len(toxic))]
    return [(*r, len(r[1] or ""), 1, "kept", None) for r in rows], labels


@pytest.mark.parametrize("empty", [False, True])
def test_stages(spark, scratch, empty):
    rows, labels = made_up_documents()
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    docs = spark.createDataFrame([] if empty else rows, COLUMNS)
    kept = {}
    for name, stage in corpus_pipeline.STAGES:
        after = materialize(stage(spark, docs, scratch))
        kept[name] = [r.asDict() for r in after.collect()]
        if name != "packing":
            assert after.columns == docs.columns
            docs = after
    if empty:
        assert not any(kept.values())
        return
    texts = {name: [r["text"] for r in found] for name, found in kept.items() if name != "packing"}
    # Every clean document stays, and nearly all of the 40 toxic ones go.
    is_toxic = lambda text: "zork" in (text or "")
    assert sorted(str(t) for t in texts["toxicity"] if not is_toxic(t)) == sorted(str(r[1]) for r in rows if not is_toxic(r[1]))
    assert sum(map(is_toxic, texts["toxicity"])) <= 4
    lowered = lambda found: [(t or "").lower() for t in found]
    assert sorted(lowered(texts["exact copies"])) == sorted(set(lowered(texts["toxicity"])))
    # The two long near copies are one class, and so are the texts without words.
    assert len(texts["near copies"]) == len(texts["exact copies"]) - 2
    assert set(texts["mixing"]) <= set(texts["near copies"])
    tokens = sum({(r["doc_id"], r["doc_tokens"]): r["doc_tokens"] for r in kept["packing"]}.values())
    assert 0 < tokens <= sum(r["length"] for r in kept["packing"])
