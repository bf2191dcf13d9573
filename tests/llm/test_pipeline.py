"""The whole corpus pipeline on made-up documents, odd ones and clashing columns among them."""

from __future__ import annotations

import random

import corpus_pipeline
from pluvial.llm.common import saved


def test_five_stages_keep_one_document_of_each_group(spark, tmp_path):
    draw = random.Random(9)

    def lines(n):
        return [" ".join("".join(draw.choices("abcdefgh", k=5)) for _ in range(9)) + "." for _ in range(n)]

    insult = "vile filthy scum "
    own = {i: lines(4) for i in range(1000, 1600)}
    docs = [(i, "\n".join(text) + (f"\n{insult * 5}" if i % 4 == 0 else "")) for i, text in own.items()]
    labels = [(i, 1, int(i % 4 == 0)) for i in own]
    # Exact copies, near copies with a changed word in every line, a text with an address, and odd rows.
    docs += [(2000 + i, docs[1][1]) for i in range(5)]
    near = lines(30)
    docs += [(200 + i, "\n".join(near).replace(" ", f" {'xyz'[i]} ", 1)) for i in range(3)]
    changed = " ".join(lines(40)).replace(".", "")
    docs += [(300, changed), (301, changed + " end"), (400, "Write to bob@example.com today, " + lines(1)[0]), (500, None), (501, "")]
    clash = {c: "clash" for c in ("score", "predicted", "removed_chunks", "first_doc_ids", "document", "kept", "length", "bands")}
    table = spark.createDataFrame([{"doc_id": i, "text": t, **clash} for i, t in docs],
                                  "doc_id long, text string, " + ", ".join(f"{c} string" for c in clash))
    table.write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))

    kept = table
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = saved(stage(spark, kept, str(tmp_path)), "stage")
        assert kept.columns == table.columns and kept.where("score != 'clash'").isEmpty(), name
    texts = {r.doc_id: r.text for r in kept.collect()}
    assert not any(i in texts for i in own if i % 4 == 0)
    assert all(texts[i] == text for i, text in docs[:len(own)] if i % 4)
    assert not any(2000 + i in texts for i in range(5))
    assert len({200, 201, 202} & set(texts)) == 1 and len({300, 301} & set(texts)) == 1
    assert "[EMAIL]" in texts[400] and texts[500] is None and texts[501] == ""

    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(texts)
