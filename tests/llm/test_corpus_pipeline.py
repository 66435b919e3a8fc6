"""The stages one after another, on odd and on empty documents."""

import random
import zlib

import corpus_pipeline
from wellcast.llm.id_files import stored_documents

DOCS = "doc_id long, text string, lang string, source string, n_chars long, measures string"


def prose(pick):
    return " ".join(pick.choice(["ta", "ri", "mon", "del", "os"]) + str(pick.randint(0, 500)) for _ in range(80)) + "."


def test_rules_judge_each_row_by_its_own_text(spark):
    pick = random.Random(3)
    good = prose(pick)
    docs = spark.createDataFrame([(1, good, "en", "a", 0, "x"), (1, "short", "en", "a", 0, "x"), (None, "short", "en", None, 0, "x"),
                                  (None, good, "en", None, 0, "x"), (2, None, "en", "b", 0, "x")], DOCS)
    others = spark.createDataFrame([(i, prose(pick), "en", "a", 0, "x") for i in range(10, 40)], DOCS)
    kept = corpus_pipeline.apply_rules(spark, docs.union(others), "").collect()
    assert len(kept) == 32
    kept = [r for r in kept if (r["doc_id"] or 0) < 10]
    assert sorted((r["doc_id"] or 0, r["text"], r["measures"]) for r in kept) == [(0, good, "x"), (1, good, "x")]


def test_all_stages(spark, tmp_path):
    """Documents made up for the test, the secret among them."""
    pick = random.Random(4)
    texts = [prose(pick) for _ in range(120)]
    texts += [texts[0], texts[1] + " more", None, "", "x", "password: hunter2hunter2 " + prose(pick)]
    labels = [(i, int(i % 2), 0) for i in range(60)]
    for name, rows in (("some", texts), ("none", [])):
        docs = spark.createDataFrame([(i, t, "en", f"s{i % 3}", len(t or ""), "x") for i, t in enumerate(rows)], DOCS)
        docs.write.parquet(f"{tmp_path}/{name}/documents.parquet")
        spark.createDataFrame(labels if rows else [], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/{name}/labels.parquet")
    packed = corpus_pipeline.run(spark, f"{tmp_path}/some").toPandas()
    assert len(packed) and not set(packed["doc_id"]) & {120, 121, 122, 123, 124}
    for row in packed.itertuples():
        assert len(row.ids) == 4 * row.length and zlib.crc32(row.ids) == row.ids_crc32
    assert corpus_pipeline.run(spark, f"{tmp_path}/none").count() == 0
    assert stored_documents(spark, f"{tmp_path}/none").count() == 0
